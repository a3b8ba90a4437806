"""Detect boilerplate (non-article content) from explicit and heuristic signals in a page's markup."""

import re
from typing import NamedTuple

import numpy as np

from tallydesk.llm.dom import BLOCK_TAGS, HEADING_TAGS, TEXT_NODE, Dom

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply share sharing sidebar signup social sponsor sponsored subscribe topbar""".split()
)
# Words in class names and ids that indicate an article or its wrapper.
_ARTICLE_WORDS = frozenset("article content entry layout main page post story".split())
# Class names with these prefixes or suffixes describe an element's state or topic, as in `has-sidebar`.
_QUALIFIER_PATTERN = re.compile(
    r"^(?:category|has|is|no|tag|with|without)[-_]|[-_](?:closed|disabled|enabled)$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PAGE_HEADER_PATTERN = re.compile(
    r"(?:(?:global|main|page|site|top)[-_]?)?header", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? )?comments(?: ?\(\d+\))?:?|\d+ (?:comment|replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


class BoilerplateSignals(NamedTuple):
    """Per-node boilerplate flags derived from markup, not yet propagated to descendants."""

    is_declared: (
        np.ndarray
    )  # marked as boilerplate by its tag, role or heading, or hidden
    is_suspect: np.ndarray  # a form, or has a class or id typical of boilerplate
    is_doubtful: (
        np.ndarray
    )  # suspect but ambiguous: a form, or also has a class or id typical of articles or wrappers


def detect_boilerplate(dom: Dom, char_counts: np.ndarray) -> BoilerplateSignals:
    """Flag likely menus, headers, footers, sidebars, notices, ads, forms, comments and hidden elements."""
    in_article = dom.inside(dom.named("article", "main", "section"))
    in_code = dom.inside(dom.named("code", "pre"))
    in_sentence = (
        ~dom.named(*BLOCK_TAGS) & (dom.child_sums(char_counts) > 0)[dom.parents]
    )
    is_eligible = (dom.subtree_sums(dom.named("main")) == 0) & ~(
        in_code | in_sentence | dom.named(*HEADING_TAGS)
    )
    is_explicit = dom.named(*_BOILERPLATE_TAGS) | (dom.named("header") & ~in_article)
    is_suspect = dom.named("form") & is_eligible
    is_ambiguous = is_suspect.copy()
    for node, (tag, value) in enumerate(zip(dom.tags, dom.values)):
        if tag == TEXT_NODE:
            heading = dom.parents[node]
            if (
                dom.tags[heading] in HEADING_TAGS
                and _COMMENTS_HEADING_PATTERN.fullmatch(value.strip())
                and not is_explicit[heading]
            ):
                is_explicit[heading : dom.ends[dom.parents[heading]]] = (
                    dom.tags[heading] != "h1"
                )
        elif value and (tag != "a" or "class" in value):
            attributes = dom.attributes(node)
            is_explicit[node] |= _is_explicit_boilerplate(attributes)
            names = (
                _get_class_and_id_names(tag, attributes) if is_eligible[node] else []
            )
            if boilerplate_names := [
                name for name in names if _is_boilerplate_name(name, in_article[node])
            ]:
                is_suspect[node] = True
                is_ambiguous[node] = any(
                    _words(name) & _ARTICLE_WORDS
                    for name in names
                    if name not in boilerplate_names
                )
    return BoilerplateSignals(is_explicit, is_suspect, is_ambiguous)


def _is_explicit_boilerplate(attributes: dict[str, str]) -> bool:
    return (
        attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _get_class_and_id_names(tag: str, attributes: dict[str, str]) -> list[str]:
    names = [
        name
        for name in attributes.get("class", "").split()
        if not _QUALIFIER_PATTERN.search(name)
    ]
    element_id = attributes.get("id", "")
    # A section's id is usually a slug of its title, so it may contain any word.
    return [*names, element_id] if tag != "section" or element_id.isalpha() else names


def _is_boilerplate_name(name: str, in_article: bool) -> bool:
    return bool(
        _words(name) & _BOILERPLATE_WORDS
        or not in_article
        and _PAGE_HEADER_PATTERN.fullmatch(name)
    )


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
