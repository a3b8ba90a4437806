"""A lenient HTML parser that stores the tree as flat arrays in document order, so nesting depth is unlimited."""

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterator

import numpy as np

TEXT_NODE = ""

# Tag names grouped by their role in HTML's parsing and layout rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main nav section td".split()
)
BLOCK_TAGS = (HEADING_TAGS | CONTAINER_TAGS).union(
    """address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr legend li menu ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
# Maps a start tag to (open elements it implicitly closes, scope boundaries that prevent the close).
_AUTO_CLOSE_RULES = {
    "a": (("a",), ("table",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Unterminated markup extends to the end of the page, as in a browser. This also keeps the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Dom:
    """An array-backed DOM tree.

    Node 0 is the body. The descendants of node `i` are the nodes in `range(i + 1, ends[i])`.
    `values` holds a text node's decoded text, or an element's raw attribute string.
    """

    def __init__(self, page: str):
        self.tags, self.values = ["body"], [""]
        parents, ends = [0], {}
        stack, depths = [0], defaultdict(list)

        def get_innermost_depth(tags: Collection[str]) -> int:
            return max([depths[tag][-1] for tag in tags if depths[tag]], default=0)

        def close_to_depth(depth: int) -> None:
            while len(stack) > depth > 0:
                ends[stack[-1]] = len(parents)
                depths[self.tags[stack.pop()]].pop()

        for tag, is_end_tag, value in _tokenize_html(page):
            if is_end_tag:
                close_to_depth(
                    get_innermost_depth(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
                )
                continue
            if depths["p"] and tag in BLOCK_TAGS and tag != "br":
                close_to_depth(depths["p"][-1])
            if tag in _AUTO_CLOSE_RULES and (
                depth := get_innermost_depth(_AUTO_CLOSE_RULES[tag][0])
            ) > get_innermost_depth(_AUTO_CLOSE_RULES[tag][1]):
                close_to_depth(depth)
            parents.append(stack[-1])
            self.tags.append(tag)
            self.values.append(value)
            is_self_closing = (
                value.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
            )
            if tag == TEXT_NODE or tag in _VOID_TAGS or is_self_closing:
                ends[len(parents) - 1] = len(parents)
            else:
                depths[tag].append(len(stack))
                stack.append(len(parents) - 1)
        self.parents = np.array(parents)
        self.ends = np.array(
            [ends.get(node, len(parents)) for node in range(len(parents))]
        )

    def named(self, *tags: str) -> np.ndarray:
        return np.fromiter(
            map(frozenset(tags).__contains__, self.tags), bool, len(self.tags)
        )

    def attributes(self, node: int) -> dict[str, str]:
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(self.values[node])
        }

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = values.cumsum()
        return prefix_sums[self.ends - 1] - prefix_sums + values

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents[1:], values[1:], len(self.tags))

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and their descendants."""
        return np.maximum.accumulate(self.ends * mask) > np.arange(len(self.tags))

    def children(self, node: int) -> Iterator[int]:
        child = node + 1
        while child < self.ends[node]:
            yield child
            child = self.ends[child]

    def path_to_body(self, node: int) -> list[int]:
        path = [node]
        while path[-1]:
            path.append(self.parents[path[-1]])
        return path


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str]]:
    """Yield text and tag tokens as (name, is_end_tag, value), skipping content that is never rendered."""
    pos = 0
    while pos < len(page):
        match = _MARKUP_PATTERN.search(page, pos)
        if text := page[pos : match.start() if match else None]:
            yield TEXT_NODE, False, (
                html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
        if not match:
            return
        pos = match.end()
        slash, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
            continue
        if tag not in _UNRENDERED_TAGS:
            yield tag, bool(slash) and tag != "br", attributes
        elif not slash and not attributes.endswith("/"):
            end_tag_match = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                page, pos
            )
            pos = end_tag_match.start() if end_tag_match else len(page)
