"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its link ratio. The article is the subtree with the
largest sum of child densities. The minimum density on the path from that subtree to the body is the threshold:
siblings must reach it to be included, and link lists below it are excluded.
Text that the markup explicitly declares as boilerplate is weighted like link text and is never returned.
A form or a boilerplate-like class name only discounts the density sums inside that element. If it still contains
the largest sum, it is treated as an article wrapper; otherwise it is also treated as boilerplate.
A container that has the headline, or is marked up as the article, can outrank a subtree with a larger sum.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.dom import BLOCK_TAGS, CONTAINER_TAGS, TEXT_NODE, Dom
from tallydesk.llm.furniture import BoilerplateSignals, detect_boilerplate
from tallydesk.llm.text import whole_text

# Without this lower bound, a single word would be as dense as a paragraph on a page with no links.
_MIN_LINK_RATIO = 0.05
# Density sum multipliers for suspected boilerplate, and for suspect elements that may be article wrappers.
_SUSPECT_WEIGHT, _DOUBTFUL_WEIGHT = 1 / 16, 1 / 2


def main_text(html: Column | str) -> Column:
    """Extract the article text, one block per line in order, with HTML entities decoded and whitespace collapsed.

    The whole page is parsed, even if it is very long, deeply nested or malformed. A null page or one without an
    article yields an empty string. Density ties go to the first subtree.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([Page(page.as_py()).main_text() for page in pages], pa.string())

    return F.arrow_udf(extract, "string")(whole_text(html))


def with_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add or replace `text_column` with each row's `main_text`. Preserves all rows and does not shuffle."""
    return pages.withColumn(text_column, main_text(html_column))


def composite_density(
    chars: np.ndarray, tags: np.ndarray, link_chars: np.ndarray, links: np.ndarray
) -> np.ndarray:
    """Compute each node's composite text density from its subtree counts. Node 0 is the body."""
    body_link_ratio = max(link_chars[0] / max(chars[0], 1), _MIN_LINK_RATIO)
    clamped_chars = np.maximum(chars, 1)
    tags = np.maximum(tags, 1)
    base = np.log(
        chars / np.maximum(chars - link_chars, 1) * link_chars
        + body_link_ratio * clamped_chars
        + np.e
    )
    inverse_link_ratio = (
        clamped_chars / np.maximum(link_chars, 1) * tags / np.maximum(links, 1)
    )
    return chars / tags * np.log(inverse_link_ratio) / np.log(base)


class Page:
    """A page's DOM tree with per-node text density metrics."""

    def __init__(self, html: str):
        self.dom = dom = Dom(html)
        self.is_text = dom.named(TEXT_NODE)
        is_link = dom.named("a")
        own_chars = (
            np.array([len(value.strip()) for value in dom.values]) * self.is_text
        )
        in_link = dom.inside(is_link)
        signals = detect_boilerplate(dom, own_chars)
        self._measure(own_chars, is_link, in_link, dom.inside(signals.is_declared))
        if signals.is_suspect.any():
            is_boilerplate = signals.is_suspect.copy()
            is_boilerplate[
                dom.path_to_body(self._discounted_sums(signals).argmax())
            ] = False
            self._measure(
                own_chars,
                is_link,
                in_link,
                dom.inside(signals.is_declared | is_boilerplate),
            )

    def _measure(
        self,
        own_chars: np.ndarray,
        is_link: np.ndarray,
        in_link: np.ndarray,
        boilerplate: np.ndarray,
    ) -> None:
        dom, self.is_furniture = self.dom, boilerplate
        link_like = in_link | boilerplate
        self.density = composite_density(
            chars=dom.subtree_sums(own_chars),
            tags=dom.subtree_sums(~self.is_text) - ~self.is_text,
            link_chars=dom.subtree_sums(own_chars * link_like),
            links=dom.subtree_sums(link_like & ~self.is_text)
            - (link_like & ~self.is_text),
        )
        self.density_sum = dom.child_sums(self.density)
        self.is_frame = dom.subtree_sums(own_chars) == own_chars.sum()
        self.prose_chars = dom.subtree_sums(own_chars * ~link_like)
        mostly_links = 3 * self.prose_chars < dom.subtree_sums(
            own_chars * ~self.is_furniture
        )
        self.is_link_list = (
            dom.named(*CONTAINER_TAGS, "ol", "ul")
            & mostly_links
            & (dom.subtree_sums(is_link) > 1)
        )
        self.n_paragraphs = dom.child_sums(dom.named("p") & ~self.is_furniture)
        is_title = dom.named("h1") & (self.prose_chars > 0)
        self.is_headline = (
            is_title if is_title.any() else dom.named("h2") & ~self.is_furniture
        )
        self.has_headline = dom.subtree_sums(self.is_headline) > 0

    def main_text(self) -> str:
        if not self.prose_chars[0]:
            return ""
        dom = self.dom
        path = dom.path_to_body(self._densest_container())
        threshold = self.density[path].min()
        is_article = np.zeros(len(dom.tags), bool)
        is_article[self._article_parts(path, threshold)] = True
        is_excluded = self.is_furniture | dom.inside(
            self.is_link_list & (self.density < threshold)
        )

        is_block = dom.named(*BLOCK_TAGS)
        breaks = np.append(is_block, True)
        breaks[dom.ends[is_block]] = True
        text_nodes = np.flatnonzero(
            self.is_text & dom.inside(is_article) & ~is_excluded
        )
        blocks = (
            "".join(dom.values[node] for node in nodes)
            for _, nodes in groupby(text_nodes, breaks.cumsum().item)
        )
        return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _discounted_sums(self, signals: BoilerplateSignals) -> np.ndarray:
        """Sum child densities, excluding headlines and discounting children in suspected boilerplate subtrees."""
        dom = self.dom
        paragraph_counts = self.dom.subtree_sums(self.n_paragraphs)
        is_first_headline = self.is_headline & (self.is_headline.cumsum() == 1)
        is_titled = (dom.subtree_sums(is_first_headline | dom.named("h1")) > 0) & (
            paragraph_counts > 0
        )
        has_most_prose = 2 * self.prose_chars > self.prose_chars[0]
        may_be_wrapper = (
            signals.is_doubtful & (is_titled | (paragraph_counts > 1))
            | is_titled & has_most_prose
        )
        in_suspect = dom.inside(signals.is_suspect)
        in_boilerplate = dom.inside(signals.is_suspect & ~may_be_wrapper)
        # A notice, or a comment thread next to an article with a headline, is boilerplate regardless of length.
        is_article_like = (
            (dom.child_sums(self.is_headline) > 0)
            & (self.n_paragraphs > 0)
            & ~in_boilerplate
        )
        is_candidate = (self.n_paragraphs > 2)[dom.parents] & ~is_article_like.any()
        weight = np.where(
            in_boilerplate,
            _SUSPECT_WEIGHT * is_candidate,
            np.where(in_suspect, _DOUBTFUL_WEIGHT, 1),
        )
        return dom.child_sums(self.density * weight * ~self.has_headline)

    def _densest_container(self) -> int:
        """Return the node with the largest density sum, or its container if it is a paragraph, list or table."""
        path = self.dom.path_to_body(self.density_sum.argmax())
        best = next(node for node in path if self.dom.tags[node] in CONTAINER_TAGS)
        is_article_like = (self.dom.child_sums(self.is_headline) > 0) & (
            self.n_paragraphs > 0
        )
        is_declared_article = self.dom.named("article", "main") & (
            self.has_headline | self.is_frame[best]
        )
        candidate = (
            self.density_sum * (is_article_like | is_declared_article)
        ).argmax()
        return self._leading_article(
            candidate if candidate and self._outranks(candidate, best) else best
        )

    def _leading_article(self, best: int) -> int:
        """If `best` is mostly `<article>`s (e.g. a story and its comments), return the one with the headline."""
        dom = self.dom
        is_nested_article = dom.named("article")
        is_nested_article[: best + 1] = is_nested_article[dom.ends[best] :] = False
        if dom.tags[best] == "article" or np.count_nonzero(is_nested_article) < 2:
            return best
        article_chars = dom.subtree_sums(
            self.prose_chars * (self.is_text & dom.inside(is_nested_article))
        )[best]
        headline = best + self.is_headline[best:].argmax()
        headline_articles = [
            node for node in dom.path_to_body(headline) if is_nested_article[node]
        ]
        return (
            headline_articles[0]
            if headline_articles and 4 * article_chars > 3 * self.prose_chars[best]
            else best
        )

    def _outranks(self, candidate: int, best: int) -> bool:
        """Return whether to prefer `candidate`, since page boilerplate or comments can outscore a short article."""
        dom = self.dom
        if candidate <= best < dom.ends[candidate]:
            return False
        if (
            self.is_frame[best]
            or dom.tags[candidate] in ("article", "main")
            and self.n_paragraphs[candidate]
        ):
            return True
        is_block = dom.named(*BLOCK_TAGS - {"br"})
        contains_blocks = dom.subtree_sums(is_block) > is_block
        is_collection = (
            2 * dom.child_sums(self.density * contains_blocks)[best]
            > self.density_sum[best]
        )
        is_substantial = (
            self.n_paragraphs[candidate] > 1
            and 8 * self.density_sum[candidate] >= self.density_sum[best]
        )
        return is_collection and is_substantial

    def _article_parts(self, path: list[int], threshold: float) -> list[int]:
        """Collect the densest subtree and any other parts of the same article, walking up to the body."""
        tags = self.dom.tags
        if enclosing := [node for node in path if tags[node] == "article"]:
            return self._dense_articles(path[path.index(enclosing[0]) :], threshold)
        parts, headline_found = path[:1], self.has_headline[path[0]]
        for node, parent in zip(path, path[1:]):
            if tags[node] == "main":
                break
            siblings = [child for child in self.dom.children(parent) if child != node]
            if (
                not headline_found
                and self.is_headline[siblings].any()
                and not self.is_frame[parent]
            ):
                return [parent]
            dense = [
                sibling for sibling in siblings if self.density[sibling] >= threshold
            ]
            continuations = [
                sibling
                for sibling in dense
                if self._continues(sibling, node, path[0], headline_found)
            ]
            parts += continuations
            headline_found = headline_found or self.has_headline[continuations].any()
        return parts

    def _dense_articles(self, path: list[int], threshold: float) -> list[int]:
        """Return the `<article>` at the start of `path` and the neighboring nodes that continue it.

        These are articles or article-only wrappers. Unlike comments, they have several paragraphs and a similar length.
        """
        dom = self.dom
        other_articles = dom.named("article")
        other_articles[path] = False
        outside_chars = dom.subtree_sums(
            self.prose_chars * (self.is_text & ~dom.inside(other_articles))
        )
        is_long = 2 * self.prose_chars >= self.prose_chars[path[0]]
        is_similar = (
            other_articles & is_long & (dom.subtree_sums(self.n_paragraphs) > 1)
        )
        is_continuation = (
            (dom.subtree_sums(is_similar) > 0)
            & (outside_chars == 0)
            & (self.density >= threshold)
        )
        parts = path[:1]
        for node, parent in zip(path, path[1:]):
            if dom.tags[node] == "main":
                break
            parts += [
                child
                for child in dom.children(parent)
                if child != node and is_continuation[child]
            ]
        return parts

    def _continues(
        self, sibling: int, node: int, densest: int, headline_found: bool
    ) -> bool:
        """Return whether a dense sibling continues the article. Once a headline is found, tag and class must match."""
        dom = self.dom
        if dom.tags[sibling] == dom.tags[node] and self.n_paragraphs[sibling]:
            css_class = dom.attributes(node).get("class")
            if css_class == dom.attributes(sibling).get("class") and (
                css_class or dom.tags[node] == "section"
            ):
                return True
        if headline_found:
            return False
        if self.has_headline[sibling]:
            return sibling < node
        if dom.tags[sibling] not in CONTAINER_TAGS:
            return not self.is_frame[dom.parents[node]]
        return (
            self.n_paragraphs[sibling] > 1
            and 2 * self.density_sum[sibling] >= self.density_sum[densest]
        )
