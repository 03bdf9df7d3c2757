"""Extract the main content of web pages using composite text density.

The metric is from Sun, Song and Liao, "DOM based content extraction via text density"
(SIGIR 2011): prose has many characters per tag and few of them in links.
"""

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from courtledger.llm.batches import map_texts
from courtledger.llm.html_tree import HEADINGS, TEXT, Node, parse

# Elements that make up an article's content rather than its container.
_CONTENT_TAGS = (
    HEADINGS
    | {TEXT}
    | set("blockquote dd dl figure li ol p pre table tbody tr ul".split())
)

# Minimum density sum, relative to the main subtree's, for another subtree to be included.
_MIN_CANDIDATE_DENSITY_RATIO = 0.6

# Maximum length of the byline (author and date) on a user comment.
_BYLINE_CHARS = 60


def extract(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the main content of each row's ``html``.

    Blocks are joined with newlines, and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages yield an empty string. Each row, including duplicates, is processed
    independently, in time linear in its length and without a shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts("html", extract_batch, "string"))


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, boosted for subtrees with lower link density than the page."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    weighted_link_chars = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    expected_link_chars = body.link_chars / body.chars * node.chars
    base = math.log(weighted_link_chars + expected_link_chars + math.e)
    return (
        node.chars
        / tags
        * math.log(node.chars / link_chars * tags / max(node.links, 1), base)
    )


def extract_main_text(html: str) -> str:
    """Extract the article text from one page, breaking ties between subtrees by document order."""
    nodes = parse(html)
    body = nodes[0]
    density = {
        node: composite_density(node, body) for node in _filter_boilerplate(nodes)
    }
    sums, densest = _density_sums(density)
    path = _path_to_body(densest[body])
    threshold = min(density[node] for node in path)

    article = _unwrap_container(
        _find_container(path), {node: sums[densest[node]] for node in density}
    )
    selected = {article, *_find_related_nodes(article, list(density))}
    min_candidate_sum = (
        math.inf
        if article.has_headline
        else _MIN_CANDIDATE_DENSITY_RATIO * sums[path[0]]
    )
    search_root = next((node for node in path if node.has_headline), body)
    reachable = {search_root}
    for node in density:
        if node.parent in reachable and density[node] >= threshold:
            reachable.add(node)
            if sums[densest[node]] >= min_candidate_sum:
                selected.add(densest[node])
        if node.parent in selected and not (
            density[node] < threshold and _is_link_heavy(node)
        ):
            selected.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in selected)


def _filter_boilerplate(nodes: list[Node]) -> list[Node]:
    """Return the nodes with text in document order, excluding boilerplate and user comments.

    The boilerplate flag is ignored for a non-header element that contains the headline and over a
    third of the text, and for a form that wraps the whole page, including its boilerplate.
    """
    body = nodes[0]
    content_nodes = {body}
    seen_headline = False
    seen_prose = False
    for node in nodes[1:]:
        is_page_wrapper = (
            node.has_headline and 3 * (node.chars - node.link_chars) > body.chars
        )
        if node.tag == "form" and node.chars == body.chars:
            is_page_wrapper |= any(child.surrounding for child in node.children)
        is_boilerplate = node.surrounding and (
            node.tag == "header" or not is_page_wrapper
        )
        if (
            node.parent in content_nodes
            and not is_boilerplate
            and not (seen_prose and _is_comment_thread(node))
        ):
            content_nodes.add(node)
            seen_headline |= node.tag == "h1"
            seen_prose |= (
                seen_headline and node.tag == "p" and node.chars > _BYLINE_CHARS
            )
    nodes_with_text = {body}
    for node in reversed(nodes[1:]):
        if node in nodes_with_text or (node.text and node in content_nodes):
            nodes_with_text.update((node, node.parent))
    return [node for node in nodes if node in nodes_with_text]


def _is_comment_thread(node: Node) -> bool:
    """Return whether a node is mostly entries that share a tag and class and open with a byline."""
    char_counts, entry_counts = Counter(), Counter()
    for child in node.children:
        if child.tag in ("article", "div", "li") and len(child.children) > 1:
            byline = child.children[-1]
            if byline.chars <= _BYLINE_CHARS and byline.tag not in ("h1", "h2", "h3"):
                char_counts[child.tag, child.classes] += child.chars
                entry_counts[child.tag, child.classes] += 1
    is_mostly_comments = any(
        entry_counts[key] > 1 and 10 * char_counts[key] > 9 * node.chars
        for key in char_counts
    )
    return is_mostly_comments and not node.has_headline


def _density_sums(
    density: dict[Node, float],
) -> tuple[dict[Node, float], dict[Node, Node]]:
    """Return each node's sum of child densities, and the node with the highest sum per subtree."""
    sums, densest = defaultdict(float), {}
    for node in reversed(density):
        if node not in densest or sums[node] > sums[densest[node]]:
            densest[node] = node
        if parent := node.parent:
            sums[parent] += density[node]
            if parent not in densest or sums[densest[node]] >= sums[densest[parent]]:
                densest[parent] = densest[node]
    return sums, densest


def _path_to_body(node: Node) -> list[Node]:
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _find_container(path: list[Node]) -> Node:
    """Return the nearest ``article`` on the path, or else the nearest non-content element."""
    articles = (node for node in path if node.tag == "article")
    return next(articles, None) or next(
        node for node in path if node.tag not in _CONTENT_TAGS
    )


def _unwrap_container(container: Node, max_density_sums: dict[Node, float]) -> Node:
    """Descend through wrappers while the densest child is a container that holds the headline."""
    while container.tag != "article":
        candidates = [node for node in container.children if node in max_density_sums]
        child = max(candidates, key=max_density_sums.get, default=container)
        if child is container or child.tag in _CONTENT_TAGS or not child.has_headline:
            break
        container = child
    return container


def _find_related_nodes(article: Node, nodes: list[Node]) -> list[Node]:
    """Find the headline preceding the article and any siblings with the same tag and classes."""
    preceding = [] if article.has_headline else nodes[: nodes.index(article)]
    headlines = [node for node in preceding if node.tag == "h1" and not node.link_chars]
    sibling_key = (article.parent, article.tag, article.classes)
    match_siblings = article.classes or article.tag == "section"
    siblings = [
        node
        for node in nodes
        if match_siblings and (node.parent, node.tag, node.classes) == sibling_key
    ]
    return headlines[-1:] + siblings


def _is_link_heavy(node: Node) -> bool:
    is_prose = (
        node.tag in (TEXT, "li", "p", "tr", "td")
        or node.tag in HEADINGS
        or node.has_headline
    )
    return not is_prose and 3 * node.link_chars > 2 * node.chars
