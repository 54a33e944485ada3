"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013 and 2016).

An article's paragraphs share a tag path, and they are longer and contain more punctuation than menus
and teasers. Text and punctuation counts are therefore aggregated per path, fused into one score, smoothed
over related paths so that headings and lists are kept with the surrounding paragraphs, and thresholded.
Names such as "sidebar" only weight a score: every visible block is scored, and only the threshold drops blocks.
"""

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from airtally.llm import html_hints as hints
from airtally.llm.common.arrays import text_chunks
from airtally.llm.common.columns import text_or_empty
from airtally.llm.html_blocks import HEADING_TAGS, Block, TagPath, parse_blocks

THRESHOLD = 0.6

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？]")
# Multiplier applied to a score when it crosses a region boundary.
_DECAY = 0.1
# Score boost for the text next to the title, equivalent to one and a half extra paragraphs.
_TITLE_SCORE = 40
# Penalty factors for a title candidate, applied per enclosing wrapper and per heading level below h1.
_PER_WRAPPER, _PER_RANK = 0.5, 0.2

Scores = dict[TagPath, float]


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_chars` for every input row, including duplicates.

    `text` holds the blocks whose path scores at least `threshold` times the best score, joined by "\\n" in
    document order; tied paths are all kept. Character references are decoded and whitespace within a block
    is collapsed. Null or empty `html`, or a page without content, gives an empty string. Malformed markup
    is parsed leniently, pages of any length and depth are parsed in full, and null ids and URLs are passed
    through. Other columns are ignored, and empty input gives empty output. Requires no shuffle.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = [
                extract_page_text(html, threshold) for html in chunk["text"].to_pylist()
            ]
            yield chunk.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    markup = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    return markup.mapInArrow(extract_batches, markup.schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page."""
    paths, blocks = parse_blocks(html)
    steps, weights = _step_weights(paths), {None: 1.0}
    for path in paths:
        weights[path] = weights[path.parent] * steps[path]
    fused_scores = {path: weights[path] * fused_ratios(path.blocks) for path in paths}
    title = _find_title(paths, blocks, fused_scores, weights)
    if title:
        fused_scores = _adjust_scores_by_title(paths, fused_scores, title)
    smoothed_scores = _smooth_scores(paths, fused_scores, steps, title)
    cutoff = threshold * max(fused_scores.values())
    return "\n".join(
        block.text for block in blocks if smoothed_scores[block.path] >= cutoff
    )


def fused_ratios(blocks: list[Block]) -> float:
    """Return the geometric mean of a path's non-link character and punctuation counts, in total and per block."""
    n_chars = 1 + sum(block.unlinked_chars for block in blocks)
    n_punctuation = 1 + sum(
        len(_PUNCTUATION.findall(block.text))
        for block in blocks
        if block.unlinked_chars
    )
    n_blocks = len(blocks) or 1
    return (
        math.prod(
            [n_chars, n_chars / n_blocks, n_punctuation, n_punctuation / n_blocks]
        )
        ** 0.25
    )


def _step_weights(paths: list[TagPath]) -> Scores:
    """Return the weight of each path's last step, ignoring name hints on wrappers around the whole article."""
    char_counts = {
        path: sum(block.unlinked_chars for block in path.blocks) for path in paths
    }
    for path in reversed(paths[1:]):
        char_counts[path.parent] += 0 if path.tag in HEADING_TAGS else char_counts[path]
    top_heading = min(
        (path for path in paths if path.tag in HEADING_TAGS),
        key=lambda path: path.tag,
        default=None,
    )
    has_title = _subtree_max(
        paths, {path: path is top_heading or path.tag == "h1" for path in paths}
    )
    wrappers = {
        path
        for path in paths
        if has_title[path] and 2 * char_counts[path] > char_counts[paths[0]]
    }
    wrappers -= {path for path in wrappers if path.tag == "header"}
    return {
        path: hints.shape_weight(path) * (path in wrappers or hints.name_weight(path))
        for path in paths
    }


def _find_title(
    paths: list[TagPath], blocks: list[Block], scores: Scores, weights: Scores
) -> TagPath | None:
    """Find the heading nearest high-scoring text, or else the start of the article/main around the best text."""
    subtree_scores = _subtree_max(paths, scores)
    proximity = {paths[0]: 0.0}
    for path in paths[1:]:
        # A heading in its own region, such as the site name, inherits no score from the rest of the page.
        is_isolated = hints.is_whole_page(path.parent) and path.tag not in HEADING_TAGS
        proximity[path] = (
            0
            if is_isolated
            else max(subtree_scores[path.parent], _PER_WRAPPER * proximity[path.parent])
        )
    if headings := [path for path in paths if path.tag in HEADING_TAGS and path.blocks]:
        title = max(
            headings,
            key=lambda path: proximity[path]
            * weights[path]
            * _PER_RANK ** int(path.tag[1]),
        )
        if weights[title] > hints.FURNITURE:
            return title
    text_scores = {
        p: scores[p] * (hints.DOUBTFUL if hints.is_whole_page(p) else 1)
        for p in paths
        if p.blocks
    }
    ancestors = max(text_scores, key=text_scores.get, default=paths[0]).lineage()
    containers = [path for path in ancestors if path.tag in ("article", "main")]
    return blocks[containers[0].place].path if containers else None


def _adjust_scores_by_title(
    paths: list[TagPath], scores: Scores, title: TagPath
) -> Scores:
    """Boost the best-scoring text near the title. If both share an article element, penalise paths outside it."""
    sort_keys = {
        path: (bool(path.blocks) and path.tag not in HEADING_TAGS, scores[path])
        for path in paths
    }
    subtree_best = _subtree_max(
        paths, {path: (*sort_keys[path], -i) for i, path in enumerate(paths)}
    )
    ancestors = [
        path
        for path in title.lineage()
        if path is title.parent or not hints.is_whole_page(path)
    ]
    content = next(
        (
            paths[-neg_index]
            for is_text, _, neg_index in map(subtree_best.get, ancestors)
            if is_text
        ),
        None,
    )
    if not content:
        return scores
    article = next(
        (path for path in _common_ancestors(content, title) if path.tag == "article"),
        paths[0],
    )
    article_paths = _subtree_paths(paths, article) | {article}
    adjusted = {
        path: score if path in article_paths else _DECAY * score
        for path, score in scores.items()
    }
    return adjusted | {content: scores[content] + _TITLE_SCORE}


def _smooth_scores(
    paths: list[TagPath], scores: Scores, steps: Scores, title: TagPath | None
) -> Scores:
    """Smooth scores by propagating them up the path tree and back down.

    In the upward pass, scores decay at each region boundary, except within the region containing the best path
    and the title. In the downward pass, each path inherits a fraction of its parent's score based on its weight
    and position, and the score of its own text counts towards the remainder.
    """
    best = max(scores, key=scores.get)
    ancestors = _common_ancestors(best, title or best)
    region = next((path for path in ancestors if path.tag == "article"), ancestors[0])
    region_paths = _subtree_paths(paths, region)
    main_lineage = {*best.lineage(), *(title or best).lineage()}
    subtree_scores = _subtree_max(
        paths,
        scores,
        lambda path: path in region_paths or hints.is_paragraph_group(path) or _DECAY,
    )

    def is_likely_boilerplate(path: TagPath) -> bool:
        precedes_title = title and path.place < title.place and not path.in_article
        is_trailing_list = (
            best.blocks
            and path.place > best.blocks[-1].place
            and hints.is_record_list(path)
        )
        is_page_menu = hints.is_whole_page(region) and _is_mostly_links(path)
        return bool(
            precedes_title or is_trailing_list or is_page_menu or path.tag == "article"
        )

    smoothed = {None: 0.0}
    for path in paths:
        fraction = (
            1
            if path in main_lineage
            else steps[path] * (_DECAY if is_likely_boilerplate(path) else 1)
        )
        parent_score = smoothed[path.parent]
        smoothed[path] = max(
            subtree_scores[path],
            min(parent_score, fraction * parent_score + subtree_scores[path]),
        )
    return smoothed


def _is_mostly_links(path: TagPath) -> bool:
    return sum(len(block.text) - 3 * block.unlinked_chars for block in path.blocks) > 0


def _subtree_max(
    paths: list[TagPath], values: dict, decay: Callable[[TagPath], float] | None = None
) -> dict:
    """Return the maximum value in each path's subtree, scaling by `decay` at each step from child to parent."""
    maxima = dict(values)
    for path in reversed(paths[1:]):
        propagated = maxima[path] * decay(path) if decay else maxima[path]
        maxima[path.parent] = max(maxima[path.parent], propagated)
    return maxima


def _common_ancestors(left: TagPath, right: TagPath) -> list[TagPath]:
    return list(filter(set(right.lineage()).__contains__, left.lineage()))


def _subtree_paths(paths: list[TagPath], container: TagPath) -> set[TagPath]:
    descendants = set()
    for path in paths:
        if path.parent is container or path.parent in descendants:
            descendants.add(path)
    return descendants
