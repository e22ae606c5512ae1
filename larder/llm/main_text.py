"""Main text extraction from web pages, using a minimum cut to remove boilerplate.

A page's text blocks are the nodes of a graph. A classifier's log-odds connect each block to the content or
the boilerplate terminal. Smoothness edges connect siblings, as well as blocks adjacent in reading order, whose
edge weight decreases with DOM distance. The minimum cut keeps a one-word paragraph or a single link inside
an article, and drops a well-formed sentence inside a menu.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from larder.llm.html_blocks import Block, Element, Region, parse_text_blocks
from larder.llm.html_threads import find_thread_blocks
from larder.llm.learning import fit_logistic, sampling_rank
from larder.llm.min_cut import find_min_cut
from larder.llm.tasks import to_valid_utf8, map_column

# Default weights before training: the log-odds of being content per unit of each block feature.
PRIOR_WEIGHTS = {
    "constant": -4.5,
    "log_length": 0.7,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "is_paragraph": 1.0,
    "is_heading": 1.5,
    "is_main_heading": 2.0,
    "family_share": 2.0,
    "in_core": 3.0,
}
# Log-odds bonus per markup region. Blocks outside the page's content region are penalized by that region's bonus.
_REGION_ODDS = {Region.UNMARKED: 0.0, Region.MAIN: 2.5, Region.ARTICLE: 5.0}
_BOILERPLATE_ODDS = -50.0
_MIN_REGION_SHARE = 0.1
# Penalties for assigning different labels to blocks adjacent in reading order, and to DOM siblings.
_ADJACENCY_ODDS = 2.0
_SIBLING_ODDS = 1.0
_CAPACITY_PER_ODDS = 32

_PARAGRAPH_TAGS = frozenset({"p", "blockquote", "pre"})
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_GROUPING_TAGS = frozenset(
    {"blockquote", "dl", "figure", "li", "ol", "table", "tbody", "thead", "tr", "ul"}
)
_EXAMPLES_PER_PAGE = 50
_L2_PENALTY_PER_EXAMPLE = 0.2


def extract_main_text(
    html_column: Column | str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> Column:
    """Extract content blocks from a page's full HTML, joined by blank lines in document order. Needs no shuffle.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Pages that
    are null, empty or have no content return an empty string. Ties between labelings resolve to boilerplate.
    The result depends only on the HTML and the `weights` from `fit_block_weights`, so duplicate rows get
    identical text and other columns have no effect.
    """
    feature_weights = np.array(weights)

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page(html or "", feature_weights) for html in pages.to_pylist()],
            pa.string(),
        )

    return map_column(to_valid_utf8(html_column), extract_batch, "string")


def fit_block_weights(
    pages_df: DataFrame, html_column: str = "html", sample_size: int = 1000
) -> tuple[float, ...]:
    """Train the block classifier on up to `sample_size` distinct pages, using at most 50 blocks per page.

    Labels come from pages with explicit article or boilerplate markup, and the learned feature weights
    generalize to pages without it. Returns the `PRIOR_WEIGHTS` values if no sampled page has such markup.
    """
    ranked_df = pages_df.select(to_valid_utf8(html_column).alias("html")).withColumn(
        "draw", sampling_rank("html")
    )
    candidates_df = ranked_df.where(
        col("html").isNotNull()
        & (col("draw") < 2.0 * sample_size / max(pages_df.count(), 1))
    )

    def extract_examples(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_training_examples(html) for html in batch.to_pylist()],
            pa.list_(pa.float64()),
        )

    examples_df = candidates_df.distinct().select(
        "draw", map_column("html", extract_examples, "array<double>").alias("examples")
    )
    sample = examples_df.orderBy("draw").limit(sample_size).toArrow()
    examples = (
        sample["examples"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS) + 1)
    )
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    l2_penalty = 1 + _L2_PENALTY_PER_EXAMPLE * len(examples)
    return tuple(
        fit_logistic(examples[:, 1:], examples[:, 0], prior, l2_penalty).tolist()
    )


def extract_page(html: str, weights: np.ndarray) -> str:
    blocks = _parse_page_blocks(html)
    if not blocks:
        return ""
    log_odds = np.array(_extract_block_features(blocks)) @ weights + _markup_odds(
        blocks
    )
    is_content = find_min_cut(
        np.rint(log_odds * _CAPACITY_PER_ODDS).astype(int).tolist(),
        _build_smoothness_edges(blocks),
    )
    return "\n\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _parse_page_blocks(html: str) -> list[Block]:
    """Parse a page into blocks, marking comment threads as `Region.SUSPECT` just as a matching class name would."""
    blocks = parse_text_blocks(html)
    for block in find_thread_blocks(blocks):
        block.element.region = Region.SUSPECT
    return blocks


def _extract_training_examples(html: str) -> list[float]:
    """Return the label (1 or -1) and features for a sample of markup-labeled blocks, flattened into one list."""
    blocks = _parse_page_blocks(html)
    examples = [
        (1.0 if region == Region.ARTICLE else -1.0, *features)
        for region, features in zip(
            map(_get_block_region, blocks), _extract_block_features(blocks)
        )
        if region == Region.ARTICLE or region < Region.UNMARKED
    ]
    return [
        value
        for example in examples[:: len(examples) // _EXAMPLES_PER_PAGE + 1]
        for value in example
    ]


def _get_block_region(block: Block) -> Region:
    element = block.element
    is_title = (
        element.region == Region.HEADER
        and element.in_article
        and element.tag in _HEADING_TAGS
    )
    return Region.ARTICLE if is_title else element.region


def _count_prose_chars(block: Block) -> float:
    return block.prose_chars if _get_block_region(block) >= Region.UNMARKED else 0.0


def _get_sibling_container(block: Block) -> Element:
    """Return the container shared by the block and its siblings, skipping list, table and quotation wrappers."""
    container = block.element.parent or block.element
    for _ in range(3):
        if container.tag in _GROUPING_TAGS:
            container = container.parent
    return container.block


def _find_main_content_span(container_chars: Counter[Element]) -> range:
    """Return the span of the element whose near descendants hold the most prose, boosted if it has the main heading."""
    scores = Counter(container_chars)
    for container, chars in container_chars.items():
        if container.parent and container.parent.tag not in ("body", "html"):
            scores[container.parent.block] += chars / 2
    main_element = max(
        scores,
        key=lambda element: scores[element] * (1.5 if element.has_lead else 1),
        default=None,
    )
    return main_element.span if main_element else range(0)


def _extract_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Return each block's feature vector, in `PRIOR_WEIGHTS` order."""
    containers = list(map(_get_sibling_container, blocks))
    container_chars = Counter()
    for block, container in zip(blocks, containers):
        container_chars[container] += _count_prose_chars(block)
    max_chars = max(container_chars.values(), default=0) or 1
    main_span = _find_main_content_span(container_chars)
    return [
        (
            1.0,
            math.log1p(len(block.text) / 20),
            block.link_share,
            float(block.ends_sentence),
            float(block.element.tag in _PARAGRAPH_TAGS),
            float(block.element.tag in _HEADING_TAGS),
            float(block.element.tag == "h1"),
            container_chars[container] / max_chars,
            float(block.element.span.start in main_span),
        )
        for block, container in zip(blocks, containers)
    ]


def _markup_odds(blocks: list[Block]) -> list[float]:
    regions = list(map(_get_block_region, blocks))
    region_chars = Counter()
    for block, region in zip(blocks, regions):
        region_chars[region] += _count_prose_chars(block)
    threshold = _MIN_REGION_SHARE * region_chars.total()
    content_region = max(
        (region for region in _REGION_ODDS if region_chars[region] > threshold),
        default=Region.UNMARKED,
    )
    log_odds = {
        region: bonus if region >= content_region else -_REGION_ODDS[content_region]
        for region, bonus in _REGION_ODDS.items()
    }
    return [log_odds.get(region, _BOILERPLATE_ODDS) for region in regions]


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield smoothness edges. Marked boilerplate is skipped so that an ad does not penalize nearby paragraphs."""
    last_sibling_index: dict[Element, int] = {}
    prev_index = None
    for index, block in enumerate(blocks):
        if _get_block_region(block) < Region.UNMARKED:
            continue
        if prev_index == index - 1:
            yield prev_index, index, round(
                _CAPACITY_PER_ODDS * _ADJACENCY_ODDS / max(block.distance, 1)
            )
        container = _get_sibling_container(block)
        if container in last_sibling_index:
            yield last_sibling_index[container], index, round(
                _CAPACITY_PER_ODDS * _SIBLING_ODDS
            )
        prev_index = last_sibling_index[container] = index
