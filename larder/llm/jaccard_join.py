"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix filtering and tries.

1. Compute each shingle's document frequency and sort every set in one global order, rare shingles first.
   Shingles unique to one document only count towards its set size. Most documents have too many of these
   to reach the threshold with any other, and are pruned here. Identical sets are deduplicated before the join.
2. Two similar sets must share a prefix token. All sets with a given prefix token are assigned to one cell,
   keyed by their minimum id, so that a group of near duplicates is shuffled to only a few cells.
3. Index each cell's sets in a trie, and probe it with each of them.

When computing components, pairs that are already connected are skipped, which keeps the cost linear for very
large groups of near duplicates. A large cell is first joined within each stripe. Then only the sets outside
its largest component probe the other stripes, which is enough to find every link between components.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from larder.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from larder.llm.blocks import HashAggregator, TextBlocks
from larder.llm.set_trie import OrderedSet, SetTrie
from larder.llm.tasks import select_id_and_text, map_groups
from larder.llm.words import WordBatch
from larder.operators.graph import connected_components
from larder.operators.joins import lookup
from larder.sources.files import stored

# A set takes one unit of stripe capacity per this many tokens, which bounds task memory.
_TOKENS_PER_UNIT = 2048
_HASH_BITS = 58


def cluster_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
    stripe_size: int = 512,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return one row per input row: the id, `n_shingles` and `component_id` (the minimum id in the connected component).

    Each text becomes the set of its distinct `shingle_words`-word shingles, after ASCII lowercasing; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`,
    compared using integer arithmetic. Shingles are identified by 58-bit hashes. `stripe_size` and `block_bytes`
    control task size and do not affect the result. `count_links` adds `n_links`, the number of directly linked
    rows. Pairs are counted within each task and never materialized, but counting is quadratic in the size of
    a group of distinct near duplicates.

    A null, empty or blank text has no shingles and no links. Long texts are not truncated. Rows with the same
    id share a component. A row with a null id has no links and a null component. Empty input produces empty
    output. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be above 0 and at most 1."
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    rows = select_id_and_text(docs, id_column, text_column)
    doc_sets = stored(
        _build_ordered_sets(TextBlocks.of(rows, block_bytes), shingle_words, ratio),
        "shingle-sets",
    )

    candidates = doc_sets.where("digest IS NOT NULL")
    first_aggs = [
        first(name).alias(name) for name in ("n_shingles", "prefix_length", "tokens")
    ]
    sets = candidates.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *first_aggs
    )
    sets = stored(sets, "distinct-sets")
    duplicate_links = lookup(
        candidates.select("digest", "id"),
        sets.selectExpr("digest", "id AS original"),
        ["digest"],
    )
    members = _assign_cells(sets, stripe_size)
    clustered = _with_component(
        doc_sets,
        _join_cells(
            members, sets, duplicate_links.select("id", "original"), ratio, stripe_size
        ),
    )

    columns = [
        col("id").alias(id_column),
        "n_shingles",
        col("component").alias("component_id"),
    ]
    if not count_links:
        return clustered.select(*columns)
    with_counts = lookup(
        clustered, _count_links(members, sets, ratio), ["digest"], "left"
    )
    return with_counts.select(*columns, zeroifnull("n_links").alias("n_links"))


def _build_shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> RaggedArray:
    words = WordBatch.of(pc.ascii_lower(texts))
    word_cnts = words.codes.lengths
    shingle_cnts = np.maximum(word_cnts - shingle_words + 1, word_cnts > 0)
    starts = concat_ranges(words.codes.offsets[:-1], shingle_cnts)
    lengths = np.minimum(word_cnts, shingle_words)
    hashes = np.empty(len(starts), np.uint64)
    for length in np.unique(lengths).tolist():
        mask = np.repeat(lengths == length, shingle_cnts)
        hashes[mask] = words.ngram_hashes(starts[mask], length)
    return RaggedArray(hashes, lengths_to_offsets(shingle_cnts)).tally()[0]


def _build_ordered_sets(
    blocks: TextBlocks, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's set size and, for join candidates, its shared shingles in global order."""
    aggregator = blocks.counting("shingles")

    def emit_shingle_counts(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes = _build_shingle_sets(block["text"], shingle_words).values
        return hashes, np.ones(len(hashes), np.int8)

    return blocks.apply(
        partial(
            _order_block_shingles,
            census=aggregator,
            shingle_words=shingle_words,
            threshold=threshold,
        ),
        "id long, n_shingles long, digest binary, prefix_length long, tokens array<long>",
        aggregator.take(blocks, emit_shingle_counts),
    )


def _order_block_shingles(
    block: pa.Table,
    aggregates: pa.Table,
    census: HashAggregator,
    shingle_words: int,
    threshold: Fraction,
) -> pa.Table:
    sets = _build_shingle_sets(block["text"], shingle_words)
    frequencies = census.totals(
        sets.values, np.ones(len(sets.values), np.int8), aggregates
    )
    is_shared = frequencies > 1
    min_overlaps = -(-sets.lengths * threshold.numerator // threshold.denominator)
    prefix_lengths = (
        np.diff(lengths_to_offsets(is_shared)[sets.offsets]) - min_overlaps + 1
    )
    can_link = (
        (prefix_lengths > 0) & (sets.lengths > 0) & block["id"].is_valid().to_numpy()
    )

    token_mask = is_shared & np.repeat(can_link, sets.lengths)
    shared_shingles = sets.where(token_mask)
    # Pack the log2 frequency bucket into the bits above the shingle hash, so rare shingles sort first.
    magnitudes = np.minimum(np.frexp(frequencies[token_mask] - 1)[1], 31).astype(
        np.int64
    )
    tokens = magnitudes << _HASH_BITS | (
        shared_shingles.values >> 64 - _HASH_BITS
    ).astype(np.int64)
    digests = [
        xxhash.xxh3_128_digest(sets[row]) if is_candidate else None
        for row, is_candidate in enumerate(can_link)
    ]
    return pa.table(
        {
            "id": block["id"],
            "n_shingles": sets.lengths,
            "digest": pa.array(digests, pa.binary()),
            "prefix_length": prefix_lengths,
            "tokens": RaggedArray(tokens, shared_shingles.offsets)
            .tally()[0]
            .to_lists(),
        }
    )


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index of tokens that occur in multiple prefixes, with each set's `id` and the token's `cell`."""
    units = ceil(F.size("tokens") / _TOKENS_PER_UNIT).alias("units")
    prefixes = sets.select(
        "id",
        units,
        F.slice("tokens", 1, col("prefix_length").cast("int")).alias("prefix"),
    )
    postings = prefixes.select("id", "units", explode("prefix").alias("token"))
    cells = postings.groupBy("token").agg(
        F.min("id").alias("cell"), F.count("*").alias("holders")
    )
    return lookup(postings, cells.where("holders > 1"), ["token"])


def _assign_cells(sets: DataFrame, stripe_size: int) -> DataFrame:
    """Assign sets to cells so that every similar pair shares at least one. Returns `cell, id, units, stripe_cnt`."""
    members = stored(
        _build_prefix_postings(sets).select("cell", "id", "units").distinct(),
        "cell-members",
    )
    return lookup(
        members,
        members.groupBy("cell").agg(_stripe_cnt(stripe_size).alias("stripe_cnt")),
        ["cell"],
    )


def _join_cells(
    members: DataFrame,
    sets: DataFrame,
    known_links: DataFrame,
    threshold: Fraction,
    stripe_size: int,
) -> DataFrame:
    """Self-join each cell and return `node, component` for all linked documents."""
    # Replicate the set whose id is the cell key to all of the cell's stripes, which usually connects them in one pass.
    stripes = when(col("id") == col("cell"), _all_stripes("stripe_cnt")).otherwise(
        array(_assign_stripe("stripe_cnt"))
    )
    tiles = members.select(
        "cell", explode(stripes).alias("stripe"), "id", col("id").alias("component")
    )
    tiles = tiles.withColumns(
        {"probe_stripe": lit(0), "is_stored": lit(True), "is_probe": lit(True)}
    )
    components = connected_components(
        known_links.union(_search_tiles(tiles, sets, threshold))
    )

    striped_members = members.where("stripe_cnt > 1")
    if striped_members.isEmpty():
        return components
    striped_members = stored(
        _with_component(striped_members, components), "striped-cells"
    )
    cross_stripe_links = stored(
        _search_tiles(
            _build_cross_stripe_tiles(striped_members, stripe_size), sets, threshold
        ),
        "stripe-links",
    )
    return (
        components
        if cross_stripe_links.isEmpty()
        else connected_components(components.union(cross_stripe_links))
    )


def _build_cross_stripe_tiles(members: DataFrame, stripe_size: int) -> DataFrame:
    """Build tiles in which each member outside its cell's largest component probes all stripes of the cell."""
    sizes = members.groupBy("cell", "component").count()
    largest_components = sizes.groupBy("cell").agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    probes = stored(
        lookup(members, largest_components, ["cell", "component"], "left_anti"),
        "outsiders",
    )
    probe_cnts = probes.groupBy("cell").agg(
        _stripe_cnt(stripe_size).alias("probe_stripe_cnt")
    )

    def assign_tiles(
        rows: DataFrame, stripe: Column, probe_stripe: Column, is_probe: bool
    ) -> DataFrame:
        tiles = lookup(rows, probe_cnts, ["cell"]).select(
            "cell",
            stripe.alias("stripe"),
            probe_stripe.alias("probe_stripe"),
            "id",
            "component",
        )
        return tiles.withColumns(
            {"is_stored": lit(not is_probe), "is_probe": lit(is_probe)}
        )

    build_side = assign_tiles(
        members,
        _assign_stripe("stripe_cnt"),
        explode(_all_stripes("probe_stripe_cnt")),
        is_probe=False,
    )
    return build_side.union(
        assign_tiles(
            probes,
            explode(_all_stripes("stripe_cnt")),
            _assign_stripe("probe_stripe_cnt"),
            is_probe=True,
        )
    )


def _search_tiles(tiles: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    with_tokens = lookup(tiles, sets.select("id", "n_shingles", "tokens"), ["id"])
    search = partial(_search_tile, threshold=threshold)
    return map_groups(
        with_tokens,
        ["cell", "stripe", "probe_stripe"],
        search,
        "component long, other long",
    )


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the links between the tile's probe sets and indexed sets."""
    sets = _get_tile_sets(tile)
    components = tile["component"].to_numpy().copy()
    indexed_rows = np.flatnonzero(tile["is_stored"].to_numpy())
    trie = SetTrie([sets[row] for row in indexed_rows], threshold)

    def is_connected(row: int, set_indices: np.ndarray) -> bool:
        return not np.count_nonzero(
            components[indexed_rows[set_indices]] != components[row]
        )

    links = []
    for row in np.flatnonzero(tile["is_probe"].to_numpy()):
        for index in trie.search(sets[row], partial(is_connected, row)):
            min_component, max_component = sorted(
                (components[row], components[indexed_rows[index]])
            )
            components[components == max_component] = min_component
            links.append((max_component, row))
    merged_components, probe_rows = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"component": merged_components, "other": components[probe_rows]})


def _count_links(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `digest, n_links`. Each set probes all stripes of its cells, and each pair is counted in only one cell."""
    prefix_tokens = (
        _build_prefix_postings(sets)
        .groupBy("cell", "id")
        .agg(collect_list("token").alias("openers"))
    )
    probes = prefix_tokens.join(
        members.select("cell", "id", "stripe_cnt").distinct(), ["cell", "id"]
    )
    tiles = probes.withColumn("stripe", explode(_all_stripes("stripe_cnt")))
    tiles = lookup(
        tiles.withColumn("is_stored", col("stripe") == _assign_stripe("stripe_cnt")),
        sets,
        ["id"],
    )
    count = partial(_count_tile_links, threshold=threshold)
    link_cnts = map_groups(
        tiles, ["cell", "stripe"], count, "digest binary, links long"
    )
    return (
        link_cnts.union(sets.selectExpr("digest", "copies - 1"))
        .groupBy("digest")
        .agg(F.sum("links").alias("n_links"))
    )


def _count_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each set, count the rows of similar indexed sets where the pair's first common token maps to this cell."""
    sets = _get_tile_sets(tile)
    copies = tile["copies"].to_pylist()
    indexed_rows = np.flatnonzero(tile["is_stored"].to_numpy())
    trie = SetTrie([sets[row] for row in indexed_rows], threshold)
    link_cnts = [
        sum(
            copies[indexed_rows[index]]
            for index in trie.search(sets[row], openers=set(prefix_tokens))
            if indexed_rows[index] != row
        )
        for row, prefix_tokens in enumerate(tile["openers"].to_pylist())
    ]
    return pa.table({"digest": tile["digest"], "links": link_cnts})


def _get_tile_sets(tile: pa.Table) -> list[OrderedSet]:
    token_lists = tile["tokens"].combine_chunks()
    tokens = RaggedArray(token_lists.values.to_numpy(), token_lists.offsets.to_numpy())
    return [
        OrderedSet(size, tokens[row])
        for row, size in enumerate(tile["n_shingles"].to_pylist())
    ]


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(rows, components.withColumnRenamed("node", "id"), ["id"], "left")
    return joined.withColumn("component", coalesce("component", "id"))


def _stripe_cnt(stripe_size: int) -> Column:
    return ceil(F.sum("units") / stripe_size)


def _assign_stripe(stripe_cnt_column: str) -> Column:
    return pmod(xxhash64("id"), col(stripe_cnt_column))


def _all_stripes(stripe_cnt_column: str) -> Column:
    return sequence(lit(0), col(stripe_cnt_column) - 1)
