"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Compute each shingle's document frequency. Prune documents with too many unique shingles to match.
2. Deduplicate identical shingle sets and build an inverted index on their prefix signatures (``prefixes``).
3. Verify each set against the centre (the most representative set) of each of its signatures. This
   clusters any number of near-identical copies with a linear number of comparisons.
4. Resolve signatures whose sets still span multiple groups. Those sets are compared in tiles of bounded
   size, which emit only edges that merge two groups. Comparisons within the largest group are skipped,
   and candidate pairs are never shuffled.

Shingles are compared by 64-bit hash, and the threshold is checked with integer arithmetic.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.llm.arrays import (
    chunks,
    flatten_to_bytes,
    ranges,
    find_run_starts,
    slice_by_size,
)
from tillbook.llm.blocks import (
    BLOCK_BYTES,
    KeyCounts,
    LookupSpec,
    unpack_lookup_results,
    iter_blocks,
    pack_numbers,
    pack_rows,
    materialize_blocks,
    unpack_numbers,
    unpack_rows,
    with_lookup_results,
)
from tillbook.llm.columns import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    restore_input_columns,
    pack_input_columns,
)
from tillbook.llm.prefixes import frequency_level, compute_signatures
from tillbook.llm.words import TokenizedTexts
from tillbook.operators.components import connected_components, with_component
from tillbook.runtime import materialize, materialize_steps

_INDEX_ENTRY_COLUMNS = ("node", "size", "largest_partner")
# Hash bits retained when counting shingles, plus one bit for each doubling of the corpus.
_TRUNCATED_HASH_BITS = 30
# Each side of a tile holds about this many shingles, and at most a thousand sets.
TILE_SHINGLES = 128_000
_MIN_SET_WEIGHT = 128
# Shingles present in at least this fraction of a tile's sets are compared by matrix multiplication.
_DENSITY_THRESHOLD = 1 / 16


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    sets = []
    for row_slice in slice_by_size(texts):
        words = TokenizedTexts(texts[row_slice], lower=True)
        lengths = np.clip(words.counts, 1, shingle_words)
        counts = words.counts - lengths + 1
        hashes = words.gram_hashes(
            ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
        )
        for shingles in map(np.sort, np.split(hashes, np.cumsum(counts)[:-1])):
            sets.append(shingles[find_run_starts(shingles)])
    return sets


def _pack_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, BLOCK_BYTES):
        yield pa.record_batch({"texts": [pack_rows(chunk)]})


def _count_shingles(texts: bytes, shingle_words: int, dropped_bits: int) -> KeyCounts:
    sets = _build_shingle_sets(unpack_rows(texts)["text"], shingle_words)
    shingles, doc_counts = np.unique(np.concatenate(sets), return_counts=True)
    return KeyCounts(pa.array((shingles >> dropped_bits).view(np.int64)), doc_counts)


def _unpack_shingles(message: bytes) -> KeyCounts:
    deltas, doc_counts = unpack_numbers(message).reshape(2, -1)
    return KeyCounts(pa.array(deltas.cumsum()), doc_counts)


def _with_frequency_levels(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Pack texts into blocks and attach the frequency level of each block's distinct shingles.

    Hashes are truncated to reduce shuffle size. Collisions only overestimate frequency, so no match is lost.
    """
    blocks, num_blocks = materialize_blocks(
        texts.mapInArrow(_pack_text_blocks, "texts binary")
    )
    dropped_bits = 64 - _TRUNCATED_HASH_BITS - num_blocks.bit_length()
    level_lookup = LookupSpec(
        keys_of=partial(
            _count_shingles, shingle_words=shingle_words, dropped_bits=dropped_bits
        ),
        hashes=lambda values: values.to_numpy().view(np.uint64) << dropped_bits,
        pack=lambda keys: pack_numbers(
            np.append(np.diff(keys.values.to_numpy(), prepend=0), keys.counts)
        ),
        unpack=_unpack_shingles,
        answer=lambda keys: frequency_level(keys.counts),
    )
    return with_lookup_results(blocks, num_blocks, "texts", level_lookup)


def _profiles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, plus its shared shingles if there are enough to meet the threshold."""
    for block in iter_blocks(batches):
        rows = unpack_rows(block["texts"])
        sets = _build_shingle_sets(rows["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        _, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        profiles = []
        for shingles, levels in zip(
            sets,
            np.split(
                unpack_lookup_results(block).astype(np.uint8)[inverse],
                sizes.cumsum()[:-1],
            ),
            strict=True,
        ):
            shared = np.flatnonzero(levels)
            if (
                len(shared)
                and len(shared) * threshold.denominator
                >= len(shingles) * threshold.numerator
            ):
                profiles.append(
                    (
                        xxhash.xxh3_128_digest(shingles),
                        shingles[shared].tobytes(),
                        levels[shared].tobytes(),
                    )
                )
            else:
                profiles.append((None, None, None))
        columns = [
            pa.array(column, pa.binary()) for column in zip(*profiles, strict=True)
        ]
        yield pa.record_batch(
            [rows["key"], sizes, *columns],
            ["key", "size", "digest", "shingles", "levels"],
        )


def _build_postings(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        for row_slice in slice_by_size(batch["shingles"]):
            sets = batch[row_slice]
            signatures = [
                compute_signatures(
                    np.frombuffer(row["shingles"], np.uint64),
                    np.frombuffer(row["levels"], np.uint8),
                    row["size"],
                    threshold,
                )
                for row in sets.to_pylist()
            ]
            hashes, max_overlap = map(np.concatenate, zip(*signatures, strict=True))
            node, size = (
                np.repeat(sets[name].to_numpy(), [len(sigs) for sigs, _ in signatures])
                for name in ("node", "size")
            )
            # Sets of sizes x and y meet threshold t when their overlap is at least (x + y) t / (1 + t).
            max_partner_size = (
                max_overlap * (numerator + denominator) // numerator - size
            )
            yield pa.record_batch(
                [hashes.view(np.int64), node, size, max_partner_size],
                ["signature", *_INDEX_ENTRY_COLUMNS],
            )


def _compute_intersection_sizes(ones: pa.Array, others: pa.Array) -> pa.Array:
    def count_overlap(left: pa.Scalar, right: pa.Scalar) -> int:
        merged = np.sort(
            np.frombuffer(left.as_py() + right.as_py(), np.uint64), kind="stable"
        )
        return np.count_nonzero(merged[1:] == merged[:-1])

    return pa.array(map(count_overlap, ones, others), pa.int64())


def _meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check whether two sets with sizes summing to ``total_size`` meet the threshold. Accepts columns or arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= threshold.numerator * total_size
    )


def _link_to_centres(
    index: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    node, centre = F.col("node"), F.col("centre")
    pairs = materialize(
        index.filter(
            (F.col("size") <= centre["largest_partner"])
            & (centre["size"] <= F.col("largest_partner"))
        )
        .select(
            F.least(node, centre["node"]).alias("one"),
            F.greatest(node, centre["node"]).alias("other"),
        )
        .distinct()
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            sets.select(
                node.alias(side), F.struct("size", "shingles").alias(f"{side}_set")
            ),
            side,
        )
    overlap = F.arrow_udf(_compute_intersection_sizes, "bigint")(
        "one_set.shingles", "other_set.shingles"
    )
    is_match = _meets_jaccard_threshold(
        overlap, F.col("one_set.size") + F.col("other_set.size"), threshold
    )
    return pairs.filter(is_match).select("one", "other")


def _build_signature_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index candidate sets by signature. Each entry references its ``centre``, which has no entry of its own."""
    size = F.col("size")
    max_partner_size = F.col("largest_partner")
    postings = materialize(
        sets.mapInArrow(
            partial(_build_postings, threshold=threshold),
            "signature bigint, node bigint, size bigint, largest_partner bigint",
        )
    )
    # The set with the fewest shingles rarer than this signature best represents what its sets have in common.
    centre = F.max_by(
        F.struct(*_INDEX_ENTRY_COLUMNS), F.struct(max_partner_size / size, "node")
    )
    signature_stats = postings.groupBy("signature").agg(
        centre.alias("centre"),
        F.count("*").alias("sets"),
        F.min(size).alias("least"),
        F.max(max_partner_size).alias("most"),
    )
    return materialize(
        postings.join(
            materialize(signature_stats.filter(F.col("sets") > 1)), "signature"
        )
        .filter(
            (max_partner_size >= F.col("least"))
            & (size <= F.col("most"))
            & (F.col("node") != F.col("centre.node"))
        )
        .select("signature", *_INDEX_ENTRY_COLUMNS, "centre")
    )


def _find_unresolved_candidates(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Return sets whose signatures span multiple groups, merged into one candidate list per ``centre``."""
    entries = materialize(with_component(index, "node", groups, "group"))
    is_mixed = (F.min("group") != F.max("group")).alias("is_mixed")
    mixed_signatures = materialize(
        entries.groupBy("signature").agg(is_mixed).filter("is_mixed")
    )
    candidates = entries.join(mixed_signatures, "signature", "left_semi")
    return materialize(
        candidates.select(
            F.col("centre.node").alias("centre"), "node", "size", "group"
        ).distinct()
    )


def _build_tiles(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Hash-partition each candidate list into sides, and replicate them into one tile per pair of sides to compare."""
    weight = F.col("weight")
    layouts = materialize(
        candidates.groupBy("centre", "group")
        .agg(F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT))).alias("weight"))
        .groupBy("centre")
        .agg(
            F.max_by("group", weight).alias("largest_group"),
            F.ceil(F.max(weight) / TILE_SHINGLES).alias("inner_sides"),
            F.ceil((F.sum(weight) - F.max(weight)) / TILE_SHINGLES).alias(
                "outer_sides"
            ),
        )
    )
    in_largest_group = F.col("group") == F.col("largest_group")
    n_inner = F.col("inner_sides")
    n_outer = F.col("outer_sides")
    side = F.when(
        in_largest_group, n_outer + F.pmod(F.xxhash64("node"), n_inner)
    ).otherwise(F.pmod(F.xxhash64("node"), n_outer))
    paired_side = F.explode(
        F.sequence(
            F.lit(0), F.when(in_largest_group, n_outer).otherwise(n_outer + n_inner) - 1
        )
    )
    return (
        candidates.join(layouts, "centre")
        .join(sets.select("node", "shingles"), "node")
        .select(
            "centre",
            "group",
            "size",
            "shingles",
            side.alias("side"),
            paired_side.alias("met"),
        )
        .withColumns({"low": F.least("side", "met"), "high": F.greatest("side", "met")})
    )


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges connecting all groups that match across the two sides of a tile."""
    group, size, side = (
        tile[name].to_numpy().copy() for name in ("group", "size", "side")
    )
    left, right = (
        np.flatnonzero(side == tile[name][0].as_py()) for name in ("low", "high")
    )
    data, offsets = flatten_to_bytes(tile["shingles"].combine_chunks())
    _, shingle_ids, counts = np.unique(
        np.frombuffer(data, np.uint64), return_inverse=True, return_counts=True
    )
    bounds = offsets // 8
    is_dense = counts >= max(_DENSITY_THRESHOLD * len(tile), 2)
    in_matrix = is_dense[shingle_ids]
    matrix = np.zeros(
        (len(tile), is_dense.sum()), np.float32 if size.max() < 2**24 else np.float64
    )
    matrix[
        np.repeat(np.arange(len(tile)), np.diff(bounds))[in_matrix],
        (is_dense.cumsum() - 1)[shingle_ids[in_matrix]],
    ] = 1
    sparse_counts = np.add.reduceat(~in_matrix & (counts[shingle_ids] > 1), bounds[:-1])
    for row, dense_overlap in zip(left, matrix[left] @ matrix[right].T, strict=True):
        max_overlap = dense_overlap.astype(np.int64) + np.minimum(
            sparse_counts[row], sparse_counts[right]
        )
        if np.any(
            _meets_jaccard_threshold(max_overlap, size[row] + size[right], threshold)
            & (group[right] != group[row])
        ):
            in_row = np.zeros(len(counts), bool)
            in_row[shingle_ids[bounds[row] : bounds[row + 1]]] = True
            matched_groups = group[
                _meets_jaccard_threshold(
                    np.add.reduceat(in_row[shingle_ids], bounds[:-1]),
                    size[row] + size,
                    threshold,
                )
            ]
            yield from (
                (group[row], other_group)
                for other_group in set(matched_groups) - {group[row]}
            )
            group[np.isin(group, matched_groups)] = group[row]


def _cluster_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each set's ``digest`` to its connected component, ``group``."""

    def build_edge_table(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_tile_edges(tile, threshold)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    index = _build_signature_index(sets, threshold)
    groups = connected_components(
        _link_to_centres(index, sets, threshold), "one", "other"
    )
    tiles = _build_tiles(_find_unresolved_candidates(index, groups), sets).groupBy(
        "centre", "low", "high"
    )
    tile_edges = materialize(
        tiles.applyInArrow(build_edge_table, "one bigint, other bigint")
    )
    if not tile_edges.isEmpty():
        groups = connected_components(tile_edges.union(groups), "one", "other")
    return with_component(sets.select("digest", "node"), "node", groups, "group")


def _min_document_key() -> Column:
    """Return the key with the smallest id in a group, ordering null ids last."""
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``n_shingles`` and the key of the group's canonical document (``first``) for each distinct ``key``."""
    if shingle_words < 1 or not 0.001 <= threshold <= 1:
        raise InvalidParameter(
            "a shingle needs at least one word, and the threshold must be from 0.001 to 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)

    def build_profiles() -> DataFrame:
        return _with_frequency_levels(
            select_keyed_texts(docs), shingle_words
        ).mapInArrow(
            partial(_profiles, shingle_words=shingle_words, threshold=exact_threshold),
            f"key {KEY_TYPE}, size bigint, digest binary, shingles binary, levels binary",
        )

    def build_clusters() -> DataFrame:
        profiles = materialize_steps(docs.sparkSession, build_profiles)
        candidates = profiles.dropna(subset="digest")
        sets = materialize(
            candidates.drop("key")
            .dropDuplicates(["digest"])
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = materialize(
            candidates.join(materialize(_cluster_sets(sets, exact_threshold)), "digest")
            .select("key", "group")
            .distinct()
        )
        canonical_keys = members.join(
            materialize(
                members.groupBy("group").agg(_min_document_key().alias("first"))
            ),
            "group",
        )
        sizes = profiles.select("key", F.col("size").alias("n_shingles")).distinct()
        return sizes.join(canonical_keys, "key", "left").select(
            "key", "n_shingles", F.coalesce("first", "key").alias("first")
        )

    return materialize_steps(docs.sparkSession, build_clusters)


def with_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``
    (inclusive). Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle counts as one shingle, and long texts are not truncated.

    Null or blank texts match nothing, not even each other. Rows with null or duplicate ids are matched on
    their own text; ``component_id`` is null if every id in the component is null. Empty input returns
    empty output. Other columns pass through unless an output column has the same name.
    """
    rows = pack_input_columns(docs, key=document_key()).join(
        _cluster_documents(docs, shingle_words, threshold), "key"
    )
    return restore_input_columns(
        rows.withColumn("component_id", F.col("first.doc_id")),
        "n_shingles",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. If it is duplicated, keep one copy."""
    canonical_keys = _cluster_documents(docs, shingle_words, threshold).filter(
        F.col("key") == F.col("first")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    rows = pack_input_columns(
        docs, key=document_key(), tie=F.xxhash64(F.struct("*").cast("string"))
    )
    return restore_input_columns(
        rows.withColumn("turn", row_number)
        .filter(F.col("turn") == 1)
        .join(canonical_keys, "key", "left_semi")
    )
