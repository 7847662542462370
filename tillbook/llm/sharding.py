"""Uniform shuffling into exactly sized shards using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008). Rows are partitioned into source blocks
and shard slots into target blocks. The number of rows each source block sends to each target block is sampled
from the distribution that a uniform permutation would produce. Rows are then permuted within their source
block, exchanged according to those counts, and permuted again within their target block.

Each side has about sqrt(n) blocks of sqrt(n) rows, so no task handles a whole shard. The matrix is never
materialized: each task samples only the matrix rows it needs, using seeds shared by all tasks.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.llm.arrays import find_run_starts
from tillbook.llm.columns import (
    restore_input_columns,
    pack_input_columns,
    text_or_empty,
)
from tillbook.operators.running import sort_globally
from tillbook.runtime import materialize, materialize_steps

# A block larger than this multiple of the expected size is skewed, and its rows are redistributed.
_BLOCK_SKEW_FACTOR = 4


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, even above NumPy's limit of a billion items.

    Takes a Bernoulli sample, then corrects the small surplus or shortfall by removing or adding items
    uniformly at random. Both steps treat all items symmetrically, so every subset is equally likely.
    """
    sample = rng.binomial(counts, n_draws / max(counts.sum(), 1))
    surplus = int(sample.sum() - n_draws)
    bounds = np.cumsum(sample if surplus > 0 else counts - sample)
    items = rng.choice(bounds[-1], abs(surplus), replace=False)
    return sample - np.sign(surplus) * np.bincount(
        np.searchsorted(bounds, items, side="right"), minlength=len(counts)
    )


def sample_contingency_row(
    block: int, sent: np.ndarray, received: np.ndarray, seed: int
) -> np.ndarray:
    """Sample one row of a random contingency table with row sums ``sent`` and column sums ``received``.

    Repeatedly bisects the source blocks, splitting the target slots between the two halves at each step.
    """
    low, high = 0, len(sent)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        lower_half = draw_without_replacement(rng, received, sent[low:middle].sum())
        low, high, received = (
            (low, middle, lower_half)
            if block < middle
            else (middle, high, received - lower_half)
        )
    return received


def _split_evenly(total: np.ndarray | int, parts: int) -> np.ndarray:
    return (np.expand_dims(total, -1) + np.arange(parts)[::-1]) // parts


def _build_shard_router(sent: np.ndarray, n_shards: int, seed: int):
    """Build a UDF that maps a row's source block and position to its target block's ``shard`` and ``first_slot``."""
    blocks_per_shard = max(len(sent) // n_shards, 1)
    received = _split_evenly(_split_evenly(sent.sum(), n_shards), blocks_per_shard)
    first_slots = (received.cumsum(axis=1) - received).ravel()

    @F.arrow_udf("struct<shard: int, first_slot: bigint>")
    def route_rows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_row = lru_cache(maxsize=1)(
            partial(
                sample_contingency_row, sent=sent, received=received.ravel(), seed=seed
            )
        )
        for batch in batches:
            blocks, positions = (column.to_numpy() for column in batch)
            targets = np.empty(len(blocks), np.int64)
            for start, end in pairwise([*find_run_starts(blocks), len(blocks)]):
                targets[start:end] = np.searchsorted(
                    get_row(int(blocks[start])).cumsum(), positions[start:end]
                )
            columns = [
                (targets // blocks_per_shard).astype(np.int32),
                first_slots[targets],
            ]
            yield pa.StructArray.from_arrays(columns, ["shard", "first_slot"])

    return route_rows


def _assign_blocks(rows: DataFrame, n_blocks: int) -> tuple[DataFrame, np.ndarray]:
    df = rows.withColumn("block", F.pmod(F.xxhash64("draw"), F.lit(n_blocks)))
    sizes = np.zeros(n_blocks, np.int64)
    for block, count in df.groupBy("block").count().collect():
        sizes[block] = count
    return df, sizes


def _salt_duplicate_draws(rows: DataFrame) -> DataFrame:
    """Salt ``draw`` so that duplicate values become distinct. The resulting values do not depend on partitioning."""
    tagged = materialize(rows.withColumn("tag", F.monotonically_increasing_id()))
    numbered = sort_globally(tagged, ["draw", "tag"]).numbered("number").rows
    return numbered.select("row", F.xxhash64("draw", "number").alias("draw"))


def build_source_blocks(docs: DataFrame, seed: int) -> tuple[DataFrame, np.ndarray]:
    """Assign each ``row`` a random sort key (``draw``) and a ``block``, and return the rows and block sizes.

    Rows with the same id and text get the same key. If they skew a block, they are salted across all blocks.
    """
    n_blocks = isqrt(docs.count()) + 1
    draw = F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), text_or_empty())
    rows, sizes = _assign_blocks(pack_input_columns(docs, draw=draw), n_blocks)
    skewed_blocks = np.flatnonzero(sizes > _BLOCK_SKEW_FACTOR * n_blocks).tolist()
    if not skewed_blocks:
        return rows, sizes
    is_skewed = F.col("block").isin(skewed_blocks)
    salted = materialize_steps(
        docs.sparkSession, lambda: _salt_duplicate_draws(rows.filter(is_skewed))
    )
    return _assign_blocks(rows.filter(~is_skewed).drop("block").union(salted), n_blocks)


def with_shards(docs: DataFrame, n_shards: int = 8, seed: int = 0) -> DataFrame:
    """Shuffle documents into shards whose row counts differ by at most one.

    Adds a zero-based ``shard`` and ``slot``, the contiguous zero-based position within the shard. The result
    depends on ``seed``, ids and texts, never on partitioning, so task retries produce the same assignment.

    Every row gets a unique slot, even if its id or text is null, empty, long or duplicated. Identical texts
    are not co-located. Rows with the same id and text tie and may swap slots between runs, but even large
    numbers of them do not skew a task. With fewer rows than shards, the last shards stay empty. Empty input
    produces empty output. Other columns pass through unless an output column has the same name.
    """
    if n_shards < 1:
        raise InvalidParameter("there must be at least one shard")
    rows, sent = build_source_blocks(docs, seed)
    source_window = Window.partitionBy("block").orderBy("draw")
    target_window = Window.partitionBy("shard", "first_slot").orderBy(
        F.xxhash64(F.lit(seed), "block", "place"), "draw"
    )
    sharded = (
        rows.withColumn("place", F.row_number().over(source_window))
        .withColumn(
            "destination", _build_shard_router(sent, n_shards, seed)("block", "place")
        )
        .select("*", "destination.*")
        .withColumn(
            "slot", F.col("first_slot") + F.row_number().over(target_window) - 1
        )
    )
    return restore_input_columns(sharded, "shard", "slot")


def write_shards(
    sharded: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``shard=<n>/part=<m>`` partitions to a new directory, each as one Parquet file of consecutive slots."""
    parts = sharded.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(output_dir)
