"""Mix sources to target weights using Pareto order sampling.

See Rosén, "On sampling with probability proportional to size" (1997). Each source first contributes
as many full epochs as fit its target. For the remainder, each document gets an inclusion probability.
Documents with probability 1 are always selected. The rest are ranked by random odds divided by inclusion
odds, and a fixed-size sample with the lowest rank values is selected.

Targets are measured in words but samples in documents, so sampling is stratified by length band.
Only built-in functions are used, and no source or band is ever collected into a single task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.llm.columns import (
    count_words,
    restore_input_columns,
    pack_input_columns,
    text_or_empty,
    with_document,
)
from tillbook.operators.running import sort_globally
from tillbook.runtime import materialize, materialize_steps

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeightFn = Callable[[DataFrame], DataFrame]

_BANDS_PER_DOUBLING = 2
# ``origin`` wraps the source in a struct to make it a null-safe join key.
_STRATUM_KEYS = ["origin", "band"]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeightFn:
    """Assign weights by source name. The None key applies to documents with a null source."""
    _check_weights([*weights.values(), default])
    weights_by_name = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }

    def with_weight(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(list(weights_by_name)).cast("array<string>"),
            F.lit(list(weights_by_name.values())),
        )
        source_weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
            F.try_element_at(weight_map, F.col("source"))
        )
        return sources.withColumn(
            "weight", F.coalesce(source_weight, F.lit(float(default)))
        )

    return with_weight


def cycled_weights(*cycle: float) -> SourceWeightFn:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    _check_weights(cycle)

    def with_weight(sources: DataFrame) -> DataFrame:
        numbered = (
            sort_globally(sources, [F.asc_nulls_last("source")]).numbered("place").rows
        )
        weight_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in cycle])[weight_index]
        ).drop("place")

    return with_weight


def _check_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise InvalidParameter("give at least one weight, and no negative one")


def _allocate_word_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from sources capped at ``max_epochs``.

    Uses water-filling: sources reach their cap in order of size / weight. Each source gives a candidate
    number of words per unit of weight, assuming exactly the preceding sources are capped; the maximum is correct.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    total_size, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    sorted_sources = sort_globally(
        sources.filter(weight > 0).withColumn("fills_at", size / weight),
        ["fills_at", "source"],
    )
    remaining_words = volume * (total_size or 0) - max_epochs * (
        F.col("size_so_far") - size
    )
    candidate_rate = remaining_words / F.greatest(
        F.lit(total_weight) - F.col("weight_so_far") + weight, weight
    )
    (words_per_weight,) = (
        sorted_sources.running_sum(size_so_far=size, weight_so_far=weight)
        .rows.agg(F.max(candidate_rate))
        .first()
    )
    return sources.select(
        "origin",
        size,
        F.least(float(max_epochs) * size, weight * (words_per_weight or 0.0)).alias(
            "target"
        ),
    )


def _inclusion_probability(length_bias: float) -> Column:
    return F.when(
        F.col("size") > 0,
        F.least(F.col("scale") * F.col("size") ** length_bias, F.lit(1.0)),
    ).otherwise(0.0)


def _build_strata(
    lengths: DataFrame, targets: DataFrame, length_bias: float
) -> DataFrame:
    """Compute the full epoch count, probability scale and sample size for each source and band.

    ``lengths`` holds document counts by source and size, so a source has at most one row per length.
    """
    size = F.col("size")
    doc_count = F.col("docs")
    source_size = F.col("source_size")
    size_window = Window.partitionBy("origin").orderBy("size")
    words_in_longer_docs = source_size - F.sum(doc_count * size).over(size_window)
    remainder = F.col("target") - F.col("whole") * source_size
    # Water-filling, as for targets: each candidate scale assumes exactly the longer documents have probability 1.
    scale = F.try_divide(
        remainder - words_in_longer_docs,
        F.sum(doc_count * size ** (1 + length_bias)).over(size_window),
    )
    probability = _inclusion_probability(length_bias)
    candidate_count = F.when(
        (probability > 0) & (probability < 1), doc_count
    ).otherwise(0)
    bands = (
        lengths.join(targets, "origin")
        .withColumn(
            "whole", F.floor(F.col("target") / F.greatest(source_size, F.lit(1)))
        )
        .withColumn("scale", scale)
        .withColumn(
            "scale",
            F.greatest(F.max("scale").over(Window.partitionBy("origin")), F.lit(0.0)),
        )
        .groupBy(*_STRATUM_KEYS, "source_size", "target", "whole", "scale")
        .agg(
            F.sum(candidate_count).alias("docs"),
            F.sum(candidate_count * probability).alias("expected_docs"),
            F.sum(candidate_count * probability * size).alias("expected_words"),
        )
    )
    bands_descending = F.sort_array(
        F.collect_list(F.struct("band", "docs", "expected_docs", "expected_words")),
        asc=False,
    )
    source_columns = ["origin", "source_size", "target", "whole", "scale"]
    return (
        bands.groupBy(source_columns)
        .agg(bands_descending.alias("bands"))
        .select(*source_columns, F.inline(_round_sample_sizes("bands")))
    )


def _round_sample_sizes(bands_column: str) -> Column:
    """Round each band's sample size to an integer, carrying the rounding error into the next shorter band."""

    def round_band(acc: Column, band: Column) -> Column:
        target_words = acc["owed"] + band["expected_words"]
        mean_size = F.coalesce(
            F.try_divide(band["expected_words"], band["expected_docs"]), F.lit(1.0)
        )
        count = F.greatest(
            F.least(F.round(target_words / mean_size).cast("bigint"), band["docs"]),
            F.lit(0),
        )
        sizes = F.array_append(
            acc["sizes"],
            F.struct(band["band"].alias("band"), count.alias("sample_size")),
        )
        return F.struct(
            (target_words - count * mean_size).alias("owed"), sizes.alias("sizes")
        )

    empty_sizes = F.array().cast("array<struct<band: bigint, sample_size: bigint>>")
    return F.aggregate(
        bands_column,
        F.struct(F.lit(0.0).alias("owed"), empty_sizes.alias("sizes")),
        round_band,
    )["sizes"]


def _pareto_rank(length_bias: float) -> Column:
    """Return random odds divided by inclusion odds, or null if the inclusion probability is 0 or 1."""
    draw = F.col("draw")
    probability = _inclusion_probability(length_bias)
    return F.when(
        (probability > 0) & (probability < 1),
        (draw / (1 - draw)) / (probability / (1 - probability)),
    )


def _build_sampling_plan(
    docs: DataFrame,
    weights: SourceWeightFn,
    volume: float,
    max_epochs: float,
    length_bias: float,
) -> DataFrame:
    """Return the strata, each with the ``cutoff`` rank of the last document in its sample."""
    docs = materialize(docs)
    lengths = materialize(
        docs.groupBy(*_STRATUM_KEYS, "size").agg(F.count("*").alias("docs"))
    )
    sources = lengths.groupBy("origin").agg(
        F.sum(F.col("docs") * F.col("size")).alias("source_size")
    )
    weighted_sources = materialize(
        weights(sources.withColumn("source", F.col("origin.source")))
    )
    strata = materialize(
        _build_strata(
            lengths,
            _allocate_word_targets(weighted_sources, volume, max_epochs),
            length_bias,
        )
    )
    ranks = docs.join(strata, _STRATUM_KEYS).select(
        *_STRATUM_KEYS, "sample_size", _pareto_rank(length_bias).alias("rank")
    )
    sorted_ranks = materialize(
        sort_globally(ranks.dropna(subset="rank"), [*_STRATUM_KEYS, "rank"])
        .numbered("place")
        .rows
    )
    cutoff_positions = (
        sorted_ranks.filter(F.col("sample_size") > 0)
        .groupBy(_STRATUM_KEYS)
        .agg(F.min(F.col("place") + F.col("sample_size") - 1).alias("place"))
    )
    cutoffs = sorted_ranks.join(cutoff_positions, "place", "left_semi").select(
        *_STRATUM_KEYS, F.col("rank").alias("cutoff")
    )
    return strata.join(cutoffs, _STRATUM_KEYS, "left")


def with_copies(
    docs: DataFrame,
    weights: SourceWeightFn,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    The word budget is ``volume`` times the word count of ``docs``, allocated across ``source`` values by
    ``weights``; each source is capped at ``max_epochs`` times its own word count. The probability of an
    extra copy is proportional to document size raised to ``length_bias``: 0 samples uniformly, and 1
    samples in proportion to size.

    Adds ``size`` (in words), the source's ``source_size`` and ``target``, and ``copies``. The result
    depends on ``seed``, ids and texts, never on partitioning.

    Null is treated as a regular source. Null or empty texts have size 0 and are never selected; long texts
    are never truncated. Rows with the same id, text and source tie and are selected together. Empty input
    returns empty output. Other columns pass through unless an output column has the same name.
    """
    if min(volume, max_epochs, length_bias) < 0:
        raise InvalidParameter(
            "volume, max_epochs and length_bias must not be negative"
        )
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), text_or_empty()), 12
    )
    rows = pack_input_columns(
        docs,
        origin=F.struct(F.col("source").cast("string").alias("source")),
        size=count_words(text_or_empty()),
        draw=(random_bits + 0.5) / 2**52,
    ).withColumn("band", F.floor(_BANDS_PER_DOUBLING * F.log2(F.col("size") + 1)))
    plan = materialize_steps(
        docs.sparkSession,
        lambda: _build_sampling_plan(
            rows.drop("row"), weights, volume, max_epochs, length_bias
        ),
    )
    has_extra_copy = (_inclusion_probability(length_bias) >= 1) | (
        _pareto_rank(length_bias) <= F.col("cutoff")
    )
    copies = (
        F.when(F.col("size") == 0, 0)
        .when(has_extra_copy, F.col("whole") + 1)
        .otherwise(F.col("whole"))
    )
    mixed = rows.join(plan, _STRATUM_KEYS, "left").withColumn(
        "copies", copies.cast("int")
    )
    return restore_input_columns(mixed, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame, weights: SourceWeightFn, **options: float
) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated the number of times computed by ``with_copies``."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return (
        with_copies(with_document(docs), weights, **options)
        .select("document", exploded_copies)
        .select("document.*")
    )
