"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage consumes the previous stage's full output, and all but the last preserve the ``documents`` schema.
The first stage drops null and empty texts as too short; if passed directly to a later stage, they are
handled as documented by that stage's operator. Long texts are evaluated without truncation, extra columns
pass through regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.mixing import cycled_weights, mix_sources
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.queries import SOURCE_WEIGHTS, read_table
from tillbook.llm.sharding import with_shards
from tillbook.runtime import materialize_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or atypical of their language. Duplicate rows get the same result."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to match its weight."""
    return mix_sources(docs, cycled_weights(*SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique (``shard``, ``slot``), overwriting those columns if present."""
    return with_shards(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared work directory, and released once the
    next stage's output has been written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_steps(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
