"""Estimate DataFrame sizes from plan statistics, without a scan, and choose partition counts."""

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum input size per scan task, which suits rows that are cheap to process.
SCAN_BYTES_PER_TASK = 4 << 20
# Compressed text is expensive to parse, so each task needs far less input.
PARSE_BYTES_PER_TASK = 128 << 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. For stored tables, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold, so a join needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_for_parsing(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to parse on otherwise idle cores, if that at least doubles the scan's parallelism."""
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    parse_tasks = min(size_bytes // PARSE_BYTES_PER_TASK, cores)
    scan_tasks = size_bytes // SCAN_BYTES_PER_TASK + 1
    return df.repartition(parse_tasks, key) if parse_tasks >= 2 * scan_tasks else df
