"""Shared helpers for MLlib training jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sizing import get_shuffle_partitions
from tillbook.runtime import cached

SEED = 1
ROWS_PER_TASK = 10_000


def to_feature_vector(*columns: Column | str) -> Column:
    """Assemble columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(F.array(*columns)).alias("features")


@contextmanager
def cache_training_set(rows: DataFrame, *key: str) -> Iterator[DataFrame]:
    """Cache rows for an iterative fit, with the number of partitions scaled to the row count.

    Rows are partitioned and sorted by ``key`` alone, so a seeded fit does not depend on the input layout.
    """
    with cached(rows):
        num_partitions = min(
            rows.count() // ROWS_PER_TASK + 1, get_shuffle_partitions(rows.sparkSession)
        )
        with cached(
            rows.repartition(num_partitions, *key).sortWithinPartitions(*key)
        ) as repartitioned:
            yield repartitioned
