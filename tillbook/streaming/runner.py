"""Run a job over a stream with exactly-once semantics for each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.errors import InvalidParameter
from tillbook.schema import CUSTOMER_FIELDS, FILE_TYPES, LINE_FIELDS, to_ddl
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.snapshots import Draft, Store


def raw_schema(*fields: str) -> str:
    """Return the DDL schema for raw rows with the given string columns."""
    return to_ddl(
        {"seq": "bigint", "batch_date": "date"} | dict.fromkeys(fields, "string")
    )


RAW_CUSTOMER_SCHEMA = raw_schema(*CUSTOMER_FIELDS)
RAW_LINE_SCHEMA = raw_schema(*LINE_FIELDS)
FILE_SCHEMA = to_ddl(FILE_TYPES)

Job = Callable[[Draft, DataFrame], None]


def read_inbox_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    if not FileSystem(spark, path).exists(path):
        raise InvalidParameter(f"there is no inbox at {path}")
    return spark.readStream.schema(schema).parquet(path)


def start_stream(
    stream: DataFrame, store: Store, job: Job, interval: str | None = None
) -> StreamingQuery:
    """Apply ``job`` to each micro-batch and commit the result as the store's next snapshot.

    The query processes the available data and stops, or keeps running if given a trigger ``interval``
    such as "5 minutes". The checkpoint is kept in the store, so the next call resumes from it. Commits are
    idempotent: a micro-batch that Spark retries after a crash is completed or skipped, never applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store.update(
            lambda draft: job(draft, batch_df),
            basis=f"stream {query_id} increment {batch_id}",
        )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.locate("_progress")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
