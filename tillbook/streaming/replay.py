"""Replay a stored backlog through a streaming job, one date range at a time."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.columns import union_all
from tillbook.runtime import run_in_parallel
from tillbook.sources.snapshots import Snapshot, Store
from tillbook.streaming.runner import Job, start_stream, read_inbox_stream

INCREMENTS = 3


class Backlog(NamedTuple):
    """Rows to replay, along with the stream schema and the name of the arrival date column."""

    rows: DataFrame
    schema: str
    day: str

    def deliver(self, inbox: str, start: date, end: date) -> None:
        """Append rows with an arrival date from ``start`` (inclusive) to ``end`` (exclusive) to the inbox."""
        period_df = self.rows.filter(
            (F.col(self.day) >= start) & (F.col(self.day) < end)
        )
        period_df.write.parquet(inbox, mode="append")


def _split_into_periods(
    backlogs: Sequence[Backlog], num_periods: int
) -> list[tuple[date, date]]:
    """Split the backlogs' arrival date range into periods of roughly equal length."""
    dates_df = union_all(
        backlog.rows.select(F.col(backlog.day).alias("day")) for backlog in backlogs
    )
    min_date, num_days = dates_df.agg(
        F.min("day"), F.datediff(F.max("day"), F.min("day")) + 1
    ).first()
    if min_date is None:
        min_date, num_days, num_periods = date.today(), 1, 1
    return list(
        pairwise(
            min_date + timedelta(days=num_days * i // num_periods)
            for i in range(num_periods + 1)
        )
    )


def replay(
    backlogs: Sequence[Backlog],
    store: Store,
    job: Job,
    combine_streams: Callable[..., DataFrame] = lambda stream: stream,
    num_periods: int = INCREMENTS,
) -> Snapshot:
    """Write the backlogs to their inboxes in periods of roughly equal length, running the job after each one.

    The query stops after each period and resumes from its checkpoint. ``combine_streams`` merges
    the input streams into one.
    """
    backlog_by_inbox = {
        store.locate(f"_inbox/{i}"): backlog for i, backlog in enumerate(backlogs)
    }
    for start, end in _split_into_periods(backlogs, num_periods):
        run_in_parallel(
            store.spark,
            [
                partial(backlog.deliver, inbox, start, end)
                for inbox, backlog in backlog_by_inbox.items()
            ],
        )
        streams = [
            read_inbox_stream(store.spark, inbox, backlog.schema)
            for inbox, backlog in backlog_by_inbox.items()
        ]
        start_stream(combine_streams(*streams), store, job).awaitTermination()
    return store.current()
