"""Ingest uploaded records into a raw table without transforming them.

A separate ``problem_files`` table lists every file that was repaired or could not be read, with the read error.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillbook.sources.customer_csv import parse_customer_files
from tillbook.sources.order_xml import parse_order_files
from tillbook.sources.parsed import parse_opened, problems, records, summaries
from tillbook.sources.snapshots import Draft, Snapshot, Store

log = logging.getLogger(__name__)

RECORDS = "records"
PROBLEM_FILES = "problem_files"


def _ingest(
    files_df: DataFrame, store: Store, parse: Callable[[DataFrame], DataFrame]
) -> Snapshot:
    def write_tables(draft: Draft) -> None:
        parsed_df = draft.checkpoint("parsed", lambda: parse_opened(files_df, parse))
        upsert = partial(draft.upsert, key="upload_id", emptied=summaries(parsed_df))
        draft.together(
            partial(upsert, RECORDS, records(parsed_df)),
            partial(upsert, PROBLEM_FILES, problems(parsed_df)),
        )

    snapshot = store.update(write_tables)
    if problem_count := snapshot.count(PROBLEM_FILES):
        log.warning(
            "%d files are unreadable or repaired: see %s in %s",
            problem_count,
            PROBLEM_FILES,
            store.root,
        )
    return snapshot


def ingest_customers(files_df: DataFrame, store: Store) -> Snapshot:
    """Upsert customer files into a raw store, replacing the rows of any previously ingested upload."""
    return _ingest(files_df, store, parse_customer_files)


def ingest_orders(
    files_df: DataFrame, store: Store, tolerant: bool = False
) -> Snapshot:
    """Upsert order files into a raw store, replacing the rows of any previously ingested upload."""
    return _ingest(files_df, store, partial(parse_order_files, tolerant=tolerant))
