"""Convert an increment of raw rows into a changelog of retracted and added master rows.

Deduplication can depend on rows in other increments: given versions A, B, A in one batch, the second
A is a duplicate and B is the latest. A job therefore stores all versions from each key's latest batch,
so increments can be split arbitrarily, reordered or replayed. The versions are range-partitioned by
customer or order id, and an increment reads and rewrites only the affected ranges. The initial master
table (``opening``) is not copied: it is read in place, for ids not seen in any earlier increment.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.cleaning import get_valid_customers, get_valid_lines
from tillbook.operators.columns import conform_to_schema, union_all
from tillbook.operators.dedupe import drop_exact_duplicates, keep_latest_by_key
from tillbook.operators.membership import (
    hash_to_bitmask,
    prefiltered_semi_join,
    anti_join,
    split_by_bloom_filter,
)
from tillbook.operators.merging import as_master_rows
from tillbook.operators.skew import detect_hot_keys, with_group_totals
from tillbook.schema import CUSTOMER_KEY, CUSTOMER_TYPES, LINE_KEY, LINE_TYPES
from tillbook.sources.snapshots import Draft

WITHDRAWN, ADDED = -1, 1

# Initial master rows that came from uploads have no batch date, so they sort before all streamed rows.
_ARRIVAL_TYPES = {"batch_date": "date", "upload_id": "bigint", "row_no": "bigint"}
# Flags the latest stored version of a key. Null in all rows of a key whose latest version is not yet known.
_IS_LAST = "_is_last"


class Changes(NamedTuple):
    """The customer or order ids affected by an increment (``keys``) and their master changelog (``rows``).

    Before-images have the ``sign`` WITHDRAWN, and after-images have the sign ADDED.
    A job's first increment starts from empty state, so it adds the entire master table.
    """

    keys: DataFrame
    rows: DataFrame

    @property
    def after(self) -> DataFrame:
        """The rows after the increment is applied."""
        return self.rows.filter(F.col("sign") == ADDED).drop("sign")


def _latest_candidates_prepartitioned(
    rows: DataFrame, key: Sequence[str], position_col: str
) -> DataFrame:
    """``get_latest_candidates`` for rows partitioned by key. Duplicates share a key, so both steps reuse that shuffle."""
    deduped_df = drop_exact_duplicates(rows, position_col).withColumn(
        "_latest", F.max("batch_date").over(Window.partitionBy(*key))
    )
    return _filter_latest_batch(deduped_df)


def _filter_latest_batch(df: DataFrame) -> DataFrame:
    return df.filter(F.col("batch_date").eqNullSafe(F.col("_latest"))).drop("_latest")


def get_latest_candidates(
    rows: DataFrame, key: Sequence[str], position_col: str
) -> DataFrame:
    """Return the candidates for each key's latest version: the deduplicated rows of its latest batch."""
    if detect_hot_keys(rows, key) is None:
        return _latest_candidates_prepartitioned(
            rows.repartition(*key), key, position_col
        )
    aggs = {"_latest": F.max("batch_date")}
    return _filter_latest_batch(
        with_group_totals(
            drop_exact_duplicates(rows, position_col), key, aggs, keyed_like=rows
        )
    )


def _mark_latest_versions(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the candidates in key order and flag each key's latest, in one shuffle. Hot keys are not flagged."""
    is_hot = detect_hot_keys(rows, key)
    non_skewed_df = (
        rows if is_hot is None else rows.filter(~is_hot)
    ).repartitionByRange(*key)
    recency_rank = F.row_number().over(
        Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, _ARRIVAL_TYPES))
    )
    flagged_df = _latest_candidates_prepartitioned(
        non_skewed_df, key, "row_no"
    ).withColumn(_IS_LAST, recency_rank == 1)
    return (
        flagged_df
        if is_hot is None
        else union_all(
            [flagged_df, get_latest_candidates(rows.filter(is_hot), key, "row_no")]
        )
    )


def _get_latest_versions(versions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest version of each key. Only rows without an ``_IS_LAST`` value are shuffled."""
    if _IS_LAST not in versions_df.columns:
        return keep_latest_by_key(versions_df, key, list(_ARRIVAL_TYPES))
    unflagged_df = versions_df.filter(F.col(_IS_LAST).isNull()).drop(_IS_LAST)
    return union_all(
        [
            versions_df.filter(F.col(_IS_LAST)).drop(_IS_LAST),
            _get_latest_versions(unflagged_df, key),
        ]
    )


def _read_previous_versions(
    draft: Draft, table: str, ids_df: DataFrame, opening: DataFrame, id_col: str
) -> DataFrame:
    """Read the stored versions of the incoming ids, falling back to the initial master table for unseen ids."""
    stored_dfs, unseen_df = [], ids_df
    if table in draft:
        stored_dfs.append(
            draft.checkpoint(
                f"{table}.before", lambda: draft.lookup(table, ids_df, id_col)
            )
        )
        unseen_df = draft.checkpoint(
            f"{table}.unseen", partial(anti_join, ids_df, stored_dfs[0], id_col)
        )

    def read_initial_rows() -> DataFrame:
        min_id, max_id = unseen_df.agg(F.min(id_col), F.max(id_col)).first()
        return prefiltered_semi_join(
            opening.filter(F.col(id_col).between(min_id, max_id)), unseen_df, id_col
        )

    return union_all(
        [*stored_dfs, draft.checkpoint(f"{table}.opening", read_initial_rows)]
    )


def _get_untouched_rows(
    draft: Draft,
    table: str,
    affected_df: DataFrame,
    opening: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Return the latest row per key in the initial master table, excluding the ids in ``affected_df``.

    Duplicate keys are rare in a master table, so most rows need no ranking. Each key sets one bit in its id's
    64-bit mask. An id with as many set bits as rows has no duplicate keys, so its rows skip the shuffle.
    """
    id_hash = F.xxhash64(key[0]).alias("_id_hash")
    may_have_dups = F.count("*") > F.bit_count(
        F.bit_or(hash_to_bitmask(F.xxhash64(*key)))
    )
    dup_hashes_df = (
        opening.groupBy(id_hash)
        .agg(may_have_dups.alias("may_repeat"))
        .filter("may_repeat")
        .select("_id_hash")
    )
    candidate_hashes_df = draft.checkpoint(
        f"{table}.in_doubt", dup_hashes_df.union(affected_df.select(id_hash))
    )
    candidates_df, unique_df = split_by_bloom_filter(
        opening.select("*", id_hash), candidate_hashes_df, "_id_hash"
    )
    return union_all(
        [
            unique_df,
            _get_latest_versions(anti_join(candidates_df, affected_df, key[0]), key),
        ]
    ).drop("_id_hash")


def _apply_increment(
    draft: Draft,
    table: str,
    valid_df: DataFrame,
    opening: DataFrame,
    key: Sequence[str],
    include_ids_df: DataFrame | None = None,
) -> Changes:
    id_col = key[0]
    incoming_df = draft.checkpoint(f"{table}.received", as_master_rows(valid_df))
    ids_df = draft.checkpoint(f"{table}.ids", incoming_df.select(id_col).distinct())
    is_initial_load = table not in draft
    before_df = _read_previous_versions(draft, table, ids_df, opening, id_col)
    candidates_df = union_all([before_df.drop(_IS_LAST), incoming_df])
    after_df = draft.upsert(
        table,
        partial(_mark_latest_versions, candidates_df, key),
        id_col,
        in_key_order=True,
    )
    if not is_initial_load:
        existing_df = _get_latest_versions(before_df, key)
    elif include_ids_df is None:
        existing_df = _get_untouched_rows(draft, table, before_df, opening, key)
    else:
        existing_df = _get_latest_versions(
            anti_join(
                prefiltered_semi_join(opening, include_ids_df, id_col),
                before_df,
                id_col,
            ),
            key,
        )
    signed_dfs = [
        (existing_df, ADDED if is_initial_load else WITHDRAWN),
        (_get_latest_versions(after_df, key), ADDED),
    ]
    return Changes(
        ids_df, union_all(df.withColumn("sign", F.lit(sign)) for df, sign in signed_dfs)
    )


def _prepare_initial_rows(master_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Conform master rows to the schema and tag them so that none is dropped as an exact duplicate."""
    return conform_to_schema(master_df, {**types, **_ARRIVAL_TYPES}).withColumn(
        "_opening_row", F.coalesce("row_no", F.lit(0))
    )


def apply_customer_increment(
    draft: Draft, raw_df: DataFrame, opening: DataFrame
) -> Changes:
    """Apply an increment of raw customer rows and return the changes. ``opening`` is the initial master table."""
    return _apply_increment(
        draft,
        "customer_versions",
        get_valid_customers(raw_df),
        _prepare_initial_rows(opening, CUSTOMER_TYPES),
        CUSTOMER_KEY,
    )


def apply_line_increment(
    draft: Draft,
    raw_df: DataFrame,
    opening: DataFrame,
    include_ids_df: DataFrame | None = None,
) -> Changes:
    """Apply an increment of raw order lines and return the changes. ``opening`` is the initial master table.

    If ``include_ids_df`` lists order ids, the first increment adds only those and the orders that it affects.
    """
    return _apply_increment(
        draft,
        "line_versions",
        get_valid_lines(raw_df),
        _prepare_initial_rows(opening, LINE_TYPES),
        LINE_KEY,
        include_ids_df,
    )
