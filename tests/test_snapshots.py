"""Tests that readers see only complete snapshots and that reads are consistent across write modes."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import collect_sorted_rows
from tillbook.errors import ConcurrentPublish, NotPublished, RunStopped
from tillbook.runtime import create_small_dataframe, materialize
from tillbook.sources.snapshots import Store


def publish(store, name, df):
    draft = store.draft(name)
    draft.write("table", df)
    return draft.publish()


def test_current_returns_last_complete_snapshot_by_name(spark, store):
    publish(store, "2024-09-30", spark.range(3))
    publish(store, "2023-12-31", spark.range(1))
    store.draft("2024-10-01").write("table", spark.range(9))
    current = Store(spark, store.root).current()
    assert (current.name, current.read("table").count()) == ("2024-09-30", 3)
    assert store.update(lambda draft: None).name == store.current().name != current.name


def test_missing_snapshot_or_table_raises_not_published(spark, store, tmp_path):
    store.draft("unfinished").write("table", spark.range(1))
    with pytest.raises(NotPublished, match="no complete snapshot"):
        store.current()
    with pytest.raises(NotPublished, match="'lines' is missing"):
        store.adopt({"lines": str(tmp_path / "absent")})
    with pytest.raises(NotPublished, match="no table 'other'"):
        publish(store, "a", spark.range(1)).read("other")


def test_partial_write_is_not_visible_or_reused(spark, store):
    failing_df = spark.range(0, 8, numPartitions=8).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(PySparkException):
        store.update(lambda draft: draft.write("table", failing_df), basis="same input")
    assert store.latest() is None
    assert (
        store.update(
            lambda draft: draft.write("table", spark.range(2)), basis="same input"
        ).count("table")
        == 2
    )


def test_restart_does_not_replan_checkpointed_stage(spark, store):
    with pytest.raises(RunStopped):
        Store(spark, store.root, stop_after="step").draft("a", "input").checkpoint(
            "step", lambda: spark.range(2)
        )
    assert (
        store.draft("a", "input")
        .checkpoint("step", lambda: pytest.fail("planned again"))
        .count()
        == 2
    )


def test_concurrent_publish_is_rejected(store):
    first = store.draft("same")
    second = store.draft("same")
    first.publish()
    with pytest.raises(ConcurrentPublish):
        second.publish()


def make_keyed_table(spark, keys, version):
    return create_small_dataframe(
        spark, [(key, version) for key in keys], "id string, version int"
    )


def test_upserts_match_reference_dict_as_partitions_split_and_empty(
    spark, store, as_if_large
):
    rng, expected = random.Random(1), {}
    all_keys = [
        f"{prefix}{i}"
        for prefix in ("B", "a", "\uffff", "\U0001f600")
        for i in range(60)
    ]
    batches = [
        (all_keys[60:], []),
        (rng.sample(all_keys, 9), all_keys[60:150]),
        (["", *all_keys[:70]], []),
        ([], all_keys[-3:]),
    ]
    for version, (upsert_keys, delete_keys) in enumerate(batches):
        upserts_df, deletes_df = make_keyed_table(
            spark, upsert_keys, version
        ), make_keyed_table(spark, delete_keys, 0)
        snapshot = store.update(
            lambda draft, upserts_df=upserts_df, deletes_df=deletes_df: draft.upsert(
                "table", upserts_df, "id", deletes_df
            )
        )
        expected = {
            key: old for key, old in expected.items() if key not in delete_keys
        } | dict.fromkeys(upsert_keys, version)
        assert collect_sorted_rows(snapshot.read("table")) == sorted(expected.items())
        assert (
            snapshot.count("table") == len(expected)
            and len(snapshot.tables["table"].partitions) > 3
        )
        lookup_keys = rng.sample(all_keys, 8)
        matched_df = snapshot.lookup(
            "table", make_keyed_table(spark, lookup_keys, 0), "id"
        )
        assert collect_sorted_rows(matched_df) == sorted(
            (key, expected[key]) for key in lookup_keys if key in expected
        )


def test_upsert_rewrites_one_partition_and_preserves_single_scan(
    spark, store, small_partitions
):
    first = store.update(lambda draft: draft.upsert("table", spark.range(10_000), "id"))
    second = store.update(
        lambda draft: draft.upsert(
            "table", spark.range(5_000, 5_001).withColumn("added", F.lit("x")), "id"
        )
    )
    (replaced_folder,) = set(first.tables["table"].folders) - set(
        second.tables["table"].folders
    )
    unused_prefixes = tuple(f"{folder}/" for folder in store.unused_folders(keep=1))
    assert f"{store.locate(replaced_folder)}/" in unused_prefixes
    assert not any(
        f"{store.locate(folder)}/".startswith(unused_prefixes)
        for folder in second.tables["table"].folders
    )
    assert (
        collect_sorted_rows(second.read("table").dropna()) == [(5_000, "x")]
        and second.read("table").count() == 10_000
    )
    assert (
        second.read("table")._jdf.queryExecution().optimizedPlan().nodeName()
        == "LogicalRelation"
    )


def test_run_removes_only_its_own_scratch_files(spark, store):
    outer_df = materialize(spark.range(1))
    inner_files = []
    store.update(
        lambda draft: draft.together(
            lambda: inner_files.extend(materialize(spark.range(1)).inputFiles())
        )
    )
    assert (
        inner_files
        and not any(map(store.files.exists, inner_files))
        and outer_df.count() == 1
    )
    store.files.remove_scratch(store.root)
    assert store.latest()


def test_old_snapshot_remains_readable(spark, store):
    old = store.update(lambda draft: draft.append("table", spark.range(2)))
    new = store.update(lambda draft: draft.append("table", spark.range(2, 3)))
    assert (
        collect_sorted_rows(old.read("table")),
        collect_sorted_rows(new.read("table")),
    ) == ([(0,), (1,)], [(0,), (1,), (2,)])


def test_unused_folders_exclude_retained_snapshots_and_active_drafts(spark, store):
    first = store.update(
        lambda draft: [
            draft.write(name, spark.range(1)) for name in ("carried", "replaced")
        ]
    )
    store.update(lambda draft: draft.write("replaced", spark.range(2)))
    store.draft("writing now").write("replaced", spark.range(3))
    assert (store.unused_folders(keep=2), store.unused_folders(keep=1)) == (
        [],
        [first.folder("replaced")],
    )
