"""Tests for the ML jobs: holdout accuracy, data leakage and edge cases."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.odd_tables import SCHEMAS, write_tables
from tests.support.row_by_row import table
from tests.support.work import capture_task_metrics
from tillbook.learning import duplicates, queries
from tillbook.learning.linkage import LinkageModel, PairClass
from tillbook.runtime import create_small_dataframe
from tillbook.sources.snapshots import Store
from tillbook.specs import load_spec

SEPTEMBER = datetime(2024, 9, 1)
JULY = datetime(2024, 7, 1)
JOBS = [
    queries.repeat_purchase_model,
    queries.regional_order_forecast,
    queries.customer_segments,
    queries.sku_recommendations,
    queries.estimate_missing_totals,
    queries.unusual_orders,
    queries.merge_duplicate_customers,
]


def copy_with_replaced_tables(data_dir, output_dir, **replacements) -> str:
    """Copy a data directory, replacing the given tables with lists of row dictionaries."""
    tables = {name: replacements.get(name) or table(data_dir, name) for name in SCHEMAS}
    return write_tables(
        output_dir,
        {name: [tuple(row.values()) for row in rows] for name, rows in tables.items()},
    )


def before(cutoff, rows):
    return [
        row
        for row in rows
        if row["order_date_time"] and row["order_date_time"] < cutoff
    ]


@pytest.mark.parametrize("job", JOBS)
def test_jobs_handle_single_order_dataset(spark, tmp_path, job):
    line = ("O", "5550000001", datetime(2024, 1, 1), "S", 1, Decimal(5))
    customers = [("C", "Ann", "5550000001", None)]
    tables = {"master_order_lines": [(1, *line)], "warehouse_orders": [(*line, "C")]}
    data_dir = write_tables(
        tmp_path,
        tables | {"master_customers": customers, "warehouse_customers": customers},
    )
    numeric_pdf = job(spark, data_dir).toPandas().select_dtypes("number")
    assert np.isfinite(numeric_pdf).all(axis=None)


class TestRepeatPurchase:
    def test_scores_every_existing_customer(self, spark, odd_data):
        scored_df = queries.repeat_purchase_model(spark, odd_data)
        assert_matches_sql(
            scored_df.drop("probability"),
            odd_data,
            load_spec("repeat_purchase_outcomes"),
        )
        assert scored_df.toPandas().probability.between(0, 1).all()

    def test_is_accurate_without_future_data_leakage(self, spark, shop_data, tmp_path):
        result_df = queries.repeat_purchase_model(spark, shop_data)
        scored_pdf = result_df.toPandas()
        positive_scores, negative_scores = (
            scored_pdf.probability[scored_pdf.ordered == label].to_numpy()
            for label in (True, False)
        )
        assert (positive_scores[:, None] > negative_scores).mean() >= 0.75
        assert abs(scored_pdf.probability.mean() - scored_pdf.ordered.mean()) <= 0.06

        history_dir = copy_with_replaced_tables(
            shop_data,
            tmp_path,
            warehouse_orders=before(SEPTEMBER, table(shop_data, "warehouse_orders")),
        )
        columns = ("customer_id", "probability")
        assert collect_sorted_rows(
            queries.repeat_purchase_model(spark, history_dir), *columns
        ) == collect_sorted_rows(result_df, *columns)


class TestForecast:
    def test_forecasts_four_weeks_per_region(self, spark, odd_data):
        forecast_df = queries.regional_order_forecast(spark, odd_data)
        assert_matches_sql(
            forecast_df.drop("forecast_orders"),
            odd_data,
            load_spec("forecast_outcomes"),
        )
        assert forecast_df.toPandas().forecast_orders.between(0, 1e6).all()

    def test_beats_naive_baseline_without_future_data_leakage(
        self, spark, shop_data, tmp_path
    ):
        result_df = queries.regional_order_forecast(spark, shop_data)
        forecast_pdf = result_df.toPandas()
        squared_errors = (
            forecast_pdf[["forecast_orders", "naive_orders"]].sub(
                forecast_pdf.actual_orders, axis=0
            )
            ** 2
        ).sum()
        assert squared_errors.forecast_orders < squared_errors.naive_orders

        history_dir = copy_with_replaced_tables(
            shop_data,
            tmp_path,
            warehouse_orders=before(SEPTEMBER, table(shop_data, "warehouse_orders")),
        )
        columns = ("region", "forecast_date", "forecast_orders")
        assert collect_sorted_rows(
            queries.regional_order_forecast(spark, history_dir), *columns
        ) == collect_sorted_rows(result_df, *columns)


def test_segment_clusters_are_compact_converged_and_persisted(
    spark, shop_data, tmp_path
):
    result_df = queries.customer_segments(spark, shop_data, str(tmp_path))
    rfm_sql = f"SELECT customer_id, recency_days, order_count, total_spend FROM ({load_spec('rfm_scores')})"
    assert_matches_sql(result_df.drop("segment"), shop_data, rfm_sql)

    customers_pdf = result_df.toPandas()
    features = np.log1p(
        customers_pdf[["recency_days", "order_count", "total_spend"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers_pdf.segment) == set(range(5))
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(features)), customers_pdf.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 0.35 * (features**2).sum()

    model_df = (
        Store(spark, str(tmp_path / "segment_model"))
        .current()
        .read("segment_model")
        .orderBy("segment")
    )
    assert np.allclose([row.centre for row in model_df.collect()], centroids, atol=0.05)


class TestRecommendations:
    @staticmethod
    def purchases(lines):
        purchased = {}
        for line in lines:
            if line["mobile_number"] and line["sku_id"] is not None:
                purchased.setdefault(line["mobile_number"], set()).add(line["sku_id"])
        return purchased

    def checked_offers(self, result_df, purchased):
        recommendations = {mobile: [] for mobile in purchased}
        for row in result_df.orderBy("position").collect():
            recommendations[row.mobile_number].append(row)
        all_skus = set().union(*purchased.values())
        for mobile, rows in recommendations.items():
            candidate_skus = all_skus - purchased[mobile]
            assert [row.position for row in rows] == list(
                range(1, min(5, len(candidate_skus)) + 1)
            )
            assert len({row.sku_id for row in rows} & candidate_skus) == len(rows)
            assert [row.score for row in rows] == sorted(
                (row.score for row in rows), reverse=True
            )
        return {
            mobile: {row.sku_id for row in rows}
            for mobile, rows in recommendations.items()
        }

    def test_recommends_up_to_five_unpurchased_skus(self, spark, odd_data, as_if_large):
        purchased = self.purchases(before(JULY, table(odd_data, "master_order_lines")))
        self.checked_offers(queries.sku_recommendations(spark, odd_data), purchased)

    def test_beats_popularity_baseline_without_future_data_leakage(
        self, spark, shop_data, tmp_path
    ):
        lines = table(shop_data, "master_order_lines")
        purchased = self.purchases(before(JULY, lines))
        holdout = self.purchases(
            line for line in lines if line["order_date_time"] >= JULY
        )
        result_df = queries.sku_recommendations(spark, shop_data)

        def count_hits(recommendations):
            return sum(
                bool(holdout.get(mobile, set()) & set(skus))
                for mobile, skus in recommendations.items()
            )

        buyer_counts = Counter(sku for skus in purchased.values() for sku in skus)
        popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
        baseline = {
            mobile: [sku for sku in popular_skus if sku not in skus][:5]
            for mobile, skus in purchased.items()
        }
        assert count_hits(self.checked_offers(result_df, purchased)) > 2 * count_hits(
            baseline
        )

        history_dir = copy_with_replaced_tables(
            shop_data, tmp_path, master_order_lines=before(JULY, lines)
        )
        assert_same_rows(
            queries.sku_recommendations(spark, history_dir).collect(),
            result_df.collect(),
        )


class TestEstimatedTotals:
    def test_estimates_every_order_excluded_from_training(
        self, spark, odd_data, as_if_large
    ):
        estimates_df = queries.estimate_missing_totals(spark, odd_data)
        assert_matches_sql(
            estimates_df.drop("estimated_total"),
            odd_data,
            load_spec("orders_to_estimate"),
        )
        assert estimates_df.toPandas().estimated_total.between(0, 1e30).all()

    def test_is_accurate_without_target_leakage(self, spark, shop_data, tmp_path):
        result_df = queries.estimate_missing_totals(spark, shop_data)
        orders_pdf = result_df.toPandas()
        labeled_pdf = orders_pdf.dropna().astype({"known_total": float})
        assert (
            labeled_pdf.estimated_total - labeled_pdf.known_total
        ).abs().median() <= 0.05 * labeled_pdf.known_total.median()

        estimated_ids = set(orders_pdf.order_id)
        lines = table(shop_data, "master_order_lines")
        masked_lines = [
            line | {"total_amount": None} if line["order_id"] in estimated_ids else line
            for line in lines
        ]
        masked_result_df = queries.estimate_missing_totals(
            spark,
            copy_with_replaced_tables(
                shop_data, tmp_path, master_order_lines=masked_lines
            ),
        )
        assert collect_sorted_rows(
            masked_result_df, "order_id", "estimated_total"
        ) == collect_sorted_rows(result_df, "order_id", "estimated_total")


def test_flags_mistyped_totals_with_few_false_positives(spark, shop_data, tmp_path):
    lines = table(shop_data, "master_order_lines")
    incomplete_ids = {line["order_id"] for line in lines if None in line.values()}
    order_ids = sorted({line["order_id"] for line in lines})
    # Simulate data entry errors by shifting the decimal point one place in either direction.
    error_factors = dict(
        zip(
            random.Random(4).sample(sorted(set(order_ids) - incomplete_ids), 30),
            [10, Decimal("0.1")] * 15,
        )
    )
    for line in lines:
        if line["order_id"] in error_factors:
            line["total_amount"] = (
                line["total_amount"] * error_factors[line["order_id"]]
            ).quantize(Decimal("0.01"))
    flagged_pdf = queries.unusual_orders(
        spark, copy_with_replaced_tables(shop_data, tmp_path, master_order_lines=lines)
    ).toPandas()
    assert len(error_factors.keys() & set(flagged_pdf.order_id)) >= 28
    assert flagged_pdf.order_id.is_unique and len(flagged_pdf) < 0.02 * len(order_ids)


def test_merges_duplicate_accounts_but_not_household_members(
    spark, shop_data, tmp_path
):
    customers = table(shop_data, "master_customers")
    updated_ids = {row["customer_id"] for row in table(shop_data, "raw_customers")}
    stable_customers = [
        row
        for row in customers
        if all(row.values()) and row["customer_id"] not in updated_ids
    ]
    originals = random.Random(5).sample(stable_customers, 60)
    # Synthetic accounts: 20 with a name typo, 20 with a new mobile number, and 20 for other household members.
    overrides = [{"customer_name": row["customer_name"][:-1]} for row in originals[:20]]
    overrides += [{"mobile_number": f"55500000{i:02d}"} for i in range(20)]
    overrides += [
        {"customer_name": row["customer_name"][::-1].title()} for row in originals[40:]
    ]
    new_accounts = [
        row | overrides[i] | {"customer_id": f"NEW-{i:02d}"}
        for i, row in enumerate(originals)
    ]
    data_dir = copy_with_replaced_tables(
        shop_data, tmp_path, master_customers=customers + new_accounts
    )

    people_pdf = queries.merge_duplicate_customers(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    accounts_df = Store(spark, str(tmp_path / "people")).current().read("accounts")
    person_by_customer = dict(accounts_df.select("customer_id", "person_id").collect())
    is_merged = [
        person_by_customer[new["customer_id"]] == person_by_customer[old["customer_id"]]
        for old, new in zip(originals, new_accounts)
    ]
    assert sum(is_merged[:40]) >= 38 and not any(is_merged[40:])
    assert dict(zip(people_pdf.customer_id, people_pdf.account_count)) == Counter(
        person_by_customer.values()
    )
    assert len(people_pdf) > 0.9 * len(person_by_customer)


def test_accounts_sharing_only_placeholders_are_not_merged(spark, shop_data, tmp_path):
    # Synthetic accounts like those a point-of-sale system creates for anonymous customers.
    placeholders = {
        "customer_name": "Walk In",
        "mobile_number": "0000000000",
        "region": "North",
    }
    walk_ins = [{"customer_id": f"TILL-{i}", **placeholders} for i in range(800)]
    data_dir = copy_with_replaced_tables(
        shop_data,
        tmp_path,
        master_customers=table(shop_data, "master_customers") + walk_ins,
    )
    people_pdf = queries.merge_duplicate_customers(spark, data_dir).toPandas()
    assert (people_pdf.customer_name == "Walk In").sum() == len(walk_ins)
    assert (people_pdf.account_count > 1).sum() >= 15


def test_finds_duplicate_among_same_name_accounts_regardless_of_id_order(
    spark, shop_data, tmp_path
):
    customers, lines = table(shop_data, "master_customers"), table(
        shop_data, "master_order_lines"
    )
    skus = sorted({line["sku_id"] for line in lines} - {None})
    rng = random.Random(6)
    # Synthetic same-name accounts in one region. The two at the given indices are duplicates with the same six SKUs.
    name_groups = {
        "Quill Varga": (3, 0, 1),
        "Oz Brandywine": (3, 1, 2),
        "Ymir Tuxedo": (3, 0, 2),
        "Wren Zebedee": (30, 20, 27),
    }
    for group_idx, (name, (size, original_idx, duplicate_idx)) in enumerate(
        name_groups.items()
    ):
        baskets = [rng.sample(skus, 6) for _ in range(size)]
        baskets[duplicate_idx] = baskets[original_idx]
        for i, basket in enumerate(baskets):
            customer_id, mobile = (
                f"NEW-{group_idx}{i:02d}",
                f"5551110{group_idx}{i:02d}",
            )
            customers.append(
                {
                    "customer_id": customer_id,
                    "customer_name": name,
                    "mobile_number": mobile,
                    "region": "North",
                }
            )
            lines += [
                lines[0]
                | {"order_id": customer_id, "mobile_number": mobile, "sku_id": sku}
                for sku in basket
            ]
    data_dir = copy_with_replaced_tables(
        shop_data, tmp_path, master_customers=customers, master_order_lines=lines
    )
    queries.merge_duplicate_customers(spark, data_dir, str(tmp_path))
    accounts_df = Store(spark, str(tmp_path / "people")).current().read("accounts")
    merged_pairs = collect_sorted_rows(
        accounts_df.where("customer_id LIKE 'NEW-%' AND customer_id != person_id"),
        "person_id",
        "customer_id",
    )
    assert merged_pairs == [
        ("NEW-000", "NEW-001"),
        ("NEW-101", "NEW-102"),
        ("NEW-200", "NEW-202"),
        ("NEW-320", "NEW-327"),
    ]


def test_links_high_ids_in_large_name_group_when_any_half_of_hashes_match(
    spark, monkeypatch
):
    # Synthetic profiles: 700 with the same name, then pairs sharing exactly 12 hashes. Half the pairs have a name typo.
    rng = random.Random(7)
    matching_positions = [
        range(0, 24, 2),
        range(1, 24, 2),
        range(12),
        *(rng.sample(range(24), 12) for _ in range(37)),
    ]
    signatures = [list(range(24 * i, 24 * i + 24)) for i in range(780)]
    for pair_idx, positions in enumerate(matching_positions):
        for position in positions:
            signatures[740 + pair_idx][position] = signatures[700 + pair_idx][position]
    names = [("annlee", 760)] * 760 + [("anlee", 20)] * 20
    profiles_df = create_small_dataframe(
        spark,
        [(*[f"{i:03d}"] * 3, "North", signatures[i], *names[i], 1) for i in range(780)],
        "customer_id string, plain_id string, subscriber string, region string, signature array<int>, "
        "name string, namesakes bigint, holders bigint",
    )
    match_probs = [0.1, 0.9, 0.5, 0.9, 0.9, 0.9]
    non_match_probs = [1e-6, 1e-3, 1e-4, 0.2, 0.1, 1e-6]
    model = LinkageModel(
        PairClass(40, match_probs), PairClass(300_000, non_match_probs)
    )
    monkeypatch.setattr(duplicates, "_profiles", lambda *_: profiles_df)
    monkeypatch.setattr(duplicates, "fit_linkage", lambda *_: model)
    linked_df = duplicates.link_accounts(profiles_df.select("customer_id"), None).where(
        "customer_id != person_id"
    )
    assert collect_sorted_rows(linked_df, "person_id", "customer_id") == [
        (f"{700 + pair_idx}", f"{740 + pair_idx}") for pair_idx in range(40)
    ]


def test_blocking_skips_accounts_without_match_candidates(spark):
    # Synthetic accounts with dissimilar names.
    num_accounts = 2_000
    customers_df = spark.range(num_accounts).selectExpr(
        "string(id) AS customer_id",
        "left(md5(string(id)), 10) AS customer_name",
        "string(5550000000 + id) AS mobile_number",
        "'North' AS region",
    )
    with capture_task_metrics(spark) as metrics:
        linked_df = duplicates.link_accounts(
            customers_df,
            customers_df.selectExpr("mobile_number", "customer_id AS sku_id"),
        )
        assert linked_df.where("customer_id = person_id").count() == num_accounts
    assert metrics.written < 20 * num_accounts
