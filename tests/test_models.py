"""Models: holdout accuracy, persistence, and handling of insufficient training data."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockhand.definitions import read_definition
from dockhand.models.anomalies import unusual_bill_scores
from dockhand.models.categories import item_category_model
from dockhand.models.forecasts import delivery_time_model, late_payment_model
from dockhand.models.medians import BIN_WIDTH, compute_prior_medians
from dockhand.models.segments import vendor_segments
from dockhand.operators.ordered import GROUP_ROWS_SETTING
from dockhand.sources.tables import open_source
from tests.support import parse_timestamp, to_sorted_rows, run_sql, sample_folder


@pytest.fixture(scope="module")
def history() -> str:
    return sample_folder("sf0.01")


def test_delivery_model_beats_median_baseline_and_matches_after_reload(
    spark, history, folder
):
    scored = (
        delivery_time_model(spark, history, folder)
        .toPandas()
        .set_index("transaction_id")
    )
    median = run_sql(
        f"""
        SELECT median(shipment_received::DATE - create_date::DATE)
        FROM ({read_definition("current_orders")})
        WHERE create_date < '2025-04-01' AND shipment_received < '2025-04-01'
        """,
        history,
    )[0][0].as_py()
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae <= 0.75 * (scored.actual_days - median).abs().mean()
    assert scored.predicted_days.between(0, math.inf, inclusive="left").all()

    unlabeled = open_source(spark, history)
    masked_columns = {
        "shipment_received": F.lit(None).cast("timestamp_ntz"),
        "status": F.lit(""),
    }
    unlabeled["transaction_versions"] = unlabeled["transaction_versions"].withColumns(
        masked_columns
    )
    rescored = delivery_time_model(spark, unlabeled, folder, retrain=False).toPandas()
    assert list(rescored.predicted_days) == list(
        scored.predicted_days[rescored.transaction_id]
    )


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.62), ("sf0.1", 0.72)])
def test_late_payment_model_meets_minimum_auc(spark, folder, scale, least):
    scored = late_payment_model(spark, sample_folder(scale), folder)
    rescored = late_payment_model(spark, sample_folder(scale), folder, retrain=False)
    assert to_sorted_rows(rescored) == to_sorted_rows(scored)
    scored = scored.toPandas()
    num_late = scored.was_late.sum()
    num_on_time = (~scored.was_late).sum()
    rank_sum = scored.late_probability.rank()[scored.was_late].sum()
    assert (rank_sum - num_late * (num_late + 1) / 2) / (
        num_late * num_on_time
    ) >= least
    assert scored.late_probability.between(0, 1).all()


def test_forecasts_return_defaults_without_training_data(spark, source_with):
    timestamp = parse_timestamp("2025-06-01")
    source = source_with(
        "transaction_versions",
        "transaction_id bigint, transaction_type string, visible_at timestamp_ntz,"
        " create_date timestamp_ntz, due_date timestamp_ntz",
        (1, "Purchase Order", timestamp, timestamp, None),
        (2, "Bill", timestamp, None, timestamp),
    )
    assert to_sorted_rows(delivery_time_model(spark, source)) == [(1, None, 0.0)]
    assert to_sorted_rows(late_payment_model(spark, source)) == [(2, True, 0.5)]


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.5), ("sf0.1", 0.72)])
def test_category_model_meets_minimum_accuracy(spark, folder, scale, least):
    scored = item_category_model(spark, sample_folder(scale), folder)
    rescored = item_category_model(spark, sample_folder(scale), folder, retrain=False)
    assert to_sorted_rows(rescored) == to_sorted_rows(scored)
    scored = scored.toPandas()
    assert scored.predicted_category_id.notna().all()
    labeled = scored.dropna()
    assert (labeled.known_category_id == labeled.predicted_category_id).mean() >= least


def test_category_model_keeps_rare_tokens_in_large_vocabulary(spark, source_with):
    schema = (
        "item_id bigint, name string, product_category_id bigint, created timestamp_ntz"
    )
    created = parse_timestamp("2020-01-01")
    names = [" ".join(f"w{item}x{n}" for n in range(1000)) for item in range(300)]
    common = [(n, names[n // 2], 1 + n % 2, created) for n in range(600)]
    rare = [(600, "quill", 1, created), (601, "easel", 2, created)]
    holdout_rows = [(602, "quill", None, None), (603, "easel", None, None)]
    actual = item_category_model(
        spark, source_with("item_master", schema, *common, *rare, *holdout_rows)
    )
    assert to_sorted_rows(actual) == [(602, None, 1), (603, None, 2)]


def test_category_model_ignores_case_and_line_breaks_and_requires_training_data(
    spark, source_with
):
    schema = (
        "item_id bigint, name string, product_category_id bigint, created timestamp_ntz"
    )
    created = parse_timestamp("2020-01-01")
    train_rows = [(1, "blue ink", 1, created), (2, "große karte", 2, created)]
    holdout_rows = [
        (3, "BLUE\r\nINK", 999, created),
        (4, "GROSSE", 1, None),
        (5, None, None, None),
    ]
    source = source_with("item_master", schema, *train_rows, *holdout_rows)
    actual = to_sorted_rows(item_category_model(spark, source))
    assert actual[:2] == [(3, None, 1), (4, 1, 2)] and actual[2][2] in (1, 2)
    untrained_df = item_category_model(
        spark, source_with("item_master", schema, *holdout_rows)
    )
    assert to_sorted_rows(untrained_df, "predicted_category_id") == [(None,)] * 3


def test_segments_explain_most_of_the_variance(spark, history):
    vendors = vendor_segments(spark, history).toPandas()
    features = np.column_stack(
        [np.log(vendors[["orders", "mean_amount"]]), vendors.idle_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = [features[vendors.segment == segment] for segment in range(5)]
    assert sum(map(len, segments)) == len(features)
    inertia = sum(((members - members.mean(axis=0)) ** 2).sum() for members in segments)
    assert inertia <= 0.45 * (features**2).sum()


@pytest.mark.parametrize("amounts", [[], [5.0], [5.0, 5.0, 900.0]])
def test_fewer_vendors_than_segments(spark, source_with, amounts):
    timestamp = parse_timestamp("2025-12-30 23:00")
    source = source_with(
        "transaction_versions",
        "transaction_id bigint, entity_id bigint, transaction_type string, total_amount double,"
        " exchange_rate double, visible_at timestamp_ntz, trandate timestamp_ntz",
        *(
            (n, n, "Purchase Order", amount, 2.0, timestamp, timestamp)
            for n, amount in enumerate(amounts)
        ),
    )
    actual = to_sorted_rows(vendor_segments(spark, source))
    assert [row[:4] for row in actual] == [
        (n, 1, 2 * amount, 2) for n, amount in enumerate(amounts)
    ]
    assert len({row[4] for row in actual}) == len(set(amounts))


def make_bill(bill_id, vendor_id, amount, days_to_pay=30):
    timestamp = parse_timestamp("2025-01-01")
    return (
        bill_id,
        vendor_id,
        "Bill",
        amount,
        1.0,
        timestamp,
        timestamp,
        timestamp + timedelta(days=days_to_pay),
    )


@pytest.fixture
def score_bills(spark, source_with, folder):
    def compute_scores(*bills, **options):
        source = source_with(
            "transaction_versions",
            "transaction_id bigint, entity_id bigint, transaction_type string, total_amount double,"
            " exchange_rate double, visible_at timestamp_ntz, trandate timestamp_ntz,"
            " due_date timestamp_ntz",
            *bills,
        )
        scored = unusual_bill_scores(spark, source, folder, **options).toPandas()
        return scored.set_index("transaction_id").sort_index()

    return compute_scores


def test_bills_are_scored_against_per_vendor_baseline(score_bills):
    small_bills = [make_bill(bill_id, -1, 100.0 + bill_id) for bill_id in range(100)]
    large_bills = [
        make_bill(bill_id, -2, 90_000.0 + bill_id) for bill_id in range(100, 200)
    ]
    outliers = [
        make_bill(200, -1, 90_000.0),
        make_bill(201, -2, 90_000.0, days_to_pay=0),
    ]
    scores = score_bills(
        *small_bills, *large_bills, *outliers, make_bill(202, None, None)
    )
    assert len(scores) == 203 and scores.score.notna().all()
    assert scores.reason[scores.is_unusual].to_dict() == {
        200: "amount",
        201: "days_to_pay",
    }


def test_outliers_do_not_mask_later_outliers_in_training_or_after_reload(score_bills):
    normal_bills = [make_bill(bill_id, -1, 100.0 + bill_id) for bill_id in range(12)]
    before = score_bills(*normal_bills, make_bill(12, -1, 90_000.0))
    after = score_bills(
        *normal_bills, make_bill(12, -1, 90_000.0), make_bill(13, -1, 90_000.0)
    )
    assert list(after.index[after.is_unusual]) == [12, 13]
    assert list(after.score[:-1]) == list(before.score)

    new_vendor_bill = make_bill(16, -2, 5.0, days_to_pay=0)
    new_scores = score_bills(
        make_bill(14, -1, 90_000.0),
        make_bill(15, -1, 104.0),
        new_vendor_bill,
        retrain=False,
    )
    assert new_scores.reason[new_scores.is_unusual].to_dict() == {
        14: "amount",
        16: "days_to_pay",
    }


def test_consecutive_outliers_are_flagged_given_long_history(score_bills):
    normal_bills = [
        make_bill(bill_id, -1, 100.0 + bill_id % 20) for bill_id in range(3000)
    ]
    outliers = [
        make_bill(bill_id, -1, 90_000.0, days_to_pay=0) for bill_id in range(3000, 3060)
    ]
    scores = score_bills(
        *normal_bills, *outliers, make_bill(3060, -2, 5.0, days_to_pay=0)
    )
    assert list(scores.index[scores.is_unusual]) == list(range(3000, 3061))

    new_vendor_bill = make_bill(3, -3, 5.0, days_to_pay=0)
    new_scores = score_bills(
        make_bill(1, -1, 90_000.0),
        make_bill(2, -1, 104.0),
        new_vendor_bill,
        retrain=False,
    )
    assert new_scores.reason[new_scores.is_unusual].to_dict() == {
        1: "amount",
        3: "days_to_pay",
    }


def test_medians_cover_all_prior_rows_regardless_of_group_slicing(table, configure):
    rng, rows = np.random.default_rng(1), []
    for number in range(600):
        days = float(rng.choice([0, 30, 31, 60])) if number % 3 else None
        rows.append((max(number % 20 - 16, 0), number, rng.normal(number / 100), days))
    df = table("key int, number int, amount double, days double", *rows)

    def collect_summaries():
        medians_df = compute_prior_medians(
            df, "key", ["number"], ["amount", "days"], 0.75
        )
        return sorted(medians_df.collect(), key=lambda row: row.number)

    unsliced = collect_summaries()
    configure({GROUP_ROWS_SETTING: 70})
    assert collect_summaries() == unsliced and len(unsliced) == len(rows)
    for actual in unsliced:
        for column_index, tolerance in ((2, BIN_WIDTH), (3, 0)):
            prior_values = [
                row[column_index]
                for row in rows[: actual.number]
                if row[0] == actual.key
            ]
            values = np.array([value for value in prior_values if value is not None])
            if not len(values):
                assert actual[column_index] == (0, None, None)
                continue
            deviations = abs(values - np.median(values))
            expected = (
                len(values),
                np.median(values),
                np.quantile(deviations, 0.75, method="lower"),
            )
            assert np.allclose(
                tuple(actual[column_index]), expected, rtol=0, atol=tolerance
            )


def test_anomaly_rate_is_low_on_sample_data(spark, history):
    assert 0 < unusual_bill_scores(spark, history).toPandas().is_unusual.mean() < 0.05
