"""The three facts on hand-made orders: fan-out, de-duplication, null keys
and the product gate."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import FANOUT_LINES, FANOUT_REVIEWS, write_folder
from slotscore.operators.product_gate import gate_products
from slotscore.plans import catalog


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("fanout"), FANOUT_LINES, FANOUT_REVIEWS)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_slot_fact(folder, spark):
    fact = catalog.fact_slot(spark, folder)
    got = _rows(fact, "date", "slot_weektime", "n_orders", "score_1", "score_2", "score_3", "score_4", "score_5", "score_n_orders", "app")
    assert got == [
        (dt.date(2024, 1, 5), "week_04 - Afternoon", 1, 0, 1, 0, 0, 0, 1, "RP"),
        (dt.date(2024, 1, 5), "weekend_05 - Dinner", 4, 1, 0, 0, 1, 1, 3, "RP"),
        (dt.date(2024, 1, 8), "week_01 - Early", 1, 0, 0, 0, 0, 0, 0, "RP"),
    ]


def test_option_fact(folder, spark):
    fact = catalog.fact_options(spark, folder)
    got = _rows(fact, "slot_weektime", "score_option", "n_reviews", "score_1", "score_2", "score_3", "score_4", "score_5")
    assert got == [
        ("week_04 - Afternoon", "It wasn't what I ordered (missing items[s])", 1, 0, 1, 0, 0, 0),
        ("weekend_05 - Dinner", "Exactly as I ordered (great experience)", 1, 0, 0, 0, 0, 1),
        ("weekend_05 - Dinner", "Food & Ingredients quality", 1, 0, 0, 0, 1, 0),
        ("weekend_05 - Dinner", "Packaging", 1, 0, 0, 0, 1, 0),
    ]


def test_product_rows_before_and_after_gate(folder, spark):
    pre = catalog.agg_scores_by_product(spark, folder).withColumn(
        "n_reviews", F.col("score_1") + F.col("score_2") + F.col("score_3") + F.col("score_4") + F.col("score_5")
    )
    got = _rows(pre, "date", "slot_weektime", "product_name", "score_1", "score_2", "score_3", "score_4", "score_5", "n_reviews")
    assert got == [
        (dt.date(2024, 1, 5), "week_04 - Afternoon", "Burger", 0, 1, 0, 0, 0, 1),
        (dt.date(2024, 1, 5), "week_04 - Afternoon", "Fries", 0, 1, 0, 0, 0, 1),
        (dt.date(2024, 1, 5), "weekend_05 - Dinner", "Burger", 0, 0, 0, 1, 0, 1),
        (dt.date(2024, 1, 5), "weekend_05 - Dinner", "Fries", 1, 0, 0, 0, 1, 2),
        (dt.date(2024, 1, 8), "week_01 - Early", "Burger", 0, 0, 0, 0, 0, 0),
    ]
    assert catalog.semi_join_products(spark, folder).count() == 0
    assert catalog.fact_products(spark, folder).count() == 0


def test_repeating_input_rows_changes_nothing(folder, spark, tmp_path):
    doubled = write_folder(spark, tmp_path, FANOUT_LINES * 2, FANOUT_REVIEWS * 3)
    for name in ("fact_slot", "fact_options", "agg_scores_by_product"):
        a = getattr(catalog, name)(spark, folder)
        b = getattr(catalog, name)(spark, doubled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


# (span in days, reviews, kept)
GATE_CASES = [(20, 5, True), (19, 5, False), (40, 4, False), (60, 15, True), (60, 16, False), (0, 5, False), (30, 0, False)]


def test_gate_thresholds(spark):
    rows = []
    first = dt.date(2024, 1, 1)
    for i, (span, reviews, _) in enumerate(GATE_CASES):
        name = f"p{i}"
        rows.append((name, first, reviews))
        rows.append((name, first + dt.timedelta(days=span), 0))
    df = spark.createDataFrame(rows, "product_name string, date date, n_reviews bigint")
    kept = gate_products(df).groupBy("product_name").count().collect()
    kept = {r["product_name"]: r["count"] for r in kept}
    for i, (span, reviews, keep) in enumerate(GATE_CASES):
        name = f"p{i}"
        if keep:
            expected_rows = 1 if span == 0 else 2
            assert kept.get(name) == expected_rows, (span, reviews)
        else:
            assert name not in kept, (span, reviews)
