"""Versions of the facts against a run of the facts for every month."""

from __future__ import annotations

import random

from builders import line, review, write_folder
from pyspark.sql import functions as F

from slotscore.plans import facts, versions
from slotscore.sources import readers

MONTHS = [f"2024-{m:02d}" for m in (1, 2, 4, 5, 9)]


def rows_of(df) -> dict:
    """The fact's rows by key, told apart by the measures' place in the row."""
    measures = [c for c in df.columns if c.startswith(("n_", "score_")) and c != "score_option"]
    keys = [c for c in df.columns if c not in (*measures, "valid_from", "valid_to")]
    return {tuple(r[k] for k in keys): tuple(r[m] for m in measures) for r in df.collect()}


def test_versions_are_what_monthly_runs_would_store(spark, tmp_path):
    pick = random.Random(4)
    lines, reviews = [], []
    for order in range(90):
        day = f"2024-{pick.choice([1, 2, 3])}-{pick.randint(1, 9)}".replace("-", "-0")
        for product in pick.sample(["Burger", "Fries", "Tea"], pick.randint(1, 2)):
            month = int(pick.choice(MONTHS)[5:])
            lines.append(line(order if pick.random() < 0.95 else None, f"{day} 12:00:00", product, load=(2024, month, 3)))
        for _ in range(pick.randint(0, 3)):
            reviews.append(review(order, pick.randint(1, 5), pick.choice(["Packaging", None]), year_month=pick.choice(MONTHS[1:])))
    folder = write_folder(spark, tmp_path, lines + lines[:20], reviews + reviews[:20])
    order_lines = readers.load_order_products(spark, f"{folder}/order_detail.parquet")
    rated = readers.rename_option(readers.scan_reviews(spark, f"{folder}/reviews.parquet"))
    gate = {"min_days_per_review": 1.0, "min_reviews_exclusive": 4}
    got = {name: df.cache() for name, df in versions.fact_versions(order_lines, rated, "RP", *gate.values()).items()}
    build = {"slot": facts.slot_fact, "option": facts.option_fact, "product": facts.product_fact}
    for month in MONTHS:
        arrived = order_lines.where(F.format_string("%04d-%02d", "year", "month") <= month)
        known = rated.where(F.col("year_month") <= month)
        for name, fact in build.items():
            want = rows_of(fact(arrived, known, "RP", **(gate if name == "product" else {})))
            valid = got[name].where((F.col("valid_from") <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") > month)))
            assert valid.count() == len(want)
            assert rows_of(valid) == want, (name, month)
    for name, df in got.items():
        assert df.count()
        measures = [c for c in df.columns if c.startswith(("n_", "score_")) and c != "score_option"]
        keys = [c for c in df.columns if c not in (*measures, "valid_from", "valid_to")]
        later = df.select(*keys, *measures, F.col("valid_from").alias("valid_to"))
        assert df.join(later, [*keys, *measures, "valid_to"]).isEmpty(), f"{name}: a version goes on unchanged"
