"""Grouped counts and star histograms of the facts.

Every grouped sum of stars gives 0 for a group without reviews (``sum0``),
and order and review counts count rows with a non-null order_id.  Spark
aggregates in two phases (partial per task, final after the shuffle), so a
hot branch or product never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.functions.scalars import score_total
from slotscore.schemas import KEYS, SCORES


def sum0(c: str) -> Column:
    """Sum that is 0, not null, over a group of nulls."""
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("bigint").alias(c)


def star_sums() -> list[Column]:
    return [sum0(s) for s in SCORES]


def agg_scores_by_slot(grain: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Star histogram per slot group."""
    return grain.groupBy(*keys).agg(*star_sums())


def agg_orders_by_slot(grain: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows with a non-null order_id per slot group (not a distinct count)."""
    return grain.groupBy(*keys).agg(F.count("order_id").cast("bigint").alias("n_orders"))


def join_counts_scores(counts: DataFrame, scores: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Order counts and star sums side by side, matched on all keys."""
    return counts.join(scores, on=list(keys), how="left").select(*keys, "n_orders", *SCORES)


def agg_orders_and_scores(grain: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Order count and star histogram per group in one aggregation."""
    return grain.groupBy(*keys).agg(
        F.count("order_id").cast("bigint").alias("n_orders"), *star_sums()
    )


def add_score_total(df: DataFrame, name: str = "score_n_orders") -> DataFrame:
    """Sum of the five star counts, as bigint."""
    return df.withColumn(name, score_total())


def agg_scores_by_option(grain: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Review rows and star histogram per slot group and review reason."""
    return grain.groupBy(*keys, "score_option").agg(
        F.count("order_id").cast("bigint").alias("n_reviews"), *star_sums()
    )


def agg_scores_by_product(grain: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Star histogram per slot group and product name."""
    return grain.groupBy(*keys, "product_name").agg(*star_sums())
