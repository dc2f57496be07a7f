"""The product gate: keep only sparsely reviewed products.

Per product name, pooled over branches and brands, the gate compares the
days between its first and last sale date with its number of reviews.  A
product passes with more than ``min_reviews_exclusive`` reviews and at least
``min_days_per_review`` days per review; densely reviewed products are
removed.

The statistics are an aggregation by product name (partial per task, so a
product sold everywhere is not one task's work) joined or semi-joined back
to the fact rows; Spark's adaptive execution broadcasts the product list
when its measured size is small and otherwise splits skewed join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscore.config import GATE_MIN_DAYS_PER_REVIEW, GATE_MIN_REVIEWS_EXCLUSIVE
from slotscore.functions.scalars import review_coeff
from slotscore.operators.joins import semi_join_products

PRODUCT_KEY = ("product_name",)


def agg_product_stats(product_rows: DataFrame, key=PRODUCT_KEY) -> DataFrame:
    """product_name, total n_reviews and days_product (last minus first date).

    ``key`` names the columns that identify a product; a run over several
    scopes adds the scope columns so that each scope is gated on its own.
    """
    return product_rows.groupBy(*key).agg(
        F.sum("n_reviews").cast("bigint").alias("n_reviews"),
        F.datediff(F.max("date"), F.min("date")).alias("days_product"),
    )


def window_product_span(product_rows: DataFrame) -> DataFrame:
    """Each product row with its product's days_product attached.

    Equivalent to a window partitioned by product name, but computed as an
    aggregation joined back, so the work for a product sold by every brand is
    spread over many tasks.
    """
    spans = product_rows.groupBy("product_name").agg(
        F.datediff(F.max("date"), F.min("date")).alias("days_product")
    )
    return product_rows.join(spans, on="product_name", how="inner").select(
        *product_rows.columns, "days_product"
    )


def add_review_coeff(stats: DataFrame) -> DataFrame:
    """coeff = days_product / n_reviews as double; null without reviews."""
    return stats.withColumn("coeff", review_coeff(F.col("days_product"), F.col("n_reviews")))


def filter_product_gate(
    coeffs: DataFrame,
    min_days_per_review: float = GATE_MIN_DAYS_PER_REVIEW,
    min_reviews_exclusive: int = GATE_MIN_REVIEWS_EXCLUSIVE,
) -> DataFrame:
    """Products with coeff >= min_days_per_review and n_reviews > min_reviews_exclusive."""
    return coeffs.where(
        (F.col("coeff") >= F.lit(float(min_days_per_review)))
        & (F.col("n_reviews") > F.lit(int(min_reviews_exclusive)))
    )


def gate_products(
    product_rows: DataFrame,
    min_days_per_review: float = GATE_MIN_DAYS_PER_REVIEW,
    min_reviews_exclusive: int = GATE_MIN_REVIEWS_EXCLUSIVE,
    key=PRODUCT_KEY,
) -> DataFrame:
    """Rows of the products that pass the gate, zero-review rows included."""
    passing = filter_product_gate(
        add_review_coeff(agg_product_stats(product_rows, key)), min_days_per_review, min_reviews_exclusive
    )
    return semi_join_products(product_rows, passing, key)
