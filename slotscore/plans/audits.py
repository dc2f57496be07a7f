"""Checks of what the facts are built from and of what is stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.config import PRODUCT_LINE_TYPE
from slotscore.schemas import SCORES

ACCEPTED = "accepted"


def fact_drift(stored: DataFrame, rebuilt: DataFrame, keys: Sequence[str], total: str, fact_table: str) -> DataFrame:
    """Per month, how a stored fact differs from the one rebuilt from all history.

    Stored rows count negatively in a sum per key over both sides, so a key
    agrees when every measure's sum is zero.  Returns fact_table, month, the
    numbers of keys that are the same, changed, missing from the stored fact or
    stale in it, and both sides' sums of ``total``.
    """
    measures = [c for c in rebuilt.columns if c not in (*keys, "app")]
    sides = [
        side.select(*keys, F.lit(sign).alias("_side"), *[(F.col(m) * sign).alias(m) for m in measures])
        for side, sign in ((stored, -1), (rebuilt, 1))
    ]
    is_stored, is_rebuilt = F.col("_side") < 0, F.col("_side") > 0
    changed = F.lit(False)
    for m in measures:
        changed = changed | (F.sum(m) != 0)
    by_key = sides[0].union(sides[1]).groupBy(*keys).agg(
        F.max(is_stored).alias("_stored"),
        F.max(is_rebuilt).alias("_rebuilt"),
        changed.alias("_changed"),
        F.coalesce(-F.sum(F.when(is_stored, F.col(total))), F.lit(0)).alias("stored_total"),
        F.coalesce(F.sum(F.when(is_rebuilt, F.col(total))), F.lit(0)).alias("rebuilt_total"),
    )
    both = F.col("_stored") & F.col("_rebuilt")
    return by_key.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count_if(both & ~F.col("_changed")).alias("n_same"),
        F.count_if(both & F.col("_changed")).alias("n_changed"),
        F.count_if(~F.col("_stored")).alias("n_missing"),
        F.count_if(~F.col("_rebuilt")).alias("n_stale"),
        F.sum("stored_total").alias("stored_total"),
        F.sum("rebuilt_total").alias("rebuilt_total"),
    ).select(F.lit(fact_table).alias("fact_table"), "*")


def _line_reason() -> Column:
    """Why an order line can't count in the slot fact: the first that applies."""
    missing = {
        "no order id": ["order_id"],
        "no order time": ["created_datetime"],
        "no branch": ["branch_id", "branch_name"],
        "no brand": ["brand_id", "brand_name"],
    }
    reason = F.when(~F.col("type").eqNullSafe(PRODUCT_LINE_TYPE), "other type")
    for name, columns in missing.items():
        for column in columns:
            reason = reason.when(F.col(column).isNull(), name)
    return reason.otherwise(ACCEPTED)


def explain_sources(lines: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both inputs with ``reason``: why the slot fact can't count a row, or
    'accepted'.  A review needs an accepted line of its order, and stars."""
    explained = lines.withColumn("reason", _line_reason())
    known = explained.where(F.col("reason") == ACCEPTED).select(F.col("order_id").alias("_known")).distinct()
    no_stars = F.lit(True)
    for s in SCORES:
        no_stars = no_stars & (F.coalesce(s, F.lit(0)) == 0)
    reason = (
        F.when(F.col("order_id").isNull(), "no order id")
        .when(F.col("_known").isNull(), "unknown order")
        .when(no_stars, "no stars")
        .otherwise(ACCEPTED)
    )
    matched = reviews.join(known, F.col("order_id") == F.col("_known"), "left")
    return explained, matched.withColumn("reason", reason).drop("_known")


def audit_sources(lines: DataFrame, reviews: DataFrame, quarantine: str) -> DataFrame:
    """Rows and distinct orders of each source per reason.

    Every row that isn't accepted is written with its reason to the new folders
    ``<quarantine>/order_detail`` and ``<quarantine>/reviews``.
    """
    counts = []
    for source, rows in zip(("order_detail", "reviews"), explain_sources(lines, reviews), strict=True):
        rows.where(F.col("reason") != ACCEPTED).write.parquet(f"{quarantine.rstrip('/')}/{source}")
        # Rows per order first, so that no task holds all orders of a reason.
        orders = rows.groupBy("reason", "order_id").agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(
            orders.groupBy("reason")
            .agg(F.sum("n_rows").alias("n_rows"), F.count("order_id").alias("n_orders"))
            .select(F.lit(source).alias("source"), "*")
        )
    return counts[0].union(counts[1])
