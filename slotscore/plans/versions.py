"""Facts as each monthly run would have stored them, as versions with their
months of validity.

A row of the facts' inputs counts from the month in which it arrived.  An order
without reviews counts once; its first review takes that row back, and each
distinct star vector counts from its own month.  These dated changes, summed
up per group and month, give every run's fact at once, without a run per month.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotscore.config import GATE_MIN_DAYS_PER_REVIEW, GATE_MIN_REVIEWS_EXCLUSIVE
from slotscore.functions.scalars import review_coeff, score_total
from slotscore.functions.timeslots import decorate_keys
from slotscore.plans.facts import COMPACT_KEYS, line_grain
from slotscore.schemas import OPTION_FACT_SCHEMA, PRODUCT_FACT_SCHEMA, SCORES, SLOT_FACT_SCHEMA

VALIDITY = ("valid_from", "valid_to")
COUNTS = ("n_orders", *SCORES)


def _arrived_lines(lines: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    """Distinct lines at the fact's grain with the month of their first arrival."""
    month = F.format_string("%04d-%02d", "year", "month").alias("arrived")
    grain = line_grain(lines.withColumn("arrived", month), extra=extra, carry=("arrived",))
    return grain.groupBy("order_id", *COMPACT_KEYS, *extra).agg(F.min("arrived").alias("arrived"))


def _arrived_reviews(reviews: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    """Per order the distinct reviews at the fact's grain, each with the month
    of its first arrival."""
    rows = reviews.where("order_id is not null").groupBy("order_id", *extra, *SCORES).agg(F.min("year_month").alias("month"))
    stars = [F.coalesce(s, F.lit(0)).alias(s) for s in SCORES]
    return rows.groupBy("order_id").agg(F.collect_list(F.struct("month", *extra, *stars)).alias("reviews"))


def _change(month: Column, sign: int, review: Column | None = None) -> Column:
    counts = [(F.lit(0) if review is None else review[s]).cast("long").alias(s) for s in SCORES]
    counted = F.when(F.col("order_id").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("n_orders")
    return F.struct(month.alias("month"), counted, *counts)


def _changes(lines: DataFrame, reviews: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Dated changes of a fact that also counts orders without reviews."""
    joined = _arrived_lines(lines, extra).join(_arrived_reviews(reviews, ()), "order_id", "left")
    first_review = F.greatest("arrived", F.array_min(F.transform("reviews", lambda r: r["month"])))
    reviewed = F.concat(
        F.array(_change(first_review, -1)),
        F.transform("reviews", lambda r: _change(F.greatest("arrived", r["month"]), 1, r)),
    )
    first = F.array(_change(F.col("arrived"), 1))
    every = F.when(F.col("reviews").isNull(), first).otherwise(F.concat(first, reviewed))
    return joined.select(*COMPACT_KEYS, *extra, "order_id", F.inline(every))


def _option_changes(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Dated changes of the option fact, which counts reviews with a reason."""
    tagged = _arrived_reviews(reviews.where("score_option is not null"), ("score_option",))
    joined = _arrived_lines(lines, ()).join(tagged, "order_id").select("*", F.explode("reviews").alias("r"))
    counts = [F.col(f"r.{s}").alias(s) for s in SCORES]
    month = F.greatest("arrived", "r.month").alias("month")
    return joined.select(*COMPACT_KEYS, "r.score_option", month, F.lit(1).cast("long").alias("n_orders"), *counts)


def _versions(changes: DataFrame, keys: tuple[str, ...], counts: tuple[str, ...] = COUNTS) -> DataFrame:
    """Running totals per group, one row for each stretch of equal totals."""
    monthly = changes.groupBy(*keys, "month").agg(*[F.sum(c).alias(c) for c in counts])
    order = Window.partitionBy(*keys).orderBy("month")
    totals = monthly.select(
        *keys,
        F.col("month").alias("valid_from"),
        # The first month starts a version even if its totals are all zero.
        ((F.row_number().over(order) == 1) | F.greatest(*[F.abs(c) for c in counts]).cast("boolean")).alias("_new"),
        *[F.sum(c).over(order).alias(c) for c in counts],
    )
    following = Window.partitionBy(*keys).orderBy("valid_from")
    return totals.where("_new").drop("_new").withColumn("valid_to", F.lead("valid_from").over(following))


def _passing_times(rows: DataFrame, min_days: float, min_reviews: int) -> DataFrame:
    """The stretches of runs in which each product passes the gate."""
    monthly = rows.groupBy("product_name", "month").agg(
        sum((F.sum(s) for s in SCORES), F.lit(0)).alias("n"),
        F.min("date").alias("low"),
        F.max("date").alias("high"),
    )
    order = Window.partitionBy("product_name").orderBy("month")
    n_reviews = F.sum("n").over(order)
    days = F.datediff(F.max("high").over(order), F.min("low").over(order))
    passes = F.coalesce((review_coeff(days, n_reviews) >= min_days) & (n_reviews > min_reviews), F.lit(False))
    told = monthly.select("product_name", "month", passes.alias("passes"))
    turns = told.withColumn("_before", F.lag("passes").over(order)).where("not passes <=> _before").drop("_before")
    return turns.withColumn("until", F.lead("month").over(order)).where("passes").drop("passes")


def _product_versions(lines: DataFrame, reviews: DataFrame, min_days: float, min_reviews: int) -> DataFrame:
    """Versions of product rows while their product passes the gate of the run."""
    changes = _changes(lines, reviews, ("product_name",))
    versions = _versions(changes, (*COMPACT_KEYS, "product_name"), SCORES)
    passing = _passing_times(changes, min_days, min_reviews)
    never = F.lit("9999-99")
    until = F.least(F.coalesce("valid_to", never), F.coalesce("until", never))
    start = F.greatest("valid_from", "month")
    met = versions.join(passing, "product_name").withColumns({"_from": start, "_to": until}).where("_from < _to")
    return met.withColumns({"valid_from": F.col("_from"), "valid_to": F.nullif("_to", never)})


def fact_versions(
    lines: DataFrame,
    reviews: DataFrame,
    app_tag: str,
    min_days_per_review: float = GATE_MIN_DAYS_PER_REVIEW,
    min_reviews_exclusive: int = GATE_MIN_REVIEWS_EXCLUSIVE,
) -> Mapping[str, DataFrame]:
    """The versions of the slot, option and product facts of one scope.

    ``lines`` are product lines with their load ``year`` and ``month``,
    ``reviews`` have ``score_option`` and ``year_month``.  Each result has the
    fact's columns, ``valid_from`` (the first monthly run that stores the row
    so) and ``valid_to`` (the first run that no longer does, or null).
    """
    built = {
        "slot": (_versions(_changes(lines, reviews), COMPACT_KEYS), SLOT_FACT_SCHEMA),
        "option": (_versions(_option_changes(lines, reviews), (*COMPACT_KEYS, "score_option")), OPTION_FACT_SCHEMA),
        "product": (_product_versions(lines, reviews, min_days_per_review, min_reviews_exclusive), PRODUCT_FACT_SCHEMA),
    }
    totals = {
        "slot": {"score_n_orders": score_total()},
        "option": {"n_reviews": F.col("n_orders")},
        "product": {"n_reviews": score_total()},
    }
    out = {}
    for name, (rows, schema) in built.items():
        named = decorate_keys(rows).withColumns({**totals[name], "app": F.lit(app_tag)})
        out[name] = named.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *VALIDITY)
    return out
