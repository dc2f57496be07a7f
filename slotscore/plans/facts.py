"""Builders of the slot, option and product facts.

Each fact counts distinct rows of (order, keys[, extra], stars) taken from
the left join of product lines with reviews on the order id.  Because the
fact only ever sees distinct rows at its grain, the builders de-duplicate
each side of the join at that grain first; the join of two distinct sides on
the order id is then already distinct, and the line-by-review fan-out of the
raw join is never materialised:

* lines are narrowed to (order_id, compact keys[, product_name]) with rows
  holding a null key dropped up front (they could never form a group),
* reviews are narrowed to (order_id[, score_option], stars),
* the two are joined on order_id and aggregated per compact key.

Compact keys are (branch_id, branch_name, brand_id, brand_name, date,
country, slot_code); slot_code (0-9) stands for the five slot and weekend
columns and is expanded to the full labels only on the aggregated rows.

Scale notes.  Every step is a built-in operator inside whole-stage codegen;
no Python runs per row.  De-duplication and aggregation run in two phases,
so a hot branch (or a hot product in the gate) is pre-aggregated in every
task before the shuffle.  The order-id join is left to adaptive execution:
broadcast when the measured side is small, sort-merge otherwise, with
skewed order ids (including null ids of unmatched lines) split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.config import GATE_MIN_DAYS_PER_REVIEW, GATE_MIN_REVIEWS_EXCLUSIVE
from slotscore.functions.scalars import score_total
from slotscore.functions.timeslots import decorate_keys, order_date, slot_code
from slotscore.operators.aggregates import (
    agg_orders_and_scores,
    agg_scores_by_option,
    agg_scores_by_product,
)
from slotscore.operators.grain import none_null
from slotscore.operators.product_gate import gate_products
from slotscore.schemas import (
    OPTION_FACT_SCHEMA,
    PRODUCT_FACT_SCHEMA,
    SCORES,
    SLOT_FACT_SCHEMA,
)

COMPACT_KEYS = (
    "branch_id",
    "branch_name",
    "brand_id",
    "brand_name",
    "date",
    "country",
    "slot_code",
)


def line_grain(lines: DataFrame, extra: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Product lines as (order_id, compact keys, extra, carry), null keys dropped.

    ``extra`` columns are group keys that must not be null; ``carry`` columns
    (for example the scope's app tag) ride along unchanged.
    """
    grain = lines.select(
        "order_id",
        "branch_id",
        "branch_name",
        "brand_id",
        "brand_name",
        order_date("created_datetime").alias("date"),
        "country",
        slot_code("created_datetime").alias("slot_code"),
        *extra,
        *carry,
    )
    return grain.where(none_null([*COMPACT_KEYS, *extra]))


def review_grain(reviews: DataFrame, extra: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Distinct (order_id, extra, carry, stars) of reviews that can match a line."""
    return (
        reviews.select("order_id", *extra, *carry, *SCORES)
        .where(none_null(["order_id", *extra]))
        .distinct()
    )


def _finish(agg: DataFrame, schema, app: Column) -> DataFrame:
    """Expand compact keys, add totals and the app tag, order as declared."""
    out = decorate_keys(agg)
    if "score_n_orders" in schema.fieldNames():
        out = out.withColumn("score_n_orders", score_total())
    if "n_reviews" in schema.fieldNames() and "n_reviews" not in out.columns:
        out = out.withColumn("n_reviews", score_total())
    out = out.withColumn("app", app)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _app_value(app_tag: str | None, group_app: bool) -> Column:
    return F.col("app_tag") if group_app else F.lit(app_tag)


def _match(match_on: Sequence[str]) -> list[str]:
    return [c for c in match_on if c != "order_id"]


def slot_grain(
    lines: DataFrame,
    reviews: DataFrame,
    *,
    match_on: Sequence[str] = ("order_id",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Distinct (order_id, compact keys, stars) rows of the slot fact, null
    keys dropped.  An unreviewed order keeps one row with null stars."""
    lines_k = line_grain(lines, carry=carry).distinct()
    reviews_s = review_grain(reviews, carry=_match(match_on))
    return lines_k.join(reviews_s, on=list(match_on), how="left")


def option_grain(
    lines: DataFrame,
    reviews: DataFrame,
    *,
    match_on: Sequence[str] = ("order_id",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Distinct (order_id, compact keys, score_option, stars) rows.

    Unreviewed lines and untagged reviews have a null reason and never form
    a group, so this is an inner join of lines with tagged reviews.
    """
    lines_k = line_grain(lines, carry=carry).distinct()
    reviews_o = review_grain(reviews, extra=("score_option",), carry=_match(match_on))
    return lines_k.join(reviews_o, on=list(match_on), how="inner")


def product_grain(
    lines: DataFrame,
    reviews: DataFrame,
    *,
    match_on: Sequence[str] = ("order_id",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Distinct (order_id, compact keys, product_name, stars) rows.

    Both sides are distinct before the join, so its output is distinct and
    the aggregation after it is free to re-partition: adaptive execution can
    then split a skewed order key (for example many lines without an order
    id) across tasks.
    """
    lines_p = line_grain(lines, extra=("product_name",), carry=carry).distinct()
    reviews_s = review_grain(reviews, carry=_match(match_on))
    return lines_p.join(reviews_s, on=list(match_on), how="left")


def slot_fact(
    lines: DataFrame,
    reviews: DataFrame,
    app_tag: str | None = "RP",
    *,
    match_on: Sequence[str] = ("order_id",),
    group_app: bool = False,
) -> DataFrame:
    """Orders and star counts per branch, brand, date and slot.

    n_orders counts distinct (order, stars) rows with an order id, so an order
    rated twice with different stars counts twice; unreviewed groups give
    zero stars.  With ``group_app`` the lines carry an ``app_tag`` column
    and each tag forms its own groups.
    """
    carry = ("app_tag",) if group_app else ()
    grain = slot_grain(lines, reviews, match_on=match_on, carry=carry)
    agg = agg_orders_and_scores(grain, keys=[*COMPACT_KEYS, *carry])
    return _finish(agg, SLOT_FACT_SCHEMA, _app_value(app_tag, group_app))


def option_fact(
    lines: DataFrame,
    reviews: DataFrame,
    app_tag: str | None = "RP",
    *,
    match_on: Sequence[str] = ("order_id",),
    group_app: bool = False,
) -> DataFrame:
    """Review rows and star counts per slot group and recoded review reason."""
    carry = ("app_tag",) if group_app else ()
    grain = option_grain(lines, reviews, match_on=match_on, carry=carry)
    agg = agg_scores_by_option(grain, keys=[*COMPACT_KEYS, *carry])
    return _finish(agg, OPTION_FACT_SCHEMA, _app_value(app_tag, group_app))


def product_rows(
    lines: DataFrame,
    reviews: DataFrame,
    *,
    match_on: Sequence[str] = ("order_id",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Star counts and n_reviews per compact slot group and product, before
    the gate.  An order's rating counts once per distinct product in it."""
    grain = product_grain(lines, reviews, match_on=match_on, carry=carry)
    agg = agg_scores_by_product(grain, keys=[*COMPACT_KEYS, *carry])
    return agg.withColumn("n_reviews", score_total())


def product_fact(
    lines: DataFrame,
    reviews: DataFrame,
    app_tag: str | None = "RP",
    *,
    min_days_per_review: float = GATE_MIN_DAYS_PER_REVIEW,
    min_reviews_exclusive: int = GATE_MIN_REVIEWS_EXCLUSIVE,
    match_on: Sequence[str] = ("order_id",),
    group_app: bool = False,
) -> DataFrame:
    """Star counts per slot group and product, for products passing the gate.

    The gate statistics pool every row of a product name in the loaded
    period, zero-review rows included.  With ``group_app`` each app tag is
    gated on its own rows.
    """
    carry = ("app_tag",) if group_app else ()
    rows = product_rows(lines, reviews, match_on=match_on, carry=carry)
    key = ("country", "app_tag", "product_name") if group_app else ("product_name",)
    gated = gate_products(rows, min_days_per_review, min_reviews_exclusive, key)
    return _finish(gated, PRODUCT_FACT_SCHEMA, _app_value(app_tag, group_app))


