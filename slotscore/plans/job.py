"""The facts job: load, build the three facts, save each to its table.

History mode rebuilds the facts over all dates and replaces the run's scope
(country and app tag) in each table.  Incremental mode rebuilds them over
the window of ``as_of`` and refreshes each table from that fact's own
earliest date, within the scope.  Before any write the job fails when a scan
is empty or a loaded product line has no order time; any failed write fails
the job.  Saves are staged and idempotent, so re-running a stopped run ends
with the same tables as one clean run.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscore import config
from slotscore.functions.timeslots import order_date
from slotscore.plans import facts
from slotscore.schemas import (
    OPTION_FACT_SCHEMA,
    PRODUCT_FACT_SCHEMA,
    RUN_SUMMARY_SCHEMA,
    SCORES,
    SLOT_FACT_SCHEMA,
)
from slotscore.sinks.parquet_table import ParquetFactTable
from slotscore.sources import readers

FACT_ORDER = ("slot", "option", "product")

FACT_TABLE_NAMES = {
    "slot": config.SLOT_FACT_TABLE,
    "option": config.OPTION_FACT_TABLE,
    "product": config.PRODUCT_FACT_TABLE,
}

FACT_SCHEMAS = {
    "slot": SLOT_FACT_SCHEMA,
    "option": OPTION_FACT_SCHEMA,
    "product": PRODUCT_FACT_SCHEMA,
}

# Measure summed into a run summary's ``total``.
FACT_TOTALS = {"slot": "n_orders", "option": "n_reviews", "product": "n_reviews"}


@dataclass(frozen=True)
class JobInputs:
    """Locations of the job's two input datasets."""

    order_detail: str
    reviews: str


def load_inputs(spark: SparkSession, inputs: JobInputs, params: config.RunParams) -> tuple[DataFrame, DataFrame]:
    """Product lines and reviews of the run, validated before anything is written."""
    as_of = None if params.history else params.run_date
    lines = readers.load_order_products(
        spark, inputs.order_detail, params.country, params.app, history=params.history, as_of=as_of
    )
    reviews = readers.load_reviews(
        spark, inputs.reviews, params.country, params.review_app, history=params.history, as_of=as_of
    )
    readers.fail_on_null_order_time(lines)
    return lines, reviews


def build_facts(lines: DataFrame, reviews: DataFrame, params: config.RunParams) -> dict[str, DataFrame]:
    """The three facts of one scope, lazily."""
    tag = params.app_tag
    return {
        "slot": facts.slot_fact(lines, reviews, tag),
        "option": facts.option_fact(lines, reviews, tag),
        "product": facts.product_fact(
            lines,
            reviews,
            tag,
            min_days_per_review=params.min_days_per_review,
            min_reviews_exclusive=params.min_reviews_exclusive,
        ),
    }


def summarize(name: str, written: DataFrame) -> tuple:
    """(fact_table, rows_written, total, first_date, last_date) of a saved batch."""
    row = written.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(FACT_TOTALS[name]).alias("total"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    ).first()
    return (FACT_TABLE_NAMES[name], row["rows"], row["total"] or 0, row["first"], row["last"])


def summarize_stored(spark: SparkSession, tables: Mapping[str, str], scope: Mapping[str, str]) -> DataFrame:
    """Per fact table: number, total measure, stars and dates of the rows
    stored for ``scope``; 0 and null dates if there are none."""
    out = None
    for name in FACT_ORDER:
        stored = ParquetFactTable(spark, tables[name], FACT_SCHEMAS[name]).read()
        stored = stored.where((F.col("country") == scope["country"]) & (F.col("app") == scope["app"]))
        stars = sum((F.coalesce(F.sum(s), F.lit(0)) for s in SCORES), F.lit(0))
        one = stored.agg(
            F.lit(FACT_TABLE_NAMES[name]).alias("fact_table"),
            F.count(F.lit(1)).alias("rows_written"),
            F.coalesce(F.sum(FACT_TOTALS[name]), F.lit(0)).alias("total"),
            stars.cast("bigint").alias("n_stars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def save_fact(
    table: ParquetFactTable, name: str, batch: DataFrame, params: config.RunParams, scope: Mapping[str, str] | None
) -> tuple:
    """Save one fact as the run mode says and summarise what was written."""
    if params.history:
        written = table.replace(batch, scope)
    else:
        written = table.refresh_from_date(batch, scope)
    return summarize(name, written)


def run_facts_job(
    spark: SparkSession,
    inputs: JobInputs,
    tables: Mapping[str, str],
    params: config.RunParams,
    *,
    only: Iterable[str] | None = None,
    scoped: bool = True,
) -> DataFrame:
    """Run the job for one country and app; returns one summary row per fact.

    ``tables`` maps 'slot', 'option' and 'product' to table locations.
    ``only`` limits the run to some facts, in the job's order.  With
    ``scoped=False`` the saves act on whole tables, every country and app.
    """
    wanted = [n for n in FACT_ORDER if only is None or n in set(only)]
    lines, reviews = load_inputs(spark, inputs, params)
    built = build_facts(lines, reviews, params)
    scope = {"country": params.country, "app": params.app_tag} if scoped else None
    rows = []
    for name in wanted:
        table = ParquetFactTable(spark, tables[name], FACT_SCHEMAS[name])
        rows.append(save_fact(table, name, built[name], params, scope))
    return spark.createDataFrame(rows, RUN_SUMMARY_SCHEMA)


# ---------------------------------------------------------- late reviews


def late_order_days(lines: DataFrame, recent_reviews: DataFrame, window_start: dt.date) -> list[dt.date]:
    """Order dates before the incremental window whose orders have a review
    in it: at most one per calendar day."""
    day = order_date("created_datetime").alias("date")
    reviewed = recent_reviews.select("order_id").distinct()
    early = lines.select("order_id", day).where(F.col("date") < F.lit(window_start))
    return [r["date"] for r in early.join(reviewed, "order_id", "left_semi").select("date").distinct().collect()]


def run_late_reviews(spark: SparkSession, inputs: JobInputs, tables: Mapping[str, str], params: config.RunParams) -> list[dt.date]:
    """Bring ratings that arrived in the incremental window into the stored
    facts of earlier orders, which the incremental run leaves alone.

    Each table's rows of the days in question are rebuilt from all history and
    replaced within the run's scope.  Returns these days.  As every save can
    be repeated, a stopped run is made good by running it again.
    """
    lines, reviews = load_inputs(spark, inputs, dataclasses.replace(params, history=True))
    recent = readers.load_reviews(
        spark, inputs.reviews, params.country, params.review_app, history=False, as_of=params.run_date
    )
    days = late_order_days(lines, recent, config.previous_month_start(params.run_date))
    if not days:
        return []
    # A slot or option group has one date, so lines of other days don't matter
    # to it; the product gate looks at all of them.
    built = build_facts(lines.where(order_date("created_datetime").isin(*days)), reviews, params)
    built["product"] = build_facts(lines, reviews, params)["product"].where(F.col("date").isin(*days))
    scope = {"country": params.country, "app": params.app_tag}
    for name in FACT_ORDER:
        ParquetFactTable(spark, tables[name], FACT_SCHEMAS[name]).replace_days(built[name], days, scope)
    return sorted(days)


# ------------------------------------------------------------ all scopes


def load_all_scopes(spark: SparkSession, inputs: JobInputs, review_app: str = config.DEFAULT_REVIEW_APP):
    """Product lines of every country and app, tagged, and the reviews of
    ``review_app`` of every country, for a history run over all scopes, with
    the (country, app tag) of each scope.  Fails if any scope would fail when
    run alone."""
    every = readers.read_order_detail(spark, inputs.order_detail)
    reviews = readers.read_reviews(spark, inputs.reviews).where(F.col("app") == F.lit(review_app))
    is_product = F.coalesce(F.col("type") == F.lit(config.PRODUCT_LINE_TYPE), F.lit(False))
    # One pass over each table; a row per country and app comes back.
    found = every.groupBy("country", "app").agg(
        F.count_if(is_product).alias("products"),
        F.count_if(is_product & F.col("created_datetime").isNull()).alias("without_time"),
    )
    found = {(r["country"], r["app"]): r for r in found.collect()}
    reviewed = {r["country"] for r in reviews.select("country").distinct().collect()}
    scopes = {scope for scope, r in found.items() if r["products"]}
    if not scopes:
        raise readers.EmptyScanError("product lines: the scan found no rows")
    if not reviewed:
        raise readers.EmptyScanError("reviews: the scan found no rows")
    tags = dict(config.APP_CODES.values())
    if any(app not in tags for _, app in scopes):
        raise ValueError("order lines of an unknown app")
    if any(r["without_time"] for r in found.values()):
        raise ValueError("a loaded product line has a null created_datetime")
    if missing := sorted(set(found) - scopes):
        raise ValueError(f"no product lines for {missing}")
    if missing := sorted({country for country, _ in scopes} - reviewed):
        raise ValueError(f"no reviews for {missing}")
    tag = F.create_map(*[F.lit(x) for pair in tags.items() for x in pair])[F.col("app")]
    lines = readers.filter_product_lines(every).withColumn("app_tag", tag)
    reviews = readers.rename_option(readers.recode_options(reviews))
    return lines, reviews, [(country, tags[app]) for country, app in scopes]


def build_all_scope_facts(lines: DataFrame, reviews: DataFrame, params: config.RunParams) -> dict[str, DataFrame]:
    """The three facts of every (country, app) scope in one pass: lines meet
    reviews of their own country, and each scope is gated on its own rows."""
    kw = {"match_on": ("order_id", "country"), "group_app": True}
    return {
        "slot": facts.slot_fact(lines, reviews, None, **kw),
        "option": facts.option_fact(lines, reviews, None, **kw),
        "product": facts.product_fact(
            lines,
            reviews,
            None,
            min_days_per_review=params.min_days_per_review,
            min_reviews_exclusive=params.min_reviews_exclusive,
            **kw,
        ),
    }


def run_all_scopes(
    spark: SparkSession, inputs: JobInputs, tables: Mapping[str, str], params: config.RunParams | None = None
) -> dict[str, DataFrame]:
    """History run for every (country, app) of the order lines.

    The facts of all scopes are computed in one pass and staged once per
    table; each scope then replaces only its own rows.  Returns the saved
    facts, app set to each scope's tag.
    """
    params = params or config.RunParams()
    lines, reviews, scopes = load_all_scopes(spark, inputs, params.review_app)
    built = build_all_scope_facts(lines, reviews, params)
    out = {}
    for name in FACT_ORDER:
        table = ParquetFactTable(spark, tables[name], FACT_SCHEMAS[name])
        out[name] = table.replace_scopes(built[name], scopes)
    return out
