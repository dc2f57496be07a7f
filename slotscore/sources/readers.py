"""Scans of the order-line and review datasets, and the job's two loaders.

Both datasets are Parquet, either flat files or directories partitioned as
``key=value`` folders (order lines by country/app/year/month/day, reviews by
country/app/year_month).  They are read with declared schemas, and every scope
and window condition is a plain column predicate, so Spark prunes partition
folders or skips row groups by statistics, and reads only the columns that
the plan uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscore.config import PRODUCT_LINE_TYPE, previous_month_start, resolve_app, window_months
from slotscore.functions.scalars import recode_option
from slotscore.schemas import (
    ORDER_DETAIL_SCHEMA,
    REVIEW_DATA_COLUMNS,
    REVIEWS_SCHEMA,
    SCORES,
    TOPPING_COLUMNS,
)


class EmptyScanError(RuntimeError):
    """A scan that must find rows found none."""


def read_order_detail(spark: SparkSession, path: str) -> DataFrame:
    """All order lines, with the declared order-line schema."""
    return spark.read.schema(ORDER_DETAIL_SCHEMA).parquet(path)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """All review rows, with the declared review schema."""
    return spark.read.schema(REVIEWS_SCHEMA).parquet(path)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no row.  Costs one short job that stops at the first row."""
    if df.isEmpty():
        raise EmptyScanError(f"{what}: the scan found no rows")
    return df


def reviews_in_scope(country: str, review_app: str) -> Column:
    return (F.col("country") == F.lit(country)) & (F.col("app") == F.lit(review_app))


def reviews_in_window(as_of: dt.date) -> Column:
    """Review months of the window: the month of ``as_of`` and the one before."""
    return F.col("year_month").isin(*window_months(as_of))


def orders_in_scope(country: str, line_app: str) -> Column:
    return (F.col("country") == F.lit(country)) & (F.col("app") == F.lit(line_app))


def orders_loaded_since(start: dt.date) -> Column:
    """Load date (year, month, day) on or after ``start``, with no upper bound.

    Written as integer comparisons so that it prunes partition folders and
    pushes down into Parquet row-group statistics alike.
    """
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    return (
        (y > start.year)
        | ((y == start.year) & (m > start.month))
        | ((y == start.year) & (m == start.month) & (d >= start.day))
    )


def scan_reviews(
    spark: SparkSession,
    path: str,
    country: str = "AR",
    review_app: str = "RP",
    *,
    history: bool = True,
    as_of: dt.date | None = None,
    require: bool = True,
) -> DataFrame:
    """Review rows of one country and review source: all months, or only the
    current and previous month of ``as_of``.  All columns as stored."""
    df = read_reviews(spark, path).where(reviews_in_scope(country.upper(), review_app))
    if not history:
        df = df.where(reviews_in_window(as_of or dt.date.today()))
    return require_rows(df, "reviews") if require else df


def scan_orders(
    spark: SparkSession,
    path: str,
    country: str = "AR",
    app: str = "RP",
    *,
    history: bool = True,
    as_of: dt.date | None = None,
    require: bool = True,
) -> DataFrame:
    """Order lines of one country and ordering app, of any type: all dates, or
    those loaded since the first day of the month before ``as_of``.

    The app is a run code: 'RP' or 'RAPPI' select 'rappi' lines, 'PEYA' selects
    'peya'; other codes are rejected before anything is read.
    """
    line_app, _ = resolve_app(app)
    df = read_order_detail(spark, path).where(orders_in_scope(country.upper(), line_app))
    if not history:
        df = df.where(orders_loaded_since(previous_month_start(as_of or dt.date.today())))
    return require_rows(df, "order lines") if require else df


def project_reviews(reviews: DataFrame) -> DataFrame:
    """The ten review data columns, without the partition columns."""
    return reviews.select(*REVIEW_DATA_COLUMNS)


def recode_options(reviews: DataFrame) -> DataFrame:
    """Fold raw review reasons into their canonical labels, in place."""
    return reviews.withColumn("option", recode_option(F.col("option")))


def rename_option(reviews: DataFrame) -> DataFrame:
    """Expose ``option`` as the fact column ``score_option``, placed last."""
    others = [c for c in reviews.columns if c != "option"]
    return reviews.select(*others, F.col("option").alias("score_option"))


def filter_product_lines(lines: DataFrame) -> DataFrame:
    """Lines whose type is exactly 'product'."""
    return lines.where(F.col("type") == F.lit(PRODUCT_LINE_TYPE))


def drop_topping_columns(lines: DataFrame) -> DataFrame:
    """Order lines without the four topping columns."""
    return lines.drop(*TOPPING_COLUMNS)


def load_reviews(
    spark: SparkSession,
    path: str,
    country: str = "AR",
    review_app: str = "RP",
    *,
    history: bool = True,
    as_of: dt.date | None = None,
    require: bool = True,
) -> DataFrame:
    """The job's review input: scanned, projected, reasons recoded and exposed
    as ``score_option``.  Columns: order_id, reviewed_at, rating_type, score,
    score_1..score_5, score_option."""
    scanned = scan_reviews(
        spark, path, country, review_app, history=history, as_of=as_of, require=require
    )
    out = rename_option(recode_options(project_reviews(scanned)))
    return out.select("order_id", "reviewed_at", "rating_type", "score", *SCORES, "score_option")


def load_order_products(
    spark: SparkSession,
    path: str,
    country: str = "AR",
    app: str = "RP",
    *,
    history: bool = True,
    as_of: dt.date | None = None,
    require: bool = True,
) -> DataFrame:
    """The job's order input: product lines of one country and app, without
    the topping columns.  Fails when no product line is found."""
    lines = scan_orders(spark, path, country, app, history=history, as_of=as_of, require=False)
    products = drop_topping_columns(filter_product_lines(lines))
    return require_rows(products, "product lines") if require else products


def fail_on_null_order_time(products: DataFrame) -> None:
    """Raise when a loaded product line has no order time.

    Such a line cannot be placed in a slot; the job stops before writing
    rather than silently dropping it.  The null test is pushed into the
    Parquet scan, where row groups without nulls are skipped by statistics.
    """
    if not products.where(F.col("created_datetime").isNull()).isEmpty():
        raise ValueError("a loaded product line has a null created_datetime")
