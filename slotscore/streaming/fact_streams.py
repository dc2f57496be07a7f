"""Keep the slot, option and product facts current from streams of order
lines and reviews.

Lines and reviews may arrive in any order and batching; a review may come
before its order's lines or months after them.  Both inputs are read by one
streaming query.  Each of its micro-batches

1. keeps the scope's rows that arrived, narrowed to the columns that the fact
   needs, in a Parquet folder of its own beside the checkpoint;
2. finds the order dates they concern: those of the new lines, and those of
   earlier lines whose order got a review;
3. counts these days anew over all rows kept so far and upserts their groups
   into the fact table.

A group has one date, so the rows of other days never matter to it.  A counted
day is one de-duplication of each input and one join, shared with the facts of
a run, so a first micro-batch over all history costs about as much as such a
run, and nothing is held in memory between micro-batches.  A later one reads the order ids
of the kept lines to find the late reviews' days; trigger it every few minutes
rather than every second when the history is long.

Progress (source offsets and the kept rows) lives in the checkpoint folder, so
a stopped job resumes where it left off.  A repeated micro-batch overwrites its
own rows and counts the same totals, so no row is lost or counted twice.  The
product fact's gate depends on every row of a product, so the stream keeps the
pre-gate product rows and the gate is applied when the fact is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotscore import config
from slotscore.functions.scalars import recode_option, score_total
from slotscore.functions.timeslots import decorate_keys, order_date
from slotscore.operators.product_gate import gate_products
from slotscore.plans.facts import COMPACT_KEYS, option_grain, product_grain, slot_grain
from slotscore.schemas import (
    KEYS,
    OPTION_FACT_SCHEMA,
    ORDER_DETAIL_SCHEMA,
    PRODUCT_FACT_SCHEMA,
    REVIEWS_SCHEMA,
    SCORES,
    SLOT_FACT_SCHEMA,
)
from slotscore.sinks.parquet_table import ParquetFactTable

KINDS = ("slot", "option", "product")
FACT_SCHEMAS = {"slot": SLOT_FACT_SCHEMA, "option": OPTION_FACT_SCHEMA, "product": PRODUCT_FACT_SCHEMA}
EXTRA_KEY = {"slot": None, "option": "score_option", "product": "product_name"}
GRAINS = {"slot": slot_grain, "option": option_grain, "product": product_grain}
LINE_KEYS = ("branch_id", "branch_name", "brand_id", "brand_name")


def _extra(kind: str) -> list[str]:
    return [EXTRA_KEY[kind]] if EXTRA_KEY[kind] else []


# ----------------------------------------------------------- change rows


def _scoped_lines(lines: DataFrame, params: config.RunParams) -> DataFrame:
    return lines.where(
        (F.col("country") == F.lit(params.country))
        & (F.col("app") == F.lit(params.line_app))
        & (F.col("type") == F.lit(config.PRODUCT_LINE_TYPE))
    )


def _scoped_reviews(reviews: DataFrame, params: config.RunParams) -> DataFrame:
    return reviews.where(
        (F.col("country") == F.lit(params.country))
        & (F.col("app") == F.lit(params.review_app))
        & F.col("order_id").isNotNull()
    )


def change_rows(lines: DataFrame, reviews: DataFrame, kind: str, params: config.RunParams) -> DataFrame:
    """Contribution rows whose sums per group are the fact's counts: one for
    each distinct row at the fact's grain."""
    scoped = _scoped_reviews(reviews, params).withColumn("score_option", recode_option(F.col("option")))
    grain = GRAINS[kind](_scoped_lines(lines, params), scoped)
    return grain.select(
        *COMPACT_KEYS,
        *_extra(kind),
        F.lit(1).cast("bigint").alias("d_rows"),
        F.col("order_id").isNotNull().cast("bigint").alias("d_orders"),
        *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in SCORES],
    )


def running_groups(changes: DataFrame, kind: str) -> DataFrame:
    """Running totals per fact group from the change rows."""
    return changes.groupBy(*COMPACT_KEYS, *_extra(kind)).agg(
        F.sum("d_rows").alias("n_rows"),
        F.sum("d_orders").alias("n_orders"),
        *[F.sum(s).alias(s) for s in SCORES],
    )


def decorated_groups(groups: DataFrame, kind: str, app_tag: str) -> DataFrame:
    """Group totals as fact rows, with ``present`` false for groups left
    without rows."""
    out = decorate_keys(groups).withColumn("app", F.lit(app_tag))
    if kind == "slot":
        out = out.withColumn("score_n_orders", score_total())
    elif kind == "option":
        out = out.withColumn("n_reviews", F.col("n_orders"))
    else:
        out = out.withColumn("n_reviews", score_total())
    fields = FACT_SCHEMAS[kind].fields
    return out.select(*[F.col(f.name).cast(f.dataType) for f in fields], (F.col("n_rows") > 0).alias("present"))


def upsert_groups(table: ParquetFactTable, changed: DataFrame, kind: str) -> None:
    """Write changed groups into the table: present groups replace their
    stored row, groups without rows are removed.  Idempotent."""
    table.upsert(changed, [*KEYS, *_extra(kind), "app"], present="present")


# -------------------------------------------------------------- the query


def arrived_rows(lines: DataFrame, reviews: DataFrame, params: config.RunParams) -> DataFrame:
    """The scope's lines and reviews in one frame, told apart by ``source``."""
    line_columns = ["order_id", "created_datetime", "country", "app", "type", *LINE_KEYS, "product_name"]
    review_columns = ["order_id", "country", "app", "option", *SCORES]
    return (
        _scoped_lines(lines, params)
        .select(F.lit("line").alias("source"), *line_columns)
        .unionByName(
            _scoped_reviews(reviews, params).select(F.lit("review").alias("source"), *review_columns),
            allowMissingColumns=True,
        )
    )


def concerned_days(lines: DataFrame, reviews: DataFrame, batch_id: int) -> list[dt.date]:
    """Order dates of a micro-batch's lines and of the earlier lines that its
    reviews belong to: at most one per calendar day."""
    day = order_date("created_datetime").alias("date")
    new = lines.where(F.col("batch") == batch_id).select(day)
    reviewed = reviews.where(F.col("batch") == batch_id).select("order_id").distinct()
    earlier = lines.where(F.col("batch") < batch_id).select("order_id", day)
    days = new.union(earlier.join(reviewed, "order_id", "left_semi").select("date")).distinct()
    return [r["date"] for r in days.where(F.col("date").isNotNull()).collect()]


def start_fact_stream(
    spark: SparkSession,
    order_detail_path: str,
    reviews_path: str,
    table_path: str,
    checkpoint: str,
    kind: str,
    params: config.RunParams | None = None,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    period: str = "day",
) -> list:
    """Run the streaming job of one fact; returns its StreamingQuery objects.

    With ``available_now`` the job processes what has arrived and stops (a
    scheduled catch-up); otherwise it keeps running and picks up new files.
    The table is partitioned by day by default, so a micro-batch rewrites only
    the days whose groups changed.
    """
    if kind not in KINDS:
        raise ValueError(f"unknown fact {kind!r}")
    params = params or config.RunParams()
    line_reader = spark.readStream.schema(ORDER_DETAIL_SCHEMA)
    review_reader = spark.readStream.schema(REVIEWS_SCHEMA)
    if files_per_trigger:
        line_reader = line_reader.option("maxFilesPerTrigger", files_per_trigger)
        review_reader = review_reader.option("maxFilesPerTrigger", files_per_trigger)
    arrived = arrived_rows(line_reader.parquet(order_detail_path), review_reader.parquet(reviews_path), params)
    table = ParquetFactTable(spark, table_path, FACT_SCHEMAS[kind], period)
    kept = f"{checkpoint}/rows"
    kept_schema = T.StructType([*arrived.schema.fields, T.StructField("batch", T.LongType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{kept}/batch={batch_id}")
        rows = spark.read.schema(kept_schema).parquet(kept)
        lines, reviews = rows.where("source = 'line'"), rows.where("source = 'review'")
        days = concerned_days(lines, reviews, batch_id)
        if days:
            changes = change_rows(lines.where(order_date("created_datetime").isin(*days)), reviews, kind, params)
            upsert_groups(table, decorated_groups(running_groups(changes, kind), kind, params.app_tag), kind)

    writer = arrived.writeStream.option("checkpointLocation", f"{checkpoint}/progress").foreachBatch(write_batch)
    return [(writer.trigger(availableNow=True) if available_now else writer).start()]


def read_fact(
    spark: SparkSession, table_path: str, kind: str, params: config.RunParams | None = None, period: str = "day"
) -> DataFrame:
    """The current fact maintained by a stream; the product fact is gated here."""
    params = params or config.RunParams()
    rows = ParquetFactTable(spark, table_path, FACT_SCHEMAS[kind], period).read()
    if kind != "product":
        return rows
    gated = gate_products(rows, params.min_days_per_review, params.min_reviews_exclusive)
    return gated.select(*PRODUCT_FACT_SCHEMA.fieldNames())
