"""Declared schemas of the inputs and of the three fact tables.

Inputs are read with these schemas rather than inferred, and facts are cast
to them before they are written, so a table never changes type with the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve grouping columns shared by all facts, in their stored order.
KEYS = (
    "branch_id",
    "branch_name",
    "brand_id",
    "brand_name",
    "date",
    "country",
    "weekday",
    "day_name",
    "is_weekend",
    "is_week",
    "slot_time",
    "slot_weektime",
)

# The five star indicators of a review.
SCORES = ("score_1", "score_2", "score_3", "score_4", "score_5")

# The four columns that only topping lines fill.
TOPPING_COLUMNS = ("topping_id", "topping_name", "topping_units", "topping_price")

# The ten data columns of a review, without its partition columns.
REVIEW_DATA_COLUMNS = (
    "order_id",
    "reviewed_at",
    "rating_type",
    "score",
    "option",
    *SCORES,
)

# Columns added by the time-slot labelling, in order.
TIME_SLOT_COLUMNS = (
    "hour",
    "slot_time",
    "weekday",
    "day_name",
    "is_weekend",
    "is_week",
    "slot_weektime",
)


def _fields(*pairs):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


ORDER_DETAIL_SCHEMA = _fields(
    ("order_id", T.LongType()),
    ("created_datetime", T.TimestampNTZType()),
    ("branch_id", T.LongType()),
    ("branch_name", T.StringType()),
    ("brand_id", T.LongType()),
    ("brand_name", T.StringType()),
    ("product_name", T.StringType()),
    ("type", T.StringType()),
    ("topping_id", T.LongType()),
    ("topping_name", T.StringType()),
    ("topping_units", T.DoubleType()),
    ("topping_price", T.DoubleType()),
    ("country", T.StringType()),
    ("app", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
)

REVIEWS_SCHEMA = _fields(
    ("order_id", T.LongType()),
    ("reviewed_at", T.TimestampNTZType()),
    ("rating_type", T.StringType()),
    ("score", T.LongType()),
    ("option", T.StringType()),
    *[(s, T.LongType()) for s in SCORES],
    ("country", T.StringType()),
    ("app", T.StringType()),
    ("year_month", T.StringType()),
)

KEY_FIELDS = (
    ("branch_id", T.LongType()),
    ("branch_name", T.StringType()),
    ("brand_id", T.LongType()),
    ("brand_name", T.StringType()),
    ("date", T.DateType()),
    ("country", T.StringType()),
    ("weekday", T.IntegerType()),
    ("day_name", T.StringType()),
    ("is_weekend", T.BooleanType()),
    ("is_week", T.BooleanType()),
    ("slot_time", T.StringType()),
    ("slot_weektime", T.StringType()),
)

SCORE_FIELDS = tuple((s, T.LongType()) for s in SCORES)

SLOT_FACT_SCHEMA = _fields(
    *KEY_FIELDS,
    ("n_orders", T.LongType()),
    *SCORE_FIELDS,
    ("score_n_orders", T.LongType()),
    ("app", T.StringType()),
)

OPTION_FACT_SCHEMA = _fields(
    *KEY_FIELDS,
    ("score_option", T.StringType()),
    ("n_reviews", T.LongType()),
    *SCORE_FIELDS,
    ("app", T.StringType()),
)

PRODUCT_FACT_SCHEMA = _fields(
    *KEY_FIELDS,
    ("product_name", T.StringType()),
    *SCORE_FIELDS,
    ("n_reviews", T.LongType()),
    ("app", T.StringType()),
)

# Summary row of one written fact, as the job reports it.
RUN_SUMMARY_SCHEMA = _fields(
    ("fact_table", T.StringType()),
    ("rows_written", T.LongType()),
    ("total", T.LongType()),
    ("first_date", T.DateType()),
    ("last_date", T.DateType()),
)
