"""The joined and time-labelled order/review rows, at line-by-review grain.

This is the row-level view the facts are defined on: every product line
paired with every review of its order, with the calendar and slot labels of
the order time.  The fact builders in :mod:`slotscore.plans.facts` compute
the same facts without materialising this fan-out; this view is for
inspection, exports and checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from slotscore.functions.timeslots import add_time_slots, ensure_timestamp, order_date
from slotscore.operators.joins import join_orders_reviews


def label_orders(df: DataFrame, ts: str = "created_datetime") -> DataFrame:
    """Add the order date and the seven time-slot columns."""
    df = ensure_timestamp(df, ts)
    return add_time_slots(df.withColumn("date", order_date(ts)), ts)


def labelled_order_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Product lines joined with their reviews, then labelled."""
    return label_orders(join_orders_reviews(lines, reviews))
