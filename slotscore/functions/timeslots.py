"""Calendar and time-of-day labels of an order, as native Spark expressions.

All expressions read the order timestamp as wall-clock time (timestamp
without zone), so they do not move with the session time zone.  A null
timestamp gives null in every label.

Two forms are offered:

* the labelled columns themselves (hour, slot_time, weekday, day_name,
  is_weekend, is_week, slot_weektime), for row-level outputs; and
* a compact ``slot_code`` (0-9: slot index, plus 5 on weekend times) that
  carries the same information as the five slot and weekend columns.  The
  fact builders group on (date, slot_code) and decorate the result with the
  full labels afterwards, so shuffles carry one small integer instead of
  five repeated strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.config import (
    DAY_NAMES,
    SLOT_END_HOURS,
    SLOT_LABELS,
    WEEK_PREFIX,
    WEEKEND_PREFIX,
)

DINNER_START_HOUR = SLOT_END_HOURS[-1]
FRIDAY = 4
SATURDAY = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ensure_timestamp(df: DataFrame, ts: str = "created_datetime") -> DataFrame:
    """Parse ``ts`` as a wall-clock timestamp when it arrives as text."""
    dtype = df.schema[ts].dataType.typeName()
    if dtype == "string":
        return df.withColumn(ts, F.to_timestamp_ntz(F.col(ts)))
    if dtype == "timestamp":
        return df.withColumn(ts, F.col(ts).cast("timestamp_ntz"))
    return df


def order_date(ts="created_datetime") -> Column:
    """Calendar date of the order."""
    return F.to_date(_col(ts))


def order_hour(ts="created_datetime") -> Column:
    """Hour of day 0-23."""
    return F.hour(_col(ts))


def slot_index(hour: Column) -> Column:
    """0-4: index of the half-open slot the hour falls in; null for null."""
    e, b, lu, af = SLOT_END_HOURS
    return (
        F.when(hour < e, F.lit(0))
        .when(hour < b, F.lit(1))
        .when(hour < lu, F.lit(2))
        .when(hour < af, F.lit(3))
        .when(hour >= af, F.lit(4))
    )


def slot_label(index: Column) -> Column:
    """Slot label of a slot index; null for null."""
    expr = F.when(index == 0, F.lit(SLOT_LABELS[0]))
    for i, label in enumerate(SLOT_LABELS[1:], start=1):
        expr = expr.when(index == i, F.lit(label))
    return expr


def slot_time(ts="created_datetime") -> Column:
    """Time-of-day slot label of the order."""
    return slot_label(slot_index(order_hour(ts)))


def weekday(ts="created_datetime") -> Column:
    """Day of week, Monday = 0 to Sunday = 6."""
    return F.weekday(_col(ts))


def day_name_of(weekday_col: Column) -> Column:
    """Full English weekday name of a Monday-based weekday number."""
    expr = F.when(weekday_col == 0, F.lit(DAY_NAMES[0]))
    for i, name in enumerate(DAY_NAMES[1:], start=1):
        expr = expr.when(weekday_col == i, F.lit(name))
    return expr


def day_name(ts="created_datetime") -> Column:
    """Full English weekday name, independent of locale settings."""
    return day_name_of(weekday(ts))


def is_weekend_of(weekday_col: Column, hour: Column) -> Column:
    """Saturday, Sunday, or Friday from the dinner slot on."""
    return (weekday_col >= SATURDAY) | ((weekday_col == FRIDAY) & (hour >= DINNER_START_HOUR))


def is_weekend(ts="created_datetime") -> Column:
    """True from Friday 19:00:00 to the end of Sunday."""
    return is_weekend_of(weekday(ts), order_hour(ts))


def is_week(ts="created_datetime") -> Column:
    """Negation of the weekend flag."""
    return ~is_weekend(ts)


def slot_weektime_of(is_week_col: Column, slot_time_col: Column) -> Column:
    """'week_' or 'weekend_' followed by the slot label."""
    prefix = F.when(is_week_col, F.lit(WEEK_PREFIX)).when(~is_week_col, F.lit(WEEKEND_PREFIX))
    return F.concat(prefix, slot_time_col)


def slot_weektime(ts="created_datetime") -> Column:
    """Week or weekend slot label, ten possible values."""
    return slot_weektime_of(is_week(ts), slot_time(ts))


def add_time_slots(df: DataFrame, ts: str = "created_datetime") -> DataFrame:
    """Append hour, slot_time, weekday, day_name, is_weekend, is_week and
    slot_weektime computed from ``ts``; the row count is unchanged."""
    t = F.col(ts)
    hour = F.hour(t)
    wd = F.weekday(t)
    weekend = is_weekend_of(wd, hour)
    slot = slot_label(slot_index(hour))
    return df.withColumns(
        {
            "hour": hour,
            "slot_time": slot,
            "weekday": wd,
            "day_name": day_name_of(wd),
            "is_weekend": weekend,
            "is_week": ~weekend,
            "slot_weektime": slot_weektime_of(~weekend, slot),
        }
    )


def slot_code(ts="created_datetime") -> Column:
    """Compact slot key 0-9: slot index, plus 5 on weekend times."""
    t = _col(ts)
    hour = F.hour(t)
    weekend = is_weekend_of(F.weekday(t), hour)
    return (slot_index(hour) + F.when(weekend, F.lit(5)).otherwise(F.lit(0))).cast("tinyint")


def decorate_keys(df: DataFrame, date_col: str = "date", code_col: str = "slot_code") -> DataFrame:
    """Replace a compact (date, slot_code) pair by the full key labels.

    Adds weekday, day_name, is_weekend, is_week, slot_time and slot_weektime,
    and drops ``code_col``.  Meant for aggregated rows, where it is cheap.
    """
    code = F.col(code_col)
    wd = F.weekday(F.col(date_col))
    weekend = code >= 5
    slot = slot_label(code % 5)
    return df.withColumns(
        {
            "weekday": wd,
            "day_name": day_name_of(wd),
            "is_weekend": weekend,
            "is_week": ~weekend,
            "slot_time": slot,
            "slot_weektime": slot_weektime_of(~weekend, slot),
        }
    ).drop(code_col)
