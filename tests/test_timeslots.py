"""Time-of-day slot and week/weekend labels at their edges."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from slotscore.functions import timeslots

EDGES = [
    ("2024-01-04 19:00:00", 3, "Thursday", "week_05 - Dinner"),
    ("2024-01-05 07:59:59", 4, "Friday", "week_01 - Early"),
    ("2024-01-05 08:00:00", 4, "Friday", "week_02 - Breakfast"),
    ("2024-01-05 10:59:59", 4, "Friday", "week_02 - Breakfast"),
    ("2024-01-05 11:00:00", 4, "Friday", "week_03 - Lunch"),
    ("2024-01-05 15:59:59", 4, "Friday", "week_03 - Lunch"),
    ("2024-01-05 16:00:00", 4, "Friday", "week_04 - Afternoon"),
    ("2024-01-05 18:59:59", 4, "Friday", "week_04 - Afternoon"),
    ("2024-01-05 19:00:00", 4, "Friday", "weekend_05 - Dinner"),
    ("2024-01-06 00:00:00", 5, "Saturday", "weekend_01 - Early"),
    ("2024-01-07 23:59:59", 6, "Sunday", "weekend_05 - Dinner"),
    ("2024-01-08 00:00:00", 0, "Monday", "week_01 - Early"),
]

SCHEMA = T.StructType([T.StructField("created_datetime", T.TimestampNTZType())])


def _frame(spark, stamps):
    rows = [(dt.datetime.fromisoformat(s) if s else None,) for s in stamps]
    return spark.createDataFrame(rows, SCHEMA)


def test_slot_and_week_edges(spark):
    out = timeslots.add_time_slots(_frame(spark, [e[0] for e in EDGES])).orderBy("created_datetime").collect()
    for row, (stamp, weekday, name, weektime) in zip(out, EDGES):
        assert row["weekday"] == weekday, stamp
        assert row["day_name"] == name, stamp
        assert row["slot_weektime"] == weektime, stamp
        assert row["is_week"] == (not row["is_weekend"])
        assert row["slot_weektime"].endswith(row["slot_time"])


def test_null_time_gives_nulls(spark):
    row = timeslots.add_time_slots(_frame(spark, [None])).first()
    for c in ("hour", "slot_time", "weekday", "day_name", "is_weekend", "is_week", "slot_weektime"):
        assert row[c] is None, c


def test_text_times_are_parsed(spark):
    df = spark.createDataFrame([("2024-01-05 19:00:00",)], "created_datetime string")
    row = timeslots.add_time_slots(timeslots.ensure_timestamp(df)).first()
    assert row["slot_weektime"] == "weekend_05 - Dinner"


@pytest.mark.parametrize("zone", ["UTC", "America/Argentina/Buenos_Aires", "Asia/Tokyo"])
def test_labels_ignore_session_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = timeslots.add_time_slots(_frame(spark, ["2024-01-05 19:00:00"])).first()
        assert (row["hour"], row["slot_weektime"]) == (19, "weekend_05 - Dinner")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_compact_code_round_trips_every_hour_of_a_week(spark):
    start = dt.datetime(2024, 1, 1)
    stamps = [(start + dt.timedelta(minutes=30 * i)).isoformat(sep=" ") for i in range(7 * 48)]
    df = _frame(spark, stamps)
    full = timeslots.add_time_slots(df.withColumn("date", timeslots.order_date()))
    compact = timeslots.decorate_keys(
        df.withColumn("date", timeslots.order_date()).withColumn("slot_code", timeslots.slot_code())
    )
    cols = ["created_datetime", "date", "weekday", "day_name", "is_weekend", "is_week", "slot_time", "slot_weektime"]
    assert full.select(cols).exceptAll(compact.select(cols)).count() == 0
    assert compact.select(cols).exceptAll(full.select(cols)).count() == 0
    assert compact.select("slot_weektime").distinct().count() == 10
