"""Saving facts: scoped and unscoped replace, append and refresh."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from slotscore.schemas import SLOT_FACT_SCHEMA
from slotscore.sinks.parquet_table import ParquetFactTable, seed_table


def fact_row(country, day, n, app="RP", month=1):
    return (1, "Branch", 10, "Brand", dt.date(2024, month, day), country, 0, "Monday", False, True,
            "01 - Early", "week_01 - Early", n, 0, 0, 0, 0, 0, 0, app)


OLD = [fact_row("AR", 1, 1), fact_row("AR", 2, 1), fact_row("AR", 3, 1), fact_row("CL", 3, 1)]
NEW = [fact_row("AR", 2, 2)]
SCOPE = {"country": "AR", "app": "RP"}


@pytest.fixture(params=["static", "dynamic"])
def table(spark, tmp_path, request):
    """A stored table, under both overwrite modes that a session may prefer."""
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", request.param)
    t = ParquetFactTable(spark, str(tmp_path / "slot"), SLOT_FACT_SCHEMA)
    yield seed_table(t, spark.createDataFrame(OLD, SLOT_FACT_SCHEMA))
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def _content(t):
    return sorted((r.country, r.date.month, r.date.day, r.n_orders) for r in t.read().collect())


def _batch(spark, rows):
    return spark.createDataFrame(rows, SLOT_FACT_SCHEMA)


def test_refresh_scoped(spark, table):
    table.refresh_from_date(_batch(spark, NEW), SCOPE)
    assert _content(table) == [("AR", 1, 1, 1), ("AR", 1, 2, 2), ("CL", 1, 3, 1)]


def test_refresh_unscoped(spark, table):
    table.refresh_from_date(_batch(spark, NEW), None)
    assert _content(table) == [("AR", 1, 1, 1), ("AR", 1, 2, 2)]


def test_refresh_twice_equals_once(spark, table):
    table.refresh_from_date(_batch(spark, NEW), SCOPE)
    once = _content(table)
    table.refresh_from_date(_batch(spark, NEW), SCOPE)
    assert _content(table) == once


def test_refresh_with_empty_batch_changes_nothing(spark, table):
    before = _content(table)
    table.refresh_from_date(_batch(spark, []), SCOPE)
    assert _content(table) == before


def test_refresh_empties_later_months_the_batch_lacks(spark, table):
    table.append(_batch(spark, [fact_row("AR", 5, 7, month=3), fact_row("CL", 5, 7, month=3)]))
    table.refresh_from_date(_batch(spark, NEW), SCOPE)
    assert _content(table) == [("AR", 1, 1, 1), ("AR", 1, 2, 2), ("CL", 1, 3, 1), ("CL", 3, 5, 7)]


def test_replace_scoped(spark, table):
    table.replace(_batch(spark, NEW), SCOPE)
    assert _content(table) == [("AR", 1, 2, 2), ("CL", 1, 3, 1)]


def test_replace_unscoped(spark, table):
    table.replace(_batch(spark, NEW), None)
    assert _content(table) == [("AR", 1, 2, 2)]


def test_append(spark, table):
    table.append(_batch(spark, NEW))
    assert _content(table) == sorted([("AR", 1, 1, 1), ("AR", 1, 2, 1), ("AR", 1, 2, 2), ("AR", 1, 3, 1), ("CL", 1, 3, 1)])


def test_batch_outside_scope_is_refused(spark, table):
    with pytest.raises(ValueError):
        table.replace(_batch(spark, [fact_row("CL", 2, 2)]), SCOPE)
    assert _content(table) == sorted((r[5], 1, r[4].day, r[12]) for r in OLD)


def test_replace_scopes_touches_only_given_scopes(spark, table):
    table.append(_batch(spark, [fact_row("UY", 9, 3, app="PEYA")]))
    table.replace_scopes(_batch(spark, [fact_row("AR", 4, 5), fact_row("CL", 6, 6, month=2)]), [("AR", "RP"), ("CL", "RP")])
    got = sorted((r.country, r.app, r.date.month, r.date.day, r.n_orders) for r in table.read().collect())
    assert got == [("AR", "RP", 1, 4, 5), ("CL", "RP", 2, 6, 6), ("UY", "PEYA", 1, 9, 3)]


def test_replace_scopes_clears_a_scope_without_rows(spark, table):
    table.replace_scopes(_batch(spark, [fact_row("AR", 4, 5)]), [("AR", "RP"), ("CL", "RP")])
    assert _content(table) == [("AR", 1, 4, 5)]


def test_replace_then_refresh(spark, table):
    table.replace(_batch(spark, [fact_row("AR", 1, 5), fact_row("AR", 2, 5, month=2)]), SCOPE)
    table.refresh_from_date(_batch(spark, [fact_row("AR", 1, 6, month=2)]), SCOPE)
    assert _content(table) == [("AR", 1, 1, 5), ("AR", 2, 1, 6), ("CL", 1, 3, 1)]


def test_two_appends(spark, table):
    table.append(_batch(spark, [fact_row("AR", 5, 1)]))
    table.append(_batch(spark, [fact_row("AR", 6, 1, month=2)]))
    assert len(_content(table)) == len(OLD) + 2


def _stop_while_publishing(table, monkeypatch):
    """The old partition is gone and the new one not yet in place."""

    def stop(self, staged, items, *, dynamic):
        shutil.rmtree(f"{self.path}/country=AR/app=RP/year_month=2024-01")
        raise KeyboardInterrupt

    monkeypatch.setattr(ParquetFactTable, "_publish", stop)


def test_refresh_after_a_stop_loses_no_row(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        _stop_while_publishing(table, patch)
        table.refresh_from_date(_batch(spark, NEW), SCOPE)
    table.refresh_from_date(_batch(spark, NEW), SCOPE)
    assert _content(table) == [("AR", 1, 1, 1), ("AR", 1, 2, 2), ("CL", 1, 3, 1)]


def test_upsert_after_a_stop_loses_no_row(spark, table, monkeypatch):
    changes = _batch(spark, [fact_row("AR", 2, 9)]).withColumn("present", F.lit(True))
    keys = [f.name for f in SLOT_FACT_SCHEMA.fields[:12]] + ["app"]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        _stop_while_publishing(table, patch)
        table.upsert(changes, keys)
    table.upsert(changes, keys)
    assert _content(table) == [("AR", 1, 1, 1), ("AR", 1, 2, 9), ("AR", 1, 3, 1), ("CL", 1, 3, 1)]


def test_upsert_replaces_adds_and_removes(spark, table):
    changes = _batch(spark, [fact_row("AR", 2, 9), fact_row("AR", 5, 4), fact_row("AR", 3, 0)]).withColumn(
        "present", F.col("n_orders") > 0
    )
    keys = [f.name for f in SLOT_FACT_SCHEMA.fields[:12]] + ["app"]
    table.upsert(changes, keys)
    once = _content(table)
    assert once == [("AR", 1, 1, 1), ("AR", 1, 2, 9), ("AR", 1, 5, 4), ("CL", 1, 3, 1)]
    table.upsert(changes, keys)
    assert _content(table) == once


def test_replace_days(spark, table):
    table.append(_batch(spark, [fact_row("AR", 5, 7, month=3)]))
    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 3, 5)]
    for _ in range(2):
        table.replace_days(_batch(spark, NEW), days, SCOPE)
        assert _content(table) == [("AR", 1, 1, 1), ("AR", 1, 2, 2), ("CL", 1, 3, 1)]
    table.replace_days(_batch(spark, []), [], SCOPE)
    assert len(_content(table)) == 3
    with pytest.raises(ValueError, match="other days"):
        table.replace_days(_batch(spark, NEW), [dt.date(2024, 1, 1)], SCOPE)


def test_replace_days_after_a_stop_loses_no_row(spark, table, monkeypatch):
    days = [dt.date(2024, 1, 2)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        _stop_while_publishing(table, patch)
        table.replace_days(_batch(spark, NEW), days, SCOPE)
    table.replace_days(_batch(spark, NEW), days, SCOPE)
    assert _content(table) == [("AR", 1, 1, 1), ("AR", 1, 2, 2), ("AR", 1, 3, 1), ("CL", 1, 3, 1)]


def test_emptied_periods_take_one_write(spark, tmp_path):
    """The number of Spark jobs of a save doesn't grow with the periods that
    it must empty."""
    jobs = []
    for months in (3, 12):
        stored = [fact_row("AR", 1, 1, month=m) for m in range(1, months + 1)]
        t = ParquetFactTable(spark, str(tmp_path / f"slot{months}"), SLOT_FACT_SCHEMA)
        seed_table(t, _batch(spark, stored))
        group = f"replace-{months}"
        spark.sparkContext.setJobGroup(group, group)
        t.replace(_batch(spark, [fact_row("AR", 2, 2)]), SCOPE)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        assert _content(t) == [("AR", 1, 2, 2)]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_staged_rows_are_published_without_a_shuffle(spark, table):
    note = {"scope": [], "folders": [table._staging_path([], "batch")], "dynamic": True}
    table._write_staged(table._with_period(_batch(spark, OLD + NEW)), note["folders"][0])
    spark.sparkContext.setJobGroup("publish", "publish")
    table._finish(note)
    spark.sparkContext.setJobGroup("other", "other")
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("publish")]
    assert jobs and all(len(j.stageIds) == 1 for j in jobs)
    assert _content(table) == sorted((r[5], r[4].month, r[4].day, r[12]) for r in OLD + NEW)
