"""Fact tables stored as Parquet folders, with scoped replace and refresh.

Layout: ``<table>/country=<c>/app=<a>/year_month=<yyyy-MM>/part-*.parquet``.
A run's scope (one country and app tag) is one folder and a month of order
dates is one partition inside it, so a refresh rewrites only the months it
touches, readers prune by scope and month, and a partition holds a month of
rows rather than a day's handful.  ``year_month`` is derived from ``date``
and is not part of the fact's columns.  A table kept by a stream can use
day partitions (``order_day=<yyyy-MM-dd>``) instead, so that each
micro-batch rewrites only the days it changes.

Every save first writes its batch to a staging folder beside the table
(``<table>_staging/<scope>``, replaced by the next save of the same scope), so
the batch is computed once and nothing stored is removed before the new rows
exist on shared storage.  Stored rows are then replaced only through Spark's
own overwrite modes, whatever mode the session prefers:

* replace: the batch's periods are swapped into the scope with dynamic
  partition overwrite and the scope's other periods are emptied (unscoped,
  the whole table is overwritten from the staged batch);
* replace days: the periods that hold the given days are swapped for their
  other stored days and the batch;
* append: the staged batch is added;
* refresh from date: with cutoff = the batch's earliest date, stored rows of
  the cutoff's period dated before the cutoff are staged too, the periods from
  the cutoff on are swapped in, and later stored periods that the batch lacks
  are emptied;
* upsert (for streams): the periods holding changed keys are staged with
  their unchanged rows and swapped in.

However many periods must be emptied, one write does it together with the
swap: a period that ends up without rows gets a single row of nulls, which
``read`` leaves out.

A swap removes old files before it moves new ones into place, so a stop in
between could lose rows that are kept from before.  All saves but append
therefore leave a note of what they are about to publish once everything is
staged.  The next save of the scope finishes a noted publish before it reads
or changes anything, which ends with the same table as an undisturbed save.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotscore.functions.scalars import cast_to_schema

SCOPE_COLUMNS = ("country", "app")

# Period partitions: name of the derived column, its date format and the
# matching Python format.  Month suits tables rewritten by runs; day suits a
# stream, whose upserts then rewrite only the days they touch.
PERIODS = {
    "month": ("year_month", "yyyy-MM", "%Y-%m"),
    "day": ("order_day", "yyyy-MM-dd", "%Y-%m-%d"),
}
_SAFE_VALUE = re.compile(r"^[A-Za-z0-9_.-]+$")


def _scope_items(scope: Mapping[str, str] | None) -> list[tuple[str, str]]:
    items = [(c, scope[c]) for c in SCOPE_COLUMNS if scope and scope.get(c) is not None]
    for col, value in items:
        if not _SAFE_VALUE.match(str(value)):
            raise ValueError(f"scope value {value!r} of {col} is not a plain code")
    return items


def _in_scope(items) -> F.Column:
    cond = F.lit(True)
    for col, value in items:
        cond = cond & (F.col(col) == F.lit(value))
    return cond


def _partitioned_write(df: DataFrame, columns: Sequence[str]):
    """Writer partitioned by ``columns``, rows first rebalanced on them.

    The rebalance lets adaptive execution give each table partition about one
    task, splitting large ones and merging small ones, so a month is written
    as a few files of useful size rather than one small file per task.
    """
    return df.hint("rebalance", *columns).write.partitionBy(*columns)


class ParquetFactTable:
    """One fact table in the country/app/period Parquet layout."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, period: str = "month"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.period_column, self._period_format, self._period_strftime = PERIODS[period]
        self.partition_columns = (*SCOPE_COLUMNS, self.period_column)
        self.stored_schema = T.StructType([*schema.fields, T.StructField(self.period_column, T.StringType(), True)])

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.period_column, F.date_format(F.col("date"), self._period_format))

    # ------------------------------------------------------------ reading

    def exists(self) -> bool:
        """Whether the table folder exists (an empty table exists)."""
        try:
            self.spark.read.schema(self.stored_schema).parquet(self.path).limit(0).collect()
            return True
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def _read_files(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(path)

    def _read_stored(self) -> DataFrame:
        """Stored rows, without those that mark an emptied period."""
        return self._read_files(self.path).where(F.col("date").isNotNull() | F.col(self.period_column).isNull())

    def read(self) -> DataFrame:
        """The stored rows, columns in declared order; empty if never written."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self._read_stored().select(*self.schema.fieldNames())

    # ---------------------------------------------------------- internals

    def _scope_path(self, items) -> str:
        return "/".join([self.path, *[f"{c}={v}" for c, v in items]])

    def _staging_path(self, items, label: str) -> str:
        key = "_".join(f"{c}-{v}" for c, v in items) or "all"
        return f"{self.path}_staging/{key}/{label}"

    def _stage(self, rows: DataFrame, items, label: str) -> DataFrame:
        """Write rows aside once and return them as read back, with the period.

        A row outside the scope fails the save; the check reads only staged
        partition folders, so the batch is still computed once.
        """
        path = self._staging_path(items, label)
        typed = self._with_period(cast_to_schema(rows, self.schema))
        self._write_staged(typed, path)
        staged = self._read_files(path)
        if items:
            outside = F.lit(False)
            for col, value in items:
                outside = outside | (F.col(col) != F.lit(value)) | F.col(col).isNull()
            if not staged.where(outside).isEmpty():
                raise ValueError(f"batch has rows outside the scope {dict(items)}")
        return staged

    def _publish(self, staged: DataFrame, items, *, dynamic: bool) -> None:
        """Overwrite the scope folder (or the table) from staged rows:
        every partition under it, or with ``dynamic`` only those present.

        Staged files hold one partition each, so they are written on as they
        are read, without another shuffle."""
        rest = [c for c in self.partition_columns if c not in dict(items)]
        writer = staged.drop(*[c for c, _ in items]).write.partitionBy(*rest).mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        writer.parquet(self._scope_path(items))

    def _write_staged(self, rows: DataFrame, path: str) -> None:
        writer = _partitioned_write(rows, self.partition_columns).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(path)

    def _note(self, items, note: Mapping[str, object] | None) -> None:
        """Record a publish that is about to begin, or that none is open."""
        row = self.spark.createDataFrame([(json.dumps(note),)], "value string").coalesce(1)
        row.write.mode("overwrite").text(self._staging_path(items, "publish"))

    def _finish(self, note: Mapping[str, object]) -> None:
        """Swap staged folders into the table; doing it again changes nothing
        more."""
        rows = self._read_files(note["folders"][0])
        for folder in note["folders"][1:]:
            rows = rows.unionByName(self._read_files(folder))
        self._publish(rows, [tuple(x) for x in note["scope"]], dynamic=note["dynamic"])

    def _commit(self, items, labels: Sequence[str], *, dynamic: bool = True) -> None:
        """Publish the staged folders named ``labels``, so that a stop at any
        moment can be made good by the next save."""
        note = {
            "scope": [list(x) for x in items],
            "folders": [self._staging_path(items, label) for label in labels],
            "dynamic": dynamic,
        }
        self._note(items, note)
        self._finish(note)
        self._note(items, None)

    def _swap(self, items, labels: Sequence[str], replaced: DataFrame) -> None:
        """Put the staged folders in place of every period that ``replaced``
        has rows in; periods that they lack are emptied."""
        keys = list(self.partition_columns)
        lacking = replaced.select(*keys).distinct()
        for label in labels:
            staged = self._read_files(self._staging_path(items, label)).select(*keys).distinct()
            lacking = lacking.join(staged, on=keys, how="left_anti")
        blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name not in keys]
        self._write_staged(lacking.select(*keys, *blank), self._staging_path(items, "emptied"))
        self._commit(items, [*labels, "emptied"])

    def recover(self, scope: Mapping[str, str] | None = None) -> None:
        """Finish publishes that stopped midway: those of the scope and of
        whole-table saves, or all without a scope."""
        items = _scope_items(scope)
        places = [self._staging_path(items, "publish"), self._staging_path([], "publish")] if items else [f"{self.path}_staging/*/publish"]
        for place in dict.fromkeys(places):
            try:
                notes = self.spark.read.text(place).collect()
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            for note in filter(None, (json.loads(row["value"]) for row in notes)):
                self._finish(note)
                self._note([tuple(x) for x in note["scope"]], None)

    def visible(self, staged: DataFrame) -> DataFrame:
        """Staged or stored rows as the fact's columns, in declared order."""
        return staged.select(*self.schema.fieldNames())

    # ------------------------------------------------------------- saves

    def replace(self, batch: DataFrame, scope: Mapping[str, str] | None = None) -> DataFrame:
        """Replace the scope's stored rows (the whole table without a scope)
        by the batch; rows of other scopes are never touched.

        Within a scope the batch's periods are swapped in with dynamic
        partition overwrite and the scope's other stored periods are emptied,
        so readers never see the scope without rows; without a scope the
        whole table is overwritten in one write.
        """
        self.recover(scope)
        items = _scope_items(scope)
        staged = self._stage(batch, items, "batch")
        if not items or not self.exists():
            self._commit(items, ["batch"], dynamic=False)
            return self.visible(staged)
        self._swap(items, ["batch"], self._read_stored().where(_in_scope(items)))
        return self.visible(staged)

    def replace_scopes(self, batch: DataFrame, scopes: Sequence[tuple[str, str]]) -> DataFrame:
        """Replace the stored rows of every (country, app) in ``scopes`` by the
        batch's, also where the batch has none; other scopes stay.

        One dynamic overwrite swaps in the batch's periods, and stored periods
        of these scopes that the batch lacks are emptied, which together equal
        one scoped replace per scope.
        """
        self.recover()
        staged = self._stage(batch, [], "all_scopes")
        scopes = self.spark.createDataFrame(list(scopes), ", ".join(f"{c} string" for c in SCOPE_COLUMNS))
        if not staged.join(scopes, list(SCOPE_COLUMNS), "left_anti").isEmpty():
            raise ValueError("batch has rows outside the given scopes")
        if self.exists():
            self._swap([], ["all_scopes"], self._read_stored().join(scopes, on=list(SCOPE_COLUMNS), how="left_semi"))
        else:
            self._commit([], ["all_scopes"])
        return self.visible(staged)

    def append(self, batch: DataFrame) -> DataFrame:
        """Add the batch's rows; nothing stored is removed."""
        self.recover()
        staged = self._stage(batch, [], "append")
        staged.write.partitionBy(*self.partition_columns).mode("append").parquet(self.path)
        return self.visible(staged)

    def refresh_from_date(self, batch: DataFrame, scope: Mapping[str, str] | None = None) -> DataFrame:
        """Replace the scope's stored rows dated on or after the batch's
        earliest date by the batch, even on days the batch has no row for.
        An empty batch changes nothing."""
        self.recover(scope)
        items = _scope_items(scope)
        staged = self._stage(batch, items, "batch")
        cutoff = staged.agg(F.min("date")).first()[0]
        if cutoff is None:
            return self.visible(staged)
        if not self.exists():
            self._commit(items, ["batch"])
            return self.visible(staged)
        first_period = cutoff.strftime(self._period_strftime)
        stored = self._read_stored().where(_in_scope(items) & (F.col(self.period_column) >= F.lit(first_period)))
        self._write_staged(stored.where(F.col("date") < F.lit(cutoff)), self._staging_path(items, "kept"))
        self._swap(items, ["batch", "kept"], stored)
        return self.visible(staged)

    def replace_days(self, batch: DataFrame, days: Collection[dt.date], scope: Mapping[str, str] | None = None) -> DataFrame:
        """Replace the scope's stored rows of ``days`` by the batch, which may
        have rows of these days only; a day without rows in it is emptied.
        Only the periods that hold one of the days are rewritten."""
        self.recover(scope)
        items = _scope_items(scope)
        staged = self._stage(batch, items, "batch")
        on_days = F.col("date").isin(*days)
        if not staged.where(~on_days | F.col("date").isNull()).isEmpty():
            raise ValueError("batch has rows of other days")
        if not days:
            return self.visible(staged)
        if not self.exists():
            self._commit(items, ["batch"])
            return self.visible(staged)
        periods = sorted({d.strftime(self._period_strftime) for d in days})
        stored = self._read_stored().where(_in_scope(items) & F.col(self.period_column).isin(*periods))
        self._write_staged(stored.where(~on_days), self._staging_path(items, "kept"))
        self._swap(items, ["batch", "kept"], stored)
        return self.visible(staged)

    def upsert(self, changes: DataFrame, keys: Sequence[str], present: str = "present") -> None:
        """Apply absolute per-key changes: a row whose ``present`` is true
        replaces the stored row with the same ``keys`` (or is added); one whose
        ``present`` is false removes it.  Only the periods holding a changed
        key are rewritten.  Applying the same changes twice changes nothing
        more."""
        self.recover()
        changes = self._with_period(changes).persist()
        try:
            parts = list(self.partition_columns)
            touched = changes.select(*parts).distinct().collect()
            if not touched:
                return
            new_rows = changes.where(F.col(present)).drop(present)
            if self.exists():
                periods_by_scope = {}
                for row in touched:
                    periods_by_scope.setdefault((row["country"], row["app"]), []).append(row[self.period_column])
                in_touched = F.lit(False)
                for (country, app), periods in periods_by_scope.items():
                    in_touched = in_touched | (
                        (F.col("country") == country)
                        & (F.col("app") == app)
                        & F.col(self.period_column).isin(*periods)
                    )
                stored = self._read_stored().where(in_touched)
                kept = stored.join(changes.select(*keys), on=list(keys), how="left_anti")
                new_rows = kept.unionByName(new_rows)
            self._write_staged(new_rows, self._staging_path([], "upsert"))
            self._swap([], ["upsert"], changes)
        finally:
            changes.unpersist()


def seed_table(table: ParquetFactTable, rows: DataFrame) -> ParquetFactTable:
    """Store ``rows`` (for example an exported fact table) as the table's
    whole content, in the table layout."""
    typed = table._with_period(cast_to_schema(rows, table.schema))
    table._publish(typed.hint("rebalance", *table.partition_columns), [], dynamic=False)
    return table
