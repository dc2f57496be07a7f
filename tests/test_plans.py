"""Physical plans: predicates reach the scans, columns are pruned, and no
Python runs per row in the batch facts."""

import datetime as dt

from builders import line, review, write_folder
from conftest import data_dir
from slotscore.plans import catalog
from slotscore.schemas import ORDER_DETAIL_SCHEMA
from slotscore.sources import readers


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_fact_scans_push_filters_and_prune_columns(spark):
    plan = _plan(catalog.fact_slot(spark, data_dir("sf0.001")))
    pushed = [p.split("]")[0] for p in plan.split("PushedFilters: [")[1:]]
    assert any("EqualTo(country,AR)" in p and "EqualTo(app,rappi)" in p and "EqualTo(type,product)" in p for p in pushed)
    assert any("EqualTo(app,RP)" in p and "IsNotNull(order_id)" in p for p in pushed)
    schemas = [p.split(">")[0] for p in plan.split("ReadSchema: struct<")[1:]]
    assert all("topping" not in s and "rating_type" not in s and "reviewed_at" not in s for s in schemas)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_window_prunes_partition_folders(spark, tmp_path):
    rows = [line(i, f"2024-0{m}-10 12:00:00", "A") for i, m in enumerate([1, 2, 3, 4], start=1)]
    df = spark.createDataFrame([tuple(r[f.name] for f in ORDER_DETAIL_SCHEMA.fields) for r in rows], ORDER_DETAIL_SCHEMA)
    path = str(tmp_path / "order_detail")
    df.write.partitionBy("country", "app", "year", "month", "day").parquet(path)
    scan = readers.scan_orders(spark, path, "AR", "RP", history=False, as_of=dt.date(2024, 3, 5))
    assert sorted(r.order_id for r in scan.collect()) == [2, 3, 4]
    plan = _plan(scan)
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year#" in partition_filters


def test_labels_are_built_after_the_last_aggregation(spark, tmp_path):
    folder = write_folder(spark, tmp_path, [line(1, "2024-01-05 10:00:00", "A")], [review(1, 5, None)])
    plan = _plan(catalog.fact_slot(spark, folder))
    below_final = plan.split("Exchange hashpartitioning(branch_id")[1]
    assert "day_name" not in below_final and "slot_weektime" not in below_final
