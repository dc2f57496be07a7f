"""Runs for other scopes than the default one."""

import pytest
from builders import line, review, write_folder
from conftest import assert_same_rows, data_dir
from slotscore import config
from slotscore.plans import catalog, job
from slotscore.sinks.parquet_table import ParquetFactTable


def test_all_scopes_leave_no_stale_rows(spark):
    """Every stored scope runs, so each table must hold the new facts only,
    also where a scope's fact is empty."""
    folder = data_dir("sf0.001")
    tables = catalog.working_copies(spark, folder)
    inputs = job.JobInputs(f"{folder}/order_detail.parquet", f"{folder}/reviews.parquet")
    for name, fact in job.run_all_scopes(spark, inputs, tables).items():
        stored = ParquetFactTable(spark, tables[name], job.FACT_SCHEMAS[name]).read()
        assert_same_rows(stored.toPandas(), fact.toPandas())


def test_all_scopes_fail_before_writing_if_one_scope_lacks_rows(spark, tmp_path):
    lines = [line(1, "2024-01-05 12:00:00", "A"), line(2, "2024-01-05 12:00:00", "A", country="CL")]
    folder = write_folder(spark, tmp_path / "in", lines, [review(1, 5, None)])
    inputs = job.JobInputs(f"{folder}/order_detail.parquet", f"{folder}/reviews.parquet")
    tables = {name: str(tmp_path / name) for name in job.FACT_ORDER}
    with pytest.raises(ValueError, match="CL"):
        job.run_all_scopes(spark, inputs, tables)
    assert not any((tmp_path / name).exists() for name in tables)


def test_peya_run_describes_what_is_stored(spark):
    rows = {r["fact_table"]: r for r in catalog.ops_facts_peya_history_run(spark, data_dir("sf0.001")).collect()}
    assert list(rows) == [config.SLOT_FACT_TABLE, config.OPTION_FACT_TABLE, config.PRODUCT_FACT_TABLE]
    slot = rows[config.SLOT_FACT_TABLE]
    assert slot["total"] >= slot["rows_written"] > 0 and slot["n_stars"] == 0
    for name in (config.OPTION_FACT_TABLE, config.PRODUCT_FACT_TABLE):
        assert tuple(rows[name])[1:] == (0, 0, 0, None, None)


def test_second_country_equals_the_first_ones_rules(spark, tmp_path):
    """The same rows under another country give the same fact."""
    facts = []
    for country, query in (("AR", catalog.fact_slot), ("CL", catalog.fact_slot_country_cl)):
        lines = [line(1, "2024-01-05 12:00:00", "A", country=country), line(2, "2024-01-06 20:00:00", "B", country=country)]
        folder = write_folder(spark, tmp_path / country, lines, [review(1, 5, None, country=country)])
        facts.append(query(spark, folder).drop("country").toPandas())
    assert_same_rows(*facts)
