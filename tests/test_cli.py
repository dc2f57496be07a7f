"""The command line runs the job and leaves the three fact tables."""

import pytest

from builders import FANOUT_LINES, FANOUT_REVIEWS, write_folder
from conftest import assert_same_rows
from slotscore import cli, config
from slotscore.plans import catalog
from slotscore.schemas import SLOT_FACT_SCHEMA
from slotscore.sinks.parquet_table import ParquetFactTable


def test_history_run_from_the_command_line(spark, tmp_path):
    folder = write_folder(spark, tmp_path / "in", FANOUT_LINES, FANOUT_REVIEWS)
    tables = tmp_path / "facts"
    cli.main([
        "--order-detail", f"{folder}/order_detail.parquet",
        "--reviews", f"{folder}/reviews.parquet",
        "--tables", str(tables),
        "--country", "ar",
        "--app", "rappi",
        "--history",
    ])
    stored = ParquetFactTable(spark, str(tables / "fct_ops_orders_score_slottime"), SLOT_FACT_SCHEMA).read()
    assert_same_rows(stored.toPandas(), catalog.fact_slot(spark, folder).toPandas())
    for name in ("fct_ops_orders_score_slottime_options", "fct_ops_orders_score_slottime_products"):
        assert (tables / name).exists()


@pytest.mark.parametrize(
    "flags",
    [
        ["--all-scopes", "--country", "AR"],
        ["--all-scopes", "--app", "RP"],
        ["--all-scopes", "--as-of", "2024-12-10"],
        ["--all-scopes", "--unscoped"],
        ["--history", "--as-of", "2024-12-10"],
    ],
)
def test_conflicting_flags_are_refused(flags):
    with pytest.raises(SystemExit):
        cli.parse_args(["--order-detail", "o", "--reviews", "r", "--tables", "t", *flags])


def test_a_run_is_incremental_unless_history_is_asked_for():
    assert not config.RunParams().history
    assert not cli.parse_args(["--order-detail", "o", "--reviews", "r", "--tables", "t"]).history
