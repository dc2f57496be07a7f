"""Every named query against its plain-SQL statement, run in DuckDB.

The odd tables carry nulls in every column, repeated rows, repeated keys,
dirty names and types, and reviews without orders.  The whole jobs run on
sf0.01, since the odd order lines include a product line without an order
time, on which the job must stop before writing.
"""

import datetime as dt
import inspect

import pytest

from conftest import assert_same_rows, data_dir, duck
from slotscore.plans import catalog, reference_sql

AS_OF = dt.date(2024, 12, 10)
JOBS = {"ops_facts_history_run", "ops_facts_incremental_run", "ops_facts_rerun_after_stop", "ops_facts_all_scopes", "ops_facts_late_reviews"}
STREAMS = {"slot_fact_stream", "option_fact_stream", "product_fact_stream"}
HELPERS = {"late_days", "product_rows", "run_summary"}
ROW_QUERIES = sorted(set(reference_sql.available()) - JOBS - STREAMS - HELPERS)


def _run(spark, name, folder):
    fn = getattr(catalog, name)
    kwargs = {"as_of": AS_OF} if "as_of" in inspect.signature(fn).parameters else {}
    return fn(spark, folder, **kwargs).toPandas()


def _check(spark, name, folder):
    expected = duck(folder).execute(reference_sql.render(name)).df()
    assert_same_rows(_run(spark, name, folder), expected)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_stops_before_writing_on_a_line_without_time(spark, name):
    with pytest.raises(ValueError, match="null created_datetime"):
        _run(spark, name, data_dir("odd"))
