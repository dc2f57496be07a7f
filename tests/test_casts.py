"""Casting to declared types never drops or rounds a value."""

import pytest
from pyspark.sql import types as T

from slotscore.functions.scalars import cast_to_schema

TARGET = T.StructType([T.StructField("n", T.LongType())])


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("text", ["abc", "1.5", "1.00000000001", "", "99999999999999999999"])
def test_text_that_is_no_whole_number_fails(spark, ansi, text):
    with pytest.raises(Exception, match="not a whole number"):
        cast_to_schema(spark.createDataFrame([(text,)], "n string"), TARGET).collect()


def test_whole_numbers_and_nulls_pass(spark, ansi):
    rows = spark.createDataFrame([("1.0",), (" -7 ",), ("12",), (None,)], "n string")
    assert [r["n"] for r in cast_to_schema(rows, TARGET).collect()] == [1, -7, 12, None]
    assert cast_to_schema(spark.createDataFrame([(2.0,)], "n double"), TARGET).first()["n"] == 2
