"""Row-level helpers: recoding, totals, ratios, type coercion.

All are built-in Spark expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotscore.config import OPTION_RECODE, resolve_app
from slotscore.schemas import SCORES


def recode_option(option: Column, mapping: Mapping[str, str] = OPTION_RECODE) -> Column:
    """Single-pass exact recode of review reasons; others and null pass through."""
    expr = None
    for raw, canonical in mapping.items():
        expr = (F.when if expr is None else expr.when)(option == F.lit(raw), F.lit(canonical))
    return option if expr is None else expr.otherwise(option)


def score_total(columns: Iterable[str] = SCORES) -> Column:
    """Integer sum of the star columns, as bigint."""
    cols = [F.col(c) for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total.cast("bigint")


def review_coeff(days: Column, n_reviews: Column) -> Column:
    """Days per review as double; null when there is no review."""
    return F.try_divide(days.cast("double"), n_reviews.cast("double"))


def inf_as_null(c: Column) -> Column:
    """Null for NaN and +/- infinity, else the value."""
    return F.when(
        F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf"))), F.lit(None)
    ).otherwise(c)


def tag_app(df: DataFrame, app_code: str) -> DataFrame:
    """Add the run's fact tag ('RP' or 'PEYA') as a constant ``app`` column."""
    return df.withColumn("app", F.lit(resolve_app(app_code)[1]))


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _whole_number(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast to an integral type, failing on any value that is not whole."""
    if isinstance(source, _INTEGRAL):
        return c.cast(target)
    if isinstance(source, T.StringType):
        whole = F.regexp_extract(F.trim(c), r"^([+-]?\d+)(?:\.0*)?$", 1)
        number = F.when(whole != "", whole).try_cast(target)
        failure = F.raise_error(F.concat(F.lit(f"column {name} holds text that is not a whole number: "), c))
        return F.when(c.isNull() | number.isNotNull(), number).otherwise(failure.cast(target))
    if not isinstance(source, _FRACTIONAL):
        return c.cast(target)
    failure = F.raise_error(F.concat(F.lit(f"column {name} holds a value that is not a whole number: "), c.cast("string")))
    return F.when(c.isNull(), F.lit(None).cast(target)).when(c == F.floor(c), c.cast(target)).otherwise(failure.cast(target))


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in its order, typed as declared.

    Integral targets fail the job on text that is no number and on values that
    are not whole, instead of dropping or rounding them.  A date target from a
    timestamp keeps the calendar date.
    """
    current = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        if field.name not in current:
            raise ValueError(f"column {field.name} is missing")
        source = current[field.name]
        c = F.col(field.name)
        if source == field.dataType:
            out.append(c)
        elif isinstance(field.dataType, _INTEGRAL):
            out.append(_whole_number(c, source, field.dataType, field.name).alias(field.name))
        else:
            out.append(c.cast(field.dataType).alias(field.name))
    return df.select(*out)


def cast_date_to_timestamp(df: DataFrame, columns: Iterable[str] = ("date",)) -> DataFrame:
    """Turn date columns into midnight wall-clock timestamps, as the database sink stores them."""
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in columns})
