"""Narrowing, de-duplication and null-key removal at a fact's grain.

A fact's grain is the order, the twelve keys, at most one extra dimension
(review reason or product) and the five star indicators.  Whole-row
de-duplication at that grain undoes the fan-out of the order/review join:
an order rated twice with the same stars counts once, with different stars
twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.schemas import KEYS, SCORES


def project_fact_grain(labelled: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """order_id, the twelve keys, the extra dimensions and the star columns."""
    return labelled.select("order_id", *KEYS, *extra, *SCORES)


def distinct_fact_rows(grain: DataFrame) -> DataFrame:
    """Whole-row de-duplication; nulls compare equal."""
    return grain.distinct()


def none_null(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_null_keys(grain: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows with no null among ``keys``: a null key never forms a group."""
    return grain.where(none_null(keys))
