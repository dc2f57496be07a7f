"""Text sketches against whole sets of word shingles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from slotscore.llm.shingle_sketch import LEAST_KEPT, add_sketches, containment, fingerprint, merged, resemblance


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def words(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(count))


def compared(spark, pairs):
    rows = spark.createDataFrame([(i, a, b, "kept") for i, (a, b) in enumerate(pairs)], "n int, a string, b string, hashes string")
    found = add_sketches(rows.repartition(2), {"a": "x", "b": "y"}).select(
        "n",
        "hashes",
        containment(F.col("x"), F.col("y")).alias("inside"),
        resemblance(F.col("x"), F.col("y")).alias("alike"),
        fingerprint(F.col("x")).alias("x"),
        fingerprint(F.col("y")).alias("y"),
    )
    return sorted(found.collect())


def test_short_texts_are_compared_exactly(spark):
    short = [words(1, 30), words(1, 20), "Only three words", "only  three\nWORDS", "x", "", " \n ", None, words(2, 8) + " " + words(1, 30)]
    pairs = [(a, b) for a in short for b in short]
    for (a, b), row in zip(pairs, compared(spark, pairs), strict=True):
        x, y = shingle_set(a), shingle_set(b)
        assert row["inside"] == pytest.approx(len(x & y) / len(x) if x else 0)
        assert row["alike"] == pytest.approx(len(x & y) / len(x | y) if x | y else 1)
        assert (row["x"] == row["y"]) == (x == y)
        assert row["hashes"] == "kept"


def test_unequal_long_texts_are_estimated(spark):
    long, other = words(3, 60_000), words(4, 60_000)
    part = " ".join(long.split()[20_000:26_000])
    half = " ".join(long.split()[:3_000]) + " " + words(5, 3_000)
    for row, want in zip(compared(spark, [(part, long), (part, other), (half, long), (long, part)]), (1, 0, 0.5, 0.1), strict=True):
        assert row["inside"] == pytest.approx(want, abs=0.08)


def test_sketches_of_parts_merge(spark):
    a, b = words(6, 4_000), words(7, 50)
    whole = spark.createDataFrame([(a, b, a + "\n" + b)], "a string, b string, both string")
    row = add_sketches(whole, {"a": "a", "b": "b", "both": "both"}).select(merged(F.col("a"), F.col("b")).alias("sum"), "both").first()
    # The four shingles across the seam belong to the whole text alone.
    seam = set(row["both"]["hashes"]) - set(row["sum"]["hashes"])
    assert len(seam) <= 4 and not set(row["sum"]["hashes"]) - set(row["both"]["hashes"])
    assert len(row["both"]["hashes"]) > LEAST_KEPT


def test_no_rows(spark):
    assert add_sketches(spark.createDataFrame([], "a string"), {"a": "s"}).count() == 0
