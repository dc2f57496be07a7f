"""Reject low-quality documents with a short-circuit cascade of rules.

A document fails as soon as one rule rejects it, so cheap rules that reject
much should run first.  Each rule's cost and share of rejections are measured
on a small sample and the rules ordered by rejections per second.  The order
changes only how long the cascade takes, never which documents it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.llm.text_columns import SPACES, WORD, characters_removed, let, word_count, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
SAMPLE_ROWS = 256


def rules(text: Column) -> dict[str, Column]:
    """Named conditions, true for a text that the rule rejects."""
    count = word_count(text)
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return {
        "too many symbols": characters_removed(text, SYMBOLS) * 10 > count,
        "mostly exclamations": characters_removed(text, "!") * 10 > count * 3,
        "mostly capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) * 2 > letters,
        "very long words": F.length(text) - characters_removed(text, SPACES) > count * 20,
        "hardly any letters": letters * 2 < F.length(text) - characters_removed(text, SPACES),
    }


def order_by_yield(documents: DataFrame, conditions: Mapping[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, most rejections per second of work first.

    Measures the rows holding the table's first ``sample_rows`` ids, so only
    the file parts with these ids are read.
    """
    ids = [r[0] for r in documents.select("doc_id").where("doc_id is not null").head(sample_rows)]
    sample = documents.where(F.col("doc_id").isin(ids)).select("text").persist()
    try:
        total = sample.count()
        yields = {}
        for name, rejects in conditions.items():
            began = time.perf_counter()
            rejected = sample.where(rejects).count()
            yields[name] = (rejected + 1) / (total + 1) / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(conditions, key=lambda name: -yields[name])


def first_rejection(conditions: Mapping[str, Column], order: Sequence[str]) -> Column:
    """Name of the first rule in ``order`` that rejects, or null; rules after
    it are not evaluated."""
    decided = None
    for name in order:
        decided = (F if decided is None else decided).when(conditions[name], F.lit(name))
    return F.lit(None).cast("string") if decided is None else decided


def _words_in_repeated_windows(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""

    def covered(pairs: Column) -> Column:
        def repeats(pair: Column, i: Column) -> Column:
            same_before = F.get(pairs, i - 1)["window"] == pair["window"]
            same_after = F.get(pairs, i + 1)["window"] == pair["window"]
            return F.coalesce(same_before, F.lit(False)) | F.coalesce(same_after, F.lit(False))

        places = F.sort_array(F.transform(F.filter(pairs, repeats), lambda p: p["place"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(-REPEAT_WINDOW).alias("last"))
        return F.aggregate(
            places,
            start,
            lambda acc, place: F.struct(
                (acc["total"] + F.least(place - acc["last"], F.lit(REPEAT_WINDOW))).alias("total"), place.alias("last")
            ),
            lambda acc: acc["total"],
        )

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.alias("place")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        let(F.sort_array(placed), covered)
    )


def measures(text: Column) -> Column:
    """Counts over the whole text as one struct; all 0 for null.

    ``n_repeat_words`` counts the words inside five-word windows that occur
    at least twice in the text, compared by their 64-bit hash.
    """

    def repeated(held: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(held) - REPEAT_WINDOW + 1)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(held, i, REPEAT_WINDOW)))
        return F.when(F.size(held) > REPEAT_WINDOW, let(hashes, _words_in_repeated_windows)).otherwise(F.lit(0))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda held: F.struct(
            F.size(held).cast("long").alias("n_words"),
            F.coalesce(F.length(text) - characters_removed(text, SPACES), F.lit(0)).cast("long").alias("word_chars"),
            characters_removed(text, SYMBOLS).alias("n_symbols"),
            F.coalesce(let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))), F.lit(0))
            .cast("long")
            .alias("n_dup_lines"),
            repeated(held).cast("long").alias("n_repeat_words"),
        ),
    )


def judge_quality(
    documents: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Measures and verdict for every document (``doc_id``, ``text``).

    Returns doc_id, the five measures, base_failed (too short, or too many
    words in repeated windows), kept, and rejected_by: the cascade's rule that
    rejected a document which passed the base checks.  A null or empty text
    fails the base checks.
    """
    conditions = rules(F.col("text"))
    order = order_by_yield(documents, conditions, sample_rows)
    measured = documents.select("doc_id", "text", measures(F.col("text")).alias("_m")).select("doc_id", "text", "_m.*")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    judged = measured.withColumn("base_failed", failed).withColumn(
        "rejected_by", F.when(~F.col("base_failed"), first_rejection(conditions, order))
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()).drop("text")
