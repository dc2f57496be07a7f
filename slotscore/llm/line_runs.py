"""Delete runs of lines that repeat earlier text.

Documents are sequences of line ids.  A suffix array over all of them is built
by prefix doubling: suffixes are ranked by their first line, then by pairs of
ranks that lie 1, 2, 4, ... lines apart, each round sorting the distinct pairs
across the cluster and dropping suffixes that are already unique.  Suffixes
of equal rank after a round form an interval that shares a prefix of that many
lines.  Any run of lines is two overlapping prefixes of a power of two, so two
runs are equal exactly if these ranks are.

A run matters from ``min_words`` words on.  Every line therefore needs only
the shortest such run that begins with it and the shortest that ends with it;
together these cover each maximal repeated run completely, and ranking stops
at the longest of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotscore.llm.storage import stored
from slotscore.llm.text_columns import WORD, let, word_count

MIN_WORDS = 50
DOC = ["doc_id", "text_key"]


def _lines_needed(counts: Column, min_words: int) -> Column:
    """How many leading entries of ``counts`` sum to ``min_words``; null if
    all together do not."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("lines"))

    def add(acc: Column, count: Column) -> Column:
        return F.when(acc["words"] >= min_words, acc).otherwise(
            F.struct((acc["words"] + count).alias("words"), (acc["lines"] + 1).alias("lines"))
        )

    return F.aggregate(counts, start, add, lambda acc: F.when(acc["words"] >= min_words, acc["lines"]))


def line_table(documents: DataFrame, min_words: int) -> DataFrame:
    """One row per line that has a word: its number among these lines ``at``,
    in the text ``line_no``, its ``line`` id, and the lengths in lines of the
    shortest long enough runs that begin (``ahead``) and end (``back``) here."""
    split = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    worded = F.filter(split, lambda x: x["line"].rlike(WORD))

    def described(lines: Column) -> Column:
        def one(counts: Column) -> Column:
            return F.transform(
                lines,
                lambda x, i: F.struct(
                    x["line_no"].alias("line_no"),
                    F.xxhash64(x["line"]).alias("line"),
                    _lines_needed(F.slice(counts, i + 1, min_words), min_words).alias("ahead"),
                    _lines_needed(
                        F.reverse(F.slice(counts, F.greatest(i + 2 - min_words, F.lit(1)), F.least(i + 1, F.lit(min_words)))),
                        min_words,
                    ).alias("back"),
                ),
            )

        return let(F.transform(lines, lambda x: word_count(x["line"])), one)

    rows = documents.select(*DOC, F.posexplode(let(worded, described)).alias("at", "x"))
    return rows.select(*DOC, "at", "x.*")


def _ranked(suffixes: DataFrame, level: int) -> DataFrame:
    """Add ``rank_<level>``: the order of suffixes by their first 2^level
    lines; null where these lines occur once or the text ends before."""
    if level == 0:
        first, second = F.col("line"), F.lit(0).cast("long")
    else:
        half = 1 << (level - 1)
        ahead = Window.partitionBy(*DOC).orderBy("at").rangeBetween(half, half)
        first, second = F.col(f"rank_{level - 1}"), F.max(f"rank_{level - 1}").over(ahead)
    paired = suffixes.withColumns({"_a": first, "_b": second})
    repeated = paired.where("_a is not null and _b is not null").groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    # Numbers given after a global sort follow its order.
    named = repeated.where("_n > 1").orderBy("_a", "_b").select("_a", "_b", F.monotonically_increasing_id().alias(f"rank_{level}"))
    return paired.join(stored(named, "line-ranks"), ["_a", "_b"], "inner" if level == 0 else "left").drop("_a", "_b")


def _join_places(left: DataFrame, right: DataFrame, place: str) -> DataFrame:
    """Join on document and ``place``; documents without id match as well."""
    named = right.withColumnsRenamed({"doc_id": "_id", "text_key": "_key", place: "_place"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")) & (F.col(place) == F.col("_place"))
    return left.join(named, same).drop("_id", "_key", "_place")


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines (doc_id, text_key, line_no) inside runs of at least ``min_words``
    words that occur earlier, by doc_id and place in the text."""
    suffixes = stored(_ranked(stored(line_table(documents, min_words), "lines"), 0).distinct(), "suffixes")
    longest = suffixes.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 1
    levels = longest.bit_length()
    for level in range(1, levels):
        suffixes = stored(_ranked(suffixes, level), "suffixes")

    ahead = suffixes.select(*DOC, F.col("at").alias("start"), F.col("ahead").alias("length"))
    back = suffixes.select(*DOC, (F.col("at") - F.col("back") + 1).alias("start"), F.col("back").alias("length"))
    level = F.floor(F.log2("length")).cast("int")
    runs = ahead.union(back).where("length is not null").distinct().withColumn("level", level)
    ranks = F.array(*[F.col(f"rank_{i}") for i in range(levels)])
    head = suffixes.select(*DOC, F.col("at").alias("start"), ranks.alias("_head"))
    tail = suffixes.select(*DOC, F.col("at").alias("_last"), ranks.alias("_tail"))
    placed = runs.withColumn("_last", F.expr("start + length - cast(shiftleft(1, level) as int)"))
    equal = _join_places(_join_places(placed, head, "start"), tail, "_last")
    equal = equal.select(
        *DOC, "start", "length", F.get("_head", F.col("level")).alias("_a"), F.get("_tail", F.col("level")).alias("_b")
    ).where("_a is not null and _b is not null")
    equal = stored(equal, "line-runs")

    key = ["length", "_a", "_b"]
    first = equal.groupBy(*key).agg(F.min(F.struct(*DOC, "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    later = equal.join(first.where("n > 1").drop("n"), key).where(F.struct(*DOC, "start") > F.col("first"))
    # A copy that overlaps the first one in the same text begins behind it.
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    begin = F.when(same, F.greatest("start", F.col("first.start") + F.col("length"))).otherwise(F.col("start"))
    end = F.col("start") + F.col("length") - 1
    gone = later.withColumns({"_from": begin, "_to": end}).where("_from <= _to")
    gone = gone.select(*DOC, F.explode(F.sequence("_from", "_to")).alias("at")).distinct()
    return _join_places(suffixes.select(*DOC, "at", "line_no"), gone, "at").select(*DOC, "line_no")


def remove_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the line runs that repeat earlier text.

    Needs ``doc_id`` and ``text``.  Returns doc_id, text, n_lines (before) and
    removed_lines, the removed lines' numbers from 0.  The first copy of a run
    stays.  Lines without words never count; lines between removed ones stay.
    A document without id comes before all others.  A null text stays null,
    and rows that repeat a whole row are treated alike, as one document.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    removed = repeated_lines(texts, min_words).groupBy(*DOC).agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    removed = removed.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "removed_lines")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    lines = F.split("text", "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines"))
    kept = let(lines, lambda held: F.array_join(F.transform(numbers, lambda i: F.get(held, i)), "\n"))
    return texts.join(removed, same, "left").select(
        "doc_id",
        F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )
