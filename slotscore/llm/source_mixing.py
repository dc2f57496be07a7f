"""Mix document sources to target weights, in words.

Sources share the corpus's word count by weight, but none may be repeated
more than ``max_repeats`` times; what a small source cannot take is shared
among the others by weight.  The words are handed out as equal blocks by the
Sainte-Lague method: a party of weight w that holds s blocks bids
w / (2 s + 1) for the next one, and the highest bid wins.  Each source lines
its documents up in a seeded order and takes its blocks as one run from the
start, as often round as they go; so every document is taken equally often, or
once more before the run's end, and at most one is taken partly.

A source's line is laid in shards of about equal size, each ordered on its own.
Only sums per source and per shard are ever brought together; a source that
holds most of the corpus is many shards, a small one is a single shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscore.llm.storage import stored
from slotscore.llm.text_columns import same_row, word_count

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
SEED = 20


def highest_quotients(parties: DataFrame, group: str, party: str, weight: str, seats: str) -> DataFrame:
    """Add ``quota``: how many of the group's ``seats`` each party wins.

    With m parties of total weight W, at least floor(w (N - m/2) / W + 1/2)
    and at most floor(w (N + m/2 + 1) / W + 1/2) of N seats go to weight w,
    so only the bids between these bounds, about two a party, are ranked.
    Ties go to the smaller ``party``; a party without weight gets nothing.
    """
    whole = Window.partitionBy(group)
    positive = parties.where(F.col(weight) > 0)
    share = F.col(weight) / F.sum(weight).over(whole)
    half = F.count(F.lit(1)).over(whole) / 2
    bounded = positive.select(
        "*",
        F.greatest(F.floor(share * (F.col(seats) - half) + 0.5), F.lit(0)).alias("_sure"),
        F.floor(share * (F.col(seats) + half + 1) + 0.5).alias("_most"),
    ).withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    bids = bounded.where(F.col("_most") > F.col("_sure")).select(
        group, party, weight, "_open", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))).alias("_seat")
    )
    ranked = bids.withColumn(
        "_rank",
        F.row_number().over(whole.orderBy(F.desc(F.col(weight) / (2 * F.col("_seat") - 1)), party, "_seat")),
    )
    won = (
        ranked.where(F.col("_rank") <= F.col("_open"))
        .groupBy(F.col(group).alias("_g"), F.col(party).alias("_p"))
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    sure = bounded.select(F.col(group).alias("_bg"), F.col(party).alias("_bp"), "_sure")
    return (
        parties.join(sure, (F.col(group) == F.col("_bg")) & (F.col(party) == F.col("_bp")), "left")
        .join(won, (F.col(group) == F.col("_g")) & (F.col(party) == F.col("_p")), "left")
        .withColumn("quota", (F.coalesce("_sure", F.lit(0)) + F.coalesce("_won", F.lit(0))).cast("long"))
        .drop("_bg", "_bp", "_g", "_p", "_sure", "_won")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: its number ``source_no`` in code point order (null
    last), ``source_size`` and ``target`` words.

    The target is min(max_repeats * size, level * weight), with the level at
    which the targets sum to the corpus.  Taking sources in the order in which
    a rising level fills them, the level is the highest of
    (corpus - limits of those before) / (weights of this and those after).
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("source_no") - 1, F.lit(len(weights))))
    numbered = totals.withColumn("source_no", F.row_number().over(order)).withColumn("_weight", weight)
    numbered = numbered.withColumn("_limit", F.col("source_size") * max_repeats)
    filling = everything.orderBy(F.col("_limit") / F.col("_weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum(
        "_weight"
    ).over(after)
    levelled = numbered.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    target = F.least(F.col("_limit").cast("double"), F.col("_level") * F.col("_weight"))
    return levelled.select("source", "source_no", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """How many words the mix takes of every document.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns doc_id, size, source_size, target, taken and text_key, the text's
    hash.  ``weights`` repeat
    over the sources in code point order.  A null text has size 0 and is taken
    0 times; a null source is a source of its own.  Repeated rows count as
    separate documents.  No document is taken more than ``max_repeats`` times,
    and equal input gives equal output.
    """
    sizes = stored(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    corpus_words = sizes.agg(F.sum("size")).first()[0] or 0
    blocks = -(-corpus_words // block_words)

    # Each step reads the short table before it several times, so it is stored.
    targets = source_targets(sizes, weights, max_repeats).withColumns({"_all": F.lit(0), "_blocks": F.lit(blocks)})
    sources = highest_quotients(stored(targets, "mix-targets"), "_all", "source_no", "target", "_blocks").select(
        F.col("source").alias("_source"),
        "source_no",
        "source_size",
        "target",
        F.least(F.col("quota") * block_words, F.col("source_size") * max_repeats).alias("_take"),
    )
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    sharded = sizes.join(stored(sources, "mix-sources"), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), shards)
    )
    before = Window.partitionBy("_no").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    lengths = sharded.groupBy(F.col("source_no").alias("_no"), F.col("_shard").alias("_cell")).agg(F.sum("size").alias("_length"))
    begins = lengths.select("_no", "_cell", F.coalesce(F.sum("_length").over(before), F.lit(0)).alias("_begin"))

    line = Window.partitionBy("source_no", "_shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size", "text_key")
    placed = sharded.withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    joined = placed.join(stored(begins, "mix-shards"), (F.col("source_no") == F.col("_no")) & (F.col("_shard") == F.col("_cell")))

    length = F.greatest(F.col("source_size"), F.lit(1))
    rounds = F.floor(F.col("_take") / length)
    start = F.col("_begin") + F.col("_end") - F.col("size")
    partly = F.least(F.greatest(F.col("_take") - rounds * length - start, F.lit(0)), F.col("size"))
    taken = (rounds * F.col("size") + partly).cast("long")
    return joined.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "text_key")


def repeat_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it; the
    columns of ``documents``.

    The one document of a source that the mix takes partly is rounded to whole
    copies.  Rows of equal id and text share the copies that the mix takes of
    them all, so that they differ by one at most.
    """
    rows = mix.where(F.col("size") > 0).groupBy(F.col("doc_id").alias("_mixed_id"), F.col("text_key").alias("_mixed_key"))
    copies = F.round(F.sum("taken") / F.max("size")).cast("long")
    chosen = stored(rows.agg(copies.alias("_copies"), F.count(F.lit(1)).alias("_rows")).where("_copies > 0"), "mix-copies")
    same = same_row("_mixed_id", "_mixed_key")
    each = F.floor(F.col("_copies") / F.col("_rows"))
    even = documents.join(chosen.where("_copies % _rows = 0"), same).withColumn("_each", each)
    # Only rows where a source's run ends can differ, so few are numbered.
    number = F.row_number().over(Window.partitionBy("_mixed_id", "_mixed_key").orderBy("_mixed_id"))
    more = (number <= F.col("_copies") % F.col("_rows")).cast("long")
    uneven = documents.join(chosen.where("_copies % _rows > 0"), same).withColumn("_each", each + more).where("_each > 0")
    return even.union(uneven).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_each")))).select(*documents.columns)
