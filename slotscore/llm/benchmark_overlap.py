"""Find passages of benchmark items inside documents.

A window is ``window_words`` consecutive words of an item; an item with fewer
words is one window.  A window occurs in a document when all its words stand
there in the same order, so every window can be looked for by any one of its
shingles.  The join therefore uses a prefix of one: the window's rarest
shingle, by counts over all documents.  Where it is found, the window's place
in the document follows; windows that would reach over either end of the text
are dropped and the rest compared word by word.

Items are handled in blocks of bounded size, each sent to the executors in
turn, so documents are never shuffled with their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscore.llm.storage import stored
from slotscore.llm.word_scan import Words, byte_classes, scan_words, shingles, text_pieces

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Words of benchmark items sent to the executors at once, about 50 bytes each.
BLOCK_WORDS = 1_000_000
# Everything but digits and letters among the ASCII characters.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SEEN_BITS = 22


@dataclass
class Windows:
    """Windows of a block of items.  ``words`` holds the items' word hashes;
    window i starts at word ``start[i]``, is ``length[i]`` long and belongs to
    ``item[i]``.  Its shingle ``key[i]`` begins ``lead[i]`` words after it."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    key: np.ndarray
    lead: np.ndarray


def _keys(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of exactly ``width`` words, and the word each begins with."""
    keys, first = shingles(words, width)
    counts = np.diff(words.first)
    start = np.arange(len(keys)) + np.repeat(words.first[:-1] - first[:-1], np.diff(first))
    full = np.repeat(counts >= width, np.diff(first))
    return keys[full], start[full]


def _item_windows(texts: pa.Array, window: int, width: int) -> Windows:
    """Every window once for each shingle it holds."""
    classes = byte_classes(SEPARATORS)
    parts, base = [], 0
    for row, _, data, offsets in text_pieces(texts):
        words = scan_words(data, offsets, classes)
        counts = np.diff(words.first)
        for used in range(1, width + 1):
            keys, at = _keys(words, used)
            item = np.searchsorted(words.first, at, side="right") - 1
            # Items shorter than a shingle are looked for as a whole.
            fits = counts[item] >= width if used == width else counts[item] == used
            keys, at, item = keys[fits], at[fits], item[fits]
            length = np.minimum(counts[item], window)
            for lead in range(window - used + 1):
                start = at - lead
                held = (start >= words.first[item]) & (start + length <= words.first[item + 1]) & (lead + used <= length)
                n = int(held.sum())
                parts.append((start[held] + base, length[held], item[held] + row, keys[held], np.full(n, lead)))
        parts.append(words.hashes)
        base += len(words.hashes)
    hashes = [p for p in parts if isinstance(p, np.ndarray)]
    columns = [p for p in parts if not isinstance(p, np.ndarray)]
    none = np.empty(0, np.int64)
    start, length, item, key, lead = (np.concatenate(c) for c in zip(*columns, strict=True)) if columns else [none] * 5
    return Windows(np.concatenate(hashes) if hashes else none, start, length, item, key.astype(np.uint64), lead)


def _lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and a table that rules most other keys out."""
    keys = np.unique(keys)
    seen = np.zeros(1 << SEEN_BITS, bool)
    seen[keys >> np.uint64(64 - SEEN_BITS)] = True
    return keys, seen


def _find(keys: np.ndarray, known: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``keys`` of known keys, and which known key each is."""
    maybe = np.flatnonzero(seen[keys >> np.uint64(64 - SEEN_BITS)])
    at = np.minimum(np.searchsorted(known, keys[maybe]), max(len(known) - 1, 0))
    right = known[at] == keys[maybe] if len(known) else np.zeros(0, bool)
    return maybe[right], at[right]


def _count(keys: np.ndarray, widths: list[int]):
    """Per document (doc_id, text_key, n_words); per task also counts of
    ``keys``, by their place in sorted order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = _lookup(keys.value)
        classes = byte_classes(SEPARATORS)
        counts = np.zeros(len(known), np.int64)
        names = ["doc_id", "text_key", "n_words", "key", "count"]
        for batch in batches:
            sizes = [np.empty(0, np.int64)]
            for _, _, data, offsets in text_pieces(batch.column("text")):
                words = scan_words(data, offsets, classes)
                sizes.append(np.diff(words.first))
                for width in widths:
                    counts += np.bincount(_find(_keys(words, width)[0], known, seen)[1], minlength=len(known))
            none = pa.nulls(batch.num_rows, pa.int64())
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(np.concatenate(sizes)), none, none]
            yield pa.RecordBatch.from_arrays(columns, names)
        held = np.flatnonzero(counts)
        none = pa.nulls(len(held), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(held), pa.array(counts[held])], names)

    return run


def _rarest(windows: Windows, counts: np.ndarray) -> Windows:
    """Each window once, with the shingle found least often; windows with a
    shingle that no document holds are left out."""
    often = counts[np.searchsorted(np.unique(windows.key), windows.key)]
    order = np.lexsort((windows.lead, often, windows.start))
    first = np.ones(len(order), bool)
    first[1:] = windows.start[order][1:] != windows.start[order][:-1]
    order = order[first]
    order = order[often[order] > 0]
    order = order[np.argsort(windows.key[order], kind="stable")]
    return Windows(windows.words, *(getattr(windows, c)[order] for c in ("start", "length", "item", "key", "lead")))


def _verify(block, widths: list[int]):
    """(doc_id, text_key, runs, items) of documents in which windows occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, names = block.value
        known, seen = _lookup(windows.key)
        low = np.searchsorted(windows.key, known, side="left")
        many = np.searchsorted(windows.key, known, side="right") - low
        classes = byte_classes(SEPARATORS)
        for batch in batches:
            rows, runs, items = [], [], []
            for row, _, data, offsets in text_pieces(batch.column("text")):
                words = scan_words(data, offsets, classes)
                for width in widths:
                    keys, begins = _keys(words, width)
                    at, which = _find(keys, known, seen)
                    at, each = begins[at], many[which]
                    step = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                    window = np.repeat(low[which], each) + step
                    at = np.repeat(at, each)
                    owner = np.searchsorted(words.first, at, side="right") - 1
                    start = at - windows.lead[window]
                    length = windows.length[window]
                    inside = (start >= words.first[owner]) & (start + length <= words.first[owner + 1])
                    window, owner, start, length = window[inside], owner[inside], start[inside], length[inside]
                    equal = np.ones(len(window), bool)
                    for i in range(int(length.max(initial=0))):
                        here = np.flatnonzero(equal & (i < length))
                        equal[here] = words.hashes[start[here] + i] == windows.words[windows.start[window[here]] + i]
                    window, owner, start, length = window[equal], owner[equal], start[equal], length[equal]
                    rows.append(owner + row)
                    runs.append(np.stack((start - words.first[owner], start - words.first[owner] + length), axis=1))
                    items.append(windows.item[window])
            if not rows or not sum(map(len, rows)):
                continue
            rows, runs, items = np.concatenate(rows), np.concatenate(runs), np.concatenate(items)
            order = np.argsort(rows, kind="stable")
            hit, first = np.unique(rows[order], return_index=True)
            found = []
            for doc, own in zip(hit.tolist(), np.split(order, first[1:]), strict=True):
                named = sorted({names[i] for i in np.unique(items[own]).tolist()})
                found.append((doc, np.unique(runs[own], axis=0).tolist(), named))
            taken = batch.select(["doc_id", "text_key"]).take(pa.array([f[0] for f in found]))
            yield pa.RecordBatch.from_arrays(
                [
                    *taken.columns,
                    pa.array([f[1] for f in found], pa.list_(pa.list_(pa.int64()))),
                    pa.array([f[2] for f in found], pa.list_(pa.string())),
                ],
                ["doc_id", "text_key", "runs", "items"],
            )

    return run


def _covered(runs: F.Column) -> F.Column:
    """Number of words in the union of (start, end) runs."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("until"))

    def add(acc: F.Column, run: F.Column) -> F.Column:
        new = F.greatest(run[1] - F.greatest(run[0], acc["until"]), F.lit(0))
        return F.struct((acc["total"] + new).alias("total"), F.greatest(acc["until"], run[1]).alias("until"))

    return F.aggregate(F.sort_array(runs), start, add, lambda acc: acc["total"])


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Which benchmark items' windows occur in every document, and how many
    of its words they cover.

    Needs ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of
    the benchmark; A-Z equals a-z.  Returns doc_id, n_words, n_hit, items (the
    sorted ids, as strings), contaminated and text_key, the text's hash.  Null and empty texts have no
    words and match nothing; an item without id counts under the empty name.
    Repeated rows are judged alike.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    bytes_held = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-bytes_held // (6 * block_words)))
    widths = list(range(1, shingle_words + 1))
    summary, found = None, []
    for number in range(blocks):
        items = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        windows = _item_windows(items.column("text").combine_chunks(), window_words, shingle_words)
        used = [w for w in widths if w == shingle_words or (windows.length == w).any()]
        keys = spark.sparkContext.broadcast(windows.key)
        counted = stored(
            texts.mapInArrow(_count(keys, used), "doc_id long, text_key long, n_words long, key long, count long"), "item-counts"
        )
        summary = counted.where("key is null") if summary is None else summary
        held = counted.where("key is not null").groupBy("key").agg(F.sum("count").alias("count")).toArrow()
        counts = np.zeros(len(np.unique(windows.key)), np.int64)
        counts[held.column("key").to_numpy()] = held.column("count").to_numpy()
        block = spark.sparkContext.broadcast((_rarest(windows, counts), items.column("item_id").to_pylist()))
        found.append(
            texts.mapInArrow(_verify(block, used), "doc_id long, text_key long, runs array<array<long>>, items array<string>")
        )
    hits = (
        reduce(DataFrame.union, found)
        .groupBy("doc_id", "text_key")
        .agg(F.flatten(F.collect_set("runs")).alias("runs"), F.flatten(F.collect_set("items")).alias("items"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), "runs", "items")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_key").eqNullSafe(F.col("_text"))
    n_hit = F.coalesce(_covered(F.col("runs")), F.lit(0).cast("long"))
    names = F.array_sort(F.array_distinct(F.coalesce("items", F.array().cast("array<string>"))))
    return summary.join(hits, same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), names.alias("items"), (n_hit > 0).alias("contaminated"), "text_key"
    )
