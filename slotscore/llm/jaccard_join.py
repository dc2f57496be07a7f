"""Exact near-duplicate join on five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100.  The result is exact: filters only skip pairs that
cannot link or that are already known to be connected.

1. Every text is read once for its shingle set's size and signature, and for
   how many documents hold each shingle, counted in a table of fixed size.
   Documents with equal sets form one class and go on as one.
2. Each class orders its shingles from rare to frequent by these counts.  Two
   similar sets must share a shingle among the first (1 - t) * size + 1 of
   both, so only this prefix is joined.  Frequent shingles stand last and
   rarely enter it.  They must also share m among the first (1 - t) * size + m,
   so a single phrase that two texts share by chance makes no candidate.
3. Classes that share a prefix shingle are compared with one hub of that
   shingle first: as many pairs as rows, however large the group.  What is
   then connected needs no further comparison; the pairs that are left over
   are compared directly.
4. Candidate pairs pass a length and a positional filter in the join, then a
   suffix filter: shingles are dealt into bins, and if the bin sizes of two
   sets differ too much in total, so do the sets.  What remains is verified on
   the whole sets, once per pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.llm.components import connected_components
from slotscore.llm.storage import stored
from slotscore.llm.word_scan import byte_classes, mixed, scan_words, shingles, text_pieces

SHINGLE_WORDS = 5
PERCENT = 75
SPACES = b"\t\n\x0b\x0c\r "
# Shingles are counted in 2^COUNT_BITS bins, handed on in blocks of BLOCK_BINS.
# In a coarser table a shingle of some hundred documents drowns among single ones.
COUNT_BITS = 20
BLOCK_BINS = 1 << 14
FILTER_BITS = 26
BINS = 128
# Prefix shingles that a pair must share: one, and one more for every so many in
# the smaller set, since longer texts share more phrases by chance.
SHARED_STEP = 50
MOST_SHARED = 4
# A shingle counted this often has its rows spread over SPREAD tasks.
FREQUENT = 100_000
SPREAD = 1024


def _distinct_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingles, offsets) of runs of texts: each text's distinct
    shingle hashes, ascending."""
    classes = byte_classes(SPACES)
    for row, _, data, offsets in text_pieces(texts):
        keys, first = shingles(scan_words(data, offsets, classes), width)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.argsort(keys)
        order = order[np.argsort(owner[order], kind="stable")]
        keys, owner = keys[order], owner[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        keys, owner = keys[new], owner[new]
        yield row, keys, np.searchsorted(owner, np.arange(len(first)))


def _sum_each(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)))
    return sums[first[1:]] - sums[first[:-1]]


def _signatures(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit value per set, equal for equal sets."""
    total = _sum_each(mixed(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)), first)
    return mixed(total + np.diff(first).astype(np.uint64)).view(np.int64)


def _summarise(width: int):
    """Per document (doc_id, size, node); per task also its shingle counts as
    (block, packed counts of the block's bins)."""
    names = ["doc_id", "text_key", "n_shingles", "node", "block", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            sizes, nodes = [], []
            for _, keys, first in _distinct_sets(batch.column("text"), width):
                counts += np.bincount((keys >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
                sizes.append(np.diff(first))
                nodes.append(_signatures(keys, first))
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
                    pa.array(np.concatenate(nodes) if nodes else [], pa.int64()),
                    pa.nulls(rows, pa.int32()),
                    pa.nulls(rows, pa.binary()),
                ],
                names,
            )
        blocks = counts.reshape(-1, BLOCK_BINS)
        held = np.flatnonzero(blocks.any(axis=1))
        none = pa.nulls(len(held), pa.int64())
        packed = pa.array([zlib.compress(blocks[i].tobytes(), 1) for i in held], pa.binary())
        yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(held, pa.int32()), packed], names)

    return run


def _summed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tasks' packed counts added up, one row per block."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            counts = np.frombuffer(zlib.decompress(packed), np.int64)
            totals[block] = totals[block] + counts if block in totals else counts
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([c.tobytes() for c in totals.values()], pa.binary())], ["block", "counts"]
    )


def _shingle_counts(summary: DataFrame) -> np.ndarray:
    """How many documents hold a shingle of each bin."""
    blocks = summary.where("block is not null").select("block", "counts").repartition("block")
    summed = blocks.mapInArrow(_summed_blocks, "block int, counts binary").toArrow()
    counts = np.zeros(((1 << COUNT_BITS) // BLOCK_BINS, BLOCK_BINS), np.int64)
    for block, held in zip(summed.column("block").to_pylist(), summed.column("counts").to_pylist(), strict=True):
        counts[block] = np.frombuffer(held, np.int64)
    return counts.reshape(-1)


def _prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    shared = np.minimum(1 + sizes // SHARED_STEP, MOST_SHARED)
    return np.minimum(sizes, sizes - (sizes * percent + 99) // 100 + shared)


def _prefixes(counts, width: int, percent: int):
    """(key, node, size, place, salt) of every class's prefix shingles, from rare to
    frequent; a class met twice in a task is given once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        frequent_from = FREQUENT + 2 * frequency.mean()
        seen: set[int] = set()
        for batch in batches:
            for _, keys, first in _distinct_sets(batch.column("text"), width):
                sizes, nodes = np.diff(first), _signatures(keys, first)
                fresh = np.zeros(len(nodes), bool)
                for i, node in enumerate(nodes.tolist()):
                    if node not in seen:
                        seen.add(node)
                        fresh[i] = True
                owner = np.repeat(np.arange(len(sizes)), sizes)
                held = fresh[owner]
                keys, owner = keys[held], owner[held]
                order = np.argsort(frequency[(keys >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                order = order[np.argsort(owner[order], kind="stable")]
                keys, owner = keys[order], owner[order]
                start = np.searchsorted(owner, np.arange(len(sizes)))
                place = np.arange(len(keys)) - start[owner]
                prefix = place < _prefix_length(sizes, percent)[owner]
                keys, owner, place = keys[prefix], owner[prefix], place[prefix]
                frequent = frequency[(keys >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] > frequent_from
                salt = np.where(frequent, nodes[owner] % SPREAD + 1, 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.view(np.int64)),
                        pa.array(nodes[owner]),
                        pa.array(sizes[owner], pa.int32()),
                        pa.array(place, pa.int32()),
                        pa.array(salt, pa.int32()),
                    ],
                    ["key", "node", "size", "place", "salt"],
                )

    return run


def _shared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key`` and ``node``, one for each class whose key
    another class has too, and one for each class of a frequent shingle, whose
    rows are spread over several tasks."""
    held, held_shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        keys, nodes = table.column("key").to_numpy(), table.column("node").to_numpy()
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        table, keys = table.filter(pa.array(new)), keys[new]
        shared = table.column("salt").to_numpy() > 0
        same = keys[1:] == keys[:-1]
        shared[1:] |= same
        shared[:-1] |= same
        shared[0] |= held_shared
        yield from table.slice(0, len(keys) - 1).filter(pa.array(shared[:-1])).to_batches()
        held, held_shared = table.slice(len(keys) - 1), bool(shared[-1])
    if held_shared:
        yield from held.to_batches()


def _needed(a: Column, b: Column, percent: int) -> Column:
    """Shared shingles that sets of sizes ``a`` and ``b`` need to link."""
    return F.ceil((a + b) * percent / F.lit(100 + percent))


def _leading(rows: DataFrame, percent: int) -> DataFrame:
    """Rows of the prefix in which linked classes share at least one shingle."""
    return rows.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for a pair that shares a shingle: the
    smaller set must be large enough, and so must what stands behind the
    shared shingle in both."""
    size_a, size_b, place_a, place_b = (F.col(f"{x}.{c}") for c in ("size", "place") for x in (a, b))
    long_enough = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent
    return long_enough & (F.least(size_a - place_a, size_b - place_b) >= _needed(size_a, size_b, percent))


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _sharing(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """The pairs that share as many prefix shingles as linked ones must."""
    held = shared.groupBy("node").agg(F.collect_set("key").alias("held"), F.first("size").alias("size"))
    x, y = (held.select(F.col("node").alias(c), F.struct("held", "size").alias(f"_{c}")) for c in ("a", "b"))
    size_a, size_b = F.col("_a.size"), F.col("_b.size")
    by_size = F.floor(F.least(size_a, size_b) / SHARED_STEP) + 1
    least = F.least(by_size, F.lit(MOST_SHARED), _needed(size_a, size_b, percent))
    enough = F.size(F.array_intersect("_a.held", "_b.held")) >= least
    return pairs.join(x, "a").join(y, "b").where(enough).select("a", "b")


def _with_component(rows: DataFrame, components: DataFrame | None) -> DataFrame:
    """Rows with ``part``, the component that their class is known to be in."""
    if components is None:
        return rows.withColumn("part", F.col("node"))
    return rows.join(components, "node", "left").withColumn("part", F.coalesce("root", "node")).drop("root")


def _hub_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Each class with the hub of each of its shingles: the class in which the
    shingle stands first, which has the fewest rare shingles of its own."""
    hubs = (
        rows.groupBy("key")
        .agg(F.min(F.struct("place", "node", "size", "part")).alias("h"), F.min("part").alias("lo"), F.max("part").alias("hi"))
        .where("lo < hi")
    )
    joined = rows.alias("r").join(hubs, "key").where("r.part <> h.part")
    return joined.where(_may_link("r", "h", percent)).select(*_pair(F.col("r.node"), F.col("h.node"))).distinct()


def _open_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes that share a shingle and are not yet connected."""
    keys = rows.groupBy("key").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi").select("key")
    left = rows.join(keys, "key", "left_semi")
    joined = left.alias("x").join(left.alias("y"), "key").where("x.node < y.node and x.part <> y.part")
    return joined.where(_may_link("x", "y", percent)).select(*_pair(F.col("x.node"), F.col("y.node"))).distinct()


def _member_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for every class in ``pairs``, in a table of fixed size; other
    classes may share a bit, which costs time only."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    placed = nodes.select(F.col("node").bitwiseAND((1 << FILTER_BITS) - 1).alias("place"))
    held = placed.groupBy(F.expr("cast(place div 64 as int)").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")
    )
    held = held.toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[held.column("at").to_numpy()] = held.column("bits").to_numpy()
    return table.view(np.uint64)


def _member_sets(members, width: int):
    """(node, bins, keys) of the classes that ``members`` names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = members.value
        seen: set[int] = set()
        for batch in batches:
            for _, keys, first in _distinct_sets(batch.column("text"), width):
                nodes = _signatures(keys, first)
                place = nodes.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
                named = (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)
                out: tuple[list, list, list] = ([], [], [])
                for i in np.flatnonzero(named).tolist():
                    if nodes[i] in seen or first[i] == first[i + 1]:
                        continue
                    seen.add(nodes[i])
                    own = keys[first[i] : first[i + 1]]
                    out[0].append(nodes[i])
                    out[1].append(np.bincount((own % np.uint64(BINS)).astype(np.int64), minlength=BINS).astype(np.int32).tobytes())
                    out[2].append(own.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.int64()), pa.array(out[1], pa.binary()), pa.array(out[2], pa.binary())],
                    ["node", "bins", "keys"],
                )

    return run


def _similar_bins(percent: int):
    """Suffix filter: pairs whose bin sizes differ by no more than the sets may."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int32).reshape(-1, BINS) for c in ("x_bins", "y_bins")
            )
            both = x.sum(1, dtype=np.int64) + y.sum(1, dtype=np.int64)
            needed = -(-both * percent // (100 + percent))
            alike = np.abs(x - y).sum(1) <= both - 2 * needed
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return run


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for x, y in zip(batch.column("x_keys"), batch.column("y_keys"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                links.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    return run


def _linked(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs of classes that are similar, each compared once."""
    spark = documents.sparkSession
    members = spark.sparkContext.broadcast(_member_filter(pairs))
    sets = stored(
        documents.select("text").mapInArrow(_member_sets(members, width), "node long, bins binary, keys binary"),
        "shingle-sets",
    )
    members.destroy()
    sets = sets.dropDuplicates(["node"])

    def beside(rows: DataFrame, column: str) -> DataFrame:
        x = sets.select(F.col("node").alias("a"), F.col(column).alias(f"x_{column}"))
        y = sets.select(F.col("node").alias("b"), F.col(column).alias(f"y_{column}"))
        return rows.join(x, "a").join(y, "b").select("a", "b", f"x_{column}", f"y_{column}")

    alike = stored(beside(pairs, "bins").mapInArrow(_similar_bins(percent), "a long, b long"), "alike-pairs")
    return stored(beside(alike, "keys").mapInArrow(_verified(percent), "a long, b long"), "similar-pairs")


def similar_documents(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of near-duplicates that every document belongs to.

    Needs ``doc_id`` (bigint) and ``text``.  Returns doc_id, n_shingles and
    component_id, the smallest doc_id that can be reached over links.  A text
    of fewer than ``width`` words is one shingle; a text without words, or a
    null one, has none, links with nothing and is its own group.  A row
    without doc_id gets the smallest id of its group, if there is one.

    ``is_first`` marks the document that stands for its group.  Where ids
    repeat, ``text_key``, the text's hash, tells the rows apart; rows that
    repeat both are marked alike.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    summary = stored(
        texts.mapInArrow(
            _summarise(width), "doc_id long, text_key long, n_shingles long, node long, block int, counts binary"
        ),
        "shingle-counts",
    )
    counts = spark.sparkContext.broadcast(_shingle_counts(summary))

    prefixes = texts.select("text").mapInArrow(
        _prefixes(counts, width, percent), "key long, node long, size int, place int, salt int"
    )
    shared = stored(
        prefixes.repartition("key", "salt").sortWithinPartitions("key", "node").mapInArrow(_shared_rows, prefixes.schema).drop("salt"),
        "shared-shingles",
    )
    counts.destroy()
    leading = _leading(shared, percent)
    first = stored(_sharing(_hub_pairs(_with_component(leading, None), percent), shared, percent), "hub-pairs")
    links = _linked(first, texts, width, percent)
    components = stored(connected_components(links), "components")
    rest = _open_pairs(_with_component(leading, components), percent).join(first, ["a", "b"], "left_anti")
    rest = stored(_sharing(rest, shared, percent), "open-pairs")
    if not rest.isEmpty():
        links = links.union(_linked(rest, texts, width, percent))
        components = stored(connected_components(links), "components")

    rows = summary.where("block is null")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    classes = rows.where("n_shingles > 0").groupBy("node").agg(F.min(place).alias("_first"))
    rooted = classes.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = rooted.groupBy("root").agg(F.min("_first").alias("_head"))
    members = rooted.join(groups, "root").select("node", "_head")
    linked = F.col("n_shingles") > 0
    return rows.join(members, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(linked, F.col("_head.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_key",
        (~linked | (F.col("doc_id").eqNullSafe(F.col("_head.doc_id")) & (F.col("text_key") == F.col("_head.text_key")))).alias("is_first"),
    )
