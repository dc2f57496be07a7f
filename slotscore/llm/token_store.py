"""Tokenised documents in ORC, ordered by document id.

Each file holds whole documents as integer lists, which ORC run-length
encodes.  Row indexes and Bloom filters on ``doc_id`` let a reader skip the
stripes without the documents it wants, and stripes are read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 2
# About 250 bytes each in every Python worker.
CACHED_WORDS = 300_000
# A longer part, as in a text without spaces, is not remembered.
LONGEST_CACHED = 48
STRIPE_BYTES = 32 << 20
ROWS_PER_INDEX = 1000
# The byte-level splitting rule always cuts before a space between two words,
# so the parts can be encoded one by one.  Without a space that more white
# space or the end follows, it cuts before every space.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SPACE_RUN = re.compile(r" (?:\s|\Z)")


def cut(text: str) -> list[str]:
    """Parts of a text that are encoded independently, without the space that
    each but the first begins with."""
    return _CUT.split(text) if _SPACE_RUN.search(text) else text.split(" ")


class WordEncoder:
    """Encodes texts word by word and remembers the words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def _learn(self, known: dict[str, bytes], words: set[str], lead: str) -> list[str]:
        """Encode the words not yet known; returns those too long to remember."""
        new = list(words.difference(known))
        encoded = self.tokenizer.encode_batch_fast([lead + w for w in new], add_special_tokens=False)
        for word, ids in zip(new, (e.ids for e in encoded), strict=True):
            known[word] = pack(f"<{len(ids)}I", *ids)
        return [w for w in new if len(w) > LONGEST_CACHED]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.later) + len(self.first) > CACHED_WORDS:
            self.first, self.later = {}, {}
        parts = [cut(t) for t in texts]
        long_first = self._learn(self.first, {p[0] for p in parts}, "")
        long_later = self._learn(self.later, set(chain.from_iterable(p[1:] for p in parts)), " ")
        later = self.later.__getitem__
        encoded = [self.first[p[0]] + b"".join(map(later, p[1:])) for p in parts]
        for known, words in ((self.first, long_first), (self.later, long_later)):
            for word in words:
                del known[word]
        return encoded


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder that a Python worker keeps from task to task."""
    return WordEncoder(definition)


def _encoded(definition, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [e + end for e in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
                counts = np.array([len(e) // 4 for e in ids], np.int64)
                ends = np.cumsum(counts)
                offsets = pa.array(np.concatenate(([0], ends)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.full(len(ids), shard, np.int32)),
                        pa.array(before + ends - counts),
                        pa.array(counts),
                        pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                    ],
                    ["doc_id", "shard", "shard_start", "n_tokens", "token_ids"],
                )
                before += int(counts.sum())

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of every document's whole text, each followed by
    ``end_id``, to ORC files at ``path`` in ascending ``doc_id`` order.

    A null text is written as an empty one, a row without id comes first, and
    repeated ids stand next to each other.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The text's beginning spreads rows that share an id, or have none, over tasks.
    (
        rows.repartitionByRange("doc_id", F.substring("text", 1, 64))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            _encoded(definition, end_id),
            "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>",
        )
        .write.option("compression", "zstd")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it),
    n_tokens and token_ids.

    Sums per shard, one short row for each written file, are sent to all
    tasks, so the ids themselves are not shuffled.
    """
    rows = spark.read.orc(path)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "token_ids"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("token_ids")
        ids = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)).cast("B")
        offsets = (lists.offsets.to_numpy().astype(np.int64) * 4).tolist()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
