"""Fingerprints of texts that tell how much of one text another contains.

A sketch keeps every five-word shingle hash below a fixed fraction of all hash
values, so a longer text has a longer sketch, and the sketches of a paragraph
and of a whole book still speak of the same shingles.  Where two sketches both
keep everything below some value, the hashes below it are a fair sample of both
texts, however unequal they are, and also of their union: sketches of parts
merge into the sketch of the whole.

A short text has few hashes below the fraction, or none.  Its sketch goes on
to its ``LEAST_KEPT``-th smallest hash, or holds all of them.  ``below`` says
how far a sketch is complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.llm.word_scan import byte_classes, scan_words, shingles, text_pieces

SHINGLE_WORDS = 5
SPACES = b"\t\n\x0b\x0c\r "
# One hash in this many is kept of a long text.
ONE_IN = 16
LEAST_KEPT = 64
# Hashes are read as whole numbers from 0 up to this.
TOP = (1 << 63) - 1

SKETCH = pa.struct([("below", pa.int64()), ("hashes", pa.list_(pa.int64()))])


def sketches(texts: pa.Array, width: int = SHINGLE_WORDS, one_in: int = ONE_IN, least_kept: int = LEAST_KEPT) -> pa.Array:
    """The sketch of every text; a null text counts as empty."""
    classes = byte_classes(SPACES)
    limits, kept, counts = [], [], []
    for _, _, data, offsets in text_pieces(texts):
        keys, first = shingles(scan_words(data, offsets, classes), width)
        hashes = (keys >> np.uint64(1)).astype(np.int64)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        hashes, owner = hashes[new], owner[new]
        start = np.searchsorted(owner, np.arange(len(first)))
        size = np.diff(start)
        last = start[:-1] + np.minimum(size, least_kept) - 1
        below = np.full(len(size), TOP)
        longer = size > least_kept
        below[longer] = np.maximum(hashes[last[longer]] + 1, TOP // one_in)
        held = hashes < below[owner]
        limits.append(below)
        kept.append(hashes[held])
        counts.append(np.bincount(owner[held], minlength=len(size)))
    ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *counts])).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.int64), *kept])
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *limits])), lists], fields=list(SKETCH))


def add_sketches(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``rows`` with each text column named in ``columns`` replaced by its
    sketch, under the name given there; all other columns stay.

    White space and the case of A-Z do not matter.  A text of fewer than five
    words is one shingle; one without words, or null, has an empty sketch.
    """
    kept = [c for c in rows.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sketches(batch.column(text)) for text in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], [*kept, *columns.values()])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema.fields]
    fields += [f"`{name}` struct<below: bigint, hashes: array<bigint>>" for name in columns.values()]
    return rows.mapInArrow(run, ", ".join(fields))


def _shared_range(a: Column, b: Column) -> tuple[Column, Column]:
    """The hashes of both sketches up to where both are complete."""
    limit = F.least(a["below"], b["below"])
    return tuple(F.filter(x["hashes"], lambda h: h < limit) for x in (a, b))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of text ``a``'s shingles that text ``b`` has too, from
    their sketches: 1 if ``a`` is part of ``b``, 0 if ``a`` has no hash there."""
    own, other = _shared_range(a, b)
    return F.coalesce(F.try_divide(F.size(F.array_intersect(own, other)), F.size(own)), F.lit(0.0))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles from their
    sketches; two empty sketches are alike."""
    own, other = _shared_range(a, b)
    shared = F.size(F.array_intersect(own, other))
    return F.coalesce(F.try_divide(shared, F.size(own) + F.size(other) - shared), F.lit(1.0))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts taken together."""
    own, other = _shared_range(a, b)
    return F.struct(F.least(a["below"], b["below"]).alias("below"), F.array_sort(F.array_union(own, other)).alias("hashes"))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal digits, ascending."""
    return F.lower(F.array_join(F.transform(sketch["hashes"], F.hex), " "))
