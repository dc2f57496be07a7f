"""Stored token ids against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotscore.llm.token_store import LONGEST_CACHED, WordEncoder, checksums, read_tokens, write_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer files")


@pytest.fixture(scope="module")
def encoders():
    return WordEncoder(open(FILE, encoding="utf-8").read()), Tokenizer.from_file(FILE)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t 　\x1c\x85ab.,'1é中", max_size=30))
def test_words_encode_as_whole_texts_do(encoders, text):
    ours, whole = encoders
    ids = np.frombuffer(ours.encode([text])[0], "<u4").tolist()
    assert ids == whole.encode(text, add_special_tokens=False).ids


def test_documents_come_back_in_order(spark, tmp_path, encoders):
    rows = [(5, "five  words\n here "), (-1, "x"), (3, None), (9, ""), (4, "a b c " * 3000), (9, "again")]
    path = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, FILE)
    got = [tuple(r) for r in checksums(read_tokens(spark, path)).orderBy("start").collect()]
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array([*encoders[1].encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, FILE)
    assert read_tokens(spark, path).count() == 0


def test_long_words_are_not_remembered(encoders):
    texts = ["中文" * 500 + str(i) for i in range(20)] + ["short words stay"]
    for text, ids in zip(texts, encoders[0].encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoders[1].encode(text, add_special_tokens=False).ids
    assert max(map(len, [*encoders[0].first, *encoders[0].later])) <= LONGEST_CACHED


def test_rows_without_id_are_spread(spark, tmp_path):
    path = str(tmp_path / "tokens")
    rows = spark.range(4000).selectExpr("cast(null as long) as doc_id", "concat(id, ' words') as text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(rows, path, FILE)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.orc(path).select("shard").distinct().count() > 1


def test_rare_words_do_not_fill_the_memory(encoders):
    """Texts full of words that never come again, made up for the test."""
    encoder = WordEncoder(open(FILE, encoding="utf-8").read())
    for start in range(0, 500_000, 50_000):
        text = " ".join(f"w{i:x}" for i in range(start, start + 50_000))
        ids = encoder.encode([text])[0]
        assert len(encoder.first) + len(encoder.later) <= 400_000
    assert np.frombuffer(ids, "<u4").tolist() == encoders[1].encode(text, add_special_tokens=False).ids
