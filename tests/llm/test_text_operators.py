"""Operators on document texts against brute-force statements of their rules.

The rows are invented for the tests: nulls, empty and long texts, repeated
rows, ties and columns whose names clash with the operators' own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from slotscore.llm.benchmark_overlap import benchmark_overlap
from slotscore.llm.jaccard_join import similar_documents
from slotscore.llm.language_id import identify_languages
from slotscore.llm.quality_cascade import judge_quality
from slotscore.llm.source_mixing import mix_sources, repeat_documents

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, size long, node long"


def sentence(start: int, count: int) -> str:
    return " ".join(f"word{i}" for i in range(start, start + count))


TEXTS = [
    sentence(0, 40),
    sentence(0, 40).upper(),
    sentence(0, 38) + " x y",
    sentence(4, 38),
    sentence(100, 3),
    sentence(100, 3),
    "one",
    "",
    None,
    " \n\t ",
    "é è  ü\nline one two three\nline one two three",
    "a b c d e a b c d e f g",
    sentence(0, 3000) + "\n" + sentence(50, 20),
    "### $$$ *** | | | a b c d e f g h i j k",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7 % 15, t, "en", [None, "b", "a"][i % 3], -1, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).persist()


def texts_of(documents) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


def test_near_duplicate_groups(documents):
    sets = {}
    for doc_id, text in texts_of(documents).items():
        words = SPACED.findall(text.translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}
    assert len(set(group.values())) < len(group) - 3


def test_benchmark_windows(spark, documents):
    items = [(1, sentence(10, 15)), (2, "One"), (3, None), (4, "word100, WORD101"), (5, sentence(2990, 30)), (6, sentence(2980, 20)), (6, "")]
    windows = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall((text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(str(item))
    expected = {}
    for doc_id, text in texts_of(documents).items():
        words, hit, found = ALNUM.findall(text.translate(LOWER)), set(), set()
        for i in range(len(words)):
            for size in {len(w) for w in windows}:
                if key := windows.get(tuple(words[i : i + size])) if i + size <= len(words) else None:
                    hit.update(range(i, i + size))
                    found |= key
        expected[doc_id] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (1_000_000, 30):
        got = benchmark_overlap(documents, benchmark, block_words=block_words).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == expected


def test_quality_measures(documents):
    for r in judge_quality(documents).collect():
        text = texts_of(documents)[r["doc_id"]]
        words = SPACED.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        )
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r["kept"] == (not r["base_failed"] and "###" not in text and not text.isupper())


def test_mix_meets_its_targets(spark):
    rows = [(i, sentence(i, 1 + i * 13 % 90), [None, "a", "b", "c"][min(i % 9, 3)]) for i in range(900)] + [(900, None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(documents, block_words=8, shard_words=5000)
    got = mix.collect()
    assert sorted(got) == sorted(mix_sources(documents.repartition(5), block_words=8, shard_words=5000).collect())
    assert all(r["taken"] <= 3 * r["size"] for r in got) and len(got) == len(rows)
    taken, source = Counter(), {i: s for i, _, s in rows}
    for r in got:
        taken[source[r["doc_id"]], r["target"], r["source_size"]] += r["taken"]
    total = sum(size for _, _, size in taken)
    assert sum(target for _, target, _ in taken) == pytest.approx(total)
    for (_, target, size), words in taken.items():
        assert target <= 3 * size and words == pytest.approx(target, abs=0.01 * total)
    assert repeat_documents(documents, mix).columns == documents.columns


def test_a_small_source_of_short_texts_meets_its_target(spark):
    rows = [(i, sentence(i, 300), "a") for i in range(300)] + [(i, sentence(i, 10), "b") for i in range(300, 400)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), shard_words=500).collect()
    for size in (90_000, 1000):
        source = [r for r in mix if r["source_size"] == size]
        assert sum(r["taken"] for r in source) == pytest.approx(source[0]["target"], abs=64)


def test_languages(spark):
    spoken = {"en": "the and with that", "de": "und der die nicht", "fr": "les des être pour", "es": "los que año para"}
    rows = [(i, f"{words} {words.split()[i % 4]} " * (1 + i % 5), lang) for i in range(60) for lang, words in spoken.items()]
    rows = [(n, text, lang) for n, (_, text, lang) in enumerate(rows)] + [(998, None, "en"), (999, "12 - 3", None)]
    got = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i]["lang_pred"] == lang and 0 <= got[i]["score"] <= 1 for i, _, lang in rows[:-2])
    assert got[998]["lang_pred"] == got[999]["lang_pred"] == "und"


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (similar_documents(empty), benchmark_overlap(empty, benchmark), judge_quality(empty), mix_sources(empty)):
        assert result.count() == 0
