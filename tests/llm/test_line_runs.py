"""Removal of repeated line runs against a direct search for earlier copies."""

from __future__ import annotations

import os
import re

import pytest

from slotscore.llm.line_runs import remove_repeated_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def removed_by_search(texts: dict[int, str | None], min_words: int) -> dict[int, list[int]]:
    """Tries every run of lines with enough words, shortest first."""
    first, removed = {}, {}
    documents = []
    for doc_id in sorted(texts):
        lines = [(i, line) for i, line in enumerate((texts[doc_id] or "").split("\n")) if WORD.search(line)]
        documents.append((doc_id, lines))
    for doc_id, lines in documents:
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                first.setdefault(tuple(line for _, line in lines[start:end]), (doc_id, start))
    for doc_id, lines in documents:
        gone = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:end])
                if sum(len(WORD.findall(line)) for line in run) < min_words or first[run] == (doc_id, start):
                    continue
                behind = first[run][1] + len(run) if first[run][0] == doc_id else start
                gone.update(lines[i][0] for i in range(max(start, behind), end))
        removed[doc_id] = sorted(gone)
    return removed


def check(spark, texts, min_words):
    rows = remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), min_words).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in rows} == removed_by_search(texts, min_words)
    for r in rows:
        if texts[r["doc_id"]] is not None:
            lines = texts[r["doc_id"]].split("\n")
            assert r["text"] == "\n".join(x for i, x in enumerate(lines) if i not in r["removed_lines"])


def test_runs_are_found_across_and_inside_documents(spark):
    a, b, c, d = "one two three", "four five", "six", "seven eight nine ten"
    texts = {
        1: f"{a}\n{b}\n{c}\n{d}",
        2: f"x\n{a}\n\n{b}\ny",
        3: f"{c}\n{d}\n{c}\n{d}\n{c}\n{d}",
        4: f"{b}\n{a}\n{b}",
        5: None,
        6: "",
        7: f"{a}\n{b}\n{c}\n{d}",
    }
    check(spark, texts, 5)


def test_nothing_to_remove(spark):
    check(spark, {1: "a b c", 2: "d e f"}, 2)
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_without_id_come_first(spark):
    rows = [(1, "a b c\nx"), (None, "a b c\nd e f\nd e f"), (2, "y\nd e f")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in got} == {1: [0], None: [2], 2: [1]}


@pytest.mark.parametrize("min_words", [20, 50])
def test_sample_documents(spark, min_words):
    rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text").where("length(text) < 8000").collect()
    check(spark, {r["doc_id"]: r["text"] for r in rows}, min_words)
