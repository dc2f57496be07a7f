"""Predict the language of whole texts in two steps.

A logistic regression first tells the language family, then linear support
vector machines, one for each pair of the family's languages, vote on the
language.  Closely related languages are thus told apart by models that have
seen nothing else.  Features are shares of letter trigrams, hashed to a fixed
number of bins.  Models are fitted on a bounded sample of labelled texts; a
prediction reads every byte of a text and nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotscore.llm.word_scan import text_pieces

BIN_BITS = 11
# Labelled texts per language that the models are fitted on, on average.
SAMPLE_PER_LANGUAGE = 500
SEED = 4
# Tasks of each fitting step; the sample is small.
SAMPLE_PARTS = 4
UNKNOWN = "und"

# Language families by ISO 639-1 code; a code not listed is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[65:91] += 32
_LETTERS[:65] = _LETTERS[91:97] = _LETTERS[123:128] = 0


def family(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes), lang)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bin for the trigram around every letter byte, and where each text's
    begin; what is no letter, or outside the text, reads as a space."""
    letters = _LETTERS[data]
    before, after = np.zeros_like(letters), np.zeros_like(letters)
    before[1:], after[:-1] = letters[:-1], letters[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = 0
    after[offsets[1:][offsets[1:] > 0] - 1] = 0
    at = np.flatnonzero(letters)
    bins = (before[at] << np.uint32(16) | letters[at] << np.uint32(8) | after[at]) * np.uint32(0x9E3779B1)
    return bins >> np.uint32(32 - BIN_BITS), np.searchsorted(at, offsets)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = 1 << BIN_BITS
    for batch in batches:
        rows = []
        for _, _, data, offsets in text_pieces(batch.column("text")):
            bins, first = _trigrams(data, offsets)
            for a, b in zip(first, first[1:], strict=False):
                rows.append(np.bincount(bins[a:b], minlength=size) / max(1, b - a))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(rows, pa.list_(pa.float64()))], ["lang", "shares"]
        )


@dataclass
class LanguageModel:
    """Weights per trigram bin with a constant: one row for each family, and
    one for each pair of languages in a family, positive for the first."""

    families: list[list[str]]
    family_weights: np.ndarray
    family_constants: np.ndarray
    pairs: list[tuple[str, str]]
    pair_weights: np.ndarray
    pair_constants: np.ndarray

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score between 0 and 1 of each text."""
        bins, first = _trigrams(data, offsets)
        counts = np.maximum(np.diff(first), 1)

        def margins(weights: np.ndarray, constants: np.ndarray) -> np.ndarray:
            out = np.empty((len(weights), len(counts)))
            for i, row in enumerate(weights):
                sums = np.concatenate(([0.0], np.cumsum(row[bins])))
                out[i] = (sums[first[1:]] - sums[first[:-1]]) / counts + constants[i]
            return out

        raw = margins(self.family_weights, self.family_constants)
        shares = np.exp(raw - raw.max(0))
        shares /= shares.sum(0)
        chosen = shares.argmax(0)
        first_wins = 1 / (1 + np.exp(-np.clip(2 * margins(self.pair_weights, self.pair_constants), -50, 50)))
        langs, scores = np.empty(len(counts), object), shares.max(0)
        for number, members in enumerate(self.families):
            own = np.flatnonzero(chosen == number)
            votes = np.zeros((len(members), len(own)))
            for (a, b), wins in zip(self.pairs, first_wins, strict=True):
                if a in members:
                    votes[members.index(a)] += wins[own]
                    votes[members.index(b)] += 1 - wins[own]
            langs[own] = np.array(members, object)[votes.argmax(0)]
            if len(members) > 1:
                scores[own] *= votes.max(0) / (len(members) - 1)
        return langs, scores


def fit_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE, seed: int = SEED) -> LanguageModel:
    """Fit on ``text`` and ``lang``; rows with a null in either are left out.
    Without any labelled text the model knows only 'und'."""
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        none = np.zeros((0, 1 << BIN_BITS))
        return LanguageModel([[UNKNOWN]], np.zeros((1, 1 << BIN_BITS)), np.zeros(1), [], none, np.zeros(0))
    fractions = {lang: min(1.0, sample_per_language / n) for lang, n in counts.items()}
    langs = sorted(counts)
    families = {name: [x for x in langs if family(x) == name] for name in sorted({family(x) for x in langs})}
    sample = known.sampleBy("lang", fractions, seed).mapInArrow(_features, "lang string, shares array<double>")
    sample = sample.repartition(SAMPLE_PARTS).select("lang", array_to_vector("shares").alias("features")).persist()
    size = 1 << BIN_BITS
    try:
        weights, constants = np.zeros((len(families), size)), np.zeros(len(families))
        if len(families) > 1:
            number = F.lit(0)
            for i, members in enumerate(families.values()):
                number = F.when(F.col("lang").isin(members), i).otherwise(number)
            fitted = LogisticRegression(family="multinomial", maxIter=30, regParam=0.001).fit(
                sample.withColumn("label", number.cast("double"))
            )
            weights, constants = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
        pairs = [pair for members in families.values() for pair in combinations(members, 2)]
        pair_weights, pair_constants = np.zeros((len(pairs), size)), np.zeros(len(pairs))
        for i, (a, b) in enumerate(pairs):
            both = sample.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == a).cast("double"))
            fitted = LinearSVC(maxIter=30, regParam=0.001).fit(both)
            pair_weights[i], pair_constants[i] = fitted.coefficients.toArray(), fitted.intercept
    finally:
        sample.unpersist()
    return LanguageModel(list(families.values()), weights, constants, pairs, pair_weights, pair_constants)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a third, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(documents: DataFrame, model: LanguageModel, carry: list[str]) -> DataFrame:
    """Rows of (row, lang_pred, score), ``row`` holding the columns named in
    ``carry``.  A text that is null or has no letter is 'und' with score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = np.empty(batch.num_rows, object), np.zeros(batch.num_rows)
            for row, end, data, offsets in text_pieces(batch.column("text")):
                langs[row:end], scores[row:end] = shared.value.predict(data, offsets)
            unknown = ~batch.column("lettered").to_numpy(zero_copy_only=False)
            langs[unknown], scores[unknown] = UNKNOWN, 0.0
            columns = [batch.column("row"), pa.array(langs, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score"])

    held = documents.select(
        F.struct(*carry).alias("row"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    )
    schema = held.select("row").schema.add("lang_pred", "string").add("score", "double")
    return held.mapInArrow(run, schema)


def identify_languages(documents: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Language of every document (``doc_id``, ``text``, ``lang``), learned
    from the labelled documents that are not held out.

    Returns doc_id, held_out, lang_pred and score.
    """
    model = fit_languages(documents.where(~is_held_out(F.col("doc_id"))), sample_per_language)
    return predict_languages(documents, model, ["doc_id"]).select(
        "row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score"
    )
