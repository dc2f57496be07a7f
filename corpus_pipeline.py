"""Turn raw documents into tokenised training data in five stages.

Each stage takes what the one before kept, and all but the last return the
columns of ``documents``.  Between stages the result is written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscore.llm import benchmark_overlap, jaccard_join, language_id, source_mixing, token_store
from slotscore.llm.queries import tokenizer_file
from slotscore.llm.storage import read_table, stored
from slotscore.llm.text_columns import same_row
from slotscore.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language."""
    model = language_id.fit_languages(docs.where(~language_id.is_held_out(F.col("doc_id"))))
    named = language_id.predict_languages(docs, model, docs.columns)
    return named.where(F.col("lang_pred") != language_id.UNKNOWN).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    groups = stored(jaccard_join.similar_documents(docs), "groups")
    rows = groups.groupBy(F.col("doc_id").alias("_known_id"), F.col("text_key").alias("_known_key"))
    counted = rows.agg(F.first("is_first").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    once = docs.join(counted.where("not _first or _rows > 1"), same_row("_known_id", "_known_key"), "left_anti")
    repeated = docs.join(counted.where("_first and _rows > 1"), same_row("_known_id", "_known_key"), "left_semi")
    return once.union(repeated.dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_overlap.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = found.where("contaminated").select(F.col("doc_id").alias("_known_id"), F.col("text_key").alias("_known_key"))
    return docs.join(leaks, same_row("_known_id", "_known_key"), "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return source_mixing.repeat_documents(docs, source_mixing.mix_sources(docs))


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids and list the stored documents."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(docs, path, tokenizer_file())
    return token_store.checksums(token_store.read_tokens(spark, path))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmarks", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
