"""The operators applied to the tables of a data folder, each a function of
(spark, data_dir) over every row of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscore.llm import benchmark_overlap as overlap
from slotscore.llm import main_text as page_text
from slotscore.llm import (
    jaccard_join,
    language_id,
    line_runs,
    quality_cascade,
    source_mixing,
    token_store,
    url_filter,
    vector_clusters,
    warc_archive,
)
from slotscore.llm.storage import read_table
from slotscore.session import new_work_dir


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address.

    Pages whose id is labelled toxic or of low quality are the unwanted
    examples from which token combinations are mined.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    unwanted = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labelled = pages.join(labels, pages["page_id"] == labels["doc_id"]).select("url", unwanted.alias("unwanted"))
    return url_filter.judge_urls(pages, labelled)


def judged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_cascade.judge_quality(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that benchmark windows cover, and a digest of
    the items they come from."""
    found = overlap.benchmark_overlap(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids, read them back and digest them."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    return token_store.checksums(token_store.read_tokens(spark, path))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_texts(read_table(spark, data_dir, "pages"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records.

    Size and digest of a response are taken from the payload as read back.
    """
    index = warc_archive.archive_pages(read_table(spark, data_dir, "pages"), new_work_dir(spark, "warc"))
    records = warc_archive.read_records(index)
    size, digest = F.octet_length("payload").cast("long"), F.sha2("payload", 256)
    return records.select(
        "page_id",
        F.coalesce(size, "payload_bytes").alias("payload_bytes"),
        F.coalesce(digest, "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without line runs that repeat earlier text."""
    return line_runs.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-means cluster of every whole 64-component embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_clusters.with_inertia(*vector_clusters.cluster_vectors(vectors))
