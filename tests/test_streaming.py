"""Streaming facts: rows arrive in pieces, reviews before their orders,
and the job stops and resumes from its checkpoint; the final tables equal
the batch facts over all rows."""

import random

import pytest
from pyspark.sql import functions as F

from builders import line, review, write_folder
from conftest import assert_same_rows, data_dir
from slotscore import config
from slotscore.plans import catalog
from slotscore.streaming import fact_streams

PIECES = 4


def _split(spark, source, target, seed):
    """Write ``source`` as PIECES files of shuffled rows; returns their paths."""
    df = spark.read.parquet(source).withColumn("_piece", (F.rand(seed) * PIECES).cast("int"))
    paths = []
    for i in range(PIECES):
        path = f"{target}/piece={i}"
        df.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("kind", fact_streams.KINDS)
def test_stream_resumes_and_ends_equal_to_batch(spark, tmp_path, kind):
    folder = data_dir("sf0.001")
    staged = tmp_path / "pieces"
    line_pieces = _split(spark, f"{folder}/order_detail.parquet", staged / "lines", 1)
    review_pieces = _split(spark, f"{folder}/reviews.parquet", staged / "reviews", 2)
    landing_lines, landing_reviews = tmp_path / "in_lines", tmp_path / "in_reviews"
    landing_lines.mkdir()
    landing_reviews.mkdir()

    def land(piece, landing, n):
        rows = spark.read.parquet(piece)
        rows.coalesce(1).write.parquet(str(landing / f"batch={n}"))

    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    params = config.RunParams()

    def run():
        for q in fact_streams.start_fact_stream(
            spark, str(landing_lines), str(landing_reviews), table, checkpoint, kind, params, files_per_trigger=1
        ):
            q.awaitTermination()

    order = list(range(PIECES))
    random.Random(7).shuffle(order)
    # First run: all reviews but only half the order lines.
    for n, i in enumerate(order):
        land(review_pieces[i], landing_reviews, n)
    for n, i in enumerate(order[: PIECES // 2]):
        land(line_pieces[i], landing_lines, n)
    run()
    # Second run resumes from the checkpoint with the remaining lines and a
    # repeated review piece.
    for n, i in enumerate(order[PIECES // 2:], start=PIECES // 2):
        land(line_pieces[i], landing_lines, n)
    land(review_pieces[order[0]], landing_reviews, PIECES)
    run()

    got = fact_streams.read_fact(spark, table, kind, params).toPandas()
    batch = {"slot": catalog.fact_slot, "option": catalog.fact_options, "product": catalog.fact_products}[kind]
    assert_same_rows(got, batch(spark, folder).toPandas())


@pytest.mark.parametrize("kind", fact_streams.KINDS)
def test_change_rows_sum_to_the_fact(spark, kind):
    """The counting identity behind the stream, checked on static inputs."""
    folder = data_dir("odd")
    params = config.RunParams()
    lines = catalog.order_lines(spark, folder)
    reviews = catalog.review_rows(spark, folder)
    groups = fact_streams.running_groups(fact_streams.change_rows(lines, reviews, kind, params), kind)
    rows = fact_streams.decorated_groups(groups, kind, params.app_tag)
    got = rows.where("present").drop("present")
    batch = {"slot": catalog.fact_slot, "option": catalog.fact_options, "product": catalog.agg_scores_by_product}[kind]
    expected = batch(spark, folder)
    if kind == "product":
        got = got.select(*expected.columns)
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_no_rows_stay_in_memory_between_batches(spark, tmp_path):
    """Arrived rows are kept in files, where late reviews find their orders."""
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def run(name, lines, reviews):
        write_folder(spark, tmp_path / "in" / name, lines, reviews)
        inputs = [f"{tmp_path}/in/*/{t}.parquet" for t in ("order_detail", "reviews")]
        for query in fact_streams.start_fact_stream(spark, *inputs, table, checkpoint, "slot"):
            query.awaitTermination()
            assert query.lastProgress["stateOperators"] == []
        rows = fact_streams.read_fact(spark, table, "slot").orderBy("date").collect()
        return [(r["date"].day, r["n_orders"], r["score_2"], r["score_5"]) for r in rows]

    lines = [line(1, "2024-01-05 12:00:00", "Burger"), line(2, "2024-01-08 12:00:00", "Fries")]
    assert run("first", lines, [review(3, 5, None)]) == [(5, 1, 0, 0), (8, 1, 0, 0)]
    late = [review(1, 2, None), review(1, 5, None)]
    assert run("second", [line(3, "2024-01-09 12:00:00", "Fries")], late) == [(5, 2, 1, 1), (8, 1, 0, 0), (9, 1, 0, 1)]
