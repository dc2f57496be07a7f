"""The quarantine table holds exactly the rejected rows."""

from builders import FANOUT_LINES, FANOUT_REVIEWS, line, review, write_folder
from slotscore.plans import audits
from slotscore.sources import readers


def test_quarantine_holds_the_rejected_rows(spark, tmp_path):
    lines = [*FANOUT_LINES, line(None, "2024-01-05 12:00:00", "Tea"), line(8, None, "Tea"), line(9, "2024-01-05 12:00:00", "Tea", brand_id=None)]
    folder = write_folder(spark, tmp_path / "in", lines, [*FANOUT_REVIEWS, review(None, 1, None), review(3, None, None)])
    every = readers.scan_orders(spark, f"{folder}/order_detail.parquet")
    reviews = readers.scan_reviews(spark, f"{folder}/reviews.parquet")
    found = {tuple(r) for r in audits.audit_sources(every, reviews, str(tmp_path / "out")).collect()}
    assert found == {
        ("order_detail", "accepted", 7, 5),
        ("order_detail", "other type", 1, 1),
        ("order_detail", "no branch", 1, 1),
        ("order_detail", "no order id", 1, 0),
        ("order_detail", "no order time", 1, 1),
        ("order_detail", "no brand", 1, 1),
        ("reviews", "accepted", 6, 3),
        ("reviews", "unknown order", 1, 1),
        ("reviews", "no order id", 1, 0),
        ("reviews", "no stars", 1, 1),
    }
    kept = spark.read.parquet(str(tmp_path / "out/order_detail"))
    assert sorted((r["order_id"] or 0, r["reason"]) for r in kept.collect()) == [
        (0, "no order id"), (6, "other type"), (7, "no branch"), (8, "no order time"), (9, "no brand")
    ]
    assert spark.read.parquet(str(tmp_path / "out/reviews")).count() == 3
