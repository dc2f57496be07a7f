"""Scans: scope, incremental window, app codes, and the run's guards."""

import datetime as dt

import pytest

from builders import line, review, write_folder
from slotscore import config
from slotscore.plans import catalog
from slotscore.sources import readers

WINDOWS = [
    (dt.date(2024, 1, 15), ("2023-12", "2024-01"), dt.date(2023, 12, 1)),
    (dt.date(2024, 2, 1), ("2024-01", "2024-02"), dt.date(2024, 1, 1)),
    (dt.date(2024, 3, 31), ("2024-02", "2024-03"), dt.date(2024, 2, 1)),
]


@pytest.mark.parametrize("as_of,months,start", WINDOWS)
def test_window_bounds(as_of, months, start):
    assert config.window_months(as_of) == months
    assert config.previous_month_start(as_of) == start


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    lines = [
        line(1, "2023-11-30 12:00:00", "A"),                      # loaded before the window
        line(2, "2023-11-20 12:00:00", "A", load=(2023, 12, 1)),  # late line, first window day
        line(3, "2024-01-14 12:00:00", "A"),
        line(4, "2031-05-01 12:00:00", "A"),                      # future-dated clock error
        line(5, "2024-01-10 12:00:00", "A", country="CL"),
        line(6, "2024-01-10 12:00:00", "A", app="peya"),
        line(7, "2024-01-10 12:00:00", "A", type_="Product"),
    ]
    reviews = [
        review(1, 5, None, year_month="2023-11"),
        review(2, 5, None, year_month="2023-12"),
        review(3, 5, None, year_month="2024-01"),
        review(3, 4, None, year_month="2024-02"),
        review(5, 4, None, country="CL", year_month="2024-01"),
        review(6, 4, None, app="PY", year_month="2024-01"),
    ]
    return write_folder(spark, tmp_path_factory.mktemp("window"), lines, reviews)


def test_recent_orders_have_no_upper_bound(spark, folder):
    got = sorted(r.order_id for r in catalog.scan_orders_recent(spark, folder, as_of="2024-01-15").collect())
    assert got == [2, 3, 4, 7]


def test_recent_reviews_use_year_month(spark, folder):
    got = sorted(r.order_id for r in catalog.scan_reviews_recent(spark, folder, as_of="2024-01-15").collect())
    assert got == [2, 3]


def test_history_scans_keep_scope_only(spark, folder):
    assert sorted(r.order_id for r in catalog.scan_orders_history(spark, folder).collect()) == [1, 2, 3, 4, 7]
    assert sorted(r.order_id for r in catalog.load_order_products(spark, folder).collect()) == [1, 2, 3, 4]
    assert sorted(r.order_id for r in catalog.scan_reviews_history(spark, folder).collect()) == [1, 2, 3, 3]


@pytest.mark.parametrize("code,expected", [("RP", ("rappi", "RP")), ("rappi", ("rappi", "RP")), ("Peya", ("peya", "PEYA"))])
def test_app_codes(code, expected):
    assert config.resolve_app(code) == expected


def test_unknown_app_code_is_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        readers.scan_orders(spark, "/nonexistent/order_detail.parquet", "AR", "XX")


def test_empty_scan_fails(spark, folder):
    with pytest.raises(readers.EmptyScanError):
        readers.load_order_products(spark, f"{folder}/order_detail.parquet", "UY", "RP")


def test_null_order_time_fails_the_run(spark, tmp_path):
    folder = write_folder(spark, tmp_path, [line(1, None, "A", load=(2024, 1, 1))], [review(1, 5, None)])
    products = readers.load_order_products(spark, f"{folder}/order_detail.parquet")
    with pytest.raises(ValueError):
        readers.fail_on_null_order_time(products)


def test_recode_is_exact_and_single_pass(spark):
    from pyspark.sql import functions as F
    from slotscore.functions.scalars import recode_option

    raw = ["Missing item(s)", "missing item(s)", "Food quality ", None, "Food & Ingredients quality", "Calidad"]
    df = spark.createDataFrame([(x,) for x in raw], "option string")
    got = [r[0] for r in df.select(recode_option(F.col("option"))).collect()]
    assert got == ["It wasn't what I ordered (missing items[s])", "missing item(s)", "Food quality ", None,
                   "Food & Ingredients quality", "Calidad"]
