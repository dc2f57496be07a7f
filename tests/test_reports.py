"""Reports: percentiles of days per review and rating-type shares."""

from pyspark.sql import functions as F

from conftest import data_dir
from slotscore.plans import catalog


def test_coeff_percentiles_are_input_values_near_their_rank(spark):
    folder = data_dir("sf0.01")
    coeffs = [r.coeff for r in catalog.review_coeff(spark, folder).where(F.col("coeff").isNotNull()).collect()]
    coeffs.sort()
    n = len(coeffs)
    for row in catalog.product_coeff_percentiles(spark, folder).collect():
        assert row.coeff in coeffs
        ranks = [i + 1 for i, v in enumerate(coeffs) if v == row.coeff]
        target = row.percentile * n / 100
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, row


def test_rating_type_shares_sum_to_one(spark):
    rows = catalog.rating_type_share(spark, data_dir("sf0.01")).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12
    assert all(r.n_rows > 0 for r in rows)
