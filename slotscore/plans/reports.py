"""Reports over the facts and inputs, for dashboards and for tuning the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscore.schemas import SCORES

LEVEL_MEASURES = ("n_orders", *SCORES, "score_n_orders")

# Percentiles of days per review reported for the product gate.
GATE_PERCENTILES = (10, 20, 30, 40, 50)


def scores_by_level(slot_fact: DataFrame) -> DataFrame:
    """Daily slot-fact totals per branch, per brand and per country.

    One grouping-sets aggregation: every fact row feeds the three levels in
    the same pass, with partial aggregation before the shuffle.
    """
    sums = [F.sum(m).cast("bigint").alias(m) for m in LEVEL_MEASURES]
    agg = slot_fact.groupingSets(
        [["branch_id", "date"], ["brand_id", "date"], ["country", "date"]],
        "branch_id",
        "brand_id",
        "country",
        "date",
    ).agg(*sums, F.grouping("branch_id").alias("g_branch"), F.grouping("brand_id").alias("g_brand"))
    level = F.when(F.col("g_branch") == 0, F.lit("branch")).when(F.col("g_brand") == 0, F.lit("brand")).otherwise(
        F.lit("country")
    )
    member = (
        F.when(F.col("g_branch") == 0, F.col("branch_id").cast("string"))
        .when(F.col("g_brand") == 0, F.col("brand_id").cast("string"))
        .otherwise(F.col("country"))
    )
    return agg.select(level.alias("level"), member.alias("member"), "date", *LEVEL_MEASURES)


def scores_overall(slot_fact: DataFrame) -> DataFrame:
    """Daily slot-fact totals over every branch and brand (the dashboard's
    all-together level)."""
    return slot_fact.groupBy("date").agg(*[F.sum(m).cast("bigint").alias(m) for m in LEVEL_MEASURES])


def coeff_percentiles(coeffs: DataFrame, percentiles=GATE_PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of non-null ``coeff`` (days per review).

    ``percentile_approx`` merges per-task sketches, so it is one pass with a
    bounded state; with the default accuracy the rank error is at most
    1/10000 of the count.  Each value returned is one of the inputs.
    """
    fractions = [p / 100.0 for p in percentiles]
    values = coeffs.where(F.col("coeff").isNotNull()).agg(
        F.percentile_approx("coeff", fractions, accuracy).alias("values")
    )
    labels = F.array(*[F.lit(int(p)) for p in percentiles])
    return values.select(F.explode(F.arrays_zip(labels.alias("percentile"), F.col("values").alias("coeff"))).alias("z")).select(
        F.col("z.percentile").cast("int").alias("percentile"), F.col("z.coeff").cast("double").alias("coeff")
    )


def rating_type_share(reviews: DataFrame) -> DataFrame:
    """Rows and share of all rows per rating type (null is its own type).

    The total is a scalar subquery (a separate two-phase global count), so
    no step gathers rows into one partition and nothing is cross-joined.
    """
    counts = reviews.groupBy("rating_type").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    total = reviews.agg(F.count(F.lit(1))).scalar()
    return counts.select("rating_type", "n_rows", (F.col("n_rows") / total).cast("double").alias("share"))


def branch_months(slot_fact: DataFrame, option_fact: DataFrame) -> DataFrame:
    """One row per branch and month of the slot fact: orders, mean stars, mean
    stars of the calendar month before, and the review reason with the most
    one- and two-star reviews (the first by code point in a tie)."""
    month = F.trunc("date", "month").alias("month")
    stars = sum((F.sum(s) * k for k, s in enumerate(SCORES, 1)), F.lit(0))
    months = slot_fact.groupBy("branch_id", month).agg(
        F.sum("n_orders").alias("n_orders"), F.sum("score_n_orders").alias("n_rated"), stars.alias("_stars")
    )
    months = months.withColumn("mean_stars", F.when(F.col("n_rated") > 0, F.col("_stars") / F.col("n_rated")))
    before = months.select("branch_id", F.add_months("month", 1).alias("month"), F.col("mean_stars").alias("mean_stars_before"))
    complaints = (
        option_fact.groupBy("branch_id", month, "score_option")
        .agg(F.sum(F.col("score_1") + F.col("score_2")).alias("n"))
        .where("n > 0")
        .groupBy("branch_id", "month")
        .agg(F.min(F.struct((-F.col("n")).alias("n"), "score_option"))["score_option"].alias("main_complaint"))
    )
    return (
        months.join(before, ["branch_id", "month"], "left")
        .join(complaints, ["branch_id", "month"], "left")
        .select("branch_id", "month", "n_orders", "n_rated", "mean_stars", "mean_stars_before", "main_complaint")
    )


def branch_master(lines: DataFrame) -> DataFrame:
    """One row per branch id of the order lines.

    Name, brand and country are each the value found on the most orders, the
    smallest in a tie; spaces around text do not count as a difference.
    """
    lines = lines.where("branch_id is not null")
    fields = ["branch_name", "brand_id", "brand_name", "country"]
    trimmed = [F.trim(c).alias(c) if c != "brand_id" else F.col(c) for c in fields]
    # Distinct values per order first: an order has many lines, all alike.
    orders = lines.select("branch_id", "order_id", *trimmed).distinct()
    out = lines.groupBy("branch_id").agg(
        F.countDistinct("branch_name").alias("n_spellings"),
        F.countDistinct("order_id").alias("n_orders"),
        F.min(F.to_date("created_datetime")).alias("first_date"),
        F.max(F.to_date("created_datetime")).alias("last_date"),
    )
    for field in fields:
        counted = orders.where(F.col(field).isNotNull()).groupBy("branch_id", field).agg(F.countDistinct("order_id").alias("n"))
        most = F.min(F.struct((-F.col("n")).alias("n"), field))[field].alias(field)
        out = out.join(counted.groupBy("branch_id").agg(most), "branch_id", "left")
    return out.select("branch_id", *fields, "n_spellings", "n_orders", "first_date", "last_date")
