"""Reports on products and toppings: which ones come with complaints, and how
good a product is apart from what is ordered with it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscore.schemas import SCORES

# Relative size of the error at which the fit of a brand stops.
FIT_TOLERANCE = 1e-13


def item_complaints(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """How much more often than usual at its brand an item comes with a review
    reason.

    A case is an order with a brand, non-null both, that has a review with a
    reason.  ``lines`` are product and topping lines, ``reviews`` have
    ``score_option``.  Returns one row per brand, item and reason that share a
    case, with the cases of both, of the item, of the reason and of the brand,
    and lift = (n_both / n_item) / (n_reason / n_brand).
    """
    reasons = (
        reviews.where("order_id is not null and score_option is not null")
        .groupBy("order_id")
        .agg(F.collect_set("score_option").alias("reasons"))
    )
    name = F.when(F.col("type") == "product", F.col("product_name")).otherwise(F.col("topping_name"))
    item = F.struct(F.col("type").alias("item_type"), name.alias("item_name"))
    # The case itself is counted as an item without name, and as a reason without name.
    case = F.lit(None).cast("struct<item_type: string, item_name: string>")
    members = (
        lines.where("order_id is not null and brand_id is not null")
        .select("order_id", "brand_id", F.explode(F.array(F.when(name.isNotNull(), item), case)).alias("item"))
        .distinct()
    )
    every = F.concat("reasons", F.array(F.lit(None).cast("string")))
    counted = (
        members.join(reasons, "order_id")
        .select("brand_id", "item.item_type", "item.item_name", F.explode(every).alias("score_option"))
        .groupBy("brand_id", "item_type", "item_name", "score_option")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )

    def where_null(column: str, *same: str):
        window = Window.partitionBy("brand_id", *same)
        return F.max(F.when(F.col(column).isNull(), F.col("n_both"))).over(window)

    # These windows run over a brand's menu times its reasons, not over orders.
    n_brand = F.max(F.when(F.col("item_type").isNull() & F.col("score_option").isNull(), F.col("n_both")))
    facts = counted.withColumns(
        {
            "n_item": where_null("score_option", "item_type", "item_name"),
            "n_reason": where_null("item_type", "score_option"),
            "n_brand": n_brand.over(Window.partitionBy("brand_id")),
        }
    ).where("item_type is not null and score_option is not null")
    lift = (F.col("n_both") / F.col("n_item")) / (F.col("n_reason") / F.col("n_brand"))
    return facts.withColumn("lift", lift)


def _fit(counts: np.ndarray, first: np.ndarray, second: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Solve (counts + 1 on the products' diagonal) x = sums by conjugate
    gradients; the last unknown, the base, carries no penalty.

    ``counts`` belongs to the pairs (first, second), each given once.
    """
    size = len(sums)
    apart = first != second
    penalty = np.ones(size)
    penalty[-1] = 0
    diagonal = penalty + np.bincount(first[~apart], counts[~apart], size)

    def times(x: np.ndarray) -> np.ndarray:
        out = np.bincount(first, counts * x[second], size) + penalty * x
        return out + np.bincount(second[apart], counts[apart] * x[first[apart]], size)

    x = np.zeros(size)
    rest = sums.copy()
    step = scaled = rest / diagonal
    power = rest @ scaled
    for _ in range(20 * size + 100):
        if np.abs(rest).max() <= FIT_TOLERANCE * np.abs(sums).max():
            break
        moved = times(step)
        length = power / (step @ moved)
        x = x + length * step
        rest = rest - length * moved
        scaled = rest / diagonal
        power, before = rest @ scaled, power
        step = scaled + (power / before) * step
    return x


def _brand_stars(pairs: pd.DataFrame) -> pd.DataFrame:
    """Stars of one brand's products from counts of products ordered together."""
    with_base = pairs[pairs["second"].isna() & pairs["first"].notna()]
    base = pairs[pairs["first"].isna()]
    names = pd.Index(with_base["first"])

    def place(column: str) -> np.ndarray:
        return np.where(pairs[column].isna(), len(names), names.get_indexer(pairs[column]))

    stars = np.append(with_base["stars"].to_numpy(), base["stars"].to_numpy())
    found = _fit(pairs["n"].to_numpy(float), place("first"), place("second"), stars)
    return pd.DataFrame(
        {
            "brand_id": with_base["brand_id"],
            "product_name": with_base["first"],
            "n_orders": with_base["n"],
            "mean_stars": with_base["stars"] / with_base["n"],
            "fair_stars": found[:-1] + found[-1],
        }
    )


def product_stars(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rate each product of a brand apart from the products ordered with it.

    An order's stars (the mean of its distinct star values) count for each of
    its products.  Per brand, a base and an effect per product are fitted to
    the stars of all its orders by least squares, with the sum of squared
    effects as penalty; ``fair_stars`` is base plus effect.

    Orders are reduced to counts of products that occur together before a
    brand comes to one task, so a task's rows depend on the menu and not on the
    number of orders.
    """
    given = [F.max(F.coalesce(F.col(s) > 0, F.lit(False))).cast("int") for s in SCORES]
    stars = sum((g * k for k, g in enumerate(given, 1)), F.lit(0)) / F.nullif(sum(given, F.lit(0)), F.lit(0))
    rated = reviews.where("order_id is not null").groupBy("order_id").agg(stars.alias("stars")).where("stars is not null")
    products = lines.where("order_id is not null and brand_id is not null and product_name is not null")
    cases = (
        products.join(rated, "order_id")
        .groupBy("order_id", "brand_id")
        .agg(F.sort_array(F.collect_set("product_name")).alias("products"), F.first("stars").alias("stars"))
    )
    sets = cases.groupBy("brand_id", "products").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
    # The base takes part in every case, as a product without name at the end.
    members = F.concat("products", F.array(F.lit(None).cast("string")))
    pairs = (
        sets.select("brand_id", "n", "stars", members.alias("members"))
        .select("*", F.posexplode("members").alias("at", "first"))
        .select("brand_id", "n", "stars", "first", F.explode(F.expr("slice(members, at + 1, size(members))")).alias("second"))
        .groupBy("brand_id", "first", "second")
        .agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    )
    return pairs.groupBy("brand_id").applyInPandas(
        _brand_stars, "brand_id long, product_name string, n_orders long, mean_stars double, fair_stars double"
    )
