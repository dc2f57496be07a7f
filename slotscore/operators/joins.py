"""The joins of the job: order lines with reviews, and the product gate."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_orders_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each line paired with every review row of its order; unreviewed lines
    stay once with null review columns, orphan reviews go.

    Keys compare with SQL equality, so a line with a null order_id pairs with
    nothing.  The equi-join lets Spark pick broadcast or sort-merge at run
    time (adaptive execution), and split a skewed order key across tasks.
    """
    review_cols = [c for c in reviews.columns if c != "order_id"]
    return lines.join(reviews.select("order_id", *review_cols), on="order_id", how="left")


def join_orders_reviews_apart(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """The same rows, with lines without an order id led around the join.

    They match nothing, so shuffling them by their id would only gather them
    in one task.  For steps that need the rows spread anew anyway.
    """
    joined = join_orders_reviews(lines.where("order_id is not null"), reviews)
    return joined.unionByName(lines.where("order_id is null"), allowMissingColumns=True)


def semi_join_products(fact: DataFrame, products: DataFrame, key=("product_name",)) -> DataFrame:
    """Fact rows whose product (``key`` columns) is among ``products``;
    never repeats a row."""
    return fact.join(products.select(*key), on=list(key), how="left_semi").select(*fact.columns)
