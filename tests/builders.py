"""Small hand-made inputs in the declared schemas, written as a data folder.

All names, ids and reviews here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from slotscore.schemas import ORDER_DETAIL_SCHEMA, REVIEWS_SCHEMA


def ts(text: str | None):
    return dt.datetime.fromisoformat(text) if text else None


def line(order_id, created, product, *, type_="product", branch_name="Branch One", branch_id=1,
         brand_id=10, brand_name="Brand", country="AR", app="rappi", load=None):
    t = ts(created)
    y, m, d = (load or (t.year, t.month, t.day)) if (load or t) else (2024, 1, 1)
    return {
        "order_id": order_id, "created_datetime": t, "branch_id": branch_id, "branch_name": branch_name,
        "brand_id": brand_id, "brand_name": brand_name, "product_name": product, "type": type_,
        "topping_id": None, "topping_name": None, "topping_units": None, "topping_price": None,
        "country": country, "app": app, "year": y, "month": m, "day": d,
    }


def review(order_id, stars, option, *, country="AR", app="RP", year_month="2024-01", rating_type="RATE_AND_REVIEW_STARS"):
    scores = {f"score_{k}": (None if stars is None else int(stars == k)) for k in range(1, 6)}
    return {
        "order_id": order_id, "reviewed_at": None, "rating_type": rating_type, "score": stars,
        "option": option, **scores, "country": country, "app": app, "year_month": year_month,
    }


def write_folder(spark, folder, lines, reviews) -> str:
    od = spark.createDataFrame([tuple(r[f.name] for f in ORDER_DETAIL_SCHEMA.fields) for r in lines], ORDER_DETAIL_SCHEMA)
    rv = spark.createDataFrame([tuple(r[f.name] for f in REVIEWS_SCHEMA.fields) for r in reviews], REVIEWS_SCHEMA)
    od.coalesce(1).write.mode("overwrite").parquet(f"{folder}/order_detail.parquet")
    rv.coalesce(1).write.mode("overwrite").parquet(f"{folder}/reviews.parquet")
    return str(folder)


# Orders that exercise fan-out, de-duplication and null keys.
FANOUT_LINES = [
    line(1, "2024-01-05 18:59:59", "Burger"),
    line(1, "2024-01-05 18:59:59", "Burger"),
    line(1, "2024-01-05 18:59:59", "Fries"),
    line(2, "2024-01-05 19:00:00", "Burger"),
    line(3, "2024-01-05 19:30:00", "Burger"),
    line(4, "2024-01-05 20:00:00", "Fries"),
    line(5, "2024-01-08 07:59:59", "Burger"),
    line(6, "2024-01-08 12:00:00", "Cheese", type_="topping"),
    line(7, "2024-01-08 12:00:00", "Burger", branch_name=None),
]
FANOUT_REVIEWS = [
    review(1, 2, "Missing item(s)"),
    review(1, 2, "It wasn't what I ordered"),
    review(2, 4, "Food quality"),
    review(2, 4, "Packaging"),
    review(4, 5, "Great experience"),
    review(4, 1, None),
    review(99, 3, "Packaging"),
]
