"""Random inputs against a brute-force statement of the fact rules.

The brute force materialises every line-by-review pair, labels it,
de-duplicates at each fact's grain and aggregates, in plain Python.  Inputs
are made up for the test and include null keys, repeated rows, reviews
without lines, reasons outside the recode list and null stars.
"""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import line, review, write_folder
from slotscore.config import OPTION_RECODE
from slotscore.plans import catalog

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
SLOTS = [(8, "01 - Early"), (11, "02 - Breakfast"), (16, "03 - Lunch"), (19, "04 - Afternoon"), (24, "05 - Dinner")]


def labels(t):
    h, wd = t.hour, t.weekday()
    slot = next(name for end, name in SLOTS if h < end)
    weekend = wd >= 5 or (wd == 4 and h >= 19)
    return (t.date(), wd, DAY_NAMES[wd], weekend, not weekend, slot, ("weekend_" if weekend else "week_") + slot)


def brute_force(lines, reviews):
    lines = [x for x in lines if x["country"] == "AR" and x["app"] == "rappi" and x["type"] == "product"]
    reviews = [r for r in reviews if r["country"] == "AR" and r["app"] == "RP"]
    pairs = []
    for x in lines:
        matched = [r for r in reviews if x["order_id"] is not None and r["order_id"] == x["order_id"]]
        for r in matched or [None]:
            pairs.append((x, r))
    grains = {"slot": set(), "option": set(), "product": set()}
    for x, r in pairs:
        if x["created_datetime"] is None:
            continue
        d, wd, dn, we, wk, slot, swt = labels(x["created_datetime"])
        keys = (x["branch_id"], x["branch_name"], x["brand_id"], x["brand_name"], d, x["country"], wd, dn, we, wk, slot, swt)
        stars = tuple(r[f"score_{k}"] if r else None for k in range(1, 6))
        option = OPTION_RECODE.get(r["option"], r["option"]) if r else None
        if any(k is None for k in keys):
            continue
        grains["slot"].add((x["order_id"], keys, stars))
        if option is not None:
            grains["option"].add((x["order_id"], keys, option, stars))
        if x["product_name"] is not None:
            grains["product"].add((x["order_id"], keys, x["product_name"], stars))
    out = {}
    for name, rows in grains.items():
        acc = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
        for row in rows:
            oid, keys, *extra, stars = row
            g = acc[(keys, *extra)]
            g[0] += oid is not None
            for i, s in enumerate(stars):
                g[i + 1] += s or 0
        out[name] = {k: tuple(v) for k, v in acc.items()}
    return out


def spark_facts(spark, folder):
    def collect(df, extra):
        res = {}
        for r in df.collect():
            keys = tuple(r[c] for c in df.columns[:12])
            ex = tuple(r[c] for c in extra)
            count = r["n_orders"] if "n_orders" in df.columns else r["n_reviews"]
            res[(keys, *ex)] = (count, r.score_1, r.score_2, r.score_3, r.score_4, r.score_5)
        return res

    product = catalog.agg_scores_by_product(spark, folder)
    product_rows = {}
    for r in product.collect():
        keys = tuple(r[c] for c in product.columns[:12])
        product_rows[(keys, r.product_name)] = (r.score_1, r.score_2, r.score_3, r.score_4, r.score_5)
    return {
        "slot": collect(catalog.fact_slot(spark, folder), []),
        "option": collect(catalog.fact_options(spark, folder), ["score_option"]),
        "product": product_rows,
    }


times = st.one_of(
    st.none(),
    st.builds(
        lambda day, minute: dt.datetime(2024, 1, 1) + dt.timedelta(days=day, minutes=minute),
        st.integers(0, 13),
        st.integers(0, 24 * 60 - 1),
    ),
)
lines_strategy = st.lists(
    st.builds(
        lambda oid, t, product, type_, branch, app: line(
            oid, t.isoformat(sep=" ") if t else None, product, type_=type_, branch_name=branch, app=app,
            load=(2024, 1, 1) if t is None else None,
        ),
        st.one_of(st.none(), st.integers(1, 6)),
        times,
        st.sampled_from(["Burger", "Fries", "burger", None]),
        st.sampled_from(["product", "product", "topping", "Product"]),
        st.sampled_from(["Centro", "Centro ", None]),
        st.sampled_from(["rappi", "rappi", "peya"]),
    ),
    min_size=1,
    max_size=14,
)
reviews_strategy = st.lists(
    st.builds(
        lambda oid, stars, option: review(oid, stars, option),
        st.one_of(st.none(), st.integers(1, 8)),
        st.one_of(st.none(), st.integers(1, 5)),
        st.sampled_from([None, "Missing item(s)", "It wasn't what I ordered", "Food quality", "Packaging", "Calidad"]),
    ),
    max_size=10,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=lines_strategy, reviews=reviews_strategy)
def test_facts_equal_brute_force(spark, tmp_path_factory, lines, reviews):
    # One valid product line and one review always present, so that every
    # example reaches Spark (the loaders refuse empty scans).
    lines = lines + lines[:2] + [line(1, "2024-01-03 12:00:00", "Burger")]
    reviews = reviews + [review(1, 4, "Packaging")]
    folder = write_folder(spark, tmp_path_factory.mktemp("random"), lines, reviews)
    expected = brute_force(lines, reviews)
    got = spark_facts(spark, folder)
    assert got["slot"] == expected["slot"]
    assert got["option"] == expected["option"]
    assert got["product"] == {k: v[1:] for k, v in expected["product"].items()}


def test_rated_orders_never_exceed_orders(spark):
    from conftest import data_dir
    from pyspark.sql import functions as F

    fact = catalog.fact_slot(spark, data_dir("sf0.01"))
    assert fact.where(F.col("score_n_orders") > F.col("n_orders")).count() == 0
    assert fact.where(F.col("is_week") == F.col("is_weekend")).count() == 0
