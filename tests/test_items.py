"""Product ratings against a direct least-squares solution."""

from __future__ import annotations

import random

import numpy as np
from builders import line, review, write_folder
from slotscore.plans import catalog


def test_fair_stars_minimise_the_stated_sum(spark, tmp_path):
    pick = random.Random(1)
    lines, reviews, cases = [], [], {}
    for order in range(150):
        brand = order % 2
        names = pick.sample(["Burger", "Fries", "Salad", "Tea", "Soup"][: 3 + 2 * brand], pick.randint(1, 3))
        given = pick.sample([1, 2, 3, 4, 5], pick.randint(0, 2))
        lines += [line(order, "2024-01-05 12:00:00", n, brand_id=brand) for n in names * 2]
        reviews += [review(order, k, None) for k in given]
        if given:
            cases.setdefault(brand, []).append((names, sum(given) / len(given)))
    lines += [line(None, "2024-01-05 12:00:00", "Burger"), line(0, "2024-01-05 12:00:00", None, brand_id=0)]
    got = {(r["brand_id"], r["product_name"]): r for r in catalog.ops_product_stars(spark, write_folder(spark, tmp_path, lines, reviews)).collect()}
    expected = 0
    for brand, rated in cases.items():
        names = sorted({n for own, _ in rated for n in own})
        rows = [[float(n in own) for n in names] + [1.0] for own, _ in rated]
        penalty = np.eye(len(names), len(names) + 1)
        found = np.linalg.lstsq(np.vstack([rows, penalty]), np.array([s for _, s in rated] + [0.0] * len(names)), rcond=None)[0]
        for at, name in enumerate(names):
            stars = [s for own, s in rated if name in own]
            row = got[brand, name]
            assert row["n_orders"] == len(stars)
            np.testing.assert_allclose([row["mean_stars"], row["fair_stars"]], [np.mean(stars), found[at] + found[-1]], rtol=1e-9)
            expected += 1
    assert len(got) == expected
