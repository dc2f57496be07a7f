"""Connected components against a plain search, with tasks that bring together
few nodes at once."""

import random

import pytest

from slotscore.llm import components


@pytest.mark.parametrize("at_once", [2, 1 << 19])
def test_chains_stars_and_repeated_links(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "NODES_AT_ONCE", at_once)
    pick = random.Random(at_once)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(-5, 7), (200, 201), (201, 200), (300, 300)]
    links += [(pick.randrange(400, 500), pick.randrange(400, 500)) for _ in range(45)]
    pick.shuffle(links)
    root = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert {r["node"]: r["root"] for r in found} == root
    assert len(found) == len(root)
