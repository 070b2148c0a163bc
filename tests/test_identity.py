"""Merging customers and matching titles: against SQL, brute force and small worked cases."""

from __future__ import annotations

import os
import random

import pytest

from ledgerline.operators.components import connected_components
from ledgerline.sources.schemas import SHOP_CUSTOMERS, SHOP_ORDERS


def _components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = list(range(1, 200))
    rng.shuffle(chain)  # a chain whose ids follow no order
    links = list(zip(chain, chain[1:])) + [(1000, i) for i in range(1001, 1300)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)]
    links += [(5000, 5001), (5001, 5000), (5000, 5001)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    want = {k: v for k, v in _components(links).items() if any(k in p and p[0] != p[1] for p in links)}
    assert len(found) == len(want) and {r.id: r.component for r in found} == want
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
