"""Connected components against union-find, on graphs that are hard to contract."""

from __future__ import annotations

import random

import pytest

from tracewise.operators.components import connected_components


def _chain(order):
    return list(zip(order, order[1:]))


N = 1000
UP = list(range(N))
SHUFFLED = random.Random(4).sample(UP, N)
VALLEY = list(range(N - 1, -1, -2)) + list(range(0, N, 2))
HILL = list(range(0, N, 2)) + list(range(N - 1, -1, -2))


@pytest.mark.parametrize("order", [UP, SHUFFLED, VALLEY, HILL], ids=["up", "shuffled", "valley", "hill"])
def test_long_chains_become_one_component(spark, order):
    edges = spark.createDataFrame(_chain(order), "src long, dst long")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(N)}


def test_hubs_repeats_loops_and_nulls(spark):
    # A hub with many leaves, joined to a second hub; repeats, self-loops and NULL ends.
    edges = [(500, i) for i in range(100, 400)] + [(900, i) for i in range(600, 700)] + [(900, 399)]
    edges += [(7, 8), (8, 7), (7, 8), (9, 9), (None, 3), (3, None)]
    got = {r.node: r.label for r in connected_components(
        spark.createDataFrame(edges, "src long, dst long")).collect()}
    want = {i: 100 for i in [*range(100, 400), 500, *range(600, 700), 900]} | {7: 7, 8: 7}
    assert got == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
