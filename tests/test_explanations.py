"""Shapley values of random trees against the sum over all subsets of known features."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from keepwise.operators.trees import TreeEnsemble

FEATURES = ["a", "b", "c"]


def random_tree(tree: int, draw: random.Random, splits_on=(*FEATURES, "other")) -> list[dict]:
    rows = []
    for node in range(15):
        leaf = node >= 7
        yes, no = 2 * node + 1, 2 * node + 2
        rows.append({"tree_id": tree, "node_id": node, "feature": None if leaf else draw.choice(splits_on),
                     "threshold": None if leaf else draw.uniform(0, 10), "yes_id": None if leaf else yes,
                     "no_id": None if leaf else no, "missing_id": None if leaf else draw.choice([yes, no]),
                     "leaf_value": draw.gauss(0, 1) if leaf else None, "cover": draw.uniform(1, 9)})
    return rows


def margin(tree: list[dict], values: dict, known: set[str], node: int = 0) -> float:
    """The tree's value when only ``known`` features are: other splits average both sides."""
    here = tree[node]
    if here["feature"] is None:
        return here["leaf_value"]
    if here["feature"] not in known:
        sides = [(tree[here[c]]["cover"], margin(tree, values, known, here[c])) for c in ("yes_id", "no_id")]
        return sum(c * v for c, v in sides) / sum(c for c, _ in sides)
    value = values[here["feature"]]
    way = "missing_id" if value is None else "yes_id" if value < here["threshold"] else "no_id"
    return margin(tree, values, known, here[way])


def test_contributions_match_all_subsets(spark):
    draw = random.Random(1)
    trees = [random_tree(t, draw) for t in range(6)]
    rows = [tuple(draw.choice([None, draw.uniform(0, 10), draw.uniform(0, 10)]) for _ in FEATURES) for _ in range(40)]
    ensemble = TreeEnsemble([row for tree in trees for row in tree], 0.25)
    found = ensemble.with_shap(spark.createDataFrame(rows, "a double, b double, c double").coalesce(1), FEATURES)
    for given, row in zip(rows, found.collect()):
        values = dict(zip(FEATURES, given))
        total = {s: 0.25 + sum(margin(t, values, set(s)) for t in trees)
                 for n in range(4) for s in itertools.combinations(FEATURES, n)}
        assert row["expected_value"] == pytest.approx(total[()])
        for feature in FEATURES:
            rest = [f for f in FEATURES if f != feature]
            share = sum(math.factorial(len(s)) * math.factorial(2 - len(s)) / 6
                        * (total[tuple(sorted((*s, feature)))] - total[s])
                        for n in range(3) for s in itertools.combinations(rest, n))
            assert row[f"shap_{feature}"] == pytest.approx(share, abs=1e-12)


def test_an_incomplete_tree_explains_nothing(spark):
    tree = [row for row in random_tree(0, random.Random(2), FEATURES) if row["node_id"] != 14]
    row = TreeEnsemble(tree).with_shap(spark.createDataFrame([(1.0, 2.0, 3.0)], "a double, b double, c double"),
                                       FEATURES).first()
    assert row["expected_value"] is None
