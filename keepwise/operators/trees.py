"""Boosted-tree ensembles as column expressions: scoring and exact TreeSHAP.

A tree is a table of nodes (tree_id, node_id, feature, threshold, yes_id,
no_id, missing_id, leaf_value, cover).  At a split the row goes to ``yes``
when value < threshold, ``no`` when value ≥ threshold and ``missing`` when
the value is NULL.  margin = base_margin + one leaf per tree.

Scoring is one SQL expression of nested CASEs, so it runs in generated code with
no Python per row.  Explanations take the trees leaf by leaf, over whole Arrow
batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions.numeric import sigmoid


@dataclass(frozen=True)
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    yes_id: int | None
    no_id: int | None
    missing_id: int | None
    leaf_value: float | None
    cover: float


class TreeEnsemble:
    """A fixed set of trees plus a base margin (log-odds)."""

    def __init__(self, rows: Sequence[Mapping], base_margin: float = 0.0):
        trees: dict[int, dict[int, Node]] = {}
        for r in rows:
            trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
                int(r["node_id"]), r["feature"],
                None if r["threshold"] is None else float(r["threshold"]),
                r["yes_id"], r["no_id"], r["missing_id"],
                None if r["leaf_value"] is None else float(r["leaf_value"]),
                float(r["cover"]))
        self.trees = dict(sorted(trees.items()))
        self.base_margin = float(base_margin)

    @property
    def features(self) -> list[str]:
        return sorted({n.feature for t in self.trees.values() for n in t.values() if n.feature})

    def _value(self, nodes: dict[int, Node], node_id: int | None, columns: Mapping[str, str]) -> str:
        """SQL of the subtree at ``node_id``; NULL where the tree is incomplete."""
        node = nodes.get(node_id)
        if node is None or (node.feature is None and node.leaf_value is None):
            return "CAST(NULL AS DOUBLE)"
        if node.feature is None:
            return f"{node.leaf_value!r}D"
        value = f"CAST(`{columns.get(node.feature, node.feature)}` AS DOUBLE)"
        below = f"{value} < {node.threshold!r}D"
        yes, no = self._value(nodes, node.yes_id, columns), self._value(nodes, node.no_id, columns)
        # A missing value nearly always takes one of the two branches, so neither is spelled out twice.
        if node.missing_id == node.no_id:
            return f"CASE WHEN {below} THEN {yes} ELSE {no} END"
        if node.missing_id == node.yes_id:
            return f"CASE WHEN {value} IS NULL OR {below} THEN {yes} ELSE {no} END"
        missing = self._value(nodes, node.missing_id, columns)
        return f"CASE WHEN {value} IS NULL THEN {missing} WHEN {below} THEN {yes} ELSE {no} END"

    def margin(self, columns: Mapping[str, str] | None = None) -> Column:
        """base_margin + Σ trees; ``columns`` names the column of each feature that isn't called like it."""
        terms = [f"{self.base_margin!r}D", *(self._value(nodes, 0, columns or {}) for nodes in self.trees.values())]
        while len(terms) > 1:  # adding up in pairs keeps the expression shallow
            terms = [" + ".join(terms[i:i + 2]) if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
            terms = [f"({t})" for t in terms]
        return F.expr(terms[0])

    def probability(self, columns: Mapping[str, str] | None = None) -> Column:
        return sigmoid(self.margin(columns))

    def _leaves(self, nodes: dict[int, Node], node_id: int | None = 0,
                path: tuple[tuple[Node, int | None, float], ...] = ()) -> Iterator[tuple[float, tuple]]:
        """Each leaf's value and the way to it: split, child taken and that child's share of the rows."""
        node = nodes.get(node_id)
        if node is None or node.feature is None:
            yield (math.nan if node is None or node.leaf_value is None else node.leaf_value), path
            return
        covers = {c: nodes[c].cover if c in nodes else math.nan for c in (node.yes_id, node.no_id)}
        for child in dict.fromkeys((node.yes_id, node.no_id, node.missing_id)):
            share = covers[child] / sum(covers.values()) if child in covers else 0.0
            yield from self._leaves(nodes, child, (*path, (node, child, share)))

    def contributions(self, values: Mapping[str, pa.Array], features: Sequence[str]) -> tuple[float, np.ndarray]:
        """(expected margin, exact Shapley values with a row for each feature) of a batch.

        A leaf counts for a row as far as the row's known values lead to it;
        unknown ones lead there with the share of training rows that took the
        same turns.  For each leaf, the sum over all orders in which values may
        become known is a product of one factor per feature on its path.
        """
        size = len(next(iter(values.values())))
        missing = {f: v.is_null().to_numpy(zero_copy_only=False) for f, v in values.items()}
        known = {f: v.fill_null(0).to_numpy(zero_copy_only=False) for f, v in values.items()}
        expected, out = self.base_margin, np.zeros((len(features), size))
        for nodes in self.trees.values():
            below = {n.node_id: (known[n.feature] < n.threshold) for n in nodes.values() if n.feature in known}
            for value, path in self._leaves(nodes):
                shares: dict[str, float] = {}
                leads: dict[str, np.ndarray] = {}
                for node, child, share in path:
                    shares[node.feature] = shares.get(node.feature, 1.0) * share
                    if node.feature in known:
                        taken = np.where(below[node.node_id], child == node.yes_id, child == node.no_id)
                        taken = np.where(missing[node.feature], child == node.missing_id, taken)
                        leads[node.feature] = leads.get(node.feature, True) & taken
                if math.isnan(value) and 0.0 in shares.values():  # a lost leaf that only missing values lead to
                    if all(f in leads for f, share in shares.items() if share == 0):
                        out[:, np.logical_and.reduce(list(leads.values()))] = math.nan
                    continue
                expected += value * math.prod(shares.values())
                fixed = value * math.prod(s for f, s in shares.items() if f not in leads)
                for feature, led in leads.items():
                    # weights[m]: ways that m of the other features are known, by what they then contribute
                    weights = [np.ones(size)]
                    for other in leads.keys() - {feature}:
                        unknown, led_too = [w * shares[other] for w in weights], [w * leads[other] for w in weights]
                        weights = [a + b for a, b in zip([*unknown, 0.0], [0.0, *led_too])]
                    n = len(leads)
                    total = sum(w * (math.factorial(m) * math.factorial(n - m - 1) / math.factorial(n))
                                for m, w in enumerate(weights))
                    out[features.index(feature)] += fixed * (led - shares[feature]) * total
        return expected, out + 0 * expected

    def with_shap(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Adds ``expected_value`` and ``shap_<feature>``; splits on other features always count by their shares.

        An incomplete tree makes all of them null.
        """
        names = ["expected_value", *(f"shap_{f}" for f in features)]

        def explain(*values: pa.Array) -> pa.Array:
            expected, found = self.contributions(dict(zip(features, values)), features)
            return pa.StructArray.from_arrays([pa.array(c, from_pandas=True) for c in
                                               (np.full(len(values[0]), expected), *found)], names)

        explained = F.arrow_udf(explain, ", ".join(f"`{n}` double" for n in names))
        return df.withColumn("_shap", explained(*[F.col(f).cast("double") for f in features])) \
            .withColumns({n: F.col("_shap")[n] for n in names}).drop("_shap")
