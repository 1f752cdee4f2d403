"""Stored model parameters: the fixed parameter table and tree ensemble.

Both tables describe models, not data: their size is set by the model
(a few dozen rows) and never grows with the invoice tables, so reading them
onto the driver to build column expressions is safe at any data scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.sources import tables


@dataclass(frozen=True)
class BgNbdParams:
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float


@dataclass(frozen=True)
class LogisticParams:
    intercept: float
    coef: dict
    mean: dict
    std: dict


def param_map(params: DataFrame) -> dict[tuple[str, str], float]:
    """(model, param) → value, repeated copies collapsed."""
    rows = params.select("model", "param", "value").dropDuplicates(["model", "param"]).collect()
    return {(r["model"], r["param"]): float(r["value"]) for r in rows}


def load_param_map(spark: SparkSession, data_dir: str) -> dict[tuple[str, str], float]:
    return param_map(tables.read_model_params(spark, data_dir))


def bgnbd(pm: dict) -> BgNbdParams:
    return BgNbdParams(pm[("bgnbd", "r")], pm[("bgnbd", "alpha")], pm[("bgnbd", "a")], pm[("bgnbd", "b")])


def gamma_gamma(pm: dict) -> GammaGammaParams:
    return GammaGammaParams(pm[("gamma_gamma", "p")], pm[("gamma_gamma", "q")], pm[("gamma_gamma", "v")])


FEATURES = ("frequency", "monetary", "predicted_ltv")


def logistic(pm: dict) -> LogisticParams:
    return LogisticParams(
        pm[("logistic", "intercept")],
        {f: pm[("logistic", f"coef_{f}")] for f in FEATURES},
        {f: pm[("logistic", f"mean_{f}")] for f in FEATURES},
        {f: pm[("logistic", f"std_{f}")] for f in FEATURES})


def kmeans_centres(pm: dict) -> list[tuple[int, tuple[float, float, float]]]:
    ks = sorted({int(p[1:].split("_")[0]) for (m, p) in pm if m == "kmeans"})
    return [(k, (pm[("kmeans", f"c{k}_recency")], pm[("kmeans", f"c{k}_frequency")],
                 pm[("kmeans", f"c{k}_monetary")])) for k in ks]


def base_margin(pm: dict) -> float:
    return pm.get(("trees", "base_margin"), 0.0)


def ltv_median(pm: dict) -> float:
    return pm.get(("decision", "ltv_median"), 0.0)


def load_tree_rows(spark: SparkSession, data_dir: str) -> list[dict]:
    nodes = tables.read_tree_nodes(spark, data_dir).dropDuplicates(["tree_id", "node_id"])
    return [r.asDict() for r in nodes.collect()]


def params_frame(spark: SparkSession, values: dict[tuple[str, str], float]) -> DataFrame:
    """A parameter table (model, param, value) from a mapping, for storing fits."""
    rows = [(m, p, float(v)) for (m, p), v in sorted(values.items())]
    return spark.createDataFrame(rows, "model string, param string, value double").select(
        "model", "param", F.col("value").cast("double"))
