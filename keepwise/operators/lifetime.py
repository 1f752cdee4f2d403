"""Purchase summaries and the BG/NBD and Gamma-Gamma lifetime-value models.

Formulas follow Fader, Hardie and Lee (2005), "Counting your customers the
easy way", and Fader and Hardie (2013), "The Gamma-Gamma model of monetary
value".  Everything is a column expression over one row per customer, so the
model is applied without any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions.numeric import lgamma
from keepwise.sources.params import BgNbdParams, GammaGammaParams

HORIZON_DAYS = 90
MONTH_DAYS = 30
LTV_MONTHS = 3
MONTHLY_DISCOUNT = 0.01


def purchase_summary(lines: DataFrame, period_end: str | None = None) -> DataFrame:
    """Repeat count x, last purchase age t_x, customer age T (days) and mean repeat spend m.

    Lines are first collapsed to purchase days (a partially aggregated
    shuffle on customer and day), then to customers.  m averages the day
    totals after the first day, and is 0 for one-time buyers.
    """
    days = (lines.groupBy("customer_id", F.to_date("invoice_ts").alias("day"))
            .agg(F.sum(F.col("total_price").cast("decimal(38,10)")).alias("spend")))
    per_customer = days.groupBy("customer_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.min_by("spend", "day").alias("first_spend"), F.sum("spend").alias("total_spend"))
    if period_end is None:
        end = lines.agg(F.to_date(F.max("invoice_ts")).alias("_end"))
        per_customer = per_customer.crossJoin(F.broadcast(end))  # one row
    else:
        per_customer = per_customer.withColumn("_end", F.to_date(F.lit(period_end)))
    x = F.col("n_days") - 1
    repeat_spend = (F.col("total_spend") - F.col("first_spend")).cast("double")
    return per_customer.select(
        "customer_id",
        x.cast("long").alias("repeat_count"),
        F.datediff("last_day", "first_day").cast("long").alias("last_purchase_age"),
        F.datediff("_end", "first_day").cast("long").alias("customer_age"),
        F.when(x > 0, repeat_spend / x.cast("double")).otherwise(F.lit(0.0)).alias("avg_repeat_value"))


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def bgnbd_log_likelihood(x, t_x, T, r, alpha, a, b) -> Column:
    """Per-customer BG/NBD log-likelihood; the bracket is summed in log space."""
    x, t_x, T, r, alpha, a, b = (_c(v) for v in (x, t_x, T, r, alpha, a, b))
    head = (lgamma(r + x) - lgamma(r) + r * F.log(alpha) + lgamma(a + b) + lgamma(b + x)
            - lgamma(b) - lgamma(a + b + x))
    alive = -(r + x) * F.log(alpha + T)
    dropped = F.log(a) - F.log(b + x - F.lit(1.0)) - (r + x) * F.log(alpha + t_x)
    hi = F.greatest(alive, dropped)
    lo = F.least(alive, dropped)
    both = hi + F.log1p(F.exp(lo - hi))
    return head + F.when(x > 0, both).otherwise(alive)


def gamma_gamma_log_likelihood(x, m, p, q, v) -> Column:
    """Per-customer Gamma-Gamma log-likelihood for x > 0 and m > 0."""
    x, m, p, q, v = (_c(val) for val in (x, m, p, q, v))
    px = p * x
    return (lgamma(px + q) - lgamma(px) - lgamma(q) + q * F.log(v) + (px - F.lit(1.0)) * F.log(m)
            + px * F.log(x) - (px + q) * F.log(x * m + v))


def _num(v: float) -> str:
    """A Python float as a Spark SQL double literal."""
    return f"{float(v)!r}D"


SHORT_SERIES = 60
"""Terms that sum the hypergeometric series up to ``SHORT_REACH`` in full double precision."""
SHORT_REACH = 0.375


def hyp2f1_sql(A: float, B: float, c: str, z: str, rest: str) -> str:
    """SQL text of ₂F₁(A, B; c; z) for constant A, B, SQL expressions c, z in [0, 1), and ``rest`` = 1 - z.

    Where z is well below 1, the usual case, the sum is nested as
    1 + q0·(1 + q1·(…)), a plain arithmetic expression that runs in generated
    code.  Other rows sum the series in ``aggregate`` at z, or where z is too
    near 1 for that, at a point before it.  From there Taylor series of the
    hypergeometric equation lead on to z; each halves the distance to 1, so
    their number grows only with the logarithm of 1 / (1 - z).
    """
    A_, B_ = _num(A), _num(B)

    def ratio(j: str, at: str) -> str:
        return f"({A_} + {j}) * ({B_} + {j}) / (({c} + {j}) * ({j} + 1.0D)) * {at}"

    nested = "1.0D"
    for j in range(SHORT_SERIES - 2, -1, -1):
        nested = f"(1.0D + {ratio(_num(j), z)} * {nested})"

    gap = f"greatest({rest}, 1.0D / ({c} + 2.0D))"

    def point(value: str, slope: str, left: str) -> str:
        """Value and slope of the function where ``left`` is missing to 1, and the next step from there."""
        return f"named_struct('f', {value}, 'd', {slope}, 'gap', {left}, 'h', {left} - greatest({rest}, {left} / 2))"

    start = (f"aggregate(sequence(0, CAST(ceil({_num(math.log(1e-17))} / ln(1.0D - {gap})) AS INT) + 20), "
             f"named_struct('term', 1.0D, 'total', 0.0D, 'slope', 0.0D), (acc, j) -> named_struct("
             f"'term', acc.term * {ratio('j', f'(1.0D - {gap})')}, 'total', acc.total + acc.term, "
             f"'slope', acc.slope + j * acc.term), acc -> {point('acc.total', f'acc.slope / (1.0D - {gap})', gap)})")
    following = (f"((n + {A_}) * (n + {B_}) * s.h * s.h * acc.before - (n + 1) * ((2 * s.gap - 1) * n + {c} - "
                 f"{_num(A + B + 1)} * (1 - s.gap)) * s.h * acc.term) / ((1 - s.gap) * s.gap * (n + 2) * (n + 1))")
    # Terms fall by half each, but for a power of their number that A and B set.
    terms = 80 + 8 * math.ceil(abs(A) + abs(B))
    step = (f"aggregate(sequence(0, {terms}), named_struct('before', s.f, 'term', s.d * s.h, 'total', s.f, "
            f"'slope', 0.0D), (acc, n) -> named_struct('before', acc.term, 'term', {following}, "
            f"'total', acc.total + acc.term, 'slope', acc.slope + (n + 1) * acc.term), "
            f"acc -> {point('acc.total', 'acc.slope / s.h', '(s.gap - s.h)')})")
    far = (f"aggregate(sequence(0, CAST(ceil(log2({gap} / {rest})) AS INT)), {start}, "
           f"(s, k) -> CASE WHEN s.h > 0 THEN {step} ELSE s END, s -> s.f)")
    return f"CASE WHEN {z} <= {_num(SHORT_REACH)} THEN {nested} ELSE {far} END"


def expected_purchases_sql(x: str, t_x: str, T: str, t: float, params: BgNbdParams) -> str:
    """SQL text of the purchases expected in the next t days under BG/NBD, over double columns named x, t_x, T.

    E(t) = c/(a−1)·[1 − (1−z)^(r+x)·₂F₁(r+x, b+x; c; z)] / [1 + δ·a/(b+x−1)·((α+T)/(α+t_x))^(r+x)],
    z = t/(α+T+t), c = a+b+x−1.  The hypergeometric factor is evaluated in its
    Euler form (1−z)^(a−1)·₂F₁(a+b−1−r, a−1; c; z), whose terms do not grow with x.
    """
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    z = f"({_num(t)} / ({_num(alpha)} + {T} + {_num(t)}))"
    rest = f"(({_num(alpha)} + {T}) / ({_num(alpha)} + {T} + {_num(t)}))"
    c = f"({_num(a + b - 1.0)} + {x})"
    series = hyp2f1_sql(a + b - 1.0 - r, a - 1.0, c, z, rest)
    numerator = f"({c} / {_num(a - 1.0)}) * (1.0D - pow({rest}, {_num(a - 1.0)}) * {series})"
    odds = f"{_num(a)} / ({_num(b - 1.0)} + {x}) * pow(({_num(alpha)} + {T}) / ({_num(alpha)} + {t_x}), {_num(r)} + {x})"
    return f"({numerator}) / (1.0D + CASE WHEN {x} > 0 THEN {odds} ELSE 0.0D END)"


def with_expected_purchases(df: DataFrame, x: str, t_x: str, T: str, horizons: dict[str, float],
                            params: BgNbdParams) -> DataFrame:
    """Adds one column of expected purchases per named horizon (days).

    The inputs are staged as double columns and each horizon is one SQL
    expression, so even the long fixed-length series costs one call to build.
    """
    staged = df.withColumns({"_ep_x": F.col(x).cast("double"), "_ep_tx": F.col(t_x).cast("double"),
                             "_ep_T": F.col(T).cast("double")})
    staged = staged.withColumns({name: F.expr(expected_purchases_sql("_ep_x", "_ep_tx", "_ep_T", t, params))
                                 for name, t in horizons.items()})
    return staged.drop("_ep_x", "_ep_tx", "_ep_T")


def expected_order_value(x, m, params: GammaGammaParams) -> Column:
    """Gamma-Gamma estimate of spend per purchase: p·(v + x·m)/(p·x + q − 1)."""
    x, m = _c(x), _c(m)
    p, q, v = F.lit(params.p), F.lit(params.q), F.lit(params.v)
    return p * (v + x * m) / (p * x + q - F.lit(1.0))


def with_discounted_ltv(df: DataFrame, x: str, t_x: str, T: str, m: str, bg: BgNbdParams,
                       gg: GammaGammaParams, name: str = "predicted_ltv", months: int = LTV_MONTHS,
                       discount: float = MONTHLY_DISCOUNT) -> DataFrame:
    """Adds the discounted lifetime value as ``name``: Σ_i M·(E(30i) − E(30(i−1)))/(1+d)^i over ``months`` 30-day months.

    Each monthly E(30i) is its own column, so every series is built and
    evaluated once and the final sum only combines plain columns.
    """
    staged = df.withColumn("_order_value", expected_order_value(F.col(x).cast("double"), F.col(m), gg))
    staged = with_expected_purchases(staged, x, t_x, T, {f"_e{i}": float(MONTH_DAYS * i) for i in range(1, months + 1)},
                                     bg)
    total = F.lit(0.0)
    for i in range(1, months + 1):
        previous = F.col(f"_e{i - 1}") if i > 1 else F.lit(0.0)
        total = total + F.col("_order_value") * (F.col(f"_e{i}") - previous) / F.lit((1.0 + discount) ** i)
    return staged.withColumn(name, total).drop("_order_value", *[f"_e{i}" for i in range(1, months + 1)])


def customer_ltv(summary: DataFrame, bg: BgNbdParams, gg: GammaGammaParams,
                 months: int = LTV_MONTHS, discount: float = MONTHLY_DISCOUNT) -> DataFrame:
    """Discounted lifetime value of every returning customer (x > 0)."""
    returning = summary.where(F.col("repeat_count") > 0)
    out = with_discounted_ltv(returning, "repeat_count", "last_purchase_age", "customer_age",
                              "avg_repeat_value", bg, gg, "predicted_ltv", months, discount)
    return out.select("customer_id", "predicted_ltv")


def attach_ltv(cust: DataFrame, ltv: DataFrame) -> DataFrame:
    """Left join of lifetime value onto customers; one-time buyers get exactly 0."""
    return (cust.join(ltv.select("customer_id", "predicted_ltv"), "customer_id", "left")
            .withColumn("predicted_ltv", F.coalesce(F.col("predicted_ltv"), F.lit(0.0))))
