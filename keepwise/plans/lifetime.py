"""Lifetime-value jobs under the stored purchase-count and spend parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepwise.operators import lifetime, rfm
from keepwise.plans.cleaning import CLEAN_TRANSACTIONS_SQL, clean_lines
from keepwise.sources import params as stored

# Stored purchase-count (bg) and spend (gg) parameters as one-row CTEs.
LIFETIME_PARAMS_CTE = """
bg AS (SELECT max(value) FILTER (WHERE param = 'r') AS r, max(value) FILTER (WHERE param = 'alpha') AS alpha,
              max(value) FILTER (WHERE param = 'a') AS a, max(value) FILTER (WHERE param = 'b') AS b
       FROM model_params WHERE model = 'bgnbd'),
gg AS (SELECT max(value) FILTER (WHERE param = 'p') AS p, max(value) FILTER (WHERE param = 'q') AS q,
              max(value) FILTER (WHERE param = 'v') AS v
       FROM model_params WHERE model = 'gamma_gamma')"""

# Purchase summary per customer (CTE summary) over a CTE named clean, plus the parameters.
SUMMARY_BODY_CTE = """
days AS (SELECT customer_id, CAST(invoice_ts AS DATE) AS day,
                sum(CAST(total_price AS DECIMAL(38,10))) AS spend
         FROM clean GROUP BY 1, 2),
pend AS (SELECT CAST(max(invoice_ts) AS DATE) AS period_end FROM clean),
summary AS (
  SELECT customer_id, count(*) - 1 AS repeat_count,
         date_diff('day', min(day), max(day)) AS last_purchase_age,
         date_diff('day', min(day), any_value(period_end)) AS customer_age,
         CASE WHEN count(*) > 1 THEN CAST(sum(spend) - arg_min(spend, day) AS DOUBLE) / (count(*) - 1)
              ELSE 0.0 END AS avg_repeat_value
  FROM days, pend GROUP BY customer_id
),
""" + LIFETIME_PARAMS_CTE
PURCHASE_SUMMARY_CTE = f"""
clean AS ({CLEAN_TRANSACTIONS_SQL}),{SUMMARY_BODY_CTE}"""


def expected_cte(horizons: str) -> str:
    """E(t) for every customer and horizon, by the Euler-form series (CTE expected)."""
    return f"""
horizons AS (SELECT unnest({horizons}) AS t),
base AS (
  SELECT s.customer_id, CAST(s.repeat_count AS DOUBLE) AS x, CAST(s.last_purchase_age AS DOUBLE) AS tx,
         CAST(s.customer_age AS DOUBLE) AS big_t, h.t, bg.r, bg.alpha, bg.a, bg.b,
         h.t / (bg.alpha + s.customer_age + h.t) AS z,
         bg.a + bg.b - 1 - bg.r AS sa, bg.a - 1 AS sb, bg.a + bg.b + s.repeat_count - 1 AS sc,
         CAST(least(greatest(ceil(ln(1e-17) / ln(h.t / (bg.alpha + s.customer_age + h.t))) + 20, 60), 5000)
              AS INTEGER) AS n_terms
  FROM summary s, bg, horizons h
),
series(customer_id, t, j, term, total) AS (
  SELECT customer_id, t, 0, 1.0::DOUBLE, 1.0::DOUBLE FROM base
  UNION ALL
  SELECT s.customer_id, s.t, s.j + 1,
         s.term * (b.sa + s.j) * (b.sb + s.j) / ((b.sc + s.j) * (s.j + 1)) * b.z,
         s.total + s.term * (b.sa + s.j) * (b.sb + s.j) / ((b.sc + s.j) * (s.j + 1)) * b.z
  FROM series s JOIN base b ON b.customer_id = s.customer_id AND b.t = s.t
  WHERE s.j + 1 < b.n_terms
),
expected AS (
  SELECT b.customer_id, b.t, b.x, b.tx, b.big_t,
         (b.sc / (b.a - 1)) * (1 - pow(1 - b.z, b.a - 1) * s.total)
         / (1 + CASE WHEN b.x > 0 THEN b.a / (b.b + b.x - 1) * pow((b.alpha + b.big_t) / (b.alpha + b.tx), b.r + b.x)
                     ELSE 0 END) AS e
  FROM base b JOIN series s ON s.customer_id = b.customer_id AND s.t = b.t AND s.j = b.n_terms - 1
)"""


# Repeat count, ages and mean repeat spend per customer.
PURCHASE_SUMMARY_SQL = f"""WITH {PURCHASE_SUMMARY_CTE}
SELECT customer_id, repeat_count, last_purchase_age, customer_age, avg_repeat_value FROM summary"""

# BG/NBD log-likelihood per customer at the stored parameters.
BGNBD_LOG_LIKELIHOOD_SQL = f"""WITH {PURCHASE_SUMMARY_CTE},
terms AS (
  SELECT customer_id, CAST(repeat_count AS DOUBLE) AS x,
         lgamma(r + repeat_count) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + repeat_count)
           - lgamma(b) - lgamma(a + b + repeat_count) AS head,
         -(r + repeat_count) * ln(alpha + customer_age) AS alive,
         CASE WHEN repeat_count > 0 THEN ln(a) - ln(b + repeat_count - 1) - (r + repeat_count) * ln(alpha + last_purchase_age)
         END AS dropped
  FROM summary, bg
)
SELECT customer_id,
       head + CASE WHEN x > 0 THEN greatest(alive, dropped) + ln(1 + exp(least(alive, dropped) - greatest(alive, dropped)))
                   ELSE alive END AS log_likelihood
FROM terms"""

# Gamma-Gamma log-likelihood per returning customer at the stored parameters.
GAMMA_GAMMA_LOG_LIKELIHOOD_SQL = f"""WITH {PURCHASE_SUMMARY_CTE}
SELECT customer_id,
       lgamma(p * repeat_count + q) - lgamma(p * repeat_count) - lgamma(q) + q * ln(v)
       + (p * repeat_count - 1) * ln(avg_repeat_value) + p * repeat_count * ln(repeat_count)
       - (p * repeat_count + q) * ln(repeat_count * avg_repeat_value + v) AS log_likelihood
FROM summary, gg WHERE repeat_count > 0 AND avg_repeat_value > 0"""

# Expected purchases in the next 90 days per customer.
EXPECTED_PURCHASES_SQL = f"""WITH RECURSIVE {PURCHASE_SUMMARY_CTE}, {expected_cte("[90.0]")}
SELECT customer_id, e AS expected_purchases FROM expected"""

# Ten customers with the most expected purchases.
TOP_EXPECTED_PURCHASERS_SQL = f"""WITH RECURSIVE {PURCHASE_SUMMARY_CTE}, {expected_cte("[90.0]")}
SELECT CAST(row_number() OVER (ORDER BY e DESC, customer_id) AS INTEGER) AS rank, customer_id,
       e AS expected_purchases
FROM expected ORDER BY e DESC, customer_id LIMIT 10"""

# Gamma-Gamma expected spend per purchase for returning customers.
EXPECTED_ORDER_VALUE_SQL = f"""WITH {PURCHASE_SUMMARY_CTE}
SELECT customer_id, p * (v + repeat_count * avg_repeat_value) / (p * repeat_count + q - 1) AS expected_order_value
FROM summary, gg WHERE repeat_count > 0"""

LTV_BODY_CTE = """
ltv AS (
  SELECT e.customer_id,
         sum((p * (v + s.repeat_count * s.avg_repeat_value) / (p * s.repeat_count + q - 1))
             * (e.e - coalesce(prev.e, 0.0)) / pow(1.01, e.t / 30)) AS predicted_ltv
  FROM expected e
  JOIN summary s ON s.customer_id = e.customer_id
  LEFT JOIN expected prev ON prev.customer_id = e.customer_id AND prev.t = e.t - 30
  CROSS JOIN gg
  WHERE s.repeat_count > 0
  GROUP BY e.customer_id
)"""
_LTV_CTE = f"""{PURCHASE_SUMMARY_CTE}, {expected_cte("[30.0, 60.0, 90.0]")},{LTV_BODY_CTE}"""

# Three-month discounted lifetime value of returning customers.
CUSTOMER_LTV_SQL = f"""WITH RECURSIVE {_LTV_CTE}
SELECT customer_id, predicted_ltv FROM ltv"""

# Ten returning customers with the highest lifetime value.
TOP_LTV_CUSTOMERS_SQL = f"""WITH RECURSIVE {_LTV_CTE}
SELECT CAST(row_number() OVER (ORDER BY predicted_ltv DESC, customer_id) AS INTEGER) AS rank, customer_id,
       predicted_ltv
FROM ltv ORDER BY predicted_ltv DESC, customer_id LIMIT 10"""

# Lifetime value of every customer, 0 for one-time buyers.
ATTACH_LTV_SQL = f"""WITH RECURSIVE {_LTV_CTE}
SELECT s.customer_id, coalesce(l.predicted_ltv, 0.0) AS predicted_ltv
FROM summary s LEFT JOIN ltv l USING (customer_id)"""


def _top(df: DataFrame, value: str, n: int = 10) -> DataFrame:
    top = df.orderBy(F.desc(value), F.asc("customer_id")).limit(n)
    order = Window.orderBy(F.desc(value), F.asc("customer_id"))  # over at most n rows
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "customer_id", value)


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime.purchase_summary(clean_lines(spark, data_dir))


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary(spark, data_dir)


def bgnbd_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    bg = stored.bgnbd(stored.load_param_map(spark, data_dir))
    s = summary(spark, data_dir)
    return s.select("customer_id", lifetime.bgnbd_log_likelihood(
        F.col("repeat_count").cast("double"), F.col("last_purchase_age").cast("double"),
        F.col("customer_age").cast("double"), bg.r, bg.alpha, bg.a, bg.b).alias("log_likelihood"))


def gamma_gamma_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    gg = stored.gamma_gamma(stored.load_param_map(spark, data_dir))
    s = summary(spark, data_dir).where((F.col("repeat_count") > 0) & (F.col("avg_repeat_value") > 0))
    return s.select("customer_id", lifetime.gamma_gamma_log_likelihood(
        F.col("repeat_count").cast("double"), F.col("avg_repeat_value"), gg.p, gg.q, gg.v
    ).alias("log_likelihood"))


def expected_purchases_frame(s: DataFrame, bg: stored.BgNbdParams, days: int = 90) -> DataFrame:
    return lifetime.with_expected_purchases(s, "repeat_count", "last_purchase_age", "customer_age",
                                            {"expected_purchases": float(days)}, bg).select(
        "customer_id", "expected_purchases")


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    bg = stored.bgnbd(stored.load_param_map(spark, data_dir))
    return expected_purchases_frame(summary(spark, data_dir), bg)


def top_expected_purchasers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top(expected_purchases(spark, data_dir), "expected_purchases")


def expected_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    gg = stored.gamma_gamma(stored.load_param_map(spark, data_dir))
    s = summary(spark, data_dir).where(F.col("repeat_count") > 0)
    return s.select("customer_id", lifetime.expected_order_value(
        F.col("repeat_count").cast("double"), F.col("avg_repeat_value"), gg).alias("expected_order_value"))


def stored_customer_ltv(spark: SparkSession, data_dir: str, lines: DataFrame | None = None,
                        period_end: str | None = None) -> DataFrame:
    pm = stored.load_param_map(spark, data_dir)
    lines = clean_lines(spark, data_dir) if lines is None else lines
    return lifetime.customer_ltv(lifetime.purchase_summary(lines, period_end), stored.bgnbd(pm), stored.gamma_gamma(pm))


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_customer_ltv(spark, data_dir)


def top_ltv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top(customer_ltv(spark, data_dir), "predicted_ltv")


def attach_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = clean_lines(spark, data_dir)
    cust = rfm.customer_activity(lines).select("customer_id")
    return lifetime.attach_ltv(cust, stored_customer_ltv(spark, data_dir, lines)).select(
        "customer_id", "predicted_ltv")
