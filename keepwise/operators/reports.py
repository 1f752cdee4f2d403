"""Exploratory sales reports over clean invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepwise.functions.numeric import exact_sum
from keepwise.functions.ranking import exact_quantiles
from keepwise.operators import cleaning


def dataset_overview(lines: DataFrame) -> DataFrame:
    """Date range, distinct customers / stock codes / countries and revenue, one row."""
    return lines.agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("stock_code").alias("stock_codes"),
        F.countDistinct("country").alias("countries"),
        F.coalesce(exact_sum("total_price"), F.lit(0.0)).alias("revenue"),
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per calendar month, labelled by month end; empty months give 0."""
    per_month = (lines.groupBy(F.last_day("invoice_ts").alias("month_end"))
                 .agg(exact_sum("total_price").alias("revenue")))
    bounds = lines.agg(F.trunc(F.min("invoice_ts").cast("date"), "month").alias("lo"),
                       F.trunc(F.max("invoice_ts").cast("date"), "month").alias("hi"))
    # One row per month of the covered range: a few hundred rows at most.
    spine = bounds.where(F.col("lo").isNotNull()).select(F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")) \
        .select(F.last_day("month_start").alias("month_end"))
    return (spine.join(per_month, "month_end", "left")
            .select("month_end", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def _top_revenue(lines: DataFrame, key: str, n: int) -> DataFrame:
    by_key = (lines.where(F.col(key).isNotNull())
              .groupBy(key).agg(exact_sum("total_price").alias("revenue")))
    top = by_key.orderBy(F.desc("revenue"), F.asc(key)).limit(n)
    order = Window.orderBy(F.desc("revenue"), F.asc(key))
    # The window runs over at most n rows, after the distributed top-n.
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, "revenue")


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n descriptions with the highest revenue; ties by description (binary order)."""
    return _top_revenue(lines, "description", n)


def top_countries(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with the highest revenue; ties by country (binary order)."""
    return _top_revenue(lines, "country", n)


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Share of each month's new customers who buy in every month since, up to the latest month of ``lines``.

    Lines collapse to each customer's set of months before the shuffle, so a
    customer with very many lines costs no more than any other.
    """
    customers = lines.groupBy("customer_id").agg(F.collect_set(F.trunc("invoice_ts", "month")).alias("months")) \
        .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = customers.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    by_cohort = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("active"), F.max("month").alias("last"))
    every = Window.partitionBy(F.lit(0))  # one row per month
    months = by_cohort.withColumn("last", F.max("last").over(every)).select(
        "cohort", "active", F.posexplode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))).alias("no", "month"))
    size, bought = F.col("active")[F.col("cohort")], F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0))
    return months.select(F.last_day("cohort").alias("cohort_month"), F.col("no").cast("int").alias("month_no"),
                         size.alias("cohort_size"), bought.cast("long").alias("active_customers"),
                         (bought / size).alias("retention"))


def orders_per_customer(lines: DataFrame) -> DataFrame:
    """Distinct invoice numbers per customer."""
    return lines.groupBy("customer_id").agg(F.countDistinct("invoice").alias("orders"))


def order_count_histogram(lines: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of orders per customer; empty bins kept, last bin closed.

    A flat range (min = max) is widened by 0.5 on each side.
    """
    orders = orders_per_customer(lines)
    rng = orders.agg(F.min("orders").cast("double").alias("lo0"),
                     F.max("orders").cast("double").alias("hi0"))
    rng = rng.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))

    def lower(b):
        return F.col("lo") + (b - F.lit(1)).cast("double") * F.col("w")

    def upper(b):
        return F.col("lo") + b.cast("double") * F.col("w")

    # Count customers per distinct order count first (bounded by the largest count),
    # then place each value with the same float bounds the report prints.
    values = orders.groupBy("orders").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("orders").cast("double")
    placed = values.crossJoin(F.broadcast(rng))  # rng is exactly one row
    guess = F.floor((v - F.col("lo")) / F.col("w")).cast("long") + F.lit(1)
    placed = placed.withColumn("b0", guess)
    adjusted = (F.when(v < lower(F.col("b0")), F.col("b0") - 1)
                .when(v >= upper(F.col("b0")), F.col("b0") + 1)
                .otherwise(F.col("b0")))
    placed = placed.withColumn("bin", F.least(F.greatest(adjusted, F.lit(1)), F.lit(bins)).cast("int"))
    counts = placed.groupBy("bin").agg(F.sum("n").alias("customers"))
    spine = rng.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    spine = spine.select(F.col("bin").cast("int").alias("bin"),
                         lower(F.col("bin")).alias("lower"), upper(F.col("bin")).alias("upper"))
    return (spine.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


def order_count_stats(lines: DataFrame) -> DataFrame:
    """Exact median orders per customer, one-order customers, all customers."""
    orders = orders_per_customer(lines)
    counts = orders.agg(F.count_if(F.col("orders") == 1).alias("one_order_customers"),
                        F.count(F.lit(1)).alias("customers"))
    median = exact_quantiles(orders, "orders", [0.5]).select(F.col("q0").alias("median_orders"))
    return median.crossJoin(counts).select("median_orders", "one_order_customers", "customers")


FUNNEL_STAGES = ("customer", "quantity", "price", "codes", "duplicates")


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Lines left after each cumulative cleaning stage, and lines each stage dropped."""
    lines = cleaning.coerce_columns(cleaning.normalize_columns(raw))
    s1 = cleaning.has_customer()
    s2 = s1 & cleaning.positive_quantity()
    s3 = s2 & cleaning.positive_price()
    s4 = s3 & cleaning.product_code()
    row_counts = lines.agg(F.count(F.lit(1)).alias("raw"),
                           F.count_if(s1).alias("c1"), F.count_if(s2).alias("c2"),
                           F.count_if(s3).alias("c3"), F.count_if(s4).alias("c4"))
    distinct = (cleaning.drop_duplicate_lines(lines.where(s4).select(*cleaning.LINE_KEY))
                .agg(F.count(F.lit(1)).alias("c5")))
    both = row_counts.crossJoin(distinct)  # two one-row frames
    stages = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"),
                                F.col(f"c{i + 1}").alias("rows_left"),
                                F.col("raw" if i == 0 else f"c{i}").alias("before"))
                       for i, name in enumerate(FUNNEL_STAGES)])
    return both.select(F.explode(stages).alias("s")).select(
        F.col("s.stage_no").cast("int").alias("stage_no"), F.col("s.stage").alias("stage"),
        F.col("s.rows_left").cast("long").alias("rows_left"),
        (F.col("s.before") - F.col("s.rows_left")).cast("long").alias("rows_dropped"))
