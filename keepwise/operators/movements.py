"""How customers move: revenue won and lost, silence beyond their own rhythm, returned goods, and drift of scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.functions.ranking import global_running_total
from keepwise.operators import cleaning

BRIDGE = ("new_revenue", "returning_revenue", "expansion", "contraction", "lost_revenue")


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Each month's revenue, and what changed it against the month before, by kind of customer.

    Lines are first summed up by customer and month, so even a customer with
    most of the lines has only as many rows as there are months.  A customer's
    last month before a pause also counts as lost in the month after it.
    """
    month = F.trunc("invoice_ts", "month")
    spent = lines.groupBy("customer_id", month.alias("month")) \
        .agg(F.sum(F.col("total_price").cast("decimal(38,10)")).alias("now"))
    own = Window.partitionBy("customer_id").orderBy("month")
    seen = spent.withColumns({"earlier": F.lag("month").over(own), "before": F.lag("now").over(own),
                              "later": F.lead("month").over(own)})
    follows = F.col("earlier") == F.add_months("month", -1)
    change = F.col("now") - F.col("before")
    here = seen.select("month", F.col("now").alias("revenue"),
                       F.when(F.col("earlier").isNull(), F.col("now")).alias("new_revenue"),
                       F.when(~follows, F.col("now")).alias("returning_revenue"),
                       F.when(follows & (change > 0), change).alias("expansion"),
                       F.when(follows & (change < 0), -change).alias("contraction"))
    gone = seen.where(F.col("later").isNull() | (F.col("later") > F.add_months("month", 1))) \
        .select(F.add_months("month", 1).alias("month"), F.col("now").alias("lost_revenue"))
    ends = spent.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    months = ends.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    total = here.unionByName(gone, allowMissingColumns=True).groupBy("month") \
        .agg(*[F.sum(c).alias(c) for c in ("revenue", *BRIDGE)])
    return months.join(total, "month", "left").select(
        F.last_day("month").alias("month_end"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("revenue", *BRIDGE)])


def overdue_customers(lines: DataFrame) -> DataFrame:
    """Customers whose silence since their last purchase day is longer than any gap between two before.

    Also says how often they bought, and their usual and longest gap in days.
    Invoices of one day are one purchase.
    """
    days = lines.groupBy("customer_id", F.to_date("invoice_ts").alias("day")).agg(F.max("invoice_ts").alias("last"))
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    rhythm = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.median("gap").alias("median_gap"),
        F.max("gap").cast("long").alias("longest_gap"), F.max("last").alias("last_purchase_date"))
    latest = lines.agg(F.max("invoice_ts").alias("_latest"))  # one row
    silent = F.date_diff(F.to_date("_latest"), F.to_date("last_purchase_date")).cast("long")
    return rhythm.crossJoin(F.broadcast(latest)).withColumn("silent_days", silent) \
        .where(F.col("silent_days") > F.col("longest_gap")).drop("_latest")


def match_returns(raw: DataFrame) -> DataFrame:
    """Every returned line with the customer's latest purchase of that product at or before the return.

    ``raw`` are invoice lines as exported; a return is a line that cleaning
    would keep if its quantity weren't negative.  Purchases of one moment are
    joined to one row first, the smallest invoice number standing for them.
    """
    key = ["customer_id", "stock_code"]
    known = cleaning.coerce_columns(cleaning.normalize_columns(raw).where(cleaning.scan_filters()))
    returned = known.where(cleaning.has_customer() & (F.col("quantity") < 0) & cleaning.positive_price()
                           & cleaning.product_code())
    returned = cleaning.parse_invoice_dates(cleaning.drop_duplicate_lines(returned.select(*cleaning.LINE_KEY)))
    line = F.struct("invoice", "description", "quantity", "price")
    bought = cleaning.clean_transactions(raw).where(F.col("stock_code").isNotNull()).groupBy(*key, "invoice_ts") \
        .agg(F.min("invoice").alias("purchase_invoice"))
    bought = bought.select(*key, "invoice_ts", F.struct("purchase_invoice", F.col("invoice_ts").alias("purchased_at"))
                           .alias("purchase"))
    returned = returned.select(*key, "invoice_ts", line.alias("line"))
    so_far = Window.partitionBy(*key).orderBy("invoice_ts")  # rows of the same moment included
    matched = returned.where(F.col("stock_code").isNotNull()).unionByName(bought, allowMissingColumns=True) \
        .withColumn("purchase", F.last("purchase", ignorenulls=True).over(so_far)).where(F.col("line").isNotNull())
    return matched.unionByName(returned.where(F.col("stock_code").isNull()), allowMissingColumns=True).select(
        "line.invoice", "stock_code", "line.description", "customer_id", "line.quantity",
        F.col("invoice_ts").alias("returned_at"), (-F.col("line.quantity") * F.col("line.price")).alias("refund"),
        "purchase.purchase_invoice", "purchase.purchased_at")


def distribution_drift(known: DataFrame, new: DataFrame, features: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """For each feature: sizes and means of both tables, and the largest distance of their cumulative shares.

    ``names`` says what to call a row of each table.  Values are compared to
    six decimals and counted before they are sorted.  A running sum of whole
    numbers over all features at once gives every share exactly: it is back at
    0 after each feature.
    """
    sizes = known.count(), new.count()

    def counted(rows: DataFrame, of: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return rows.select(F.inline(pairs)).withColumn("of", F.lit(of))

    both = counted(known, 0).union(counted(new, 1))

    def mean(of: int) -> Column:
        return F.avg(F.when(F.col("of") == of, F.col("value")))

    means = both.groupBy("feature").agg(mean(0).alias(f"{names[0]}_mean"), mean(1).alias(f"{names[1]}_mean"))
    weight = F.when(F.col("of") == 0, F.lit(sizes[1])).otherwise(F.lit(-sizes[0]))
    steps = both.groupBy("feature", F.round("value", 6).alias("value")).agg(F.sum(weight.cast("decimal(38,0)")).alias("step")) \
        .withColumn("missing", F.col("value").isNull())
    apart = global_running_total(steps, ["feature", "missing", "value"], "step", "apart").where("not missing") \
        .groupBy("feature").agg(F.max(F.abs("apart")).cast("double").alias("apart"))
    every = known.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    distance = F.col("apart") / F.lit(float(sizes[0]) * sizes[1]) if all(sizes) else F.lit(None).cast("double")
    return every.join(means, "feature", "left").join(apart, "feature", "left").select(
        "feature", *[F.lit(n).cast("long").alias(f"{name}s") for n, name in zip(sizes, names)],
        *[f"{name}_mean" for name in names], distance.alias("distance"))
