"""Declared schemas of every input table.  Nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# The older export: same meaning, other column names.
ARCHIVE_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customerid", T.StringType()),
    T.StructField("country", T.StringType()),
])

SCORING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("first_purchase_date", T.StringType()),
    T.StructField("last_purchase_date", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_spent", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

CUSTOMER_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

MODEL_PARAMS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

TREE_NODES = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("yes_id", T.IntegerType()),
    T.StructField("no_id", T.IntegerType()),
    T.StructField("missing_id", T.IntegerType()),
    T.StructField("leaf_value", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
])

# Clean invoice lines, the output of the cleaning job.
CLEAN_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("total_price", T.DoubleType()),
])

DECISION_MATRIX = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("recency_days", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("r_score", T.IntegerType()),
    T.StructField("f_score", T.IntegerType()),
    T.StructField("m_score", T.IntegerType()),
    T.StructField("rfm_score", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("segment", T.StringType()),
    T.StructField("predicted_ltv", T.DoubleType()),
    T.StructField("last_purchase_date", T.TimestampNTZType()),
    T.StructField("churned", T.IntegerType()),
    T.StructField("churn_probability", T.DoubleType()),
    T.StructField("action_code", T.StringType()),
    T.StructField("action_label", T.StringType()),
    T.StructField("action", T.StringType()),
])

# Header of the shop system's CSV export.
INVOICE_EXPORT = T.StructType([T.StructField(name, T.DoubleType() if name == "Price" else T.StringType()) for name in (
    "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country")])
