"""Cleaning jobs: the clean line table, the cleaning funnel, combined exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepwise.operators import cleaning, reports
from keepwise.session import work_path
from keepwise.sources import sinks, tables


def clean_lines_sql(source: str) -> str:
    """SQL of the cleaning rules over a relation with the current column names."""
    codes = ", ".join(f"'{c}'" for c in cleaning.NON_PRODUCT_CODES)
    return f"""
    SELECT invoice, stock_code, description, quantity,
           CASE WHEN regexp_full_match(invoice_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(invoice_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}} \\d{{1,2}}:\\d{{2}}')
                THEN strptime(invoice_date, '%m/%d/%y %H:%M') END AS invoice_ts,
           price, customer_id, country, quantity * price AS total_price
    FROM (
      SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
      FROM (
        SELECT invoice, stock_code, description,
               CASE WHEN isnan(TRY_CAST(quantity AS DOUBLE)) THEN NULL ELSE TRY_CAST(quantity AS DOUBLE) END AS quantity,
               invoice_date, price,
               TRY_CAST(CASE WHEN isnan(TRY_CAST(customer_id AS DOUBLE)) THEN NULL
                             ELSE TRY_CAST(customer_id AS DOUBLE) END AS BIGINT) AS customer_id,
               country
        FROM {source}
      ) coerced
      WHERE customer_id IS NOT NULL AND quantity > 0 AND price > 0 AND NOT isnan(price)
        AND NOT coalesce(upper(stock_code) IN ({codes}), false)
        AND NOT coalesce(starts_with(stock_code, '{cleaning.GIFT_PREFIX}'), false)
    ) kept
    """


# Clean invoice lines of the current export.
CLEAN_TRANSACTIONS_SQL = clean_lines_sql("invoice_lines")

# Both exports under the current names, cleaned together.
COMBINE_EXPORTS_SQL = clean_lines_sql("""(
    SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
    FROM invoice_lines
    UNION ALL
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customerid, country
    FROM archive_lines) both_exports""")

# Lines left after each cumulative cleaning stage.
CLEANING_FUNNEL_SQL = f"""
WITH coerced AS (
  SELECT *,
         CASE WHEN isnan(TRY_CAST(quantity AS DOUBLE)) THEN NULL ELSE TRY_CAST(quantity AS DOUBLE) END AS q,
         TRY_CAST(CASE WHEN isnan(TRY_CAST(customer_id AS DOUBLE)) THEN NULL
                       ELSE TRY_CAST(customer_id AS DOUBLE) END AS BIGINT) AS cid
  FROM invoice_lines
), flags AS (
  SELECT *, cid IS NOT NULL AS s1,
         cid IS NOT NULL AND coalesce(q > 0, false) AS s2,
         cid IS NOT NULL AND coalesce(q > 0, false) AND coalesce(price > 0 AND NOT isnan(price), false) AS s3
  FROM coerced
), flags4 AS (
  SELECT *, s3 AND NOT coalesce(upper(stock_code) IN ({", ".join(f"'{c}'" for c in cleaning.NON_PRODUCT_CODES)}), false)
            AND NOT coalesce(starts_with(stock_code, 'gift_'), false) AS s4
  FROM flags
), counts AS (
  SELECT count(*) AS raw, count(*) FILTER (WHERE s1) AS c1, count(*) FILTER (WHERE s2) AS c2,
         count(*) FILTER (WHERE s3) AS c3, count(*) FILTER (WHERE s4) AS c4,
         (SELECT count(*) FROM (SELECT DISTINCT invoice, stock_code, description, q, invoice_date, price, cid, country
                                FROM flags4 WHERE s4)) AS c5
  FROM flags4
)
SELECT CAST(1 AS INTEGER) AS stage_no, 'customer' AS stage, c1 AS rows_left, raw - c1 AS rows_dropped FROM counts
UNION ALL SELECT 2, 'quantity', c2, c1 - c2 FROM counts
UNION ALL SELECT 3, 'price', c3, c2 - c3 FROM counts
UNION ALL SELECT 4, 'codes', c4, c3 - c4 FROM counts
UNION ALL SELECT 5, 'duplicates', c5, c4 - c5 FROM counts
"""


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of the current export, as a lazy plan (nothing written)."""
    return cleaning.clean_transactions(tables.read_invoice_lines(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines with their declared schema, clean them and replace
    the stored clean line table; returns the stored table."""
    path = work_path(spark, "clean_transactions", data_dir)
    return sinks.publish(clean_lines(spark, data_dir), path)


def ingest_export(spark: SparkSession, csv_path: str, multi_line: bool = True) -> DataFrame:
    """Clean a raw Latin-1 CSV export into the stored clean line table of that export; returns the stored table.

    ``multi_line`` may be off where no field holds a line break; a large file is then read by many tasks.
    """
    lines = cleaning.clean_transactions(tables.read_transactions_csv(spark, csv_path, multi_line=multi_line))
    return sinks.publish(lines, work_path(spark, "clean_transactions", csv_path))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and dropped at each of the five cleaning stages."""
    return reports.cleaning_funnel(tables.read_invoice_lines(spark, data_dir))


def combine_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the older and the current export together into one stored table.

    The older export's names are mapped onto the current ones first, so one
    repeat removal covers lines present in both exports.
    """
    archive = cleaning.normalize_columns(tables.read_archive_lines(spark, data_dir))
    current = tables.read_invoice_lines(spark, data_dir).drop("loaded_at")
    both = current.unionByName(archive.select(*current.columns))
    path = work_path(spark, "combined_clean_transactions", data_dir)
    return sinks.publish(cleaning.clean_transactions(both), path)
