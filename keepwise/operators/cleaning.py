"""Cleaning of raw invoice lines.

The rules, in order: a line needs a numeric customer, a numeric quantity
above zero and a price above zero; non-product codes (postage, fees, bank
charges, ...) and gift-voucher codes are removed; repeated lines are kept
once; the invoice text is parsed into a timestamp and the line total added.
Returns are removed by the quantity rule alone: invoice prefixes are never
inspected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions.numeric import nan_to_null

# Stock codes that are not products; matched whole and case-insensitively.
NON_PRODUCT_CODES = ("POST", "DOT", "M", "D", "C2", "S", "BANK CHARGES", "AMAZONFEE", "CRUK", "PADS")
# Gift-voucher codes start with this exact, case-sensitive prefix.
GIFT_PREFIX = "gift_"
# Accepted invoice time layouts; a two-digit year means 20yy.
INVOICE_DATE_FORMATS = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}$", "M/d/yy H:mm"),
)
# Columns that identify a line when removing repeats (quantity and customer numeric).
LINE_KEY = ("invoice", "stock_code", "description", "quantity", "invoice_date",
            "price", "customer_id", "country")
CLEAN_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_ts",
                 "price", "customer_id", "country", "total_price")


# Known spellings of each column (compared without case, blanks or underscores).
COLUMN_SPELLINGS = {
    "invoice": "invoice", "invoiceno": "invoice",
    "stockcode": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoicedate": "invoice_date",
    "price": "price", "unitprice": "price",
    "customerid": "customer_id",
    "country": "country",
}


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Map other spellings of the export's columns onto the current names.

    ``invoice_no`` → ``invoice``, ``unit_price`` → ``price``, ``customerid``,
    ``CustomerID`` or ``Customer ID`` → ``customer_id``, and so on.
    """
    renames = {}
    for c in raw.columns:
        canonical = COLUMN_SPELLINGS.get(c.lower().replace(" ", "").replace("_", ""))
        if canonical and canonical != c and canonical not in raw.columns:
            renames[c] = canonical
    return raw.withColumnsRenamed(renames) if renames else raw


def parse_customer(col: Column) -> Column:
    """Customer number from export text (``'17850.0'`` or ``'17850'``); NULL if not numeric."""
    as_double = nan_to_null(col.try_cast("double"))
    return as_double.try_cast("bigint")


def parse_quantity(col: Column) -> Column:
    """Quantity from export text; words, empty text and NaN become NULL."""
    return nan_to_null(col.try_cast("double"))


def coerce_columns(raw: DataFrame) -> DataFrame:
    """Customer and quantity as numbers; the original text columns are replaced."""
    return (raw.withColumn("customer_id", parse_customer(F.col("customer_id")))
            .withColumn("quantity", parse_quantity(F.col("quantity"))))


def has_customer() -> Column:
    return F.col("customer_id").isNotNull()


def positive_quantity() -> Column:
    return F.coalesce(F.col("quantity") > 0, F.lit(False))


def positive_price() -> Column:
    return F.coalesce((F.col("price") > 0) & ~F.isnan(F.col("price")), F.lit(False))


def product_code(codes: Sequence[str] = NON_PRODUCT_CODES, gift_prefix: str = GIFT_PREFIX) -> Column:
    """True for product lines: not a non-product code and not a gift code.

    A missing code is kept.  Codes are upper-cased but not trimmed before the
    whole-value match; the gift prefix is case-sensitive.
    """
    code = F.col("stock_code")
    non_product = F.coalesce(F.upper(code).isin(list(codes)), F.lit(False))
    gift = F.coalesce(code.startswith(gift_prefix), F.lit(False))
    return ~non_product & ~gift


def drop_missing_customers(raw: DataFrame) -> DataFrame:
    return raw.where(has_customer())


def keep_positive_lines(raw: DataFrame) -> DataFrame:
    return raw.where(positive_quantity() & positive_price())


def drop_non_product_codes(raw: DataFrame, codes: Sequence[str] = NON_PRODUCT_CODES) -> DataFrame:
    code = F.col("stock_code")
    return raw.where(~F.coalesce(F.upper(code).isin(list(codes)), F.lit(False)))


def drop_gift_codes(raw: DataFrame, prefix: str = GIFT_PREFIX) -> DataFrame:
    return raw.where(~F.coalesce(F.col("stock_code").startswith(prefix), F.lit(False)))


def drop_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Keep one copy of lines equal in every identifying column (NULLs equal)."""
    return lines.dropDuplicates(list(LINE_KEY))


def parse_invoice_ts(col: Column) -> Column:
    """Invoice text to ``timestamp_ntz``; text in no known layout raises."""
    parsed = None
    for pattern, fmt in INVOICE_DATE_FORMATS:
        # A cast reads Spark's own layout several times faster than a pattern does.
        branch = col.cast("timestamp_ntz") if fmt == "yyyy-MM-dd HH:mm:ss" else F.to_timestamp_ntz(col, F.lit(fmt))
        parsed = (F.when(col.rlike(pattern), branch) if parsed is None
                  else parsed.when(col.rlike(pattern), branch))
    return parsed.otherwise(F.raise_error(F.concat(F.lit("unparseable invoice date: "), col)))


def parse_invoice_dates(lines: DataFrame) -> DataFrame:
    return lines.withColumn("invoice_ts", parse_invoice_ts(F.col("invoice_date")))


def add_line_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn("total_price", F.col("quantity") * F.col("price"))


def valid_line() -> Column:
    """All row-level rules of the cleaning at once (after :func:`coerce_columns`)."""
    return has_customer() & positive_quantity() & positive_price() & product_code()


def scan_filters() -> Column:
    """Conditions on the stored columns that the rules imply, in a form the
    Parquet reader can use to skip row groups: a price above zero and a
    customer present."""
    return (F.col("price") > 0) & F.col("customer_id").isNotNull()


def valid_lines(raw: DataFrame) -> DataFrame:
    """Lines that keep to all row-level rules, repeats included, with the columns of ``LINE_KEY``."""
    lines = normalize_columns(raw)
    return coerce_columns(lines.where(scan_filters())).where(valid_line()).select(*LINE_KEY)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Raw invoice lines (current or older column names) to clean lines.

    One shuffle: the repeat removal, hashed on the whole line key, so no
    customer or country, however large, concentrates in one task.
    """
    lines = drop_duplicate_lines(valid_lines(raw))
    return add_line_total(parse_invoice_dates(lines)).select(*CLEAN_COLUMNS)


def clean_amounts(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Customer, invoice, time and total of every clean line, with all lines of an invoice in one task.

    The same amounts as :func:`clean_transactions` gives, but adding them up by
    invoice takes no further shuffle, and the rows of the only one are short:
    what else tells lines apart travels as a 64-bit hash.  Two lines are
    repeats if customer, invoice, time, total and hash agree.

    A task keeps all its distinct lines in memory, many times their shuffled
    size.  Without a number of ``partitions``, Spark chooses by that size, and
    tasks over a large table may spill.
    """
    texts = ("stock_code", "description", "invoice_date", "country")
    # The hash passes over nulls, so where they stand is hashed as well.
    line = F.xxhash64(*[F.isnull(c) for c in texts], *texts, "quantity", "price")
    amounts = ("customer_id", "invoice", "invoice_ts", "total_price")
    lines = add_line_total(parse_invoice_dates(valid_lines(raw))).select(*amounts, line.alias("_line"))
    keys = ("customer_id", "invoice")
    lines = lines.repartition(partitions, *keys) if partitions else lines.repartition(*keys)
    return lines.distinct().select(*amounts)
