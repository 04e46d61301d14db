"""Scanning payment-processor exports.

Exports arrive either as Parquet (one file or a folder of files per table) or
as headed CSV.  ``read_export`` reads a table by name from a folder and can
stamp every row with its position in the export (``_row_pos``), because
several rollups take "the first value in export order" and Spark has no row
order of its own after a shuffle.  The position is a struct of the source
file path and the row index inside that file, so it orders rows across files
and splits and survives any later shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.config import NULL_TOKENS
from ledgerlens.functions.dates import parse_iso_timestamp

ROW_POS = "_row_pos"

_MONEY = T.DecimalType(18, 2)

_PAYMENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("created_date_utc", T.StringType()),
    ("amount", _MONEY),
    ("amount_refunded", _MONEY),
    ("currency", T.StringType()),
    ("fee", _MONEY),
    ("status", T.StringType()),
    ("description", T.StringType()),
    ("refunded_date_utc", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_name", T.StringType()),
    ("card_address_zip", T.StringType()),
    ("card_cvc_status", T.StringType()),
    ("payment_intent_id", T.StringType()),
    ("balance_transaction_id", T.StringType()),
    ("card_id", T.StringType()),
    ("card_fingerprint", T.StringType()),
    ("card_brand", T.StringType()),
    ("card_funding", T.StringType()),
    ("card_address_line1", T.StringType()),
    ("seller_message", T.StringType()),
    ("captured", T.BooleanType()),
    ("payment_link_id", T.StringType()),
    ("checkout_session_id", T.StringType()),
    ("line_item_summary", T.StringType()),
    ("checkout_line_item_summary", T.StringType()),
    ("shipping_name", T.StringType()),
    ("application_fee", _MONEY),
    ("disputed_amount", _MONEY),
    ("dispute_status", T.StringType()),
    ("utm_source", T.StringType()),
    ("customer_phone_metadata", T.StringType()),
    ("invoice_id_metadata", T.StringType()),
]

PAYMENTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _PAYMENT_FIELDS])

CHECKOUT_SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_utc", T.TimestampNTZType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("payment_link_id", T.StringType()),
        T.StructField("amount_total", _MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("mode", T.StringType()),
    ]
)

PAYMENT_LINKS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("created_utc", T.TimestampNTZType()),
        T.StructField("amount", _MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

# Declared schemas of the exports as stored.  Payment dates stay text here;
# ``typed_export`` parses them.
EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "payments": PAYMENTS_SCHEMA,
    "payment_refresh": PAYMENTS_SCHEMA,
    "checkout_sessions": CHECKOUT_SESSIONS_SCHEMA,
    "payment_links": PAYMENT_LINKS_SCHEMA,
}

# Text columns of the payments exports holding dates.
PAYMENT_DATE_COLUMNS: tuple[str, ...] = ("created_date_utc", "refunded_date_utc")


def export_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside an export folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def row_position() -> Column:
    """Position of a row in its export: (source file, row index in that file)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def csv_row_position() -> Column:
    """Position of a CSV row: (source file, block start, increasing id).

    Multi-line CSV files are read whole, one task per file, so the
    increasing id follows the order of the rows in the file.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(jpath)
    return matches is not None and len(matches) > 0


def export_state(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """A digest of the names, sizes and change times of the exports' files."""
    jvm, found = spark.sparkContext._jvm, []
    for name in names:
        for ending in ("parquet", "csv"):
            path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.{ending}")
            fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            if fs.exists(path):
                files = fs.listFiles(path, True)
                while files.hasNext():
                    file = files.next()
                    found.append((str(file.getPath()), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()[:20]


def read_export(
    spark: SparkSession, data_dir: str, name: str, *, with_position: bool = False
) -> DataFrame:
    """Read export ``name`` from ``data_dir``: ``<name>.parquet``, else ``<name>.csv``.

    Either may be a single file or a folder of files.  CSV exports are read
    as text and typed with the export's declared schema (see
    :func:`read_csv_export`).  With ``with_position`` the rows carry
    ``_row_pos``; it is taken from the scan's metadata, so it is added here,
    before any other operator.
    """
    path = export_path(data_dir, name)
    if _exists(spark, path):
        df = spark.read.parquet(path)
        return df.withColumn(ROW_POS, row_position()) if with_position else df
    csv_path = f"{data_dir.rstrip('/')}/{name}.csv"
    if not _exists(spark, csv_path):
        raise FileNotFoundError(f"no {name} export (.parquet or .csv) in {data_dir}")
    return read_csv_export(spark, csv_path, EXPORT_SCHEMAS.get(name), with_position=with_position)


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    multiline: bool = True,
    with_position: bool = False,
) -> DataFrame:
    """Read a headed CSV export as text, null its missing-value tokens and cast.

    Quoted fields may hold commas, doubled quotes and newlines; that needs
    ``multiLine``, which reads each file in one task, so it can be switched
    off for exports known to be single-line.  Every cell is read as text, the
    null tokens are removed, and then columns named in ``schema`` are cast
    with ``try_cast`` (bad values become null rather than failing the job).
    Date columns of the payments exports stay text; see :func:`typed_export`.
    With ``with_position`` the rows carry ``_row_pos`` (see
    :func:`csv_row_position`; it needs ``multiline``).
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )
    names = list(raw.columns)
    extra = [csv_row_position().alias(ROW_POS)] if with_position else []
    raw = raw.select(*[F.col(f"`{c}`").alias(c.strip()) for c in names], *extra)
    nulled = raw.select(
        *[
            F.when(~F.col(f"`{c}`").isin(list(NULL_TOKENS)), F.col(f"`{c}`")).alias(c)
            for c in raw.columns
            if c != ROW_POS
        ],
        *([F.col(ROW_POS)] if with_position else []),
    )
    if schema is None:
        return nulled
    types = {f.name: f.dataType for f in schema.fields}
    return nulled.select(
        *[
            (F.col(f"`{c}`").try_cast(types[c]) if c in types and c != ROW_POS else F.col(f"`{c}`")).alias(c)
            for c in nulled.columns
        ]
    )


def typed_export(
    df: DataFrame,
    schema: T.StructType,
    date_columns: tuple[str, ...] = PAYMENT_DATE_COLUMNS,
) -> DataFrame:
    """Apply a declared schema: null tokens in text columns, parsed dates, casts.

    Text equal to one of the null tokens (exact match, padding included)
    becomes null.  ``date_columns`` are parsed from ISO text into
    ``TIMESTAMP_NTZ``.  Other declared columns are cast to their declared
    type; columns not in the schema pass through.
    """
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(~c.isin(list(NULL_TOKENS)), c)
        if field.name in date_columns:
            c = parse_iso_timestamp(c)
        elif field.name in types and types[field.name] != field.dataType:
            c = c.try_cast(types[field.name])
        out.append(c.alias(field.name))
    return df.select(*out)

