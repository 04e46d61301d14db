"""Reading CSV exports as the payment processor writes them: original headers, its own date format."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.config import PROCESSOR_HEADERS
from ledgerlens.functions.dates import parse_formatted_timestamp
from ledgerlens.operators.cleaning import q, trimmed_header
from ledgerlens.sources.exports import EXPORT_SCHEMAS, PAYMENT_DATE_COLUMNS

#: Stands for a cell without quotes and text while a file is read, so that "" stays an empty text.
_MISSING = "\u0000missing"


@dataclass(frozen=True)
class CsvLayout:
    """``headers`` maps, per export, the headers that its file must have to the columns of the jobs.

    ``date_format`` is the pattern of the payments' dates; without one they are ISO text.
    """

    headers: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: PROCESSOR_HEADERS)
    date_format: str | None = None


def column_name(header: str) -> str:
    """The column that a header becomes when no layout names it: ``Card Brand`` -> ``card_brand``."""
    return re.sub(r"[^0-9a-z]+", "_", header.lower()).strip("_")


def read_processor_csv(spark: SparkSession, folder: str, name: str, layout: CsvLayout = CsvLayout()) -> DataFrame:
    """Export ``name`` from ``<folder>/<name>.csv`` with the jobs' column names and types.

    Texts keep their padding, line breaks and quotes, an empty quoted cell stays an
    empty text, and words such as ``None`` are text.  Dates that don't follow the
    layout's format, and numbers that are none, are null.  A file without a
    header that the layout lists is refused, naming the file and the headers.
    """
    path, headers = f"{folder.rstrip('/')}/{name}.csv", layout.headers.get(name, {})
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue=_MISSING, inferSchema=False)
    found = {trimmed_header(c.lstrip("\ufeff")): c for c in raw.columns}
    missing = [h for h in headers if h not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(map(repr, missing))}")
    columns = {headers[h]: found[h] for h in headers}
    for header, source in found.items():
        if header not in headers:
            columns.setdefault(column_name(header), source)
    # Times stay text: cleaning parses them by its own, stricter rule.
    types = {f.name: f.dataType for f in EXPORT_SCHEMAS[name].fields if not isinstance(f.dataType, (T.StringType, T.TimestampNTZType))}
    out = []
    for column, source in columns.items():
        value = q(source)
        if column in PAYMENT_DATE_COLUMNS and layout.date_format:
            value = parse_formatted_timestamp(value, layout.date_format)
        elif column in types:
            value = value.try_cast(types[column])
        out.append(value.alias(column))
    return raw.select(*out)
