"""Cleaning operators: headers, dates, blank text, customer fields, pruning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import parse_iso_timestamp
from ledgerlens.functions.text import (
    blank_to_null,
    client_id,
    standardize_email,
    standardize_name,
)


def q(name: str):
    """Column reference that is safe for names with spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def trimmed_header(name: str) -> str:
    """A header without surrounding white space (spaces, tabs, Unicode spaces)."""
    return name.strip()


def strip_columns(df: DataFrame) -> DataFrame:
    """Trim surrounding white space from every column name.

    Spark resolves names case-insensitively, so two headers that become equal
    up to case after trimming are rejected rather than silently merged.
    """
    names = [trimmed_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        key = name.lower()
        if key in seen and seen[key] != original:
            raise ValueError(f"columns {seen[key]!r} and {original!r} clash after trimming")
        seen[key] = original
    if names == df.columns:
        return df
    return df.select(*[q(o).alias(n) for o, n in zip(df.columns, names)])


def coerce_datetimes(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the listed text columns as ISO timestamps; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_iso_timestamp(q(c)) for c in present}) if present else df


def normalize_blank_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the listed columns as text; ``""``, ``nan`` and ``None`` become null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: blank_to_null(q(c)) for c in present}) if present else df


def standardize_customer_fields(
    df: DataFrame, email_col: str = "customer_email", name_col: str = "customer_name"
) -> DataFrame:
    """Lower-case and trim emails; trim names keeping case; blank forms become null."""
    updates = {}
    if email_col in df.columns:
        updates[email_col] = standardize_email(q(email_col))
    if name_col in df.columns:
        updates[name_col] = standardize_name(q(name_col))
    return df.withColumns(updates) if updates else df


def build_client_id(
    df: DataFrame,
    email_col: str = "customer_email",
    name_col: str = "customer_name",
    out_col: str = "client_id",
) -> DataFrame:
    """Add ``client_id``: email, else name, else null.  Either column may be absent."""
    email = q(email_col) if email_col in df.columns else None
    name = q(name_col) if name_col in df.columns else None
    return df.withColumn(out_col, client_id(email, name))


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def informative_flags(df: DataFrame, exclude: Sequence[str] = ()) -> list[tuple[str, int, bool]]:
    """``(column, position, kept)`` for every column of ``df``.

    A column is kept when it holds at least one non-null value; a numeric or
    boolean column only when it holds a value other than null, 0 or false.
    Text is judged as text, so ``"0"`` counts as a value.  All columns are
    judged in a single aggregation over the whole table; only one flag per
    column reaches the driver.
    """
    columns = [c for c in df.columns if c not in exclude]
    flags = []
    for i, c in enumerate(columns):
        dt = df.schema[c].dataType
        if isinstance(dt, T.BooleanType):
            flag = F.bool_or(F.coalesce(q(c), F.lit(False)))
        elif _is_numeric(dt):
            flag = F.bool_or(F.coalesce(q(c) != F.lit(0), F.lit(False)))
        else:
            flag = F.bool_or(q(c).isNotNull())
        flags.append(F.coalesce(flag, F.lit(False)).alias(f"k{i}"))
    row = df.agg(*flags).first() if flags else None
    return [(c, i + 1, bool(row[i]) if row is not None else False) for i, c in enumerate(columns)]


def informative_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """The decisions of :func:`informative_flags` as a DataFrame."""
    return df.sparkSession.createDataFrame(
        informative_flags(df, exclude), "column string, position int, kept boolean"
    )


def drop_empty_and_zero_columns(
    df: DataFrame, protect: Iterable[str] = (), exclude: Sequence[str] = ()
) -> tuple[DataFrame, list[tuple[str, int, bool]]]:
    """Drop columns that carry no information; return ``(table, decisions)``.

    ``protect`` names columns that later steps need: they are kept even when
    empty.  ``exclude`` names helper columns that are neither judged nor
    dropped.
    """
    decisions = informative_flags(df, exclude)
    dropped = {c for c, _, kept in decisions if not kept} - set(protect)
    keep = [c for c in df.columns if c not in dropped]
    return df.select(*[q(c) for c in keep]), decisions


def drop_listed_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove whichever of ``names`` exist (exact names)."""
    wanted = set(names)
    return df.select(*[q(c) for c in df.columns if c not in wanted])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows where every key column is non-null."""
    return df.dropna(subset=list(keys))
