"""Joins of payments to payment links and to checkout sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import q


def attach_payment_links(
    payments: DataFrame,
    links: DataFrame,
    *,
    link_key: str = "payment_link_id",
    columns: dict[str, str] | None = None,
) -> DataFrame:
    """Left-join link attributes onto payments by exact link id.

    ``columns`` maps payment_links columns to output names (default:
    ``name`` -> ``link_name``).  Link ids are unique, so no payment row
    multiplies; a null or unknown link id gives nulls.  Spark picks the join by
    the size of the link table in bytes.
    """
    columns = columns or {"name": "link_name"}
    right = links.select(
        q("id").alias("_link_id"), *[q(src).alias(dst) for src, dst in columns.items()]
    )
    return payments.join(right, q(link_key) == F.col("_link_id"), "left").drop("_link_id")


def distinct_sessions(
    checkout: DataFrame,
    *,
    link_key: str = "payment_link_id",
    client_key: str = "client_id",
    created: str = "created_utc",
) -> DataFrame:
    """Distinct (link, client, created) triples of checkout sessions; nulls are ordinary values."""
    return checkout.select(
        q(link_key).alias("payment_link_id"),
        q(client_key).alias("client_id"),
        q(created).alias("session_created"),
    ).distinct()


def match_sessions(
    payments: DataFrame,
    sessions: DataFrame,
    *,
    link_key: str = "payment_link_id",
    client_key: str = "client_id",
) -> DataFrame:
    """Pair each payment with every session triple on the same link and client.

    Both keys match null to null.  A payment without a match keeps one row
    with a null ``session_created``.  The null-safe equalities still plan as
    an equi-join (hash partitioned on both keys), so no key is broadcast or
    compared pairwise.
    """
    right = sessions.select(
        F.col("payment_link_id").alias("_s_link"),
        F.col("client_id").alias("_s_client"),
        F.col("session_created"),
    )
    cond = q(link_key).eqNullSafe(F.col("_s_link")) & q(client_key).eqNullSafe(F.col("_s_client"))
    return payments.join(right, cond, "left").drop("_s_link", "_s_client")


WEIGHT = "_sessions_weight"


def session_counts(sessions: DataFrame) -> DataFrame:
    """Number of distinct session triples per (link, client); null keys form their own groups."""
    return sessions.groupBy("payment_link_id", "client_id").agg(F.count(F.lit(1)).alias("_n_sessions"))


def attach_session_weight(
    payments: DataFrame,
    counts: DataFrame,
    *,
    link_key: str = "payment_link_id",
    client_key: str = "client_id",
) -> DataFrame:
    """Add how many transaction rows each payment stands for in the session match.

    A payment pairs with every distinct session triple of its link and
    client (nulls matching nulls), or stays alone when there is none, so it
    stands for ``max(1, triples)`` rows.  Rollups that only count, sum, take
    extremes or medians can weight each payment by that number instead of
    materialising the pairs: the join is many-to-one, so it never multiplies
    rows, however many sessions a client has.
    """
    right = counts.select(
        F.col("payment_link_id").alias("_w_link"),
        F.col("client_id").alias("_w_client"),
        F.col("_n_sessions"),
    )
    cond = q(link_key).eqNullSafe(F.col("_w_link")) & q(client_key).eqNullSafe(F.col("_w_client"))
    joined = payments.join(right, cond, "left")
    return joined.withColumn(WEIGHT, F.coalesce(F.col("_n_sessions"), F.lit(1)).cast("long")).drop(
        "_w_link", "_w_client", "_n_sessions"
    )
