"""Shared DuckDB SQL fragments for the reference SQL of the jobs.

DuckDB's regular expressions (RE2) have ASCII-only ``\\b``, ``\\s`` and
``\\d``; the fragments spell out the Unicode classes the Spark expressions
use so that both sides agree on text with non-ASCII characters.
"""

from __future__ import annotations

# White space removed by trimming: Unicode spaces and the information separators.
WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WORD = r"[\pL\pN_\pM]"
NONWORD = r"[^\pL\pN_\pM]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def email_sql(expr: str) -> str:
    t = trim_sql(f"lower({expr})")
    return f"(CASE WHEN {t} IN ('', 'nan') THEN NULL ELSE {t} END)"


def name_sql(expr: str) -> str:
    t = trim_sql(expr)
    return f"(CASE WHEN {t} IN ('', 'nan') THEN NULL ELSE {t} END)"


def blank_sql(expr: str) -> str:
    t = trim_sql(expr)
    return f"(CASE WHEN {t} IN ('', 'nan', 'None') THEN NULL ELSE {t} END)"


def timestamp_sql(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') "
        f"THEN try_cast({expr} AS TIMESTAMP) END)"
    )


_DAYS = "monday|tuesday|wednesday|thursday|friday|saturday|sunday|mon|tue|tues|wed|thu|thur|thurs|fri|sat|sun"


def day_sql(expr: str) -> str:
    found = f"nullif(regexp_extract({expr}, '(?i)(?:^|{NONWORD})({_DAYS})(?:{NONWORD}|$)', 1), '')"
    return (
        f"(CASE lower(substr({found}, 1, 3)) WHEN 'mon' THEN 'Monday' WHEN 'tue' THEN 'Tuesday' "
        "WHEN 'wed' THEN 'Wednesday' WHEN 'thu' THEN 'Thursday' WHEN 'fri' THEN 'Friday' "
        "WHEN 'sat' THEN 'Saturday' WHEN 'sun' THEN 'Sunday' END)"
    )


def time_sql(expr: str) -> str:
    d = r"\p{Nd}"
    s = WS
    pat = f"(?i)(?:^|{NONWORD})({d}{{1,2}}(?::{d}{{2}})?{s}*(?:-{s}*{d}{{1,2}}(?::{d}{{2}})?{s}*)?(?:am|pm))(?:{NONWORD}|$)"
    found = f"nullif(regexp_extract({expr}, '{pat}', 1), '')"
    spaced = f"regexp_replace(lower({found}), '{WS}+', ' ', 'g')"
    return f"regexp_replace(trim({spaced}), ' ?([ap]m)$', ' \\1')"


def type_sql(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, '(?i)(?:^|{NONWORD})asc(?:{NONWORD}|$)') THEN 'ASC' "
        f"WHEN {expr} IS NOT NULL THEN 'ACD' END)"
    )


POSTCODES_SQL = "('BR1','BR2','BR3','CRO','CR7','SE4','SE6','SE13','SE15','SE19','SE20','SE21','SE22','SE23','SE24','SE25','SE26','SW2','SW18')"


def postcode_sql(expr: str) -> str:
    prefix = f"nullif(regexp_extract(replace(upper({expr}), ' ', ''), '^[A-Z]{{1,2}}\\p{{Nd}}{{1,2}}[A-Z]?'), '')"
    return f"(CASE WHEN {prefix} IN {POSTCODES_SQL} THEN {prefix} END)"


def postcode_stripped_sql(expr: str) -> str:
    s = f"regexp_replace(upper({expr}), '{WS}+', '', 'g')"
    out = (
        f"(CASE WHEN length({s}) BETWEEN 5 AND 7 AND regexp_matches({s}, '[0-9][A-Z]{{2}}$') "
        f"THEN substr({s}, 1, length({s}) - 3) ELSE {s} END)"
    )
    return (
        f"(CASE WHEN regexp_full_match({out}, '[A-Z]{{1,2}}[0-9]{{1,2}}[A-Z]?') AND {out} IN {POSTCODES_SQL} "
        f"THEN {out} END)"
    )


# Cleaned payments with their export position, client identity, parsed date,
# postcode and class attributes.
CLEAN_PAYMENTS_CTE = f"""
payments_pos AS (SELECT row_number() OVER () AS pos, * FROM payments),
clean_payments AS (
  SELECT pos, id, payment_link_id, customer_id, card_address_zip, line_item_summary,
         checkout_line_item_summary, amount, amount_refunded, status,
         {timestamp_sql('created_date_utc')} AS created_at,
         {email_sql('customer_email')} AS email,
         {name_sql('customer_name')} AS name,
         coalesce({email_sql('customer_email')}, {name_sql('customer_name')}) AS client_id,
         {postcode_sql('card_address_zip')} AS postcode,
         {day_sql('line_item_summary')} AS class_day,
         {time_sql('line_item_summary')} AS class_time,
         {type_sql('line_item_summary')} AS class_type
  FROM payments_pos)"""

SESSIONS_CTE = f"""
sessions AS (
  SELECT DISTINCT payment_link_id,
         coalesce({email_sql('customer_email')}, {name_sql('customer_name')}) AS client_id,
         created_utc AS session_created
  FROM checkout_sessions)"""

# Transaction rows: payments, link names and every matching distinct session.
TRANSACTIONS_CTE = f"""{CLEAN_PAYMENTS_CTE},{SESSIONS_CTE},
transactions AS (
  SELECT p.*, l.name AS link_name, s.session_created
  FROM clean_payments p
  LEFT JOIN payment_links l ON p.payment_link_id = l.id
  LEFT JOIN sessions s ON p.payment_link_id IS NOT DISTINCT FROM s.payment_link_id
                      AND p.client_id IS NOT DISTINCT FROM s.client_id)"""


def summary_select(source: str) -> str:
    """Client summary over a relation with client_id, postcode, created_at, amount, amount_refunded."""
    return f"""
  SELECT client_id, postcode, count(*)::BIGINT AS payments_count,
         min(created_at) AS first_payment, max(created_at) AS last_payment,
         coalesce(sum(amount_refunded), 0)::DOUBLE AS refunded_amount,
         sum(amount)::DOUBLE AS total_amount_paid,
         round(date_diff('second', min(created_at), max(created_at)) // 86400 / 30.0, 2) AS lifetime_months,
         CASE WHEN count(*) = 1 AND coalesce(sum(amount_refunded), 0) > 0 THEN 'Refunded'
              WHEN count(*) > 1 AND coalesce(sum(amount_refunded), 0) = 0 THEN 'Cancelled'
              ELSE 'Active' END AS outcome,
         CASE WHEN coalesce(sum(amount_refunded), 0) > 0 OR count(*) = 1 THEN 1 ELSE 0 END AS missed_payment
  FROM {source}
  WHERE client_id IS NOT NULL AND postcode IS NOT NULL
  GROUP BY client_id, postcode"""


def class_features_select(source: str) -> str:
    """Per-client median amount and first non-null class attributes by export position."""
    return f"""
  SELECT client_id, median(amount::DOUBLE) AS monthly_payment,
         arg_min(class_day, pos) FILTER (WHERE class_day IS NOT NULL) AS class_day,
         arg_min(class_time, pos) FILTER (WHERE class_time IS NOT NULL) AS class_time,
         arg_min(class_type, pos) FILTER (WHERE class_type IS NOT NULL) AS class_type
  FROM {source}
  GROUP BY client_id"""


# Payments with the processor customer id and checkout class text cleaned.
BLANK_CLEANED_CTE = f"""
payments_pos AS (SELECT row_number() OVER () AS pos, * FROM payments),
blank_cleaned AS (
  SELECT pos, id, amount, card_address_zip, created_date_utc,
         {blank_sql('customer_id')} AS customer_id,
         {blank_sql('checkout_line_item_summary')} AS checkout_summary
  FROM payments_pos),
first_summary AS (
  SELECT customer_id, arg_min(checkout_summary, pos) AS first_summary
  FROM blank_cleaned WHERE customer_id IS NOT NULL AND checkout_summary IS NOT NULL
  GROUP BY customer_id),
filled AS (
  SELECT b.*, coalesce(b.checkout_summary, f.first_summary) AS filled_summary
  FROM blank_cleaned b LEFT JOIN first_summary f ON b.customer_id = f.customer_id)"""
