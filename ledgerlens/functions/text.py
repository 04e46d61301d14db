"""Text cleaning and extraction as native Spark column expressions.

All functions take and return ``Column`` objects, so they run inside
whole-stage code generation with no Python in the data path.  Regular
expressions use Java syntax; ``(?U)`` makes ``\\b``, ``\\s`` and ``\\d``
Unicode-aware.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import BLANK_TOKENS, CUSTOMER_BLANK_TOKENS, VALID_POSTCODES

# Unicode white space plus the four ASCII information separators, which is the
# set of characters a Python-style strip() removes.
_SPACE = r"[\s\x1c-\x1f]"
_TRIM_PATTERN = rf"(?U)^{_SPACE}+|{_SPACE}+$"

# Weekday spellings recognised in class descriptions, as whole words in any case.
DAY_WORDS: tuple[str, ...] = (
    "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday",
    "Mon", "Tue", "Tues", "Wed", "Thu", "Thur", "Thurs", "Fri", "Sat", "Sun",
)
# Full weekday name for the first three letters of any accepted spelling.
DAY_BY_PREFIX: dict[str, str] = {
    "mon": "Monday",
    "tue": "Tuesday",
    "wed": "Wednesday",
    "thu": "Thursday",
    "fri": "Friday",
    "sat": "Saturday",
    "sun": "Sunday",
}
DAY_PATTERN = r"(?iU)\b(?:" + "|".join(DAY_WORDS) + r")\b"
# One am/pm time or time range, such as "7pm", "6:30 - 7:30PM" or "4-5pm".
TIME_PATTERN = r"(?iU)\b\d{1,2}(?::\d{2})?\s*(?:-\s*\d{1,2}(?::\d{2})?\s*)?(?:am|pm)\b"
CLASS_TYPE_PATTERN = r"(?iU)\basc\b"
# Outward code at the start of a postcode: area letters, district digits and
# an optional sub-district letter, each as long as possible.
OUTWARD_PREFIX_PATTERN = r"(?U)^[A-Z]{1,2}\d{1,2}[A-Z]?"
OUTWARD_EXACT_PATTERN = r"^[A-Z]{1,2}[0-9]{1,2}[A-Z]?$"
INWARD_SUFFIX_PATTERN = r"[0-9][A-Z]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), _TRIM_PATTERN, "")


def null_if_in(c: Column | str, tokens: Iterable[str]) -> Column:
    """Null when the value is one of ``tokens``; other values (and null) pass through."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def blank_to_null(c: Column | str, tokens: Iterable[str] = BLANK_TOKENS) -> Column:
    """Cast to text, trim, and turn blank-like tokens (exact case) into null."""
    return null_if_in(trim_space(_col(c).cast("string")), tokens)


def standardize_email(c: Column | str) -> Column:
    """Lower-case, trim, then the empty string or ``nan`` become null."""
    return null_if_in(trim_space(F.lower(_col(c))), CUSTOMER_BLANK_TOKENS)


def standardize_name(c: Column | str) -> Column:
    """Trim keeping case, then the empty string or exactly ``nan`` become null."""
    return null_if_in(trim_space(_col(c)), CUSTOMER_BLANK_TOKENS)


def client_id(email: Column | None, name: Column | None) -> Column:
    """Client identity: the standardised email, else the standardised name.

    Either input may be ``None`` when the export lacks that column.
    """
    parts = [c for c in (email, name) if c is not None]
    if not parts:
        return F.lit(None).cast("string")
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def class_day(text: Column | str) -> Column:
    """Full weekday name of the first whole-word weekday in the text, else null."""
    word = F.regexp_substr(_col(text), F.lit(DAY_PATTERN))
    prefix = F.lower(F.substring(word, 1, 3))
    lookup = F.create_map(*[F.lit(x) for kv in DAY_BY_PREFIX.items() for x in kv])
    return F.try_element_at(lookup, prefix)


def class_time(text: Column | str) -> Column:
    """First am/pm time or range, lower-cased, single-spaced, one space before am/pm."""
    found = F.regexp_substr(_col(text), F.lit(TIME_PATTERN))
    spaced = F.trim(F.regexp_replace(F.lower(found), r"(?U)\s+", " "))
    return F.regexp_replace(spaced, r" ?([ap]m)$", " $1")


def class_type(text: Column | str) -> Column:
    """``ASC`` when the whole word asc occurs in any case, ``ACD`` for other text."""
    text = _col(text)
    return F.when(text.rlike(CLASS_TYPE_PATTERN), F.lit("ASC")).when(
        text.isNotNull(), F.lit("ACD")
    )


def outward_postcode(
    zip_code: Column | str, valid_postcodes: Iterable[str] = VALID_POSTCODES
) -> Column:
    """Allow-listed outward code by greedy prefix matching after removing spaces.

    Spaces are removed before matching, so a full postcode in a single-digit
    district (``BR1 2AB`` -> ``BR12A``) does not match; see
    :func:`outward_postcode_inward_stripped` for the variant that keeps it.
    """
    squeezed = F.replace(F.upper(_col(zip_code)), F.lit(" "), F.lit(""))
    prefix = F.regexp_substr(squeezed, F.lit(OUTWARD_PREFIX_PATTERN))
    return F.when(prefix.isin(list(valid_postcodes)), prefix)


def outward_postcode_inward_stripped(
    zip_code: Column | str, valid_postcodes: Iterable[str] = VALID_POSTCODES
) -> Column:
    """Allow-listed outward code after removing a trailing inward code.

    The text is upper-cased and all white space removed; a 5-7 character value
    ending in digit-letter-letter loses those three characters.  What is left
    must be a whole outward code.
    """
    squeezed = F.regexp_replace(F.upper(_col(zip_code)), r"(?U)\s+", "")
    n = F.length(squeezed)
    has_inward = n.between(5, 7) & squeezed.rlike(INWARD_SUFFIX_PATTERN)
    outward = F.when(has_inward, squeezed.substr(F.lit(1), n - 3)).otherwise(squeezed)
    return F.when(
        outward.rlike(OUTWARD_EXACT_PATTERN) & outward.isin(list(valid_postcodes)), outward
    )
