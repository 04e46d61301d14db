"""Randomised cross-check of the text expressions against plain-Python rules.

The strings are made up for the test from class-description fragments,
postcode pieces, Unicode letters, digits and spaces.
"""

from __future__ import annotations

import random
import re

from ledgerlens.config import VALID_POSTCODES
from ledgerlens.functions.text import (
    class_day,
    class_time,
    class_type,
    outward_postcode,
    outward_postcode_inward_stripped,
    standardize_email,
)

FRAGMENTS = [
    "Mon", "monday", "MONDAYS", "Tue", "tues", "Tuesday", "wed", "Thu", "thur", "THURS", "fri", "Sat",
    "sun", "Sunday", "asc", "ASC", "Asc1", "mascot", "acd", "6pm", "6 PM", "7:30pm", "4-5pm", "6:30 - 7:30PM",
    "10am", "18:00", "6.30pm", "12pm-1pm", "é", "ß", "Ω", "٣", "x", "_", "-", "–", "(", ")", "×", "10",
    " ", "  ", "\t", " ", " ", "SE23", "se23 1ab", "BR1", "BR1 2AB", "CR7", "CRO", "N1 9GU", "SW18",
]


def _in_word(char):
    return char.isalnum() or char == "_"


def _words(text):
    return "".join(c if _in_word(c) else " " for c in text.lower()).split(" ")


def _py_day(text):
    """The first whole word that is a weekday or one of its short forms."""
    short = {"tuesday": ["tues"], "thursday": ["thur", "thurs"]}
    days = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    known = {form: day.title() for day in days for form in [day, day[:3], *short.get(day, [])]}
    return next((known[w] for w in _words(text or "") if w in known), None)


def _skip_space(text, at):
    while at < len(text) and text[at].isspace():
        at += 1
    return at


def _after_clock(text, at):
    """Where an hour with optional minutes ends that starts at ``at``, or None."""
    end = at
    while end < min(at + 2, len(text)) and text[end].isdecimal():
        end += 1
    minutes = text[end + 1 : end + 3]
    if end > at and text[end : end + 1] == ":" and len(minutes) == 2 and minutes.isdecimal():
        end += 3
    return end if end > at else None


def _py_time(text):
    """Scan for a clock time, or two with a hyphen between, that ends in am or pm."""
    for at in range(len(text or "")):
        end = None if at and _in_word(text[at - 1]) else _after_clock(text, at)
        if end is None:
            continue
        end = _skip_space(text, end)
        if text[end : end + 1] == "-":
            end = _after_clock(text, _skip_space(text, end + 1))
            if end is None:
                continue
            end = _skip_space(text, end)
        half, following = text[end : end + 2].lower(), text[end + 2 : end + 3]
        if half in ("am", "pm") and not (following and _in_word(following)):
            return " ".join(text[at:end].split()) + " " + half
    return None


def _py_type(text):
    if text is None:
        return None
    return "ASC" if "asc" in _words(text) else "ACD"


def _capital(letter):
    return "A" <= letter <= "Z"


def _py_postcode(text):
    if text is None:
        return None
    # One or two letters, one or two digits and a letter if one follows, as many of each as there are.
    text, end = text.upper().replace(" ", ""), 0
    for allowed, least, most in ((_capital, 1, 2), (str.isdecimal, 1, 2), (_capital, 0, 1)):
        start = end
        while end < len(text) and end - start < most and allowed(text[end]):
            end += 1
        if end - start < least:
            return None
    return text[:end] if text[:end] in VALID_POSTCODES else None


def _py_postcode_stripped(text):
    if text is None:
        return None
    s = re.sub(r"\s+", "", text.upper())
    if 5 <= len(s) <= 7 and re.search(r"[0-9][A-Z]{2}$", s):
        s = s[:-3]
    return s if re.fullmatch(r"[A-Z]{1,2}[0-9]{1,2}[A-Z]?", s) and s in VALID_POSTCODES else None


def _py_email(text):
    if text is None:
        return None
    t = text.lower().strip()
    return None if t in ("", "nan") else t


def test_text_expressions_agree_with_python_rules(spark):
    rng = random.Random(20240101)
    texts = [None]
    for _ in range(3000):
        parts = [rng.choice(FRAGMENTS) for _ in range(rng.randint(1, 6))]
        seps = [rng.choice(["", " ", " ", "  ", "-", "\t"]) for _ in parts]
        texts.append("".join(p + s for p, s in zip(parts, seps)))
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        "s", class_day("s"), class_time("s"), class_type("s"), outward_postcode("s"),
        outward_postcode_inward_stripped("s"), standardize_email("s"),
    ).collect()
    for r in rows:
        t = r[0]
        want = (_py_day(t), _py_time(t), _py_type(t), _py_postcode(t), _py_postcode_stripped(t), _py_email(t))
        assert tuple(r[1:]) == want, repr(t)
