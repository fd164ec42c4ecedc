"""Text normalization, placeholder substitution and whitespace cleanup."""

import html
import re
import sys
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from msgsift.functions import patterns
from msgsift.functions.arrow import arrow_function

_LONG_DECIMAL_ENTITY = re.compile(r"(?<=&#)[0-9]{8,}")


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def _shorten_code_point(match: re.Match) -> str:
    """Shorten a numeric HTML entity without changing how it decodes, to avoid Python's integer digit limit."""
    digits = match[0].lstrip("0") or "0"
    return digits if len(digits) < 8 else str(sys.maxunicode + 1)


@arrow_function("string")
def _unescape_and_normalize(texts: pa.Array) -> pa.Array:
    def normalize(text: str) -> str:
        return unicodedata.normalize(
            "NFKC", html.unescape(_LONG_DECIMAL_ENTITY.sub(_shorten_code_point, text))
        )

    return pa.array(
        [text and normalize(text) for text in texts.to_pylist()], pa.string()
    )


def normalize_text(text: Column | str) -> Column:
    """Repair mis-decoded pound signs, decode HTML entities once and apply Unicode NFKC. Null is treated as empty.

    Spark has no built-in for the last two steps. They cannot change ASCII text without an ampersand, so
    only the remaining texts are passed to the Python UDF.
    """
    text = repaired = or_empty(text)
    for mojibake in patterns.BROKEN_POUND_SIGNS:
        repaired = F.replace(repaired, F.lit(mojibake), F.lit("£"))
    needs_normalization = text.contains("&") | (F.length(text) < F.octet_length(text))
    return F.coalesce(
        _unescape_and_normalize(F.when(needs_normalization, repaired)), text
    )


def collapse_spaces(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    irregular_whitespace = f"{patterns.SPACE}(?:{patterns.SPACE}++|(?<! ))"
    return F.trim(F.regexp_replace(text, irregular_whitespace, " "))


def is_blank(text: Column | str) -> Column:
    return ~or_empty(text).rlike(patterns.NON_SPACE)


def split_letters_from_digits(text: Column | str) -> Column:
    """Insert a space between adjacent ASCII letters and digits: 'Box42K' becomes 'Box 42 K'."""
    return F.regexp_replace(text, patterns.BEFORE_LETTER_DIGIT_BOUNDARY, "$0 ")


def insert_placeholders(text: Column) -> Column:
    """Replace URLs, money amounts, phone numbers, fractions and numbers with placeholders such as ' <URL> '."""
    replaced = text
    for name, pattern in patterns.PLACEHOLDERS.items():
        replaced = F.regexp_replace(replaced, pattern, f" <{name}> ")
    # Most messages contain no digits or URLs, so a single pre-check avoids five regex passes.
    return F.when(text.rlike(rf"{patterns.DIGIT}|://|[wW]\."), replaced).otherwise(text)


def pattern_counts(text: Column | str) -> dict[str, Column]:
    """Count matches of each placeholder pattern independently; the same digits may match several patterns."""
    return {
        f"n_{name.lower()}": F.regexp_count(or_empty(text), F.lit(pattern))
        for name, pattern in patterns.PLACEHOLDERS.items()
    }
