"""Cleaned text columns. These are plain projections, so they support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.functions.cleaning import (
    collapse_spaces,
    insert_placeholders,
    normalize_text,
    split_letters_from_digits,
)


def _add_cleaned_text(
    messages: DataFrame, normalized: Column, clean_col: str, clean_ph_col: str
) -> DataFrame:
    text = F.col("_repaired")
    cleaned = {
        clean_col: collapse_spaces(text),
        clean_ph_col: collapse_spaces(insert_placeholders(text)),
    }
    return (
        messages.withColumn("_repaired", normalized)
        .withColumns(cleaned)
        .drop("_repaired")
    )


def add_clean_columns(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `clean` (normalized text) and `clean_ph` (normalized text with placeholders)."""
    return _add_cleaned_text(messages, normalize_text(text_col), "clean", "clean_ph")


def add_split_clean_columns(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `text_clean` and `text_clean_ph`. Like `add_clean_columns`, but also splits at letter-digit boundaries."""
    return _add_cleaned_text(
        messages,
        split_letters_from_digits(normalize_text(text_col)),
        "text_clean",
        "text_clean_ph",
    )
