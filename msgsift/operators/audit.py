"""Audit metrics for the percentage of messages containing mojibake, URLs, currency symbols or phone numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.functions import patterns
from msgsift.functions.cleaning import or_empty

AUDIT_PATTERNS = {
    "with_mojibake": patterns.MOJIBAKE,
    "with_url": patterns.URL,
    "with_money_symbol": patterns.CURRENCY,
    "with_phone_like": patterns.PHONE,
}


def _audit_flag_columns() -> dict[str, Column]:
    return {
        name: or_empty("text").rlike(pattern)
        for name, pattern in AUDIT_PATTERNS.items()
    }


def audit_texts(text_counts: DataFrame) -> DataFrame:
    """Return one row with the percentage of rows matching each audit pattern and the percentage changed by cleaning.

    The input must have `text`, the cleaned columns from `add_split_clean_columns`, and the occurrence count `n_rows`.
    """
    conditions = _audit_flag_columns() | {
        "rows_changed_clean": F.col("text_clean") != F.col("text"),
        "rows_changed_ph": F.col("text_clean_ph") != F.col("text"),
    }
    n_rows = F.zeroifnull(F.sum("n_rows"))
    percentages = [
        F.try_divide(
            F.sum(condition.cast("int") * F.col("n_rows")) * 100.0, n_rows
        ).alias(f"pct_{name}")
        for name, condition in conditions.items()
    ]
    return text_counts.agg(n_rows.alias("n_rows"), *percentages)


def flag_inbox_messages(inbox: DataFrame, group_col: str) -> DataFrame:
    """Select each inbox message's ID, group and four audit flags, so deduplication only carries these columns."""
    return inbox.select(
        "inbox_id",
        group_col,
        *(flag.alias(name) for name, flag in _audit_flag_columns().items()),
    )


def summarize_audit_flags(audit_flags: DataFrame, group_col: str) -> DataFrame:
    """Aggregate `flag_inbox_messages` output into message counts and flag percentages per group. Supports streaming."""
    percentages = [
        (F.count_if(name) * 100.0 / F.count("*")).alias(f"pct_{name}")
        for name in AUDIT_PATTERNS
    ]
    return audit_flags.groupBy(group_col).agg(
        F.count("*").alias("n_messages"), *percentages
    )
