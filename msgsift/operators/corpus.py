"""Projections of the raw five-column corpus, and checks for duplicates and label conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.config import LABELS
from msgsift.functions.cleaning import is_blank, or_empty
from msgsift.operators.joins import join_by_frequency
from msgsift.runtime import materialize

TEXT_PART_COLUMNS = ("v2", "c2", "c3", "c4")


def select_messages(raw: DataFrame) -> DataFrame:
    """Select `msg_id, target, text` with their raw values, dropping the overflow columns."""
    return raw.select("msg_id", F.col("v1").alias("target"), F.col("v2").alias("text"))


def merge_overflow(raw: DataFrame) -> DataFrame:
    """Select `msg_id, text, target`, appending the overflow columns to the text. Nulls become empty strings."""
    text = F.concat_ws(" ", *map(or_empty, TEXT_PART_COLUMNS))
    return raw.select("msg_id", text.alias("text"), or_empty("v1").alias("target"))


def labelled(messages: DataFrame) -> DataFrame:
    """Filter to rows whose target is exactly ham or spam."""
    return messages.filter(F.col("target").isin(*LABELS))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and non-null count, computed in a single pass."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_non_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    return df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))


def label_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("target").agg(F.count("*").alias("n_messages"))


def group_by_text(messages: DataFrame) -> DataFrame:
    """Return one row per distinct text with `n_rows`, the minimum `msg_id` and `target`, and a label conflict flag.

    Duplicates are aggregated map-side before the single shuffle, so even a heavily skewed text costs one row per task.
    Supports streaming.
    """
    return messages.groupBy("text").agg(
        F.count("*").alias("n_rows"),
        F.min("msg_id").alias("msg_id"),
        F.min("target").alias("target"),
        (F.min("target") != F.max("target")).alias("conflicting"),
    )


def is_valid_for_training() -> Column:
    """Return a predicate matching `group_by_text` rows with non-blank text and a single label."""
    return ~F.col("conflicting") & ~is_blank("text")


def filter_valid_for_training(groups: DataFrame) -> DataFrame:
    return groups.filter(is_valid_for_training())


def duplicate_rows(messages: DataFrame) -> DataFrame:
    """Return all rows with duplicate text, adding the occurrence count as `n_copies`."""
    duplicates = materialize(
        messages.groupBy("text")
        .agg(F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    return join_by_frequency(messages, duplicates, ["text"], "n_copies").select(
        *messages.columns, "n_copies"
    )


def label_conflicts(messages: DataFrame) -> DataFrame:
    """Return texts that have more than one distinct label, with their label and row counts."""
    counts = messages.groupBy("text").agg(
        F.count_distinct("target").alias("n_labels"), F.count("*").alias("n_rows")
    )
    return counts.filter("n_labels > 1")


def quality_summary(groups: DataFrame) -> DataFrame:
    """Aggregate `group_by_text` output into one row of blank, duplicate and label conflict counts."""

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("n_rows"))))

    n_blank = count_rows_where(is_blank("text"))
    has_conflict = F.col("conflicting")
    return groups.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        n_blank.alias("n_blank"),
        (n_blank == 0).alias("blank_check_passed"),
        count_rows_where(F.col("n_rows") > 1).alias("n_duplicate_rows"),
        F.count_if(has_conflict).alias("n_conflict_texts"),
        count_rows_where(has_conflict).alias("n_conflict_rows"),
    )
