"""Text cleaning and preprocessing for the corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from msgsift.config import PREPROCESSING_MODES
from msgsift.functions import cleaning
from msgsift.jobs import training
from msgsift.operators import corpus, morphology, preprocessing
from msgsift.plans.inputs import MESSAGE_KEY, read_corpus_messages
from msgsift.runtime import resolve_output_dir, repartition_if_small
from msgsift.sources.tables import read_table


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix mis-encoded pound signs, decode HTML entities, and normalize Unicode and whitespace."""
    return clean_columns(spark, data_dir).select("msg_id", "clean")


def clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's normalized text, with and without placeholder tags."""
    return preprocessing.add_clean_columns(
        read_corpus_messages(spark, data_dir)
    ).select("msg_id", "clean", "clean_ph")


def pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count URLs, amounts, phone numbers, fractions and numbers in each message's raw text."""
    return (
        read_corpus_messages(spark, data_dir)
        .withColumns(cleaning.pattern_counts("text"))
        .drop("target", "text")
    )


def clean_columns_split_alnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the merged text and split it at letter-digit boundaries, with and without placeholder tags."""
    merged_df = repartition_if_small(
        corpus.merge_overflow(read_table(spark, data_dir, "corpus_rows"))
    )
    return preprocessing.add_split_clean_columns(merged_df).select(
        "msg_id", "text_clean", "text_clean_ph"
    )


def lemmatized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize the cleaned text using the `lemma_forms` lookup table."""
    lemma_forms = read_table(spark, data_dir, "lemma_forms")
    return morphology.reduce_words(
        clean_columns(spark, data_dir), MESSAGE_KEY, "lemmatize", lemma_forms
    )


def stemmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem each word in the cleaned text."""
    return morphology.reduce_words(clean_columns(spark, data_dir), MESSAGE_KEY, "stem")


def preprocessing_variants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    modes: Sequence[str] = PREPROCESSING_MODES,
) -> DataFrame:
    """Preprocess the corpus in each mode and write the `variants` table for use in training runs."""
    messages = read_corpus_messages(spark, data_dir)
    lemma_forms = read_table(spark, data_dir, "lemma_forms")
    path = f"{resolve_output_dir(spark, output_dir)}/variants"
    return training.write_variants(
        messages, MESSAGE_KEY, path, modes, lemma_forms
    ).drop("text")
