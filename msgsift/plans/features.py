"""Engineered features (signals) for corpus and inbox messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsift.functions import signals
from msgsift.operators import corpus, features
from msgsift.operators.preprocessing import add_clean_columns
from msgsift.plans.inputs import (
    read_corpus_documents,
    read_corpus_messages,
    read_inbox_messages,
)
from msgsift.runtime import resolve_output_dir
from msgsift.sources.sinks import publish_table


def _corpus_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.add_signals(
        add_clean_columns(read_corpus_messages(spark, data_dir))
    )


def dense_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of all 25 engineered features for every message."""
    features_df = _corpus_signals(spark, data_dir).select(
        "msg_id", "target", *signals.SIGNALS
    )
    return publish_table(
        features_df, f"{resolve_output_dir(spark, output_dir)}/signals"
    )


def placeholder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, placeholder count and placeholder position features of each message."""
    return _corpus_signals(spark, data_dir).select(
        "msg_id", *signals.PLACEHOLDER_SIGNALS
    )


def style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capitalization, punctuation and code features of each message."""
    return _corpus_signals(spark, data_dir).select("msg_id", *signals.STYLE_SIGNALS)


def lexicon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spam lexicon and lexical diversity features of each message."""
    return _corpus_signals(spark, data_dir).select("msg_id", *signals.LEXICON_SIGNALS)


def dense_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's mean and maximum between ham and spam."""
    return features.signal_profile(corpus.labelled(_corpus_signals(spark, data_dir)))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's box-plot quartiles for ham and spam using sketches."""
    return features.approx_signal_quartiles(
        corpus.labelled(_corpus_signals(spark, data_dir))
    )


def dense_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of inbox messages with max-abs scaling fitted on the labelled corpus."""
    scales = features.fit_max_abs_scales(
        corpus.labelled(_corpus_signals(spark, data_dir))
    )
    inbox_features = features.add_signals(
        add_clean_columns(read_inbox_messages(spark, data_dir))
    )
    return inbox_features.select("inbox_id", *features.scaled_signals(scales))


def rare_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each message that are rare in the corpus, such as codes and obfuscated words."""
    return features.rare_token_counts(read_corpus_documents(spark, data_dir), "msg_id")


def metadata_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message starts with a greeting, contains a currency symbol or mentions a deadline."""
    flags = signals.metadata_flags(F.col("clean"))
    return (
        add_clean_columns(read_corpus_messages(spark, data_dir))
        .withColumns(flags)
        .select("msg_id", *flags)
    )
