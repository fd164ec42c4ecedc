"""Vocabularies, term counts and TF-IDF weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from msgsift.config import VECTORIZER_MODES
from msgsift.operators import vectorize
from msgsift.operators.preprocessing import add_clean_columns
from msgsift.plans.inputs import (
    INBOX_KEY,
    MESSAGE_KEY,
    read_corpus_documents,
    read_corpus_messages,
    read_inbox_messages,
)
from msgsift.runtime import materialize, resolve_output_dir
from msgsift.sources.sinks import publish_table
from msgsift.sources.tables import read_table


def _corpus_term_counts(spark: SparkSession, data_dir: str, block: str) -> DataFrame:
    documents = read_corpus_documents(spark, data_dir)
    vocabulary = materialize(vectorize.fit_vocabulary(documents, blocks=[block]))
    return vectorize.term_counts(documents, vocabulary, MESSAGE_KEY, blocks=[block])


def word_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word unigrams and bigrams per message, with a minimum document frequency of 2."""
    return _corpus_term_counts(spark, data_dir, "word").select("msg_id", "term", "tf")


def char_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count character 3- to 5-grams per message, with a minimum document frequency of 2."""
    return _corpus_term_counts(spark, data_dir, "char").select("msg_id", "term", "tf")


def word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each message's word unigrams and bigrams."""
    return vectorize.add_tfidf(
        _corpus_term_counts(spark, data_dir, "word"), MESSAGE_KEY
    ).select("msg_id", "term", "weight")


def char_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each message's character 3- to 5-grams."""
    return vectorize.add_tfidf(
        _corpus_term_counts(spark, data_dir, "char"), MESSAGE_KEY
    ).select("msg_id", "term", "weight")


def ngram_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the word and character vocabularies with stable indices and document frequencies."""
    indexed_vocabulary, _ = vectorize.index_vocabulary(
        vectorize.fit_vocabulary(read_corpus_documents(spark, data_dir))
    )
    output_df = indexed_vocabulary.select("block", "term", "term_index", "df", "idf")
    return publish_table(
        output_df, f"{resolve_output_dir(spark, output_dir)}/vocabulary"
    )


def vectorizer_mode_vectors(
    spark: SparkSession, data_dir: str, modes: Sequence[str] = VECTORIZER_MODES
) -> DataFrame:
    """Build a sparse term vector for each message and vectorizer mode."""
    documents = read_corpus_documents(spark, data_dir)
    return vectorize.mode_vectors(
        documents, vectorize.fit_vocabulary(documents), MESSAGE_KEY, modes
    )


def stop_word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unigram TF-IDF weights from raw text, excluding stop words and records with nulls."""
    documents = materialize(read_corpus_messages(spark, data_dir).dropna())
    stop_words = read_table(spark, data_dir, "stop_words")
    vocabulary = materialize(
        vectorize.fit_vocabulary(documents, "text", ["unigram"], 1, stop_words)
    )
    counts = vectorize.term_counts(
        documents, vocabulary, MESSAGE_KEY, "text", ["unigram"]
    )
    return vectorize.add_tfidf(counts, MESSAGE_KEY).select("msg_id", "term", "weight")


def tfidf_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for new messages using the vocabulary fitted on the corpus."""
    vocabulary = materialize(
        vectorize.fit_vocabulary(read_corpus_documents(spark, data_dir))
    )
    new_messages = materialize(
        add_clean_columns(read_inbox_messages(spark, data_dir)).select(
            "inbox_id", "clean_ph"
        )
    )
    weights = vectorize.add_tfidf(
        vectorize.term_counts(new_messages, vocabulary, INBOX_KEY), INBOX_KEY
    )
    return weights.select("inbox_id", "block", "term", "weight")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of texts and terms for sizing a training job."""
    return vectorize.approx_distinct_counts(
        add_clean_columns(read_corpus_messages(spark, data_dir))
    )
