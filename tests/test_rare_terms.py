"""Test vocabularies that exceed the broadcast size limit, using synthetic texts."""

import re

import pytest

from msgsift.limits import BROADCAST_BYTES
from msgsift.models.term_space import TermSpace
from msgsift.operators import vectorize
from msgsift.runtime import materialize
from tests.support import assert_rows, session_settings


@pytest.fixture(scope="module")
def documents(spark):
    texts_df = spark.range(3_000, numPartitions=2).selectExpr(
        "id", "concat('see you, see no', id % 500) AS clean_ph"
    )
    return materialize(texts_df)


def test_rare_terms_preserve_term_matrix_partition_count(spark, documents):
    expected = (
        TermSpace.fit(documents, blocks=["word"]).rows(documents, ["id"]).collect()
    )
    with session_settings(spark, {BROADCAST_BYTES.setting: 2_000}):
        matrix_df = TermSpace.fit(documents, blocks=["word"]).rows(documents, ["id"])
    assert matrix_df.rdd.getNumPartitions() == 2
    assert_rows(matrix_df, expected)


def test_tfidf_shuffles_only_rare_terms(spark, documents, capsys):
    vocabulary = materialize(vectorize.fit_vocabulary(documents, blocks=["word"]))

    def compute_tfidf():
        return vectorize.add_tfidf(
            vectorize.term_counts(documents, vocabulary, ["id"], blocks=["word"]),
            ["id"],
        )

    with session_settings(spark, {BROADCAST_BYTES.setting: 2_000}):
        partial_broadcast_df = compute_tfidf()
    partial_broadcast_df.explain()
    assert "Exchange" not in re.search("(?s)Window.*?Union", capsys.readouterr().out)[0]
    assert_rows(partial_broadcast_df, compute_tfidf().collect(), 3)
