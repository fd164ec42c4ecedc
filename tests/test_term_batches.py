"""Test term extraction in Arrow batches against native Spark expressions, using synthetic edge-case texts."""

from pyspark.sql import functions as F

from msgsift.operators import vectorize
from msgsift.runtime import materialize
from tests.support import assert_rows


def test_batched_char_ngram_frequencies_match_spark_expressions(spark, capsys):
    texts = [
        None,
        "",
        " ",
        "a",
        "Go go  GO\tgo\n",
        "İß 😀😀 x\u00a0y\u2028z",
        "ab " * 200_000,
        "ab a",
    ]
    documents = materialize(
        spark.createDataFrame(enumerate(texts), "id bigint, clean_ph string").coalesce(
            1
        )
    )
    occurrences = vectorize.term_occurrences(
        documents, ["id"], "clean_ph", ["char"]
    ).distinct()
    frequencies = vectorize.document_frequencies(
        documents, "clean_ph", ["char"], 1, None
    )
    assert_rows(
        frequencies, occurrences.groupBy("block", "term").agg(F.count("*")).collect(), 2
    )
    frequencies.explain()
    assert "Generate" not in capsys.readouterr().out
