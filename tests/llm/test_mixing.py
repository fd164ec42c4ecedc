import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from msgsift.llm import queries
from msgsift.llm.mixing import mix_sources, poisson_table, repetition_rates
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    row_counter,
    make_edge_case_documents,
)


@pytest.fixture
def docs(spark):
    """Equal-length documents with a skewed source distribution: hot, small, tiny and null."""
    doc_id = F.col("id")
    source = (
        F.when(doc_id < 5, "tiny")
        .when(doc_id < 2_000, "small")
        .when(doc_id < 18_000, "hot")
    )
    return spark.range(20_000).select(
        doc_id.alias("doc_id"), F.lit("same size").alias("text"), source.alias("source")
    )


@pytest.mark.parametrize("rate", [0, 1e-9, 0.3, 7, 2_000, 3e6])
def test_poisson_table_matches_exact_distribution(rate):
    min_count, cdf = poisson_table(rate)
    counts = min_count + np.arange(len(cdf))
    pmf = np.diff(cdf, prepend=0)
    expected = (
        [
            math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
            for count in counts
        ]
        if rate
        else [1]
    )
    assert cdf[-1] == 1 and pmf == pytest.approx(expected, rel=1e-6, abs=1e-12)


def test_source_proportions_match_target_weights(docs, any_room):
    weights = {"hot": 2, "tiny": 1, None: 1, "absent": 5}
    mixed = mix_sources(docs, repetition_rates(docs, weights, scale=2)).toPandas()
    source_counts = mixed.source.fillna("none").value_counts().to_dict()
    assert source_counts == pytest.approx(
        {"hot": 20_000, "tiny": 10_000, "none": 10_000}, rel=0.04
    )
    assert not mixed.duplicated(["doc_id", "copy_no"]).any()
    assert (
        mixed.groupby("doc_id").size() == mixed.groupby("doc_id").n_copies.first()
    ).all()

    copies = mixed[mixed.source == "hot"].groupby("doc_id").size().value_counts()
    assert [copies[count] for count in (1, 2, 3)] == pytest.approx(
        [
            16_000 * math.exp(-1.25) * 1.25**count / math.factorial(count)
            for count in (1, 2, 3)
        ],
        rel=0.08,
    )
    assert mixed.shuffle_key.is_monotonic_increasing
    assert (mixed.source[:2_000] == "tiny").mean() == pytest.approx(0.25, abs=0.04)


def test_temperature_smooths_source_weights(docs):
    roots = {"tiny": 5**0.5, "small": 1_995**0.5, "hot": 16_000**0.5, None: 2_000**0.5}
    weights = dict(repetition_rates(docs).select("source", "target_weight").collect())
    assert weights == pytest.approx(
        {source: root / sum(roots.values()) for source, root in roots.items()}
    )
    assert [
        row.repetition_rate for row in repetition_rates(docs, temperature=1).collect()
    ] == pytest.approx([1] * 4)


def test_order_depends_on_seed_not_partitioning(docs):
    def collect_doc_ids(n_partitions, seed):
        return (
            mix_sources(docs.repartition(n_partitions), seed=seed)
            .toArrow()["doc_id"]
            .to_pylist()
        )

    assert (
        collect_doc_ids(1, seed=1)
        == collect_doc_ids(7, seed=1)
        != collect_doc_ids(7, seed=2)
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"hot": -1}}, {"weights": {"absent": 1}}, {"temperature": 0}],
)
def test_invalid_weights_and_temperature_are_rejected(docs, settings):
    with pytest.raises(ValueError):
        repetition_rates(docs, **settings)


def test_query_preserves_document_fields(spark, corpus):
    docs_by_id = {row["doc_id"]: row for row in corpus["documents"]}
    mixed = queries.mixed_sources(spark, corpus.path).toArrow().to_pylist()
    assert len(mixed) > len(docs_by_id) / 2 and all(
        docs_by_id[row["doc_id"]].items() <= row.items() for row in mixed
    )


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    mixed = mix_sources(docs, repetition_rates(docs, scale=20))
    copies = row_counter(mixed, "doc_id", "text", "n_copies")
    assert {row[:2]: count / row[2] for row, count in copies.items()} == {
        row: EDGE_CASE_ROWS.count(row) for row in EDGE_CASE_ROWS
    }
    assert_extra_columns_unchanged(
        mixed, "n_copies", "copy_no", "shuffle_key", "repetition_rate"
    )
    assert mix_sources(docs.limit(0)).isEmpty()
