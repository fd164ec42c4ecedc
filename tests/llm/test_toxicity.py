"""Tests for toxicity scoring. All toxic examples are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from msgsift.llm import queries
from msgsift.llm.toxicity import ToxicityModel, ToxicityParams, ToxicityScorer
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    row_counter,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows, list_checkpoint_dirs, session_settings

NON_TOXIC_TEXTS = ["you are kind", "have a nice day", "you are a nice friend", ""]
TOXIC_TEXTS = ["you are a fool", "what a fool you fool", "go away"]
ALL_WORDS_PARAMS = ToxicityParams(min_significance=0, min_ratio=1, neutral_words=2)


def make_labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id bigint, toxic int")


def bigrams(text: str) -> list[tuple[str, str]]:
    vocabulary = {
        word for line in NON_TOXIC_TEXTS + TOXIC_TEXTS for word in line.split()
    }
    return list(
        pairwise(
            [
                "<border>",
                *(word if word in vocabulary else "<shared>" for word in text.split()),
                "<border>",
            ]
        )
    )


def kneser_ney(texts: list[str], context: str, word: str) -> float:
    def interpolate(counts: Counter, lower_order_prob: float) -> float:
        return (
            (max(counts[word] - 0.75, 0) + 0.75 * len(counts) * lower_order_prob)
            / counts.total()
            if counts
            else lower_order_prob
        )

    class_bigrams = [pair for text in texts for pair in bigrams(text)]
    pooled_counts = Counter(
        last
        for _, last in {
            pair for text in NON_TOXIC_TEXTS + TOXIC_TEXTS for pair in bigrams(text)
        }
    )
    pooled_prob = (pooled_counts[word] + 1) / (
        pooled_counts.total() + len(pooled_counts) + 1
    )
    continuation_prob = interpolate(
        Counter(last for _, last in set(class_bigrams)), pooled_prob
    )
    return interpolate(
        Counter(last for first, last in class_bigrams if first == context),
        continuation_prob,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *NON_TOXIC_TEXTS,
        *TOXIC_TEXTS,
        *TOXIC_TEXTS[:1] * 9,
        "never labelled",
        "badly labelled",
    ]
    labels_df = make_labels(spark, [0] * 4 + [1] * 12 + [None, 7])
    return ToxicityModel.fit(
        make_documents(spark, enumerate(texts)), labels_df, ALL_WORDS_PARAMS
    )


def test_probabilities_match_kneser_ney_and_sum_to_one(spark, model):
    words = [row.word for row in model.models.words.collect()]
    pairs = pa.table(list(map(list, zip(*product(words, words)))), ["context", "word"])
    probabilities_df = model.models.with_probabilities(spark.createDataFrame(pairs))
    expected = [
        (*pair, kneser_ney(NON_TOXIC_TEXTS, *pair), kneser_ney(TOXIC_TEXTS, *pair))
        for pair in product(words, words)
    ]
    assert_rows(probabilities_df, expected, 2)
    assert_rows(
        probabilities_df.groupBy("context").sum(), [(word, 1.0, 1.0) for word in words]
    )


def test_evidence_is_normalized_log_likelihood_ratio(spark, model, tmp_path):
    texts = ["what a fool", "a nice day", "unheard of fool", "", LONG_TEXT[:500]]
    model.save(str(tmp_path))
    scored_rows = sorted(
        ToxicityModel.load(spark, str(tmp_path))
        .score(make_documents(spark, enumerate(texts)))
        .collect()
    )
    for text, row in zip(texts, scored_rows, strict=True):
        log_ratios = [
            math.log(
                kneser_ney(TOXIC_TEXTS, *pair) / kneser_ney(NON_TOXIC_TEXTS, *pair)
            )
            for pair in bigrams(text)
        ]
        assert row.evidence == pytest.approx(sum(log_ratios) / (len(log_ratios) + 2))
    assert scored_rows[0].score > 0.5 > scored_rows[1].score


@pytest.fixture(scope="module")
def skewed(spark):
    """Return imbalanced synthetic texts and their fitted model. German insults occur in only three texts; the English insult is a phrase."""
    rng = random.Random(0)

    def sample_words(words: str) -> str:
        return " ".join(rng.choices(words.split(), k=6))

    english = "we have a nice day with my friend"
    german = "du bist ein guter freund und gast"
    non_toxic = [
        f"{sample_words(english)} get {sample_words(english)} lost {sample_words(english)}"
        for _ in range(200)
    ]
    non_toxic += [sample_words(german) for _ in range(20)]
    toxic = [
        f"{sample_words(english)} {sample_words(english)} get lost {sample_words(english)}"
        for _ in range(20)
    ]
    toxic += [
        " ".join(
            f"{insult} {sample_words(german)}"
            for insult in ("dussel", "depp", "trottel")
        )
        for _ in range(3)
    ]
    labels_df = make_labels(spark, [0] * len(non_toxic) + [1] * len(toxic))
    return non_toxic + toxic, ToxicityModel.fit(
        make_documents(spark, enumerate(non_toxic + toxic)), labels_df
    )


def test_counts_all_bigrams_and_smoothed_probabilities_sum_to_one(skewed):
    texts, model = skewed
    expected = Counter(
        pair
        for text in texts
        for pair in pairwise(["<border>", *text.split(), "<border>"])
    )
    assert {
        (row.context, row.word): row.ordinary + row.toxic
        for row in model.models.bigrams.collect()
    } == expected
    words_df = model.models.words.select("word")
    probabilities_df = model.models.with_probabilities(
        words_df.toDF("context").crossJoin(words_df)
    )
    assert_rows(
        probabilities_df.groupBy("context").sum(),
        [(row.word, 1.0, 1.0) for row in words_df.collect()],
    )


@pytest.mark.parametrize(
    "toxic, harmless",
    [
        ("du depp du trottel und dussel", "du held du retter und gast"),
        ("get lost my friend", "get my lost friend"),
    ],
)
def test_detects_rare_insults_and_toxic_phrases_of_neutral_words(
    spark, skewed, toxic, harmless
):
    scored_rows = sorted(
        skewed[1].score(make_documents(spark, enumerate([toxic, harmless]))).collect()
    )
    assert scored_rows[0].score > 0.5 > scored_rows[1].score


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored_df = queries.toxicity_scores(spark, str(data_dir)).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion = row_counter(scored_df.filter("held_out"), "toxic", "predicted")
    assert (
        confusion[1, 1] > 0.9 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )


def test_scores_are_independent_of_held_out_labels_and_memory_limits(
    spark, corpus, tmp_path, request
):
    expected = queries.toxicity_scores(spark, corpus.path).collect()
    assert len(expected) == len(corpus["documents"]) and all(
        0 <= row.score <= 1 for row in expected
    )
    spark.read.parquet(f"{corpus.path}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = spark.read.parquet(f"{corpus.path}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    request.getfixturevalue("little_room")
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("values, flagged", [([], False), ([0, 0], False), ([1], True)])
def test_scores_are_constant_when_a_class_is_missing(spark, values, flagged):
    docs = make_documents(spark, enumerate(TOXIC_TEXTS))
    (score,) = {
        row.score
        for row in ToxicityModel.fit(docs, make_labels(spark, values))
        .score(docs)
        .collect()
    }
    assert (score >= 0.5) == flagged


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    scored_df = model.score(docs)
    assert row_counter(scored_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in EDGE_CASE_ROWS
    )
    scores = {
        doc_id: {row.score for row in scored_df.collect() if row.doc_id == doc_id}
        for doc_id in (1, 2, 3, None)
    }
    assert scores[2] == scores[3] and scores[1] < scores[None]
    filtered_df = model.drop_toxic(docs, threshold=1)
    assert filtered_df.columns == docs.columns and row_counter(
        filtered_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)
    assert_extra_columns_unchanged(filtered_df)
    assert (
        model.drop_toxic(docs, threshold=0).isEmpty()
        and model.score(docs.limit(0)).isEmpty()
    )


def test_fit_removes_calibration_model_checkpoints(spark, monkeypatch):
    monkeypatch.setattr("msgsift.llm.toxicity._TEXTS_TO_HALVE", 1)
    initial_checkpoints = list_checkpoint_dirs(spark)
    ToxicityModel.fit(
        make_documents(spark, enumerate(NON_TOXIC_TEXTS + TOXIC_TEXTS)),
        make_labels(spark, [0] * 4 + [1] * 3),
    )
    assert len(list_checkpoint_dirs(spark) - initial_checkpoints) == len(
        ["labels", "examples", "vocabulary", "bigrams", "words"]
    )


def test_scorer_retains_only_weights_checkpoint(spark, model):
    docs = make_documents(spark, enumerate(NON_TOXIC_TEXTS + TOXIC_TEXTS))
    expected = model.score(docs).collect()
    initial_checkpoints = list_checkpoint_dirs(spark)
    scorer = ToxicityScorer.fit(
        docs, make_labels(spark, [0] * 4 + [1] * 3), params=ALL_WORDS_PARAMS
    )
    assert len(list_checkpoint_dirs(spark) - initial_checkpoints) == 1
    assert_rows(scorer.score(docs), expected)


def test_limits_arrow_batch_size_for_long_texts(spark, monkeypatch):
    docs = spark.range(120, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word' || id || ' ', 15000) AS text"
    )
    map_in_arrow = type(docs).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 6 << 20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", checked_map_in_arrow)
    conf_overrides = {
        "spark.sql.execution.arrow.maxBytesPerBatch": 50 << 20,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false",
    }
    with session_settings(spark, conf_overrides):
        initial_conf = spark.conf.getAll
        scored_df = ToxicityScorer.fit(docs, make_labels(spark, [0, 1] * 60)).score(
            docs
        )
        assert sorted(row.doc_id for row in scored_df.collect()) == list(range(120))
        assert spark.conf.getAll == initial_conf
