"""Test model inputs, scoring, model persistence and MLlib pipeline stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import MaxAbsScaler, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from msgsift.config import RunConfig
from msgsift.jobs import fitting
from msgsift.models.classifier import SpamModel
from msgsift.models.stages import LatentTerms, MessageCleaner, SignalAssembler
from msgsift.operators.corpus import labelled
from msgsift.plans import inputs
from tests.support import Tables, collect_matrix

KEY_COLUMNS = ["msg_id"]


@pytest.fixture(scope="module")
def larger(data_root):
    return Tables(data_root / "sf0.01")


def test_no_data_leakage_from_test_split(spark, tables):
    messages = inputs.read_corpus_messages(spark, tables.path)
    config = RunConfig(svd_components=10)
    original_scores = fitting.fit_run(messages, KEY_COLUMNS, config).scores
    altered_text = F.when(F.col("split") == "test", "WIN!!! 99999 " * 500).otherwise(
        F.col("text")
    )
    altered_messages = messages.join(
        original_scores.select("msg_id", "split"), KEY_COLUMNS
    ).withColumn("text", altered_text)
    altered_scores = fitting.fit_run(altered_messages, KEY_COLUMNS, config).scores
    before, after = (
        collect_matrix(scores.filter("split = 'train'"), "msg_id", "score")
        for scores in (original_scores, altered_scores)
    )
    assert after == pytest.approx(before, abs=1e-5)


@pytest.mark.parametrize(
    "settings",
    [
        {
            "preprocessing_mode": "lemma_then_stem",
            "vectorizer_mode": "tfidf_plus_count",
            "svd_components": 8,
        },
        {
            "model_name": "boosted_trees",
            "model_params": {"n_estimators": 20},
            "svd_components": 8,
        },
    ],
)
def test_loaded_model_reproduces_training_scores(
    spark, tables, tmp_path, request, settings
):
    messages = labelled(inputs.read_corpus_messages(spark, tables.path))
    run = fitting.fit_run(
        messages,
        KEY_COLUMNS,
        RunConfig(**settings),
        spark.read.parquet(f"{tables.path}/lemma_forms.parquet"),
    )
    run.model.save(spark, str(tmp_path))

    def load_and_score():
        return collect_matrix(
            SpamModel.load(spark, str(tmp_path)).score(messages, KEY_COLUMNS),
            "msg_id",
            "score",
        )

    assert np.array_equal(
        load_and_score(), collect_matrix(run.scores, "msg_id", "score")
    )
    with pytest.raises(ValueError, match="lacks required columns: text"):
        run.model.score(messages.drop("text"), KEY_COLUMNS)
    request.getfixturevalue("little_room")
    assert load_and_score() == pytest.approx(
        collect_matrix(run.scores, "msg_id", "score"), abs=1e-6
    )


def test_stages_round_trip_in_saved_mllib_pipeline(spark, tables, tmp_path):
    messages = labelled(inputs.read_corpus_messages(spark, tables.path))
    stages = [
        MessageCleaner(mode="stem"),
        SignalAssembler(),
        LatentTerms(k=6, mode="count_word_char"),
        MaxAbsScaler(inputCol="signals", outputCol="scaled"),
        VectorAssembler(inputCols=["latent_terms", "scaled"], outputCol="features"),
        StringIndexer(
            inputCol="target", outputCol="label", stringOrderType="alphabetAsc"
        ),
        LogisticRegression(maxIter=5),
    ]
    pipeline_model = Pipeline(stages=stages).fit(messages)
    pipeline_model.save(f"{tmp_path}/saved")
    before, after = (
        sorted(
            model.transform(messages)
            .select("msg_id", "features", "probability")
            .collect()
        )
        for model in (pipeline_model, PipelineModel.load(f"{tmp_path}/saved"))
    )
    assert before == after
    assert len(before) == len(tables.labelled()) and len(before[0].features) == 31
