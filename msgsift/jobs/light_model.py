"""The light model: TF-IDF of the raw text without stop words, 100 SVD components, unweighted logistic regression."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsift.config import RunConfig
from msgsift.jobs.fitting import Run, fit_inputs
from msgsift.jobs.ingest import RECORD_KEY, read_records
from msgsift.models.classifier import SpamModel
from msgsift.models.term_space import TermSpace, sized_for_passes
from msgsift.operators import metrics
from msgsift.operators.split import Split, stratified_split
from msgsift.runtime import cached, materialize
from msgsift.sources import files
from msgsift.sources.csv_files import TEXT_AND_LABEL
from msgsift.sources.sinks import publish_table
from msgsift.sources.tables import create_local_df

N_COMPONENTS = 100
_MODEL_PARAMS = {"max_iter": 1000, "class_weight": None}


class LightReport(NamedTuple):
    classification_report: DataFrame
    confusion_matrix: DataFrame
    sample_predictions: DataFrame
    free_messages: DataFrame | None = None


def _split_records(spark: SparkSession, data_path: str, model_path: str) -> Split:
    records = read_records(spark, data_path, model_path, TEXT_AND_LABEL)
    non_null_df = materialize(records.dropna().withColumnRenamed("label", "target"))
    return stratified_split(sized_for_passes(non_null_df), RECORD_KEY)


def train(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    stop_words: DataFrame | None = None,
    n_components: int = N_COMPONENTS,
) -> Run:
    """Fit the model and save it with its split sizes. `stop_words` defaults to MLlib's English list."""
    config = RunConfig(
        data_path, model_path, svd_components=n_components, model_params=_MODEL_PARAMS
    )
    if stop_words is None:
        default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
        stop_words = create_local_df(
            spark, ({"word": word} for word in default_stop_words), "word string"
        )
    split = _split_records(spark, data_path, model_path)
    terms = TermSpace.fit(split.train, "text", ["unigram"], 1, stop_words)
    with cached(terms.slim_vectors(split.rows, RECORD_KEY)) as vectors:
        run = fit_inputs(replace(split, rows=vectors), terms, config).fit(config)
    files.write_json(spark, f"{model_path}/sizes.json", split.sizes)
    run.model.save(spark, model_path)
    run.model.featurizer.release()
    return run


def evaluate(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    free_messages: Sequence[str] = (),
) -> LightReport:
    """Score the original test set and any ad hoc messages with the saved model; write reports under `model_path`."""
    model = SpamModel.load(spark, model_path)

    def score_messages(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
        return model.score(
            messages.withColumn("message", F.col("text")), keys
        ).withColumnRenamed("message", "text")

    test_scores = materialize(
        score_messages(_split_records(spark, data_path, model_path).test, RECORD_KEY)
    )
    run_scores = test_scores.withColumn("run_id", F.lit(0))
    tables = {
        "classification_report": metrics.classification_report(run_scores).drop(
            "run_id"
        ),
        "confusion_matrix": metrics.confusion_matrix(run_scores).drop("run_id"),
        "sample_predictions": test_scores.drop("split")
        .orderBy(*RECORD_KEY)
        .limit(metrics.SAMPLE_SIZE),
    }
    if free_messages:
        rows = (
            {"message_no": index, "text": text}
            for index, text in enumerate(free_messages)
        )
        tables["free_messages"] = score_messages(
            create_local_df(spark, rows, "message_no int, text string"), ["message_no"]
        )
    published = {
        name: publish_table(table, f"{model_path}/reports/{name}")
        for name, table in tables.items()
    }
    model.release()
    return LightReport(**published)
