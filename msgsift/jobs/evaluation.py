"""Evaluate a configuration, and compare it across models and vectorizer modes on the same split."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsift.config import (
    CONFUSION_COUNTS,
    LOGISTIC,
    METRICS,
    MODEL_NAMES,
    TREES,
    VECTORIZER_MODES,
    RunConfig,
)
from msgsift.functions.measures import DECISION_BOUNDARY
from msgsift.jobs.artifacts import RunFolder
from msgsift.jobs.fitting import ModelInputs, Run, for_each_run
from msgsift.operators import curves, metrics
from msgsift.sources.sinks import write_per_run

TEST_COUNTS = ("n_test", "n_test_spam", *CONFUSION_COUNTS)
HEADLINE_METRICS = ("accuracy", "spam_recall", "spam_f1", "weighted_f1")
COMPARISON_COLUMNS = ("model", *TEST_COUNTS, *HEADLINE_METRICS, "error")
BENCHMARK_COLUMNS = ("vectorizer_mode", *TEST_COUNTS, *METRICS)
SNAPSHOT_FILE = "baseline_metrics.json"

log = logging.getLogger(__name__)


def _model_comparison_configs(config: RunConfig) -> list[RunConfig]:
    """Return one config per model, using default parameters and the default decision threshold."""
    return [
        replace(config, model_name=name, model_params=None, threshold=DECISION_BOUNDARY)
        for name in MODEL_NAMES
    ]


def _vectorizer_benchmark_configs(config: RunConfig) -> list[RunConfig]:
    return [
        replace(config, model_name=LOGISTIC, vectorizer_mode=mode)
        for mode in VECTORIZER_MODES
    ]


def _summarize(config: RunConfig, inputs: ModelInputs) -> dict:
    """Fit a model and return its summary. If boosted trees fail, record the error so the comparison can continue."""
    try:
        return inputs.fit(config).summary | {"model": config.model_name}
    except Exception as error:
        if config.model_name != TREES:
            raise
        log.exception("The boosted trees could not be fitted")
        return inputs.sizes | {
            "model": config.model_name,
            "error": f"{type(error).__name__}: {error}",
        }


def _write_rows(
    folder: RunFolder, filename: str, summaries: Sequence[dict], columns: Sequence[str]
) -> list[dict]:
    rows = [
        {column: summary.get(column) for column in columns} for summary in summaries
    ]
    folder.write_json(filename, {"rows": rows})
    return rows


def _write_comparison(folder: RunFolder, summaries: Sequence[dict]) -> list[dict]:
    return _write_rows(folder, "model_comparison.json", summaries, COMPARISON_COLUMNS)


def _write_benchmark(folder: RunFolder, summaries: Sequence[dict]) -> list[dict]:
    return _write_rows(
        folder, "vectorizer_benchmark.json", summaries, BENCHMARK_COLUMNS
    )


def write_reports(
    test_scores: DataFrame,
    steps: DataFrame,
    config: RunConfig,
    folder: RunFolder,
    aligned: bool = False,
) -> dict:
    """Write a run's threshold report, confusion matrix and threshold recommendation; return the recommendation.

    By default, the recommendation is a row of the threshold report. If `aligned`, it comes from the PR curve
    instead, gives an inclusive threshold (score >= threshold) and includes `meets_floor`.
    """
    report = curves.threshold_report(steps)
    write_per_run(report, f"{folder.path}/threshold_report")
    write_per_run(
        metrics.confusion_matrix(test_scores), f"{folder.path}/confusion_matrix"
    )
    min_precision = float(config.min_precision_for_recommendation)
    points = curves.pr_curve(steps) if aligned else report
    best = curves.recommend_threshold(
        points.withColumn("min_precision_constraint", F.lit(min_precision))
    ).drop("run_id")
    recommendation = (best if aligned else best.drop("meets_floor")).first().asDict()
    folder.write_json("threshold_recommendation.json", recommendation)
    return recommendation


def _evaluate_with_alternatives(
    messages: DataFrame,
    keys: Sequence[str],
    config: RunConfig,
    alt_configs: list[RunConfig],
    lemma_forms: DataFrame | None,
    save: bool = False,
) -> list[dict]:
    """Return summaries for the primary run and its alternatives.

    Only the primary run writes reports, includes an `entry` and is saved when `save` is set.
    """

    def evaluate_or_summarize(run_config: RunConfig, inputs: ModelInputs) -> dict:
        if run_config.config_hash != config.config_hash:
            return _summarize(run_config, inputs)
        run = inputs.fit(config)
        folder = RunFolder(messages.sparkSession, config.output_dir)
        recommendation = write_reports(run.test_scores, run.steps, config, folder)
        if save:
            folder.save(run, **recommendation)
        return (
            run.summary
            | recommendation
            | {"model": config.model_name, "entry": run.entry | recommendation}
        )

    return for_each_run(
        messages,
        keys,
        [config, *alt_configs],
        evaluate_or_summarize,
        lemma_forms,
        keep_inputs=False,
    )


def compare_models(
    messages: DataFrame,
    keys: Sequence[str],
    config: RunConfig,
    lemma_forms: DataFrame | None = None,
) -> list[dict]:
    """Evaluate logistic regression and boosted trees on the same inputs, and write the results as JSON."""
    summaries = for_each_run(
        messages, keys, _model_comparison_configs(config), _summarize, lemma_forms
    )
    return _write_comparison(
        RunFolder(messages.sparkSession, config.output_dir), summaries
    )


def benchmark_vectorizers(
    messages: DataFrame,
    keys: Sequence[str],
    config: RunConfig,
    lemma_forms: DataFrame | None = None,
) -> list[dict]:
    """Evaluate logistic regression with each vectorizer mode, and write the results as JSON."""
    summaries = for_each_run(
        messages,
        keys,
        _vectorizer_benchmark_configs(config),
        _summarize,
        lemma_forms,
        keep_inputs=False,
    )
    return _write_benchmark(
        RunFolder(messages.sparkSession, config.output_dir), summaries
    )


def evaluate(
    messages: DataFrame,
    keys: Sequence[str],
    config: RunConfig,
    lemma_forms: DataFrame | None = None,
) -> dict:
    """Evaluate and save a configuration, with reports, a model comparison and a vectorizer benchmark."""
    model_configs = _model_comparison_configs(config)
    alt_configs = model_configs + _vectorizer_benchmark_configs(config)
    summary, *alt_summaries = _evaluate_with_alternatives(
        messages, keys, config, alt_configs, lemma_forms, save=True
    )
    folder = RunFolder(messages.sparkSession, config.output_dir)
    _write_comparison(folder, alt_summaries[: len(model_configs)])
    _write_benchmark(folder, alt_summaries[len(model_configs) :])
    return summary


def snapshot_baseline(
    messages: DataFrame,
    keys: Sequence[str],
    config: RunConfig,
    lemma_forms: DataFrame | None = None,
) -> dict:
    """Save the logistic model's evaluation and the model comparison as one JSON snapshot, and read it back."""
    config = replace(config, model_name=LOGISTIC)
    summary, *alt_summaries = _evaluate_with_alternatives(
        messages, keys, config, _model_comparison_configs(config), lemma_forms
    )
    folder = RunFolder(messages.sparkSession, config.output_dir)
    snapshot = {
        "engineered_logreg": summary["entry"],
        "model_comparison": _write_comparison(folder, alt_summaries),
    }
    folder.write_json(SNAPSHOT_FILE, snapshot)
    return folder.read_json(SNAPSHOT_FILE)
