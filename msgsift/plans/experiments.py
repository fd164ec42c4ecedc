"""End-to-end training and evaluation jobs that read the standard tables and return small result tables."""

import hashlib
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsift.config import (
    HAM,
    LABELS,
    LOGISTIC,
    METRICS,
    PREPROCESSING_MODES,
    SPAM,
    TREES,
    RunConfig,
)
from msgsift.jobs import (
    evaluation,
    inspection,
    light_model,
    release,
    sweep,
    training,
    word_models,
)
from msgsift.jobs.evaluation import HEADLINE_METRICS, TEST_COUNTS
from msgsift.jobs.ingest import RECORD_KEY, read_records
from msgsift.operators import corpus
from msgsift.operators.history import MODE_FIELDS
from msgsift.operators.leaderboard import GRID_AXES
from msgsift.operators.morphology import LEMMA_MODES
from msgsift.operators.split import TRAIN, filter_split
from msgsift.plans.inputs import (
    INBOX_KEY,
    MESSAGE_KEY,
    read_corpus_documents,
    read_corpus_messages,
    read_inbox_messages,
)
from msgsift.runtime import resolve_output_dir, get_shared_dir
from msgsift.sources import files
from msgsift.sources.sinks import publish_table
from msgsift.sources.tables import read_table, create_local_df

_RECOMMENDATION_COLUMNS = tuple(
    f"recommended_{name}" for name in ("threshold", "precision", "recall", "f1")
)
_RECALL_AND_F1 = ("spam_recall", "spam_f1", "weighted_f1")
_MEAN_SCORES = tuple(f"mean_{label}_score" for label in LABELS)
_COLUMN_TYPES = {
    **dict.fromkeys(("run_no", "attempt", "random_state", "svd_components"), "int"),
    **dict.fromkeys(("run_id", "n_train", "n_train_spam", *TEST_COUNTS), "bigint"),
    **dict.fromkeys(("spam_weight", *_MEAN_SCORES), "double"),
    **dict.fromkeys(
        (
            "test_size",
            "threshold",
            "min_precision_constraint",
            *METRICS,
            *_RECOMMENDATION_COLUMNS,
        ),
        "double",
    ),
    **dict.fromkeys(("best_by_spam_recall", "best_by_weighted_f1"), "boolean"),
}


def _build_result_df(
    spark: SparkSession, rows: Sequence[dict], *columns: str
) -> DataFrame:
    return create_local_df(
        spark,
        rows,
        ", ".join(f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in columns),
    )


def _stable_output_dir(spark: SparkSession, job_name: str, data_path: str) -> str:
    """Return a default output directory that is stable across sessions as long as the job's input is unchanged."""
    fingerprint = (data_path, files.modified_at(spark, data_path))
    return f"{get_shared_dir(spark)}/msgsift-{job_name}-{hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]}"


def _prepare_uploads_run(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: dict
) -> tuple:
    """Return a run config for the uploads table, and the lemma table if the preprocessing mode requires it."""
    data_path = f"{data_dir}/corpus_files.parquet"
    config = RunConfig(
        data_path,
        output_dir or _stable_output_dir(spark, "runs", data_path),
        **settings,
    )
    return config, (
        read_table(spark, data_dir, "lemma_forms")
        if config.preprocessing_mode in LEMMA_MODES
        else None
    )


def _prepare_corpus_run(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple:
    """Return the corpus messages, their key columns, and a default config with the corpus and output paths."""
    config = RunConfig(
        f"{data_dir}/corpus_rows.parquet", resolve_output_dir(spark, output_dir)
    )
    return read_corpus_messages(spark, data_dir), MESSAGE_KEY, config


def train_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Train one run on the uploads, save its model, settings and history entry, and return that entry."""
    run = training.train(
        spark, *_prepare_uploads_run(spark, data_dir, output_dir, settings)
    )
    metadata_cols = ("model_name", *MODE_FIELDS, "threshold", "n_train")
    return _build_result_df(
        spark, [run.summary], *metadata_cols, *TEST_COUNTS, *METRICS, "config_hash"
    )


def evaluate_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Evaluate one run on the uploads, write all its reports, and return its metrics and recommended threshold."""
    config, lemma_forms = _prepare_uploads_run(spark, data_dir, output_dir, settings)
    records = read_records(spark, config.data_path, config.output_dir)
    summary = evaluation.evaluate(records, RECORD_KEY, config, lemma_forms)
    metadata_cols = ("model_name", "threshold", "min_precision_constraint")
    return _build_result_df(
        spark,
        [summary],
        *metadata_cols,
        *TEST_COUNTS,
        *METRICS,
        *_RECOMMENDATION_COLUMNS,
    )


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare logistic regression and boosted trees on the same inputs."""
    rows = evaluation.compare_models(*_prepare_corpus_run(spark, data_dir, output_dir))
    return _build_result_df(spark, rows, *evaluation.COMPARISON_COLUMNS)


def vectorizer_benchmark(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Benchmark the three vectorizer modes with the same logistic model and train/test split."""
    rows = evaluation.benchmark_vectorizers(
        *_prepare_corpus_run(spark, data_dir, output_dir)
    )
    return _build_result_df(spark, rows, *evaluation.BENCHMARK_COLUMNS)


def baseline_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the default evaluation and model comparison as a baseline, and return its headline metrics."""
    snapshot = evaluation.snapshot_baseline(
        *_prepare_corpus_run(spark, data_dir, output_dir)
    )
    rows = [
        snapshot["engineered_logreg"]
        | {"section": "engineered_logreg", "model": LOGISTIC},
        *(
            row | {"section": "model_comparison"}
            for row in snapshot["model_comparison"]
        ),
    ]
    return _build_result_df(spark, rows, "section", "model", *HEADLINE_METRICS)


def grid_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and record all 24 combinations of preprocessing, vectorizer and model, and flag the best runs."""
    rows = sweep.sweep(
        *_prepare_corpus_run(spark, data_dir, output_dir),
        lemma_forms=read_table(spark, data_dir, "lemma_forms"),
    )
    flag_cols = ("best_by_spam_recall", "best_by_weighted_f1")
    results = _build_result_df(
        spark, rows, "run_no", *GRID_AXES, *TEST_COUNTS, *METRICS, *flag_cols
    )
    return results.withColumnRenamed("best_by_spam_recall", "best_by_recall")


def grid_sweep_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sweep four combinations in two attempts; the second resumes and trains only the pending runs."""
    sweep_args = _prepare_corpus_run(spark, data_dir, output_dir)
    grid = sweep.Grid(
        ("none", "stem"), ("tfidf_word_char", "count_word_char"), (LOGISTIC,)
    )
    sweep.sweep(*sweep_args, grid, max_runs=2)
    rows = sweep.sweep(*sweep_args, grid, resume=True)
    return _build_result_df(
        spark, rows, "run_no", *MODE_FIELDS, "attempt", *TEST_COUNTS, *_RECALL_AND_F1
    )


def release_sweep_winner(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release the best model from the output directory's sweep and score the inbox. Runs the sweep first if needed."""
    messages, keys, base_config = _prepare_corpus_run(spark, data_dir, output_dir)
    path = release.release_winner(
        messages,
        keys,
        base_config,
        lemma_forms=read_table(spark, data_dir, "lemma_forms"),
    )
    released_model = release.Release.load(spark, path)
    metadata_cols = ("run_no", *GRID_AXES, *_RECOMMENDATION_COLUMNS[:-1], "meets_floor")
    predictions = released_model.flag(read_inbox_messages(spark, data_dir), INBOX_KEY)
    metadata = {name: F.lit(released_model.description[name]) for name in metadata_cols}
    return publish_table(
        predictions.withColumns(metadata), f"{base_config.output_dir}/scored_messages"
    )


def train_from_variants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all preprocessed corpus variants once, train and save the default model on each, and return the scores."""
    messages, keys, base_config = _prepare_corpus_run(spark, data_dir, output_dir)
    lemma_forms = read_table(spark, data_dir, "lemma_forms")
    variants = training.write_variants(
        messages,
        keys,
        f"{base_config.output_dir}/variants",
        PREPROCESSING_MODES,
        lemma_forms,
    )
    configs = [
        replace(base_config, preprocessing_mode=mode) for mode in PREPROCESSING_MODES
    ]
    scores = (
        run.scores.select(
            F.lit(run.config.preprocessing_mode).alias("preprocessing_mode"), "*"
        )
        for run in training.train_each(variants, keys, configs, lemma_forms)
    )
    return reduce(DataFrame.unionByName, scores)


def class_cost_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spam_weights: Sequence[float] = (0.5, 10.0),
) -> DataFrame:
    """Train and save both models with each spam class weight to show the false negative/false positive trade-off."""
    messages, keys, base_config = _prepare_corpus_run(spark, data_dir, output_dir)
    overrides = {
        LOGISTIC: lambda weight: {"class_weight": {HAM: 1.0, SPAM: weight}},
        TREES: lambda weight: {"scale_pos_weight": weight, "gamma": 1.0},
    }
    cases = [(name, weight) for name in overrides for weight in spam_weights]
    configs = [
        replace(base_config, model_name=name, model_params=overrides[name](weight))
        for name, weight in cases
    ]
    train_aggregates = (
        F.count_if(F.col("target") == SPAM).alias("n_train_spam"),
        *(
            F.avg(F.when(F.col("target") == label, F.col("score"))).alias(
                f"mean_{label}_score"
            )
            for label in LABELS
        ),
    )
    rows = [
        run.summary
        | {"spam_weight": weight}
        | filter_split(run.scores, TRAIN).agg(*train_aggregates).first().asDict()
        for (_, weight), run in zip(cases, training.train_each(messages, keys, configs))
    ]
    metadata_cols = (
        "model_name",
        "spam_weight",
        "n_train",
        "n_train_spam",
        *TEST_COUNTS[:2],
    )
    return _build_result_df(
        spark, rows, *metadata_cols, *_MEAN_SCORES, *TEST_COUNTS[2:], *METRICS
    )


def train_configured_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train every valid requested run on the corpus, writing each to its own subdirectory of the output directory."""
    run_configs, lemma_forms = (
        read_table(spark, data_dir, name) for name in ("run_configs", "lemma_forms")
    )
    result_batches = sweep.train_requested_runs(
        read_corpus_messages(spark, data_dir),
        MESSAGE_KEY,
        run_configs,
        resolve_output_dir(spark, output_dir),
        lemma_forms,
    )
    metadata_cols = (
        "run_id",
        "output_dir",
        "config_hash",
        *GRID_AXES,
        "random_state",
        "test_size",
        "svd_components",
    )
    columns = (*metadata_cols, "threshold", "n_train", *TEST_COUNTS, *METRICS, "error")
    return reduce(
        DataFrame.union,
        (_build_result_df(spark, rows, *columns) for rows in result_batches),
        _build_result_df(spark, [], *columns),
    )


def _light_model_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[str, str]:
    data_path = f"{data_dir}/corpus_files.parquet"
    return (
        data_path,
        f"{output_dir or _stable_output_dir(spark, 'light', data_path)}/light_model",
    )


def prototype_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the light model on the uploads, and return each record's split and score."""
    paths = _light_model_paths(spark, data_dir, output_dir)
    scores = light_model.train(
        spark, *paths, read_table(spark, data_dir, "stop_words")
    ).scores
    return scores.select(
        "file_id", "row_no", F.col("target").alias("label"), "split", "score"
    )


def prototype_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    free_messages: Sequence[str] = (),
) -> DataFrame:
    """Return the saved light model's classification report on its test split. Trains first if no model is saved."""
    data_path, model_path = _light_model_paths(spark, data_dir, output_dir)
    if not files.is_published(spark, model_path):
        prototype_train(spark, data_dir, output_dir)
    return light_model.evaluate(
        spark, data_path, model_path, free_messages
    ).classification_report


def text_variant_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of cleaning and placeholders on a baseline word model."""
    groups = inspection.cleaned_groups(
        corpus.merge_overflow(read_table(spark, data_dir, "corpus_rows"))
    )
    rows = word_models.ablate_text_variants(inspection.model_table(groups), MESSAGE_KEY)
    return _build_result_df(
        spark, rows, "variant", "n_train", *TEST_COUNTS, *_RECALL_AND_F1
    )


def word_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spam-class logistic regression coefficient of each word unigram and bigram."""
    return word_models.term_coefficients(
        read_corpus_documents(spark, data_dir), MESSAGE_KEY
    )
