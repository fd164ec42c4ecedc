"""The command line: `python -m msgsift <job>`, or `spark-submit msgsift/__main__.py <job>` on a cluster."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from msgsift.config import PREPROCESSING_MODES, RunConfig
from msgsift.jobs import evaluation, light_model, release, reporting, sweep, training
from msgsift.jobs.artifacts import RunFolder
from msgsift.jobs.ingest import RECORD_KEY, read_records
from msgsift.jobs.inspection import inspect_and_clean, read_raw_corpus
from msgsift.sources import files
from msgsift.sources.sinks import publish_table, read_published


def _add_config_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--config", help="JSON or YAML file of settings; the options below override it"
    )
    parser.add_argument(
        "--lemma-forms", help="Parquet table of form and lemma, for the lemma modes"
    )
    parser.add_argument(
        "--variants",
        help="table written by `prepare`, to use in the place of the data path",
    )
    for setting in fields(RunConfig):
        parse = setting.type if setting.type in (str, int, float) else json.loads
        parser.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=parse,
            help=f"default: {setting.default}",
        )


def _read_settings(spark: SparkSession, path: str) -> dict:
    if not path.endswith((".yaml", ".yml")):
        return files.read_json(spark, path)
    try:
        import yaml
    except ImportError as error:
        raise SystemExit(
            "YAML settings need the PyYAML package; a JSON file works without it"
        ) from error
    return yaml.safe_load(files.read_text(spark, path)) or {}


def _read_lemma_forms(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return spark.read.parquet(options.lemma_forms) if options.lemma_forms else None


def _load_run_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, Sequence[str], RunConfig]:
    """A run's messages, their key and its settings."""
    from_file = _read_settings(spark, options.config) if options.config else {}
    given = {setting.name: vars(options)[setting.name] for setting in fields(RunConfig)}
    config = RunConfig(
        **from_file
        | {name: value for name, value in given.items() if value is not None}
    )
    if options.variants:
        return read_published(spark, options.variants), RECORD_KEY, config
    return read_records(spark, config.data_path, config.output_dir), RECORD_KEY, config


def _build_grid(options: argparse.Namespace) -> sweep.Grid:
    return sweep.Grid(*(vars(options)[axis] for axis in sweep.Grid._fields))


def _prepare(spark: SparkSession, options: argparse.Namespace) -> object:
    """Clean labelled CSV files once in several preprocessing modes, for the --variants of later runs."""
    records = read_records(spark, options.data_path, options.output)
    written = training.write_variants(
        records,
        RECORD_KEY,
        options.output,
        options.modes,
        _read_lemma_forms(spark, options),
    )
    return dict(written.groupBy("preprocessing_mode").count().collect())


def _train(spark: SparkSession, options: argparse.Namespace) -> object:
    """Train one run, and save its model, settings and metrics."""
    messages, keys, config = _load_run_inputs(spark, options)
    return training.train_each(
        messages, keys, [config], _read_lemma_forms(spark, options)
    )[0].entry


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> object:
    """Evaluate one run, with threshold reports, a model comparison and a vectorizer benchmark."""
    return evaluation.evaluate(
        *_load_run_inputs(spark, options), _read_lemma_forms(spark, options)
    )["entry"]


def _baseline(spark: SparkSession, options: argparse.Namespace) -> object:
    """Save the evaluation and the model comparison as one baseline document."""
    return evaluation.snapshot_baseline(
        *_load_run_inputs(spark, options), _read_lemma_forms(spark, options)
    )


def _sweep(spark: SparkSession, options: argparse.Namespace) -> object:
    """Train a grid of modes and models, and name the best runs."""
    inputs = (
        *_load_run_inputs(spark, options),
        _build_grid(options),
        _read_lemma_forms(spark, options),
    )
    rows = sweep.sweep(*inputs, options.resume, options.max_runs)
    return [
        row for row in rows if row["best_by_spam_recall"] or row["best_by_weighted_f1"]
    ]


def _release(spark: SparkSession, options: argparse.Namespace) -> object:
    """Save the winner of a sweep with its recommended threshold."""
    path = release.release_winner(
        *_load_run_inputs(spark, options),
        _build_grid(options),
        _read_lemma_forms(spark, options),
    )
    return {"release": path}


def _flag(spark: SparkSession, options: argparse.Namespace) -> object:
    """Label a Parquet table of messages with a released model, at its recommended threshold."""
    flagged = release.Release.load(spark, options.release).flag(
        spark.read.parquet(options.messages), options.keys
    )
    return dict(
        publish_table(flagged, options.output).groupBy("prediction").count().collect()
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> object:
    """Label a Parquet table of messages with a saved model."""
    model_path = RunFolder(spark, options.run_dir).model_path(options.config_hash)
    scored = training.score_messages(
        spark.read.parquet(options.messages), options.keys, model_path, options.output
    )
    return dict(scored.groupBy("prediction").count().collect())


def _inspect(spark: SparkSession, options: argparse.Namespace) -> object:
    """Report on a raw five-column corpus, and write its model table."""
    raw = read_raw_corpus(spark, options.corpus, options.output)
    return {"n_messages": inspect_and_clean(raw, options.output).count()}


def _boxplots(spark: SparkSession, options: argparse.Namespace) -> object:
    """Write box-plot statistics of the metrics histories at a location."""
    return {
        "n_boxes": reporting.write_boxplot_report(
            spark, options.histories, options.output
        ).count()
    }


def _train_light(spark: SparkSession, options: argparse.Namespace) -> object:
    """Train and save the light model."""
    stop_words = spark.read.parquet(options.stop_words) if options.stop_words else None
    return light_model.train(
        spark, options.data_path, options.model_path, stop_words, options.svd_components
    ).sizes


def _evaluate_light(spark: SparkSession, options: argparse.Namespace) -> object:
    """Report on the saved light model, and label any messages given."""
    report = light_model.evaluate(
        spark, options.data_path, options.model_path, options.messages
    )
    return {
        name: table.toArrow().to_pylist()
        for name, table in report._asdict().items()
        if table is not None
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("msgsift")
    commands = parser.add_subparsers(required=True)

    def command(job, *paths: str) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        of_job = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        of_job.set_defaults(job=job)
        for path in paths:
            of_job.add_argument(path)
        return of_job

    for job in (_train, _evaluate, _baseline):
        _add_config_arguments(command(job))

    preparing = command(_prepare, "data_path", "output")
    preparing.add_argument(
        "--modes", nargs="+", choices=PREPROCESSING_MODES, default=PREPROCESSING_MODES
    )
    preparing.add_argument(
        "--lemma-forms", help="Parquet table of form and lemma, for the lemma modes"
    )

    sweeping = command(_sweep)
    for of_job in (sweeping, command(_release)):
        _add_config_arguments(of_job)
        for axis, names in sweep.Grid()._asdict().items():
            of_job.add_argument(
                f"--{axis.replace('_', '-')}", nargs="+", choices=names, default=names
            )
    sweeping.add_argument(
        "--resume",
        action="store_true",
        help="keep the history and train only the missing runs",
    )
    sweeping.add_argument("--max-runs", type=int, help="stop after this many runs")

    scoring = command(_score, "run_dir", "messages", "output")
    scoring.add_argument(
        "--config-hash",
        help="which of the folder's models to use; default: the latest run's",
    )
    for of_job in (scoring, command(_flag, "release", "messages", "output")):
        of_job.add_argument(
            "--keys",
            nargs="+",
            default=["msg_id"],
            help="the columns that identify a message",
        )

    command(_inspect, "corpus", "output")
    command(_boxplots, "histories", "output")

    light = command(_train_light, "data_path", "model_path")
    light.add_argument(
        "--stop-words",
        help="Parquet table with a word column; default: MLlib's English list",
    )
    light.add_argument("--svd-components", type=int, default=light_model.N_COMPONENTS)
    command(_evaluate_light, "data_path", "model_path").add_argument(
        "messages", nargs="*"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    builder = SparkSession.builder.appName("msgsift").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    outcome = options.job(builder.getOrCreate(), options)
    print(json.dumps(outcome, indent=2, default=str))
