"""End-to-end tests for jobs and their output artifacts. All messages and phone numbers are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from msgsift import cli
from msgsift.config import RunConfig
from msgsift.jobs import evaluation, light_model
from msgsift.models import classifier
from msgsift.operators.split import stratified_split
from msgsift.plans import experiments, inputs
from msgsift.sources.sinks import read_published
from tests.support import collect_rows

KEY_COLUMNS = ["msg_id"]
FAST_TRAINING_OPTIONS = {
    "svd_components": 5,
    "model_params": {"n_estimators": 5, "max_iter": 10},
}
SAMPLE_MESSAGES_CSV = """text,target
"FREE £500 voucher! Send GIFT7 to 81234 now",spam
"Running late, start without me",ham
Claim your voucher at http://gift.example.test,spam
Is the meeting still at 4pm?,ham
URGENT: call 07700900123 to claim your free prize,spam
See you at the meeting,ham
"""


def read_json(path: Path):
    return json.loads(path.read_text())


def check_metrics(row: dict):
    tn, fp, fn, tp = (row[name] for name in ("tn", "fp", "fn", "tp"))
    assert (tp + fn, tn + fp + fn + tp) == (row["n_test_spam"], row["n_test"])
    assert row["spam_f1"] == pytest.approx(2 * tp / (2 * tp + fp + fn))
    assert row["spam_recall"] == pytest.approx(tp / (tp + fn))


@pytest.fixture
def messages(spark, tables):
    return inputs.read_corpus_messages(spark, tables.path)


def test_retraining_upserts_history_and_preserves_migrated_legacy_entry(
    spark, tables, tmp_path
):
    (tmp_path / "metrics.json").write_text(
        '{"model_name": "old", "config": {}, "accuracy": 0.5}'
    )
    first, second = (
        collect_rows(
            experiments.train_run(
                spark, tables.path, str(tmp_path), **FAST_TRAINING_OPTIONS
            )
        )[0]
        for _ in range(2)
    )
    assert second == pytest.approx(first)
    check_metrics(first)

    history = read_json(tmp_path / "metrics.json")
    config_hash = first["config_hash"]
    assert {model: list(runs) for model, runs in history.items()} == {
        "old": ["44136fa355b3"],
        "logistic_regression": [config_hash],
    }
    assert history["old"]["44136fa355b3"].keys() >= {
        "accuracy",
        "config_hash",
        "recorded_at_utc",
    }
    confusion_matrix = history["logistic_regression"][config_hash][
        "confusion_matrix_threshold"
    ]["matrix"]
    assert confusion_matrix == [[first["tn"], first["fp"]], [first["fn"], first["tp"]]]
    assert RunConfig(**read_json(tmp_path / "config.json")).config_hash == config_hash
    assert not read_published(spark, f"{tmp_path}/rejected_files").isEmpty()


def test_default_paths_are_stable_across_spark_applications(spark, tables, monkeypatch):
    expected_paths = experiments._light_model_paths(spark, tables.path, None)
    monkeypatch.setattr(type(spark.sparkContext), "applicationId", "another")
    assert experiments._light_model_paths(spark, tables.path, None) == expected_paths


def test_baseline_snapshot_records_failed_boosted_trees_run(
    spark, tables, tmp_path, monkeypatch
):
    def raise_memory_error(*_):
        raise MemoryError("no room")

    monkeypatch.setattr(classifier, "fit_boosted_trees", raise_memory_error)
    evaluation_row, logistic_row, trees_row = experiments.baseline_snapshot(
        spark, tables.path, str(tmp_path)
    ).collect()
    assert evaluation_row[1:] == logistic_row[1:] and trees_row == (
        "model_comparison",
        "boosted_trees",
        None,
        None,
        None,
        None,
    )
    snapshot = read_json(tmp_path / evaluation.SNAPSHOT_FILE)
    assert "recommended_threshold" in snapshot["engineered_logreg"]
    assert [row["error"] for row in snapshot["model_comparison"]] == [
        None,
        "MemoryError: no room",
    ]
    assert len({row["n_test"] for row in snapshot["model_comparison"]}) == 1


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (experiments.model_comparison, 2),
        (experiments.vectorizer_benchmark, 3),
        (experiments.text_variant_ablation, 3),
    ],
)
def test_comparison_runs_share_test_split_and_meet_min_f1(
    spark, data_root, query, n_rows
):
    rows = collect_rows(query(spark, str(data_root / "sf0.01")))
    assert (
        len(rows) == n_rows
        and len({(row["n_test"], row["n_test_spam"]) for row in rows}) == 1
    )
    for row in rows:
        check_metrics(row)
        assert row["spam_f1"] > 0.85


def test_light_model_is_evaluated_without_refitting(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = str(data_root / "sf0.01")
    scored = experiments.prototype_train(spark, data_dir, str(tmp_path)).toPandas()
    train, test = (
        scored[scored.split == split_name] for split_name in ("train", "test")
    )
    assert train.score.mean() == pytest.approx((train.label == "spam").mean(), abs=0.01)
    assert read_json(tmp_path / "light_model/sizes.json")["n_train"] == len(train)

    monkeypatch.delattr(light_model, "fit_inputs")
    report_rows = {
        row.line: row
        for row in experiments.prototype_evaluate(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    assert report_rows["accuracy"].class_f1 == pytest.approx(
        ((test.score >= 0.5) == (test.label == "spam")).mean()
    )
    assert (
        report_rows["accuracy"].support == len(test)
        and report_rows["spam"].class_f1 > 0.7
    )

    ad_hoc_messages = ["see you at lunch", "URGENT claim your free prize now, text WIN"]
    report = light_model.evaluate(
        spark,
        f"{data_dir}/corpus_files.parquet",
        f"{tmp_path}/light_model",
        ad_hoc_messages,
    )
    assert [row.prediction for row in sorted(report.free_messages.collect())] == [
        "ham",
        "spam",
    ]
    assert report.sample_predictions.count() == 10


def test_cli_trains_scores_and_reports_on_small_dataset(spark, tmp_path, capsys):
    def run_cli(*args):
        cli.main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    (tmp_path / "six.csv").write_text(SAMPLE_MESSAGES_CSV, encoding="latin-1")
    (tmp_path / "settings.json").write_text(
        json.dumps({"data_path": str(tmp_path / "six.csv"), "random_state": 1})
    )
    output_dir = tmp_path / "run"
    entry = run_cli(
        "train",
        "--config",
        tmp_path / "settings.json",
        "--output-dir",
        output_dir,
        "--test-size",
        0.34,
        "--random-state",
        7,
    )
    assert (entry["config"]["random_state"], entry["n_train"], entry["n_test"]) == (
        7,
        3,
        3,
    )

    new_messages_df = spark.createDataFrame(
        [(1, "claim £500 now"), (2, None)], "msg_id int, text string"
    )
    new_messages_df.write.parquet(f"{tmp_path}/new")
    assert (
        sum(
            run_cli("score", output_dir, tmp_path / "new", tmp_path / "scored").values()
        )
        == 2
    )
    assert run_cli("boxplots", output_dir, tmp_path / "boxes") == {"n_boxes": 6}

    variant_counts = run_cli(
        "prepare",
        tmp_path / "six.csv",
        tmp_path / "variants",
        "--modes",
        "none",
        "stem",
    )
    assert variant_counts == {"none": 6, "stem": 6}
    release_path = run_cli(
        "release", "--variants", tmp_path / "variants", "--output-dir", output_dir
    )["release"]
    assert (
        sum(
            run_cli(
                "flag", release_path, tmp_path / "new", tmp_path / "flagged"
            ).values()
        )
        == 2
    )


def test_cli_inspects_raw_csv_file(spark, tmp_path, capsys):
    (tmp_path / "raw.csv").write_text(
        "v1,v2,,,\nham,hi,,,\nham,hi,,,\nspam,win,a prize,,\nham,x,,,\nspam,x,,,\n"
    )
    cli.main(["inspect", f"{tmp_path}/raw.csv", f"{tmp_path}/out"])
    model_table_df = read_published(spark, f"{tmp_path}/out/model_table")
    assert sorted(model_table_df.select("msg_id", "text_clean").collect()) == [
        (0, "hi"),
        (2, "win a prize"),
    ]


def test_grid_sweep_resumes_after_partial_run(spark, tables):
    rows = collect_rows(experiments.grid_sweep_resume(spark, tables.path))
    assert [
        (row["run_no"], row["preprocessing_mode"], row["attempt"]) for row in rows
    ] == [
        (1, "none", 1),
        (2, "none", 1),
        (3, "stem", 2),
        (4, "stem", 2),
    ]
    assert len({(row["n_test"], row["n_test_spam"]) for row in rows}) == 1
    for row in rows:
        check_metrics(row)
