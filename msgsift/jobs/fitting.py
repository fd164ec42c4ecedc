"""Fit and evaluate runs on labelled messages, computing the stages that runs share only once."""

import math
import threading
import uuid
from collections import ChainMap, defaultdict
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsift.config import CONFUSION_COUNTS, LABELS, METRICS, RunConfig, canonical_json
from msgsift.limits import CONCURRENT_RUNS, SENT_HEAD_BYTES
from msgsift.memory import heap_bytes
from msgsift.models.classifier import (
    Classifier,
    Featurizer,
    SpamModel,
    add_scores,
    as_documents,
    fit_classifier,
)
from msgsift.models.svd import fit_components
from msgsift.models.term_space import TermSpace, sized_for_passes
from msgsift.operators import curves
from msgsift.operators.corpus import labelled
from msgsift.operators.features import fit_max_abs_scales
from msgsift.operators.morphology import LEMMA_MODES, validate_modes
from msgsift.operators.preprocessing import add_clean_columns
from msgsift.operators.split import TEST, TRAIN, Split, filter_split, stratified_split
from msgsift.operators.vectorize import WEIGHTINGS
from msgsift.runtime import (
    cached,
    materialize,
    resize_partitions,
    run_concurrently,
    scratch,
)
from msgsift.sources.tables import require_columns

# Runs with the same inputs and the same values for these settings share a classifier.
_CLASSIFIER_SETTINGS = ("model_name", "model_params", "random_state")
# Each SVD passes the head of its loadings matrix through the driver, so limit how many run concurrently.
# An SVD with a task for every core runs alone.
_CONCURRENT_DECOMPOSITIONS = 2
# Enough queued tasks per core to avoid idling between jobs. More concurrent runs would only hold more data.
_TASKS_PER_CORE = 2
# Heap budget per active run, in multiples of the head size, for copies of its vocabulary, loadings and sums.
_HEADS_PER_RUN = 8


def _config_key(settings: Sequence[str], config: RunConfig) -> str:
    return canonical_json([getattr(config, name) for name in settings])


class SharedFeaturizer:
    """A featurizer that is written once and shared by runs that use all of its components or a leading subset."""

    def __init__(self, featurizer: Featurizer):
        self._featurizer = featurizer
        self._folders = {}
        self._lock = threading.Lock()

    def written_under(self, root: str) -> str:
        with self._lock:
            if root not in self._folders:
                folder = f"{root}/{uuid.uuid4().hex}"
                self._featurizer.write(folder)
                self._folders[root] = folder
            return self._folders[root]


@dataclass
class Run:
    """A fitted model and its `score` for each message in the train and test sets."""

    config: RunConfig
    model: SpamModel
    scores: DataFrame
    sizes: dict[str, int]
    shared_featurizer: SharedFeaturizer

    @property
    def test_scores(self) -> DataFrame:
        """The test set scores, with the `run_id` column that the metric operators expect."""
        return filter_split(self.scores, TEST).withColumn(
            "run_id", F.lit(self.config.config_hash)
        )

    @cached_property
    def steps(self) -> DataFrame:
        return curves.single_run_score_steps(self.test_scores, self.sizes["n_test"])

    @cached_property
    def summary(self) -> dict:
        """The configuration, split sizes, and test set confusion counts and metrics."""
        metrics_row = curves.all_metrics(self.steps, self.config.threshold).collect()[0]
        return {
            **asdict(self.config),
            "config_hash": self.config.config_hash,
            **self.sizes,
            **{name: metrics_row[name] for name in (*CONFUSION_COUNTS, *METRICS)},
        }

    @property
    def entry(self) -> dict:
        """The run formatted as a metrics history entry."""
        counts = {name: self.summary[name] for name in CONFUSION_COUNTS}
        matrix = [[counts["tn"], counts["fp"]], [counts["fn"], counts["tp"]]]
        summary_fields = (
            "model_name",
            "vectorizer_mode",
            "preprocessing_mode",
            *METRICS,
            "threshold",
        )
        return {
            "config": asdict(self.config),
            **{name: self.summary[name] for name in summary_fields},
            "confusion_matrix_threshold": {
                "labels": list(LABELS),
                "matrix": matrix,
                **counts,
            },
            **self.sizes,
        }


@dataclass(frozen=True)
class ModelInputs(Split):
    """A split with a `features` column, produced by a featurizer fitted on the training set only."""

    featurizer: Featurizer
    shared_featurizer: SharedFeaturizer
    _classifiers: dict[str, Classifier] = field(default_factory=dict, init=False)

    def narrowed(self, n_components: int) -> "ModelInputs":
        """Return the inputs truncated to the first `n_components` SVD components, without refitting."""
        width = self.featurizer.components.directions.width
        if n_components >= width:
            return self
        signals = F.slice("features", width + 1, self.featurizer.n_features - width)
        truncated_df = self.rows.withColumn(
            "features", F.concat(F.slice("features", 1, n_components), signals)
        )
        return replace(
            self, rows=truncated_df, featurizer=self.featurizer.narrowed(n_components)
        )

    def fit(self, config: RunConfig) -> Run:
        """Fit a classifier, reusing it across runs that differ only in settings such as threshold or output folder."""
        key = _config_key(_CLASSIFIER_SETTINGS, config)
        n_features = self.featurizer.n_features
        if key not in self._classifiers:
            self._classifiers[key] = fit_classifier(
                self.train, self.keys, n_features, self.train_sizes, config
            )
        model = SpamModel(self.featurizer, self._classifiers[key])
        return Run(
            config,
            model,
            add_scores(self.rows, model.classifier),
            self.sizes,
            self.shared_featurizer,
        )


def fit_inputs(
    vectors: Split, terms: TermSpace, config: RunConfig, **featurizer_kwargs
) -> ModelInputs:
    """Fit SVD components on the cached training vectors, and materialize the train and test features."""
    weighted_df = terms.weigh(vectors.rows)
    keys = vectors.keys
    train_df = filter_split(weighted_df, TRAIN)
    components = fit_components(
        train_df, keys, terms.n_columns, config.svd_components, config.random_state
    )
    featurizer = Featurizer(terms, components, **featurizer_kwargs)
    df = resize_partitions(
        featurizer.store_features(weighted_df, keys),
        max(1, weighted_df.rdd.getNumPartitions()),
    )
    return ModelInputs(
        df,
        keys,
        vectors.train_sizes,
        vectors.test_sizes,
        featurizer,
        SharedFeaturizer(featurizer),
    )


def check_inputs(
    messages: DataFrame,
    keys: Sequence[str],
    configs: Sequence[RunConfig],
    lemma_forms: DataFrame | None,
) -> None:
    """Validate the required columns and preprocessing modes before any Spark job starts."""
    require_columns(messages, [*keys, "text", "target"])
    validate_modes({config.preprocessing_mode for config in configs}, lemma_forms)


@dataclass(frozen=True)
class _Branch:
    """A group of runs that share all upstream stages, and their combined thread budget."""

    spark: SparkSession
    configs: Sequence[RunConfig]
    threads: int

    @property
    def shared(self) -> RunConfig:
        return self.configs[0]

    def fork(
        self, settings: Sequence[str], branch_fn: Callable[["_Branch"], dict]
    ) -> dict:
        """Group the runs by `settings`, call `branch_fn` on the groups concurrently, and merge the results.

        The largest groups start first and get the most threads, to avoid stragglers.
        """
        groups = defaultdict(list)
        for config in self.configs:
            groups[_config_key(settings, config)].append(config)
        branches = [
            _Branch(
                self.spark,
                group,
                math.ceil(self.threads * len(group) / len(self.configs)),
            )
            for group in sorted(groups.values(), key=len, reverse=True)
        ]
        return dict(
            ChainMap(*run_concurrently(self.spark, branch_fn, branches, self.threads))
        )


def _stored_modes(messages: DataFrame) -> list[str]:
    if "preprocessing_mode" not in messages.columns:
        return []
    return sorted(
        mode
        for (mode,) in messages.select("preprocessing_mode")
        .dropna()
        .distinct()
        .collect()
    )


def raw_messages(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select `keys`, `text` and `target` once per message, even if the input has a row per preprocessing mode."""
    if stored_modes := _stored_modes(messages):
        messages = messages.filter(F.col("preprocessing_mode") == stored_modes[0])
    return messages.select(*keys, "text", "target")


def _documents_by_mode(
    messages: DataFrame,
    keys: Sequence[str],
    modes: set[str],
    lemma_forms: DataFrame | None,
) -> dict[str, DataFrame]:
    """Return the documents for each mode, reusing stored variants and preprocessing raw text only for missing modes."""
    df = labelled(messages)
    columns = [*keys, "text", "target", "clean_ph"]
    documents = {
        mode: as_documents(
            df.filter(F.col("preprocessing_mode") == mode).select(columns),
            keys,
            "none",
            None,
        )
        for mode in modes.intersection(_stored_modes(messages))
    }
    if missing_modes := modes - documents.keys():
        cleaned_df = add_clean_columns(raw_messages(df, keys)).select(columns)
        cleaned_df = materialize(cleaned_df) if len(missing_modes) > 1 else cleaned_df
        documents |= {
            mode: as_documents(cleaned_df, keys, mode, lemma_forms)
            for mode in missing_modes
        }
    return documents


def for_each_run(
    messages: DataFrame,
    keys: Sequence[str],
    configs: Sequence[RunConfig],
    run_fn: Callable[[RunConfig, ModelInputs], object],
    lemma_forms: DataFrame | None = None,
    keep_inputs: bool = True,
) -> list:
    """Call `run_fn` with each distinct configuration and its inputs; return the results in `configs` order.

    `messages` must have `text` and `target` columns. It may also hold stored variants, with one row and `clean_ph`
    value per `preprocessing_mode`. The lemma modes still need their dictionary, which becomes part of the model.

    Runs share documents per preprocessing mode, vocabulary and vectors per split, and SVD components per
    vectorizer mode. Branches run concurrently, so the short jobs of one use the cores that another leaves idle.

    If `keep_inputs` is false, features and loadings are deleted from the shared folder once their runs finish, so
    `run_fn` must save anything that is needed later.
    """
    check_inputs(messages, keys, configs, lemma_forms)
    docs_by_mode = _documents_by_mode(
        messages, keys, {config.preprocessing_mode for config in configs}, lemma_forms
    )
    spark = messages.sparkSession

    def preprocess(branch: _Branch) -> dict:
        mode = branch.shared.preprocessing_mode
        return {mode: sized_for_passes(materialize(docs_by_mode[mode]))}

    def vectorize(preprocessed: dict[str, DataFrame], branch: _Branch) -> dict:
        documents = preprocessed[branch.shared.preprocessing_mode]
        split = stratified_split(
            documents, keys, branch.shared.test_size, branch.shared.random_state
        )
        terms = TermSpace.fit(split.train, n_documents=split.sizes["n_train"])
        scales = fit_max_abs_scales(split.train.select("signals.*"))
        weightings = {
            name
            for config in branch.configs
            for name in WEIGHTINGS[config.vectorizer_mode]
        }
        with cached(terms.slim_vectors(split.rows, keys, weightings)) as vectors:
            branch_fn = partial(decompose, replace(split, rows=vectors), terms, scales)
            results = branch.fork(["vectorizer_mode"], branch_fn)
        terms.vectorizer.release()
        return results

    def decompose(
        vectors: Split, terms: TermSpace, scales: list[float], branch: _Branch
    ) -> dict:
        mode = branch.shared.preprocessing_mode
        with nullcontext() if keep_inputs else scratch(spark):
            with svd_semaphore:
                inputs = fit_inputs(
                    vectors,
                    replace(
                        terms, weightings=WEIGHTINGS[branch.shared.vectorizer_mode]
                    ),
                    max(branch.configs, key=lambda config: config.svd_components),
                    preprocessing_mode=mode,
                    scales=scales,
                    lemma_forms=lemma_forms if mode in LEMMA_MODES else None,
                )
            # Each fit keeps a copy of the features in executor storage, so run large fits sequentially.
            fit_branch = replace(branch, threads=1) if saturates_cluster else branch
            results = fit_branch.fork(
                ["svd_components", *_CLASSIFIER_SETTINGS], partial(run_configs, inputs)
            )
        inputs.featurizer.components.directions.release()
        return results

    def run_configs(full_inputs: ModelInputs, branch: _Branch) -> dict:
        inputs = full_inputs.narrowed(branch.shared.svd_components)
        by_hash = {c.config_hash: c for c in branch.configs}
        return {
            config_hash: run_fn(config, inputs)
            for config_hash, config in by_hash.items()
        }

    max_runs_in_heap = max(
        1, heap_bytes(spark) // max(1, _HEADS_PER_RUN * SENT_HEAD_BYTES.of(spark))
    )
    root_branch = _Branch(
        spark, configs, min(CONCURRENT_RUNS.of(spark), max_runs_in_heap)
    )
    preprocessed = root_branch.fork(["preprocessing_mode"], preprocess)
    cores = spark.sparkContext.defaultParallelism
    cores_per_run = min(
        cores,
        max(
            [
                1,
                *(
                    documents.rdd.getNumPartitions()
                    for documents in preprocessed.values()
                ),
            ]
        ),
    )
    root_branch = replace(
        root_branch,
        threads=min(root_branch.threads, _TASKS_PER_CORE * cores // cores_per_run),
    )
    saturates_cluster = cores_per_run == cores
    svd_semaphore = threading.Semaphore(
        1 if saturates_cluster else _CONCURRENT_DECOMPOSITIONS
    )
    results = root_branch.fork(
        ["preprocessing_mode", "test_size", "random_state"],
        partial(vectorize, preprocessed),
    )
    return [results[config.config_hash] for config in configs]


def model_inputs(
    messages: DataFrame,
    keys: Sequence[str],
    config: RunConfig,
    lemma_forms: DataFrame | None = None,
) -> ModelInputs:
    """Split labelled messages and compute their features for one configuration."""
    return for_each_run(
        messages, keys, [config], lambda _, inputs: inputs, lemma_forms
    )[0]


def fit_run(
    messages: DataFrame,
    keys: Sequence[str],
    config: RunConfig,
    lemma_forms: DataFrame | None = None,
) -> Run:
    """Split labelled messages and fit one configuration on the training set."""
    return model_inputs(messages, keys, config, lemma_forms).fit(config)
