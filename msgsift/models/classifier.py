"""The end-to-end model that maps raw message text to a spam probability, and its persistence."""

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from msgsift.config import LOGISTIC, TREES, RunConfig, validate_choices
from msgsift.functions.measures import predicted_label
from msgsift.functions.signals import SIGNALS
from msgsift.models.boosting import BoostedTrees, BoostingParams, fit_boosted_trees
from msgsift.models.loadings import Loadings
from msgsift.models.logistic import LinearModel, LogisticParams, fit_logistic
from msgsift.models.matrices import from_list_array, sigmoid
from msgsift.models.svd import Components
from msgsift.models.term_space import TermSpace
from msgsift.operators.features import add_signals
from msgsift.operators.morphology import reduce_words
from msgsift.operators.preprocessing import add_clean_columns
from msgsift.operators.vectorize import Vectorizer
from msgsift.runtime import materialize
from msgsift.sources import files
from msgsift.sources.tables import require_columns

Classifier = LinearModel | BoostedTrees
_PARAMS = {LOGISTIC: LogisticParams, TREES: BoostingParams}
# Loadings gain nothing from dictionary encoding or compression. Row groups are kept small because each writer
# buffers a full one on the heap, untracked by Spark's memory manager.
_FLOAT_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 4 << 20,
}
_CLASSIFIERS = {
    model_cls.__name__: model_cls for model_cls in (LinearModel, BoostedTrees)
}


def model_params(config: RunConfig) -> LogisticParams | BoostingParams:
    """Apply the run's overrides to the model's default parameters, ignoring overrides for the other model."""
    overrides = config.model_params or {}
    validate_choices(
        "model parameter",
        overrides,
        [field.name for cls in _PARAMS.values() for field in fields(cls)],
    )
    params_cls = _PARAMS[config.model_name]
    return params_cls(
        **{
            field.name: overrides[field.name]
            for field in fields(params_cls)
            if field.name in overrides
        }
    )


def fit_classifier(
    train_df: DataFrame,
    keys: Sequence[str],
    n_features: int,
    class_counts: Mapping[str, int],
    config: RunConfig,
) -> Classifier:
    """Fit the configured model on rows with a `target` and a `features` array."""
    params = model_params(config)
    if config.model_name == TREES:
        return fit_boosted_trees(
            train_df, keys, n_features, class_counts, params, config.random_state
        )
    return fit_logistic(train_df, n_features, class_counts, params)


def add_scores(rows: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace `features` with `score` (the spam probability) and the corresponding `prediction`."""

    @F.arrow_udf(DoubleType())
    def predict_probability(features: pa.Array) -> pa.Array:
        return pa.array(sigmoid(classifier.margins(from_list_array(features))))

    scored_df = rows.withColumn("score", predict_probability("features")).drop(
        "features"
    )
    return scored_df.withColumn("prediction", predicted_label(F.col("score")))


def as_documents(
    cleaned_df: DataFrame, keys: Sequence[str], mode: str, lemma_forms: DataFrame | None
) -> DataFrame:
    """Normalize the words in `clean_ph` using `mode`, and replace the other text columns with a `signals` struct."""
    normalized_df = reduce_words(
        cleaned_df.drop("clean"), keys, mode, lemma_forms, ["clean_ph"]
    )
    return (
        add_signals(normalized_df)
        .withColumn("signals", F.struct(*SIGNALS))
        .drop("text", *SIGNALS)
    )


@dataclass(frozen=True)
class Featurizer:
    """A fitted feature pipeline that converts messages to classifier input.

    If `preprocessing_mode` is unset, terms come from the raw text. If `scales` is unset, signals are omitted.
    """

    terms: TermSpace
    components: Components
    preprocessing_mode: str | None = None
    scales: Sequence[float] | None = None
    lemma_forms: DataFrame | None = None

    @property
    def n_features(self) -> int:
        return self.components.directions.width + len(self.scales or ())

    def narrowed(self, n_components: int) -> "Featurizer":
        """Return a featurizer truncated to the top `n_components` components."""
        return replace(self, components=self.components.first(n_components))

    def assemble(self, vectors_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace term vectors and signals with `features`: the latent values followed by the scaled signals."""
        return self._with_features(self.components.directions.project(vectors_df, keys))

    def store_features(self, vectors_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assemble and materialize features one part at a time, since the shuffle data is larger than the output."""
        parts = self.components.directions.project_in_parts(vectors_df, keys)
        return reduce(
            DataFrame.union, [materialize(self._with_features(part)) for part in parts]
        )

    def _with_features(self, projected_df: DataFrame) -> DataFrame:
        features = F.col("latent")
        if self.scales:
            scales = F.from_json(F.lit(json.dumps(list(self.scales))), "array<double>")
            features = F.concat(
                features,
                F.zip_with(
                    F.array("signals.*"), scales, lambda value, scale: value / scale
                ),
            )
        return projected_df.withColumn("features", features).drop("latent", "signals")

    def transform(self, messages: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace `text` with `features`, using the same preprocessing as in training. `keys` identify the rows."""
        documents_df = require_columns(messages, [*keys, "text"])
        if self.preprocessing_mode:
            documents_df = as_documents(
                add_clean_columns(messages),
                keys,
                self.preprocessing_mode,
                self.lemma_forms,
            )
        vectors_df = self.terms.rows(documents_df, keys)
        return self.assemble(
            (
                vectors_df
                if self.components.directions.tail is None
                else materialize(vectors_df)
            ),
            keys,
        )

    def release(self) -> None:
        """Release the broadcasts until their next use. Materialize any feature DataFrames before calling this."""
        self.terms.vectorizer.release()
        self.components.directions.release()

    def write(self, folder: str) -> None:
        """Write the featurizer to a new folder. Data that grows with the corpus is stored as Parquet."""
        vectorizer = self.terms.vectorizer
        vectorizer.vocabulary.write.parquet(f"{folder}/vocabulary")
        components_writer = self.components.directions.to_table().write.options(
            **_FLOAT_PARQUET_OPTIONS
        )
        components_writer.parquet(f"{folder}/components")
        if self.lemma_forms is not None:
            self.lemma_forms.write.parquet(f"{folder}/lemma_forms")
        metadata = {
            "preprocessing_mode": self.preprocessing_mode,
            "has_lemma_forms": self.lemma_forms is not None,
            "text_col": vectorizer.text_col,
            "blocks": vectorizer.blocks,
            "n_terms": self.terms.n_terms,
            "weightings": self.terms.weightings,
            "singular_values": self.components.singular_values.tolist(),
            "scales": self.scales,
        }
        files.write_json(
            vectorizer.vocabulary.sparkSession, f"{folder}/featurizer.json", metadata
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Featurizer":
        saved = files.read_json(spark, f"{folder}/featurizer.json")
        vectorizer = Vectorizer(
            spark.read.parquet(f"{folder}/vocabulary"),
            saved["text_col"],
            saved["blocks"],
        )
        terms = TermSpace(vectorizer, saved["n_terms"], saved["weightings"])
        values = np.array(saved["singular_values"])
        loadings = Loadings.from_table(
            spark.read.parquet(f"{folder}/components"), (terms.n_columns, len(values))
        )
        lemma_forms = (
            spark.read.parquet(f"{folder}/lemma_forms")
            if saved["has_lemma_forms"]
            else None
        )
        return cls(
            terms,
            Components(values, loadings),
            saved["preprocessing_mode"],
            saved["scales"],
            lemma_forms,
        )


@dataclass(frozen=True)
class SpamModel:
    featurizer: Featurizer
    classifier: Classifier

    @cached_property
    def _scorer(self) -> tuple[Featurizer, Classifier]:
        """Return the featurizer and classifier to use for scoring.

        A linear model only needs the projection onto its coefficients. Multiplying them into the loadings leaves
        one weight per term, so a vocabulary hundreds of times larger can be broadcast, avoiding the tail join.
        """
        featurizer = self.featurizer
        loadings = self.featurizer.components.directions
        if loadings.tail is None or not isinstance(self.classifier, LinearModel):
            return featurizer, self.classifier
        latent_coef, signal_coef = np.split(
            self.classifier.coefficients, [loadings.width]
        )
        term_weights = loadings.times(latent_coef[:, None])
        term_weights_df = materialize(term_weights.to_table())
        term_weights.release()
        fused = Components(
            np.ones(1),
            Loadings.from_table(term_weights_df, (featurizer.terms.n_columns, 1)),
        )
        return replace(featurizer, components=fused), replace(
            self.classifier, coefficients=np.append(1, signal_coef)
        )

    def score(self, messages: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace `text` with `score` and `prediction`. Each message is scored independently."""
        featurizer, classifier = self._scorer
        return add_scores(featurizer.transform(messages, keys), classifier)

    def release(self) -> None:
        """Release the broadcasts until their next use. Materialize or write any scores before calling this."""
        self.featurizer.release()
        if scorer := self.__dict__.pop("_scorer", None):
            scorer[0].release()

    def save(
        self, spark: SparkSession, path: str, featurizer_folder: str | None = None
    ) -> None:
        """Publish the model to `path`. The previous version remains loadable until the write completes.

        If `featurizer_folder` is given, the model references it instead of writing a copy. It must already contain
        this featurizer, or a version with more components.
        """
        with files.publishing(spark, path) as folder:
            if featurizer_folder is None:
                self.featurizer.write(folder)
            rel_path = posixpath.relpath(
                *(
                    files.qualify_path(spark, p)
                    for p in (featurizer_folder or folder, folder)
                )
            )
            inputs = {
                "featurizer": rel_path,
                "n_components": self.featurizer.components.directions.width,
            }
            document = {
                "kind": type(self.classifier).__name__,
                **inputs,
                **self.classifier.to_json(),
            }
            files.write_text(spark, f"{folder}/classifier.json", json.dumps(document))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpamModel":
        folder = files.current_version(spark, path)
        document = files.read_json(spark, f"{folder}/classifier.json")
        featurizer = Featurizer.read(
            spark,
            files.qualify_path(spark, f"{folder}/{document.get('featurizer', '.')}"),
        )
        featurizer = featurizer.narrowed(
            document.get("n_components", featurizer.n_features)
        )
        return cls(featurizer, _CLASSIFIERS[document["kind"]].from_json(document))
