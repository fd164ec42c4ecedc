"""`pyspark.ml` Pipeline stages for text cleaning, signal features and latent components."""

from dataclasses import replace

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsift.config import DEFAULTS, VECTORIZER_MODES, validate_choices
from msgsift.functions.signals import SIGNALS
from msgsift.models.classifier import Featurizer
from msgsift.models.svd import fit_components
from msgsift.models.term_space import TermSpace, sized_for_passes
from msgsift.operators.features import add_signals
from msgsift.operators.morphology import reduce_words
from msgsift.operators.preprocessing import add_clean_columns
from msgsift.operators.vectorize import WEIGHTINGS
from msgsift.runtime import cached, materialize

_TERM_TEXT = "_term_text"


def _param(name: str, doc: str, converter=TypeConverters.toString) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _BaseStage(HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages whose keyword arguments override the class-level `defaults`."""

    defaults: dict = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)


class MessageCleaner(_BaseStage, Transformer):
    """Adds the `clean` and `clean_ph` columns. For lemmatization, which needs a dictionary table, use `reduce_words`."""

    mode = _param("mode", "'none' or 'stem'")
    defaults = {"inputCol": "text", "mode": "none"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return reduce_words(
            add_clean_columns(dataset, self.getInputCol()),
            [],
            self.getOrDefault("mode"),
        )


class SignalAssembler(_BaseStage, Transformer, HasOutputCol):
    """Assembles the 25 signal features into a vector column."""

    cleanCol = _param("cleanCol", "the cleaned text with placeholders")
    defaults = {"inputCol": "text", "cleanCol": "clean_ph", "outputCol": "signals"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        signals = add_signals(
            dataset, self.getInputCol(), self.getOrDefault("cleanCol")
        )
        return signals.select(
            *dataset.columns,
            array_to_vector(F.array(*SIGNALS)).alias(self.getOutputCol()),
        )


class _LatentStage(_BaseStage, HasOutputCol, HasSeed):
    keyCols = _param(
        "keyCols", "the columns that identify a row", TypeConverters.toListString
    )
    mode = _param("mode", f"one of {', '.join(VECTORIZER_MODES)}")
    k = _param(
        "k",
        "the number of components, or fewer for a small vocabulary",
        TypeConverters.toInt,
    )
    defaults = {
        "inputCol": "clean_ph",
        "outputCol": "latent_terms",
        "keyCols": ["msg_id"],
        "mode": DEFAULTS.vectorizer_mode,
        "k": DEFAULTS.svd_components,
        "seed": DEFAULTS.random_state,
    }


class LatentTerms(_LatentStage, Estimator):
    """Fits a word and character vocabulary and a truncated SVD of the resulting term matrix."""

    def _fit(self, dataset: DataFrame) -> "LatentTermsModel":
        keys = self.getOrDefault("keyCols")
        mode = self.getOrDefault("mode")
        validate_choices("vectorizer mode", [mode], VECTORIZER_MODES)
        documents = sized_for_passes(
            materialize(
                dataset.select(*keys, F.col(self.getInputCol()).alias(_TERM_TEXT))
            )
        )
        term_space = replace(
            TermSpace.fit(documents, _TERM_TEXT), weightings=WEIGHTINGS[mode]
        )
        with cached(term_space.rows(documents, keys)) as vectors:
            components = fit_components(
                vectors,
                keys,
                term_space.n_columns,
                self.getOrDefault("k"),
                self.getSeed(),
            )
        return self._copyValues(LatentTermsModel(Featurizer(term_space, components)))


class _LatentWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.featurizer.write(f"{path}/data")


class _LatentReader(DefaultParamsReader):
    def load(self, path: str) -> "LatentTermsModel":
        model = super().load(path)
        model.featurizer = Featurizer.read(self.sparkSession, f"{path}/data")
        return model


class LatentTermsModel(_LatentStage, Model):
    def __init__(self, featurizer: Featurizer | None = None):
        super().__init__()
        self.featurizer = featurizer

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keys = self.getOrDefault("keyCols")
        vectors = self.featurizer.terms.rows(
            dataset.withColumn(_TERM_TEXT, F.col(self.getInputCol())), keys
        )
        projected = self.featurizer.components.directions.project(vectors, keys)
        return projected.select(
            *dataset.columns, array_to_vector("latent").alias(self.getOutputCol())
        )

    def write(self) -> _LatentWriter:
        return _LatentWriter(self)

    @classmethod
    def read(cls) -> _LatentReader:
        return _LatentReader(cls)
