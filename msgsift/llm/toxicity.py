"""Toxicity scoring using the log-likelihood ratio of two Kneser-Ney bigram models (toxic vs. ordinary documents).

Each model discounts its bigram counts and backs off to its own continuation counts, then to the continuation counts
pooled across both classes. A term unseen in one class therefore still has a nonzero probability there, and a term
that is rare in both contributes little. A document's evidence is its per-word log-likelihood ratio, which Platt
scaling converts to a score.

Every word and bigram of every labelled text is counted, and the model is stored as tables with no size limit. With
raw counts, sampling noise would dominate the few informative terms. Each per-class bigram count is therefore shrunk
towards that class's share of the pooled count. Shrinkage decreases as confidence grows that the classes differ in
their use of the bigram or of its last word. As a result, a rare insult gains weight with each text that contains it,
and a phrase can have a high weight even if each of its words is harmless.
"""

import math
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsift.llm.bigrams import (
    BORDER,
    bigram_term,
    count_terms,
    pack_weights,
    sum_weights,
    word_term,
)
from msgsift.llm.frames import (
    broadcast_if_small,
    document_key,
    broadcast_or_salted_join,
    text_or_empty,
    unique_column_name,
)
from msgsift.memory import release_transfer_memory
from msgsift.models.matrices import sigmoid
from msgsift.operators.joins import (
    fits_broadcast,
    join_by_frequency,
    join_by_frequency_in_parts,
)
from msgsift.runtime import (
    job_settings,
    materialize,
    materialize_columns,
    partition_count,
    scratch,
)
from msgsift.sources import files
from msgsift.sources.tables import create_local_df

THRESHOLD = 0.5
CLASSES = ("ordinary", "toxic")
_UNKNOWN = "<unknown>"
# Platt scaling is fitted to a histogram of rounded evidence, so the number of bins does not grow with the corpus.
_EVIDENCE_DIGITS = 3
# Minimum texts per class for 2-fold cross-validation. Below this, single-fold models poorly approximate the full ones.
_TEXTS_TO_HALVE = 100
# Fold indices in each training subset. A text's fold index is the parity of its hash.
_FOLDS = {"even": (0,), "odd": (1,), "all": (0, 1)}
# Weights are stored as fixed-point integers.
_FIXED_POINT_SCALE = 1e10
# A query plan broadcasts up to four word tables, and the driver holds several copies of each.
_BROADCAST_BYTES = 12 << 20
# Minimum and maximum bigrams per weight bucket. Each bucket is held by a single task.
_BIGRAMS_PER_BUCKET = (50_000, 1_200_000)
# Texts are scored in batches when the model has more buckets than cores. Each batch frees its shuffle data but
# reshuffles the rare-term weights, so the number of batches is capped.
_MAX_SCORING_PARTS = 4
_JOB_SETTINGS = {
    # Sending a batch of texts or packed rows to Python holds several off-heap copies of it.
    "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20,
    # Vectored reads retain off-heap buffers as large as a row group's texts, and the texts are scanned many times.
    "parquet.hadoop.vectored.io.enabled": "false",
    # The JVM does not JIT-compile longer methods, which whole-stage codegen would produce for the expressions below.
    "spark.sql.codegen.hugeMethodLimit": 8_000,
}


@dataclass(frozen=True)
class ToxicityParams:
    """Hyperparameters of the toxicity model.

    Counts are shrunk halfway when the G statistic for one class using a term at least `min_ratio` times as often as
    the other equals `min_significance`. This is not a hard cutoff, and setting it to 0 disables shrinkage.
    `neutral_words` is added to the text length when normalizing evidence, so that very short texts cannot reach
    extreme scores.
    """

    discount: float = 0.75
    min_significance: float = 15.0
    min_ratio: float = 4.0
    neutral_words: int = 100

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1
            and self.min_ratio >= 1
            and min(self.min_significance, self.neutral_words) >= 0
        ):
            raise ValueError(f"Invalid {self}")


def _count_by_class() -> list[Column]:
    """Return one row-count aggregate per `label` value, aliased to the class name."""
    return [
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(CLASSES)
    ]


def _build_examples(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str
) -> DataFrame:
    """Return deduplicated labelled texts as `document` (a struct of `text_hash` and `label`) and `text`.

    If the labels can be broadcast, only duplicated texts are shuffled and materialized. The rest are read from `docs`.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return materialize_columns(
            df.groupBy("document").agg(F.first("text").alias("text"))
        )

    valid_labels = labels.filter(F.col(label_col).cast("int").isin(0, 1))
    valid_labels = materialize(
        valid_labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
        )
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    document = F.struct(F.xxhash64("text").alias("text_hash"), "label").alias(
        "document"
    )
    if not fits_broadcast(valid_labels):
        return deduplicate(
            texts.join(valid_labels.hint("merge"), "id").select(document, "text")
        )
    labelled = texts.join(F.broadcast(valid_labels), "id").select(document, "text")
    with scratch(docs.sparkSession) as keep:
        duplicate_keys = materialize(
            labelled.groupBy("document")
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        keep(
            deduped := deduplicate(
                labelled.join(
                    broadcast_if_small(duplicate_keys), "document", "left_semi"
                )
            )
        )
    return labelled.join(
        broadcast_if_small(deduped.select("document")), "document", "left_anti"
    ).union(deduped)


def _fold_counts(part: str, metric: str) -> list[Column]:
    """Return the per-class `uses` or `texts` counts, summed over the folds in `_FOLDS[part]`."""
    return [
        sum(F.col(f"{metric}_{2 * fold + label}") for fold in _FOLDS[part])
        for label in range(len(CLASSES))
    ]


def _fold_text_count(part: str) -> Column:
    return sum(_fold_counts(part, "texts"))


def _occurs_in_fold(part: str) -> Column:
    """Return the equivalent of `_fold_text_count(part) > 0` in a form that supports Parquet predicate pushdown."""
    groups = (
        2 * fold + label for fold in _FOLDS[part] for label in range(len(CLASSES))
    )
    return reduce(or_, (F.col(f"texts_{group}") > 0 for group in groups))


def _shrinkage_weight(
    ordinary: Column, toxic: Column, toxic_share: float, params: ToxicityParams
) -> Column:
    """Return the posterior probability that the classes use a term differently, given its document frequencies."""

    def log_likelihood_ratio(share: Column) -> Column:
        toxic_log_ratio = F.ln(share / toxic_share)
        ordinary_log_ratio = F.ln((1 - share) / (1 - toxic_share))
        return toxic * F.zeroifnull(toxic_log_ratio) + ordinary * F.zeroifnull(
            ordinary_log_ratio
        )

    def ratio_to_share(ratio: float) -> Column:
        return F.lit(ratio * toxic_share / (ratio * toxic_share + 1 - toxic_share))

    def max_log_ratio(share: Column) -> Column:
        clamped = F.greatest(share, ratio_to_share(params.min_ratio)), F.least(
            share, ratio_to_share(1 / params.min_ratio)
        )
        return F.greatest(*map(log_likelihood_ratio, clamped))

    prior_odds_against = math.expm1(params.min_significance / 2)
    if not prior_odds_against:
        return F.lit(1.0)
    # Most terms occur in only one class, in which case the logarithms are constants.
    single_class = F.when(toxic == 0, max_log_ratio(F.lit(0.0))).when(
        ordinary == 0, max_log_ratio(F.lit(1.0))
    )
    log_ratio = single_class.otherwise(
        max_log_ratio(F.try_divide(toxic, ordinary + toxic))
    )
    return 1 / (1 + prior_odds_against * F.exp(-log_ratio))


def _with_shrinkage_weights(
    pairs: DataFrame,
    vocabulary: DataFrame,
    shares: dict[str, float],
    params: ToxicityParams,
) -> DataFrame:
    """Add a `<part>_trust` shrinkage weight to the bigram counts for each fold with a toxic share in `shares`."""
    weights = {
        part: _shrinkage_weight(*_fold_counts(part, "texts"), share, params)
        for part, share in shares.items()
    }
    word_weights = (weight.alias(f"{part}_trust") for part, weight in weights.items())
    words = vocabulary.select(
        "word", _fold_text_count("all").alias("texts"), *word_weights
    )
    joined = join_by_frequency(pairs, words, ["word"], "texts", _BROADCAST_BYTES).drop(
        "texts"
    )
    return joined.withColumns(
        {
            f"{part}_trust": F.greatest(f"{part}_trust", weight)
            for part, weight in weights.items()
        }
    )


def _shrink_counts(class_name: str, toxic_share: float) -> tuple[Column, Column]:
    """Return a bigram's shrunk count and soft occurrence indicator for a class. Both are 0 if neither class has it."""
    raw_count = F.col(class_name)
    weight = F.col("trust")
    pooled_weight = (1 - weight) * (
        toxic_share if class_name == "toxic" else 1 - toxic_share
    )
    count = weight * raw_count + pooled_weight * sum(map(F.col, CLASSES))
    seen = weight * F.signum(raw_count) + pooled_weight
    return F.zeroifnull(count), F.zeroifnull(seen)


def _interpolated_probability(
    count: Column,
    seen: Column,
    total: Column,
    n_types: Column,
    backoff: Column,
    discount: float,
) -> Column:
    """Apply one level of absolute discounting. Use the backoff probability alone if this level has no counts."""
    return F.when(
        total > 0, (count - discount * seen + discount * n_types * backoff) / total
    ).otherwise(backoff)


def _build_word_table(
    bigrams: DataFrame, vocabulary: DataFrame, toxic_share: float, discount: float
) -> DataFrame:
    """Compute the continuation probability and the total and distinct successor counts per `word` and class."""
    count, seen = (
        dict(zip(CLASSES, cols))
        for cols in zip(*(_shrink_counts(name, toxic_share) for name in CLASSES))
    )
    word_rows = bigrams.select(
        "word", F.lit(1).alias("shared"), *(seen[name].alias(name) for name in CLASSES)
    )
    context_rows = bigrams.select(
        F.col("context").alias("word"),
        *(count[name].alias(f"{name}_total") for name in CLASSES),
        *(seen[name].alias(f"{name}_kinds") for name in CLASSES),
    )
    special_tokens = create_local_df(
        bigrams.sparkSession, [{"word": BORDER}, {"word": _UNKNOWN}], "word string"
    )
    vocab_rows = vocabulary.select("word", "texts").union(
        special_tokens.withColumn("texts", F.lit(1))
    )
    combined = word_rows.unionByName(
        context_rows, allowMissingColumns=True
    ).unionByName(vocab_rows, allowMissingColumns=True)
    words = materialize_columns(
        combined.groupBy("word").agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]),
            *(F.zeroifnull(F.max(name)).alias(f"{name}_seen") for name in CLASSES),
        )
    )
    sums = words.agg(
        F.sum(F.col("shared") + 1).alias("shared"),
        *(F.struct(F.sum(name), F.sum(f"{name}_seen")).alias(name) for name in CLASSES),
    ).first()
    pooled = (F.col("shared") + 1) / sums["shared"]
    for name in CLASSES:
        continuation = _interpolated_probability(
            F.col(name),
            F.col(f"{name}_seen"),
            *map(F.lit, sums[name]),
            pooled,
            discount,
        )
        words = words.withColumn(f"{name}_continued", continuation).drop(
            name, f"{name}_seen"
        )
    return words.drop("shared")


def _fit_platt_scaling(
    evidence: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite for separable classes."""
    if not (ordinary.any() and toxic.any()):
        return 0.0, math.log((toxic.sum() + 0.5) / (ordinary.sum() + 1))
    bin_counts = ordinary + toxic
    design = np.column_stack([evidence, np.ones(len(evidence))])
    targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + ordinary / (
        ordinary.sum() + 2
    )

    def loss(coefs: np.ndarray) -> float:
        return bin_counts @ np.logaddexp(0, design @ coefs) - targets @ (design @ coefs)

    coefs = np.zeros(2)
    while True:
        scores = sigmoid(design @ coefs)
        hessian = design.T @ (design * (bin_counts * scores * (1 - scores))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (targets - bin_counts * scores))[0]
        next_coefs = min(
            (coefs + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(next_coefs) >= loss(coefs) * (1 - 1e-12):
            return float(coefs[0]), float(coefs[1])
        coefs = next_coefs


@dataclass(frozen=True)
class TermWeights:
    """Per-term log-likelihood ratio weights, materialized in `packs` and relative to the unknown-word weight."""

    packs: tuple[DataFrame, ...]
    n_buckets: int
    unknown_weight: float
    neutral_words: int

    def evidence(self, texts: DataFrame, trained_on: bool = False) -> DataFrame:
        """Compute `evidence` per `document`. Integer sums are order-independent, so identical texts get equal values.

        Set `trained_on` for training texts: terms unique to one text are treated as unseen to approximate new data.
        """
        terms = reduce(DataFrame.union, self.packs)
        terms = terms.filter(F.col("texts") > 1) if trained_on else terms
        totals = sum_weights(texts, terms, self.n_buckets, _BROADCAST_BYTES)
        length = F.col("length")
        log_ratio = F.col("total") / _FIXED_POINT_SCALE + length * self.unknown_weight
        evidence = log_ratio / (length + self.neutral_words)
        return totals.select("document", "length", evidence.alias("evidence"), "copies")

    def evidence_in_parts(self, texts: DataFrame) -> DataFrame:
        """Compute and materialize `evidence`, processing texts in batches for large models to limit shuffle size."""
        spark, results = texts.sparkSession, []
        is_large = self.n_buckets > spark.sparkContext.defaultParallelism
        n_batches = min(self.n_buckets, _MAX_SCORING_PARTS) if is_large else 1
        for i in range(n_batches):
            with scratch(spark) as keep, job_settings(spark, _JOB_SETTINGS):
                results.append(
                    materialize(
                        self.evidence(
                            texts.filter(F.pmod(F.xxhash64("document"), n_batches) == i)
                        )
                    )
                )
                keep(results[-1])
        return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class LanguageModels:
    """Language models for both classes: bigram counts, word statistics and the toxic share of word occurrences."""

    bigrams: DataFrame
    words: DataFrame
    toxic_share: float
    params: ToxicityParams

    def _with_word_in_parts(
        self, pairs: DataFrame, key: str, *stats: str
    ) -> list[DataFrame]:
        """Join both classes' word `stats` on the `key` column. Return the result in parts, frequent words first."""
        stat_cols = (f"{name}_{stat}" for name in CLASSES for stat in stats)
        words = self.words.select(
            F.col("word").alias(key), F.col("texts").alias("_texts"), *stat_cols
        )
        return [
            part.drop("_texts")
            for part in join_by_frequency_in_parts(
                pairs, words, [key], "_texts", _BROADCAST_BYTES
            )
        ]

    def _with_word(self, pairs: DataFrame, key: str, *stats: str) -> DataFrame:
        return reduce(DataFrame.union, self._with_word_in_parts(pairs, key, *stats))

    def _with_words(self, pairs: DataFrame) -> DataFrame:
        return self._with_word(
            self._with_word(pairs, "context", "total", "kinds"), "word", "continued"
        )

    def _probability(self, class_name: str, as_unseen: bool = False) -> Column:
        counts = (
            (F.lit(0), F.lit(0))
            if as_unseen
            else _shrink_counts(class_name, self.toxic_share)
        )
        stat_cols = (
            F.col(f"{class_name}_{stat}") for stat in ("total", "kinds", "continued")
        )
        return _interpolated_probability(*counts, *stat_cols, self.params.discount)

    def _gains(self, bigrams: DataFrame) -> DataFrame:
        """Return each bigram's `term`, `texts` and `gain` (its log ratio minus the log ratio it would have if unseen).

        The context total cancels out, so the input needs only the context's distinct successor counts
        (`<class>_kinds`), and the join carries two values per bigram.
        """
        discount = self.params.discount
        lifts = []
        gains = {}
        for name in CLASSES:
            count, seen = _shrink_counts(name, self.toxic_share)
            lifts.append(
                F.try_divide(count / discount - seen, f"{name}_kinds").alias(name)
            )
            gains[name] = F.zeroifnull(
                F.log1p(F.col(name) / F.col(f"{name}_continued"))
            )
        with_lifts = bigrams.select("word", bigram_term(), "texts", *lifts)
        return self._with_word(with_lifts, "word", "continued").withColumn(
            "gain", gains["toxic"] - gains["ordinary"]
        )

    def with_probabilities(self, pairs: DataFrame) -> DataFrame:
        """Add P(`word` | `context`) for each class, in a column named after the class."""
        joined = self._with_words(
            broadcast_or_salted_join(
                pairs,
                self.bigrams,
                ["context", "word"],
                F.struct(*pairs.columns),
                "left",
            )
        )
        return joined.select(
            *pairs.columns, *(self._probability(name).alias(name) for name in CLASSES)
        )

    @cached_property
    def weights(self) -> TermWeights:
        """The hash (`term`), `weight` and document frequency (`texts`) of each word and bigram.

        An unseen bigram's log ratio is the sum of a context component and a word component, and each token of a text
        appears once in each position. A word's weight is therefore the sum of both components minus those of an
        unknown word, and a bigram's weight is its gain over being unseen. Scoring then needs one join instead of three.
        """

        def to_fixed_point(weight: Column) -> Column:
            return F.rint(weight * _FIXED_POINT_SCALE).cast("bigint").alias("weight")

        unseen_log_ratio = F.ln(
            self._probability("toxic", as_unseen=True)
            / self._probability("ordinary", as_unseen=True)
        )
        unknown_weight = (
            self.words.filter(F.col("word") == _UNKNOWN)
            .select(unseen_log_ratio)
            .collect()[0][0]
        )
        frequent, *rare = (
            self._gains(part).select("term", to_fixed_point(F.col("gain")), "texts")
            for part in self._with_word_in_parts(self.bigrams, "context", "kinds")
        )
        words = self.words.select(
            word_term(), to_fixed_point(unseen_log_ratio - unknown_weight), "texts"
        )
        n_buckets = partition_count(
            words.sparkSession, self.bigrams.count(), *_BIGRAMS_PER_BUCKET
        )
        # Process rare contexts first because they have the largest shuffle and the smallest output.
        with job_settings(words.sparkSession, _JOB_SETTINGS):
            packs = tuple(
                materialize(pack_weights(part, n_buckets))
                for part in (*rare, frequent.union(words))
            )
        # Executors retain these joins' broadcasts until they are garbage collected on the driver.
        release_transfer_memory(words.sparkSession, _BROADCAST_BYTES)
        return TermWeights(packs, n_buckets, unknown_weight, self.params.neutral_words)


@dataclass(frozen=True)
class _Counts:
    """Unigram (`vocabulary`) and bigram (`pairs`) counts, computed once for all folds in `toxic_shares`."""

    vocabulary: DataFrame
    pairs: DataFrame
    toxic_shares: dict[str, float]
    params: ToxicityParams

    @classmethod
    def of(cls, examples: DataFrame, params: ToxicityParams) -> "_Counts":
        group = 2 * F.pmod("document.text_hash", 2) + F.col("document.label")
        with scratch(examples.sparkSession) as keep:
            counts = count_terms(examples, group, 2 * len(CLASSES))
            keep(
                vocabulary := materialize_columns(
                    counts.filter(F.isnull("context")).drop("context")
                )
            )
            totals = (
                F.array(*map(F.sum, _fold_counts(part, "texts"))).alias(part)
                for part in _FOLDS
            )
            # Every text contains the boundary token, so its document frequency equals the class size.
            min_class_size = F.max(
                F.when(F.col("word") == BORDER, F.least(*_fold_counts("all", "texts")))
            )
            sums = vocabulary.agg(F.zeroifnull(min_class_size), *totals).first()
            shares = {}
            for part in _FOLDS if sums[0] >= _TEXTS_TO_HALVE else ["all"]:
                ordinary, toxic = (total or 0 for total in sums[part])
                shares[part] = (toxic + 1) / (ordinary + toxic + 2)
            pairs = materialize_columns(
                _with_shrinkage_weights(
                    counts.filter(F.isnotnull("context")), vocabulary, shares, params
                )
            )
            keep(pairs)
        return cls(vocabulary, pairs, shares, params)

    def bigrams(self, part: str, *required_folds: str) -> DataFrame:
        """Return a fold's bigrams with per-class counts, shrinkage weight (`trust`) and document frequency (`texts`)."""
        class_counts = (
            count.alias(name)
            for count, name in zip(_fold_counts(part, "uses"), CLASSES)
        )
        pairs = reduce(
            DataFrame.where, map(_occurs_in_fold, (part, *required_folds)), self.pairs
        )
        shrinkage_weight = F.col(f"{part}_trust").alias("trust")
        return pairs.select(
            "context",
            "word",
            *class_counts,
            shrinkage_weight,
            _fold_text_count(part).alias("texts"),
        )

    def models(self, part: str) -> LanguageModels:
        vocabulary = self.vocabulary.withColumn("texts", _fold_text_count(part)).filter(
            F.col("texts") > 0
        )
        bigrams = self.bigrams(part)
        toxic_share = self.toxic_shares[part]
        words = _build_word_table(
            bigrams, vocabulary, toxic_share, self.params.discount
        )
        return LanguageModels(bigrams, words, toxic_share, self.params)


def _evidence_histogram(
    examples: DataFrame, counts: _Counts, train_fold: str, eval_fold: str
) -> pa.Table:
    """Count `eval_fold` examples per class and evidence bin (`step`), using models trained on `train_fold`.

    Only bigrams that also occur in `eval_fold` are looked up, so no weights are computed for the rest.
    """
    with scratch(examples.sparkSession):
        weights = replace(
            counts.models(train_fold), bigrams=counts.bigrams(train_fold, eval_fold)
        ).weights
        texts = examples.filter(
            F.pmod("document.text_hash", 2).isin(*_FOLDS[eval_fold])
        )
        evidence = weights.evidence(texts, trained_on=train_fold == eval_fold)
        binned = evidence.select(
            "document.label", F.round("evidence", _EVIDENCE_DIGITS).alias("step")
        )
        return materialize(binned.groupBy("step").agg(*_count_by_class())).toArrow()


def _out_of_fold_histogram(examples: DataFrame, counts: _Counts) -> pa.Table:
    """Compute `_evidence_histogram` over all examples.

    Models are overconfident on their training data, so given enough examples, each fold is scored by the other's models.
    """
    if "even" not in counts.toxic_shares:
        return _evidence_histogram(examples, counts, "all", "all")
    merged = pa.concat_tables(
        _evidence_histogram(examples, counts, *folds)
        for folds in (("even", "odd"), ("odd", "even"))
    )
    return (
        merged.group_by("step")
        .aggregate([(name, "sum") for name in CLASSES])
        .rename_columns(merged.column_names)
    )


@dataclass(frozen=True)
class ToxicityScorer:
    """The inference-only component of a `ToxicityModel`."""

    weights: TermWeights
    slope: float
    intercept: float

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, **options) -> "ToxicityScorer":
        """Run `ToxicityModel.fit` for a model that won't be saved, deleting its examples and counts from disk eagerly."""
        with scratch(docs.sparkSession) as keep:
            scorer = ToxicityModel.fit(docs, labels, **options).scorer
            for pack in scorer.weights.packs:
                keep(pack)
        return scorer

    def _scores(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        texts = docs.select(
            document_key(id_col, text_col).alias("document"),
            text_or_empty(text_col).alias("text"),
        )
        score = 1 / (1 + F.exp(-(self.slope * F.col("evidence") + self.intercept)))
        return self.weights.evidence_in_parts(texts).withColumn("score", score)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, `evidence` and a `score` in [0, 1] for every row, including duplicates and null ids.

        Both values depend only on the full text, with null treated as empty. Other columns are ignored, and empty
        input produces empty output.
        """
        row_score = F.explode(F.array_repeat("score", F.col("copies"))).alias("score")
        return self._scores(docs, id_col, text_col).select(
            F.col("document.id").alias(id_col), "evidence", row_score
        )

    def drop_toxic(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with all columns unchanged."""
        key = unique_column_name(docs, "_document")
        rejected = self._scores(docs, id_col, text_col).filter(
            F.col("score") >= threshold
        )
        rejected = broadcast_if_small(
            materialize(rejected.select(F.col("document").alias(key)))
        )
        return (
            docs.withColumn(key, document_key(id_col, text_col))
            .join(rejected, key, "left_anti")
            .drop(key)
        )


@dataclass(frozen=True)
class ToxicityModel:
    models: LanguageModels
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        params: ToxicityParams = ToxicityParams(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> "ToxicityModel":
        """Train on documents labelled 0 or 1, deduplicated by text and label.

        Null ids and other labels are ignored. If either class is missing, all texts get the same score, which
        reaches the threshold only if there are toxic examples. `docs` is scanned several times.
        """
        with job_settings(docs.sparkSession, _JOB_SETTINGS):
            examples = _build_examples(docs, labels, id_col, text_col, label_col)
            counts = _Counts.of(examples, params)
            histogram = _out_of_fold_histogram(examples, counts).sort_by("step")
            models = counts.models("all")
        return cls(
            models,
            *_fit_platt_scaling(*(column.to_numpy() for column in histogram.columns)),
        )

    @property
    def scorer(self) -> ToxicityScorer:
        return ToxicityScorer(self.models.weights, self.slope, self.intercept)

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """See `ToxicityScorer.score`."""
        return self.scorer.score(docs, id_col, text_col)

    def drop_toxic(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """See `ToxicityScorer.drop_toxic`."""
        return self.scorer.drop_toxic(docs, threshold, id_col, text_col)

    def save(self, path: str) -> None:
        """Save the model to `path`. Any previous version remains loadable until the write completes."""
        spark = self.models.words.sparkSession
        with files.publishing(spark, path) as model_dir:
            self.models.bigrams.write.parquet(f"{model_dir}/bigrams")
            self.models.words.write.parquet(f"{model_dir}/words")
            metadata = {
                "params": asdict(self.models.params),
                "slope": self.slope,
                "intercept": self.intercept,
            }
            files.write_json(
                spark,
                f"{model_dir}/model.json",
                metadata | {"toxic_share": self.models.toxic_share},
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        model_dir = files.current_version(spark, path)
        metadata = files.read_json(spark, f"{model_dir}/model.json")
        tables = (
            spark.read.parquet(f"{model_dir}/{name}") for name in ("bigrams", "words")
        )
        models = LanguageModels(
            *tables, metadata["toxic_share"], ToxicityParams(**metadata["params"])
        )
        return cls(models, metadata["slope"], metadata["intercept"])
