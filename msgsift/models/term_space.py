"""The feature space of a model's term matrix: a vocabulary ranked by document frequency, with one or two weightings."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.operators.ordering import number_rows
from msgsift.operators.vectorize import (
    MIN_DOCUMENTS,
    WORD_AND_CHAR,
    Vectorizer,
    document_frequencies,
    with_idf,
)
from msgsift.runtime import partition_count, resize_partitions

# Avoid small partitions: each partition of a term matrix emits one partial sum per term on every pass.
_MIN_PARTITION_ROWS = 2_500
_MAX_PARTITION_ROWS = 500_000
_ALL_WEIGHTINGS = ("count", "tfidf")


def sized_for_passes(df: DataFrame, min_rows: int = _MIN_PARTITION_ROWS) -> DataFrame:
    """Resize the partitions of materialized documents for iterative passes over their term vectors."""
    return resize_partitions(
        df, partition_count(df.sparkSession, df.count(), min_rows, _MAX_PARTITION_ROWS)
    )


@dataclass(frozen=True)
class TermSpace:
    vectorizer: Vectorizer
    n_terms: int
    weightings: Sequence[str] = ("tfidf",)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_col: str = "clean_ph",
        blocks: Sequence[str] = WORD_AND_CHAR,
        min_documents: int = MIN_DOCUMENTS,
        stop_words: DataFrame | None = None,
        n_documents: int | None = None,
    ) -> "TermSpace":
        frequencies = document_frequencies(
            documents, text_col, blocks, min_documents, stop_words
        )
        vocabulary, n_terms = number_rows(
            frequencies, [F.desc("df"), "block", "term"], "position"
        )
        return cls(
            Vectorizer(
                with_idf(vocabulary, n_documents or documents.count()), text_col, blocks
            ),
            n_terms,
        )

    @property
    def n_columns(self) -> int:
        return self.n_terms * len(self.weightings)

    def rows(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replace the text column with its sparse term vector, stored as `indices` and `weights`."""
        return self.weigh(self.vectorizer.vectors(documents, keys))

    def slim_vectors(
        self,
        documents: DataFrame,
        keys: Sequence[str],
        weightings: Collection[str] = (),
    ) -> DataFrame:
        """Build compact vectors to cache for `weigh`.

        Keeps only `weightings` (this space's by default) and downcasts the indices to int when they fit.
        """
        unused_weightings = set(_ALL_WEIGHTINGS).difference(
            weightings or self.weightings
        )
        vectors = self.vectorizer.vectors(documents, keys).drop(*unused_weightings)
        fits_int = self.n_terms * len(_ALL_WEIGHTINGS) < 2**31
        return (
            vectors.withColumn("indices", F.col("indices").cast("array<int>"))
            if fits_int
            else vectors
        )

    def weigh(self, vectors: DataFrame) -> DataFrame:
        """Select this space's weightings from the vectorizer output, interleaved so frequent terms keep low indices."""
        stride = len(self.weightings)

        def interleave_indices(offset: int) -> Column:
            return F.transform("indices", lambda index: index * stride + offset)

        if stride == 1:
            vector_cols = {"weights": F.col(self.weightings[0])}
        else:
            vector_cols = {
                "indices": F.concat(*map(interleave_indices, range(stride))),
                "weights": F.concat(*self.weightings),
            }
        return vectors.withColumns(vector_cols).drop(*_ALL_WEIGHTINGS)
