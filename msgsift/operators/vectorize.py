"""Vocabularies, term counts, TF-IDF weights and sparse term vectors.

A vocabulary is a DataFrame, never a driver-side list, and has no size limit. Documents are scanned more than once
and vocabulary sizes are computed before joining, so materialize both.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from msgsift.config import VECTORIZER_MODES, validate_choices
from msgsift.functions.arrow import split_batch
from msgsift.functions.cleaning import or_empty
from msgsift.functions.terms import ANALYZERS, piece_ngrams, pieces
from msgsift.memory import release_transfer_memory
from msgsift.operators.joins import join_rare, split_by_frequency
from msgsift.operators.ordering import number_rows
from msgsift.operators.sketches import (
    aggregate_in_two_levels,
    distinct_sketch,
    row_count,
)
from msgsift.runtime import materialize, explode_partition_count

WORD_AND_CHAR = ("word", "char")
MIN_DOCUMENTS = 2

# The weighting schemes that each vectorizer mode concatenates.
WEIGHTINGS = {
    "tfidf_word_char": ("tfidf",),
    "count_word_char": ("count",),
    "tfidf_plus_count": ("tfidf", "count"),
}
# Approximate number of characters a task extracts terms from at a time.
_MAX_CHARS_PER_BATCH = 500_000


def term_occurrences(
    documents: DataFrame, keys: Sequence[str], text_col: str, blocks: Sequence[str]
) -> DataFrame:
    """Return one `keys, block, term` row per term occurrence."""
    terms = F.coalesce(
        *(
            F.when(F.col("block") == block, ANALYZERS[block](text_col))
            for block in blocks
        )
    )
    per_block = documents.select(
        *keys, text_col, F.explode(F.lit(list(blocks))).alias("block")
    )
    return per_block.select(*keys, "block", F.explode(terms).alias("term"))


class _Occurrences(NamedTuple):
    """A batch's distinct `terms` for one block, with each occurrence's row index (`rows`) and term index (`places`)."""

    terms: pa.Array
    rows: np.ndarray
    places: np.ndarray


def _tokens(text_col: str, blocks: Sequence[str]) -> Column:
    """Build the input struct for `_iter_batch_occurrences`, with pieces instead of their many character n-grams."""
    token_cols = (
        (pieces if block == "char" else ANALYZERS[block])(text_col).alias(block)
        for block in blocks
    )
    return F.struct(F.length(or_empty(text_col)).alias("length"), *token_cols).alias(
        "_tokens"
    )


def _parent_row_indices(list_array: pa.Array) -> np.ndarray:
    """Return the parent row index of each element of a flattened list column."""
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0)
    )


def _extract_occurrences(block: str, tokens: pa.Array) -> _Occurrences:
    rows = _parent_row_indices(tokens)
    encoded = tokens.flatten().dictionary_encode()
    if block != "char":
        return _Occurrences(encoded.dictionary, rows, encoded.indices.to_numpy())
    # Pieces repeat often, so generate n-grams once per distinct piece.
    ngrams_per_piece = pa.array(
        map(piece_ngrams, encoded.dictionary.to_pylist()), pa.list_(pa.string())
    )
    ngrams = ngrams_per_piece.flatten().dictionary_encode()
    indices = pa.ListArray.from_arrays(ngrams_per_piece.offsets, ngrams.indices).take(
        encoded.indices
    )
    return _Occurrences(
        ngrams.dictionary,
        np.repeat(rows, indices.value_lengths()),
        indices.flatten().to_numpy(),
    )


def _iter_batch_occurrences(
    batches: Iterator[pa.RecordBatch], blocks: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[_Occurrences]]]:
    """Yield sub-batches of documents with `_tokens` dropped, each with its term occurrences per block."""
    for input_batch in batches:
        for batch in split_batch(
            input_batch,
            input_batch["_tokens"].field("length").to_numpy(),
            _MAX_CHARS_PER_BATCH,
        ):
            tokens = batch["_tokens"]
            yield batch.drop_columns("_tokens"), [
                _extract_occurrences(block, tokens.field(block)) for block in blocks
            ]


def _count_cells(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs in ascending order, with their counts."""
    cells, counts = np.unique(rows << 32 | columns, return_counts=True)
    return cells >> 32, cells & (1 << 32) - 1, counts


def smooth_idf(n_documents: Column, doc_freq: Column) -> Column:
    return F.log((n_documents + 1) / (doc_freq + 1)) + 1


def document_frequencies(
    documents: DataFrame,
    text_col: str,
    blocks: Sequence[str],
    min_documents: int,
    stop_words: DataFrame | None,
) -> DataFrame:
    """Return `block, term, df` for terms in at least `min_documents` documents, excluding any in `stop_words.word`."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_occurrences in _iter_batch_occurrences(batches, blocks):
            for block, occurrences in zip(blocks, block_occurrences):
                doc_freq = np.bincount(
                    _count_cells(occurrences.rows, occurrences.places)[1]
                )
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block, len(doc_freq)),
                        "term": occurrences.terms,
                        "df": doc_freq,
                    }
                )

    counts = documents.select(_tokens(text_col, blocks)).mapInArrow(
        count_doc_freqs, "block string, term string, df bigint"
    )
    terms = (
        counts.groupBy("block", "term")
        .agg(F.sum("df").alias("df"))
        .filter(F.col("df") >= min_documents)
    )
    if stop_words is not None:
        terms = terms.join(
            stop_words.hint("merge"), F.col("term") == F.col("word"), "left_anti"
        )
    return terms


def with_idf(frequencies: DataFrame, n_documents: int) -> DataFrame:
    return frequencies.withColumn(
        "idf", smooth_idf(F.lit(n_documents).cast("bigint"), F.col("df"))
    )


def fit_vocabulary(
    documents: DataFrame,
    text_col: str = "clean_ph",
    blocks: Sequence[str] = WORD_AND_CHAR,
    min_documents: int = MIN_DOCUMENTS,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Compute `document_frequencies` and add each term's `idf`."""
    return with_idf(
        document_frequencies(documents, text_col, blocks, min_documents, stop_words),
        documents.count(),
    )


def index_vocabulary(vocabulary: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Add a zero-based `term_index` within each block, in code point order. Also return the block widths."""
    numbered, _ = number_rows(vocabulary, ["block", "term"], "term_index")
    widths = dict(numbered.groupBy("block").count().collect())
    return (
        numbered.withColumn(
            "term_index", F.col("term_index") - _block_offset(sorted(widths), widths)
        ),
        widths,
    )


def _block_offset(block_order: Sequence[str], widths: dict[str, int]) -> Column:
    """Return the start offset of each row's block when the blocks are concatenated in the given order."""
    offset_col, offset = F.lit(0), 0
    for block in block_order:
        offset_col = F.when(F.col("block") == block, offset).otherwise(offset_col)
        offset += widths.get(block, 0)
    return offset_col


def term_counts(
    documents: DataFrame,
    vocabulary: DataFrame,
    keys: Sequence[str],
    text_col: str = "clean_ph",
    blocks: Sequence[str] = WORD_AND_CHAR,
) -> DataFrame:
    """Return `keys`, `tf` and the vocabulary columns per document and term. Out-of-vocabulary terms are dropped."""
    n_partitions = explode_partition_count(documents)
    join_keys = ["block", "term"]
    partitioned = documents.select(*keys, text_col).repartition(n_partitions, *keys)
    occurrences = term_occurrences(partitioned, keys, text_col, blocks)
    tf = F.count("*").alias("tf")
    frequent, rare = split_by_frequency(vocabulary, "df")
    counts = (
        occurrences.groupBy(*keys, *join_keys)
        .agg(tf)
        .join(F.broadcast(frequent), join_keys)
    )
    if rare is None:
        return counts
    # Repartition the few rare-term rows back by document key to avoid shuffling the many frequent-term rows.
    rare_occurrences = join_rare(occurrences, frequent, rare, join_keys).repartition(
        n_partitions, *keys
    )
    return counts.unionByName(
        rare_occurrences.groupBy(*keys, *vocabulary.columns).agg(tf)
    )


def add_tfidf(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a TF-IDF `weight` to the output of `term_counts`, L2-normalized per document and block."""
    tfidf = F.col("tf") * F.col("idf")
    return counts.withColumn(
        "weight",
        tfidf / F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*keys, "block"))),
    )


def _look_up(terms: pa.Array, vocabulary: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Return each term's index into the matched vocabulary entries (-1 if unmatched), and those entries.

    The hash table is built only on `terms`, the small side.
    """
    matches = pc.index_in(vocabulary["term"], terms)
    indices = np.full(len(terms), -1)
    indices[matches.drop_null().to_numpy()] = np.arange(
        len(matches) - matches.null_count
    )
    return indices, vocabulary["entry"].filter(matches.is_valid()).combine_chunks()


def _vectorize_batch(
    batch: pa.RecordBatch,
    block_occurrences: Sequence[_Occurrences],
    vocabularies: Sequence[pa.Table],
    precision: str,
) -> pa.RecordBatch:
    """Compute term counts and TF-IDF weights for a batch. `vocabularies` holds the frequent terms of each block."""
    parts = []
    for occurrences, vocabulary in zip(block_occurrences, vocabularies):
        indices, entries = _look_up(occurrences.terms, vocabulary)
        indices = indices[occurrences.places]
        parts.append((occurrences.rows[indices >= 0], indices[indices >= 0], entries))
    if "_rare" in batch.column_names:
        entries = batch["_rare"].flatten()
        parts.append(
            (_parent_row_indices(batch["_rare"]), np.arange(len(entries)), entries)
        )
        batch = batch.drop_columns("_rare")
    positions, idf, block_ids = (
        np.concatenate([entries.field(name) for *_, entries in parts])
        for name in ("position", "idf", "block_no")
    )
    positions, first_indices = np.unique(positions, return_index=True)
    rows, term_indices, counts = _count_cells(
        np.concatenate([rows for rows, *_ in parts]),
        np.concatenate(
            [
                np.searchsorted(positions, entries.field("position"))[indices]
                for _, indices, entries in parts
            ]
        ),
    )
    raw_tfidf = counts * idf[first_indices][term_indices]
    row_block_ids = rows * len(vocabularies) + block_ids[first_indices][term_indices]
    tfidf = (
        raw_tfidf
        / np.sqrt(np.bincount(row_block_ids, raw_tfidf * raw_tfidf))[row_block_ids]
    )

    offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
    dtype = {"float": np.float32, "double": np.float64}[precision]
    columns = {
        "indices": positions[term_indices],
        "count": counts.astype(dtype),
        "tfidf": tfidf.astype(dtype),
    }
    for name, values in columns.items():
        batch = batch.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return batch


class Vectorizer:
    """Converts texts to sparse vectors, given a vocabulary that has a `position` for each term.

    Frequent terms are broadcast and looked up in Arrow batches, which avoids exploding every document into
    hundreds of rows only to aggregate them again. Terms beyond the broadcast budget are resolved with a join.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        text_col: str = "clean_ph",
        blocks: Sequence[str] = WORD_AND_CHAR,
    ):
        self.vocabulary = vocabulary
        self.text_col = text_col
        self.blocks = list(blocks)
        block_no = F.array_position(F.lit(self.blocks), F.col("block")) - 1
        entries = vocabulary.withColumn(
            "entry", F.struct("position", "idf", block_no.alias("block_no"))
        )
        self._frequent, self._rare = split_by_frequency(entries, "df")

    @cached_property
    def _shared(self) -> Broadcast:
        spark = self.vocabulary.sparkSession
        vocabularies = []
        for block in self.blocks:
            terms = self._frequent.filter(F.col("block") == block).select(
                "term", "entry"
            )
            vocabularies.append(terms.toArrow().combine_chunks())
        release_transfer_memory(spark, sum(table.nbytes for table in vocabularies))
        return spark.sparkContext.broadcast(vocabularies)

    def release(self) -> None:
        """Destroy the broadcast, which is rebuilt on next use. Existing vector DataFrames can no longer be computed."""
        if broadcast_vocab := self.__dict__.pop("_shared", None):
            broadcast_vocab.destroy()

    def vectors(
        self, documents: DataFrame, keys: Sequence[str], precision: str = "float"
    ) -> DataFrame:
        """Replace the text column with ascending `indices` and their `count` and `tfidf` values as float or double."""
        vector_schema = StructType.fromDDL(
            f"indices array<bigint>, count array<{precision}>, tfidf array<{precision}>"
        )
        schema = StructType([*documents.drop(self.text_col).schema, *vector_schema])
        broadcast_vocab = self._shared
        blocks = self.blocks

        def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, block_occurrences in _iter_batch_occurrences(batches, blocks):
                yield _vectorize_batch(
                    batch, block_occurrences, broadcast_vocab.value, precision
                )

        if self._rare is not None:
            documents = self._with_rare_entries(materialize(documents), keys)
        return (
            documents.select("*", _tokens(self.text_col, blocks))
            .drop(self.text_col)
            .mapInArrow(vectorize, schema)
        )

    def _with_rare_entries(
        self, materialized: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add each document's rare vocabulary entries as `_rare`.

        The partition count is preserved because each partition adds overhead to every training pass.
        """
        broadcast_vocab = self._shared
        blocks = self.blocks
        n_partitions = max(1, materialized.rdd.getNumPartitions())

        def find_unmatched_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, block_occurrences in _iter_batch_occurrences(batches, blocks):
                for block, occurrences, vocabulary in zip(
                    blocks, block_occurrences, broadcast_vocab.value
                ):
                    misses = np.flatnonzero(
                        (_look_up(occurrences.terms, vocabulary)[0] < 0)[
                            occurrences.places
                        ]
                    )
                    key_batch = batch.take(occurrences.rows[misses]).append_column(
                        "block", pa.repeat(block, len(misses))
                    )
                    yield key_batch.append_column(
                        "term", occurrences.terms.take(occurrences.places[misses])
                    )

        schema = StructType(
            [
                *materialized.select(*keys).schema,
                *StructType.fromDDL("block string, term string"),
            ]
        )
        unmatched = materialized.select(
            *keys, _tokens(self.text_col, blocks)
        ).mapInArrow(find_unmatched_terms, schema)
        rare = unmatched.join(self._rare.hint("merge"), ["block", "term"]).repartition(
            n_partitions, *keys
        )
        rare_entries = rare.groupBy(*keys).agg(F.collect_list("entry").alias("_rare"))
        documents = materialized.repartition(n_partitions, *keys)
        return documents.join(rare_entries.hint("merge"), list(keys), "left").select(
            *materialized.columns, "_rare"
        )


def mode_vectors(
    documents: DataFrame,
    vocabulary: DataFrame,
    keys: Sequence[str],
    modes: Sequence[str] = VECTORIZER_MODES,
) -> DataFrame:
    """Return `n_features, indices, weights` per document and `vectorizer_mode`, word terms before character terms."""
    validate_choices("vectorizer mode", modes, VECTORIZER_MODES)
    indexed, widths = index_vocabulary(vocabulary)
    positioned = indexed.withColumn(
        "position", F.col("term_index") + _block_offset(WORD_AND_CHAR, widths)
    )
    vocab_size = sum(widths.values())

    def shift_indices(offset: int) -> Column:
        return (
            F.transform("indices", lambda index: index + offset)
            if offset
            else F.col("indices")
        )

    mode_structs = [
        F.struct(
            F.lit(mode).alias("vectorizer_mode"),
            F.lit(vocab_size * len(WEIGHTINGS[mode]))
            .cast("bigint")
            .alias("n_features"),
            F.concat(
                *(shift_indices(vocab_size * i) for i in range(len(WEIGHTINGS[mode])))
            ).alias("indices"),
            F.concat(*WEIGHTINGS[mode]).alias("weights"),
        )
        for mode in modes
    ]
    return (
        Vectorizer(positioned)
        .vectors(documents, keys, "double")
        .select(*keys, F.inline(F.array(*mode_structs)))
    )


def approx_distinct_counts(cleaned: DataFrame) -> DataFrame:
    """Estimate the distinct counts of raw texts, cleaned texts, word terms and character terms in one pass."""
    measures = {
        "raw_texts": F.array(or_empty("text")),
        "clean_texts": F.array("clean_ph"),
        **{f"{block}_terms": ANALYZERS[block]("clean_ph") for block in WORD_AND_CHAR},
    }
    measure_values = F.coalesce(
        *(F.when(F.col("measure") == name, array) for name, array in measures.items())
    )
    per_measure = cleaned.withColumn("measure", F.explode(F.lit(list(measures))))
    occurrences = per_measure.select(
        "measure", F.explode(measure_values).alias("value")
    )
    aggregates = {"n_values": row_count(), "sketch": distinct_sketch("value")}
    sketches = aggregate_in_two_levels(occurrences, "measure", aggregates)
    estimates = sketches.withColumn("n_distinct", F.hll_sketch_estimate("sketch"))

    def get_measure_count(measure: str, column: str) -> Column:
        return F.zeroifnull(
            F.max(F.when(F.col("measure") == measure, F.col(column)))
        ).alias(column)

    # A measure with no values has no group above, but still gets an output row.
    n_documents = get_measure_count("raw_texts", "n_values").alias("n_documents")
    rows = [
        F.struct(
            F.lit(name).alias("measure"),
            n_documents,
            get_measure_count(name, "n_distinct"),
        )
        for name in measures
    ]
    return estimates.agg(F.array(*rows).alias("lines")).select(F.inline("lines"))
