"""Count the unigrams and bigrams in texts, and sum their weights per text.

One row per occurrence would be many times larger than the texts. Instead, tasks count and look up terms in Arrow
batches, and Spark shuffles only packed partial counts and the hashes of terms that are too rare to broadcast.
"""

from collections.abc import Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from msgsift.functions.arrow import split_batch
from msgsift.llm.frames import text_or_empty
from msgsift.llm.word_cache import flatten
from msgsift.llm.workers import map_batches, release_memory
from msgsift.models.matrices import splitmix64
from msgsift.operators.joins import split_by_frequency
from msgsift.runtime import (
    arrow_batches_of,
    materialize,
    partition_count,
    scratch_broadcast,
)

BORDER = "<border>"
# The low bits of weights are summed separately to avoid overflow.
_COUNT_LOW_BITS = 20
_BYTES_PER_SLICE = 5 << 20
_BATCHES_PER_PACK = 32
_COUNTS_PER_BATCH = 20_000
# Minimum and maximum bytes of text per bucket of counts. Each bucket is held in memory by a single task.
_TEXT_BYTES_PER_BUCKET = (256 << 10, 6 << 20)
_ASCII_TO_WORDS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Spark's `xxhash64` starts with seed 42 and uses the hash of each argument as the seed for the next.
_WORD_SEED, _CONTEXT_MARK = 42, "context"
_CONTEXT_SEED = xxh64_intdigest(_CONTEXT_MARK.encode(), _WORD_SEED)


def word_term() -> Column:
    return F.xxhash64("word").alias("term")


def bigram_term() -> Column:
    return (
        F.xxhash64("word")
        .bitwiseXOR(F.xxhash64(F.lit(_CONTEXT_MARK), "context"))
        .alias("term")
    )


def _spaced_words() -> Column:
    """Apply the Unicode-dependent part of `tokenize_words`. ASCII is left to Python workers, which is much faster."""
    text = text_or_empty("text")
    is_ascii = (F.octet_length(text) == F.length(text)) & F.is_valid_utf8(text)
    normalized = F.regexp_replace(F.lower(text), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    return F.when(is_ascii, text).otherwise(normalized).cast("binary").alias("words")


def _hash_words(words: pa.Array, seed: int) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxh64_intdigest(word, seed) for word in word_bytes], np.uint64
    ).view(np.int64)


def _with_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize batches in slices, yielding each slice, its vocabulary, and every token's word id and row index.

    Every text ends with a `BORDER` token, so rolling the word ids by one gives each word its context.
    """
    suffix = f" {BORDER}".encode()
    for full_batch in batches:
        for batch in split_batch(
            full_batch,
            pc.binary_length(full_batch["words"]).to_numpy(),
            _BYTES_PER_SLICE,
        ):
            normalized = (
                (text.translate(_ASCII_TO_WORDS) + suffix).lstrip()
                for text in batch["words"].to_pylist()
            )
            tokens = pc.ascii_split_whitespace(
                pa.array(normalized, pa.binary()).view(pa.string())
            )
            encoded = tokens.flatten().dictionary_encode()
            row_ids = np.repeat(np.arange(len(tokens)), tokens.value_lengths())
            del tokens
            yield batch, encoded.dictionary, encoded.indices.to_numpy(), row_ids


def _count_by_group(
    terms: np.ndarray, row_ids: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate by term and group. Return the terms and a 3-row array of group, occurrence count and document count."""
    shape = int(terms.max()) + 1, int(groups.max()) + 1, len(groups)
    flat_indices = np.sort(
        np.ravel_multi_index((terms, groups[row_ids], row_ids), shape)
    )
    starts = np.flatnonzero(np.diff(flat_indices // len(groups), prepend=-1) > 0)
    doc_counts = np.add.reduceat(
        np.diff(flat_indices, prepend=-1) > 0, starts, dtype=np.int32
    )
    terms, groups = np.divmod(flat_indices[starts] // len(groups), shape[1])
    return terms, np.array(
        [groups, np.diff(starts, append=len(flat_indices)), doc_counts], np.int32
    )


def _compress(data: np.ndarray) -> bytes:
    return data.nbytes.to_bytes(4) + pa.compress(data.tobytes(), "zstd", asbytes=True)


def _decompress(column: pa.ChunkedArray) -> Iterator[bytes]:
    return (
        pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd", asbytes=True)
        for data in column.to_pylist()
    )


def _pack_counts(
    vocab: pa.Array, terms: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack `terms` and their `counts` into one row per hash `bucket`. Each term is serialized as " context word"."""
    word_ids, context_ids = np.divmod(terms, len(vocab))
    hashes = _hash_words(vocab, _WORD_SEED)
    buckets = (
        hashes[word_ids] ^ splitmix64(hashes).view(np.int64)[context_ids]
    ) % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    interleaved_ids = np.column_stack([context_ids[order], word_ids[order]]).ravel()
    term_bytes, offsets = flatten(
        pc.binary_join_element_wise("", vocab, " ").take(interleaved_ids)
    )
    bucket_ranges = list(pairwise([*starts, len(order)]))
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]],
            "terms": [
                _compress(term_bytes[offsets[2 * start] : offsets[2 * end]])
                for start, end in bucket_ranges
            ],
            "counts": [
                _compress(counts.take(order[start:end], axis=1))
                for start, end in bucket_ranges
            ],
        }
    )


def _merge_counts(packed: pa.Table, n_groups: int) -> list:
    """Merge one bucket of partial counts from `_pack_counts` into the output columns of `count_terms`."""
    tokens = pc.split_pattern(
        pa.array([b"".join(_decompress(packed["terms"]))], pa.string()), " "
    )
    encoded = tokens.flatten()[1:].dictionary_encode()
    vocab, (context_ids, word_ids) = (
        encoded.dictionary,
        encoded.indices.to_numpy().reshape(-1, 2).T,
    )
    del tokens
    release_memory()
    terms, bins = np.unique(
        word_ids.astype(np.int64) * len(vocab) + context_ids, return_inverse=True
    )
    count_arrays = [
        np.frombuffer(counts, np.int32).reshape(3, -1)
        for counts in _decompress(packed["counts"])
    ]
    groups, *partials = np.hstack(count_arrays)
    bins += groups * len(terms)
    term_counts, doc_counts = (
        np.bincount(bins, row, n_groups * len(terms)).reshape(n_groups, -1)
        for row in partials
    )
    order = np.lexsort(doc_counts > 0)
    word_ids, context_ids = np.divmod(terms[order], len(vocab))
    vocab = pc.if_else(pc.equal(vocab, ""), None, vocab)
    return [
        vocab.take(context_ids),
        vocab.take(word_ids),
        *(row[order].astype(np.int64) for row in (*term_counts, *doc_counts)),
    ]


def count_terms(texts: DataFrame, group: Column, n_groups: int) -> DataFrame:
    """Count bigrams (`context`, `word`) and unigrams (null `context`) per zero-based `group` of texts.

    `uses_<group>` is the occurrence count, and `texts_<group>` the document frequency. The counts are materialized
    in packed form. Terms are clustered by the groups they occur in, so a Parquet scan for one group skips the rest.
    """
    count_cols = [
        f"{prefix}_{group_id}"
        for prefix in ("uses", "texts")
        for group_id in range(n_groups)
    ]
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = partition_count(texts.sparkSession, n_bytes, *_TEXT_BYTES_PER_BUCKET)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vocab, word_ids, row_ids in _with_words(batches):
            no_context_id = len(vocab)
            vocab = pa.concat_arrays([vocab, pa.array([""])])
            for context_ids in (no_context_id, np.roll(word_ids, 1)):
                terms = word_ids.astype(np.int64) * len(vocab) + context_ids
                yield _pack_counts(
                    vocab,
                    *_count_by_group(terms, row_ids, batch["group"].to_numpy()),
                    n_buckets,
                )

    def merge_bucket(packed: pa.Table) -> pa.Table:
        table = pa.table(
            _merge_counts(packed, n_groups), ["context", "word", *count_cols]
        )
        stream = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(stream, table.schema, options=options) as writer:
            writer.write_table(table, _COUNTS_PER_BATCH)
        return pa.table({"counts": [stream.getvalue().to_pybytes()]})

    def unpack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in chain.from_iterable(batch["counts"] for batch in batches):
            yield from pa.ipc.open_stream(
                counts.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )

    words_df = texts.select(group.cast("bigint").alias("group"), _spaced_words())
    partial_counts = map_batches(
        words_df, count_partition, "bucket bigint, terms binary, counts binary"
    )
    with arrow_batches_of(texts.sparkSession, _BYTES_PER_SLICE):
        totals = materialize(
            partial_counts.groupBy("bucket").applyInArrow(merge_bucket, "counts binary")
        )
    return map_batches(
        totals,
        unpack_counts,
        ", ".join(
            ["context string, word string", *map("{} bigint".format, count_cols)]
        ),
    )


def _pack_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple:
    """Return the distinct keys and, for each column, its values packed into one binary value per key."""
    order = np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))

    def pack_column(column: np.ndarray) -> pa.Array:
        offsets = pa.array(
            column.itemsize * np.append(starts, len(keys)), pa.int32()
        ).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(column[order])]
        )

    return keys[order[starts]], *map(pack_column, columns)


def _unpack_int64(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.int64)


def pack_weights(weights: DataFrame, n_buckets: int) -> DataFrame:
    """Pack `term, weight, texts` rows into binary `terms` and `weights`, grouped by `bucket` and magnitude of `texts`.

    Nearly all weights fit in int32. Those that need int64 are packed into separate rows.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_PACK):
            terms, values, doc_counts = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            group_keys = (
                np.log2(doc_counts).astype(np.int64) * n_buckets + terms % n_buckets
            )
            values32 = values.astype(np.int32)
            for mask, typed_values in (
                (values32 == values, values32),
                (values32 != values, values),
            ):
                if mask.any():
                    keys, *packed = _pack_by_key(
                        group_keys[mask], terms[mask], typed_values[mask]
                    )
                    buckets = (keys % n_buckets).astype(np.int32)
                    magnitudes = 2 ** (keys // n_buckets)
                    yield pa.record_batch(
                        [buckets, magnitudes, *packed],
                        ["bucket", "texts", "terms", "weights"],
                    )

    schema = "bucket int, texts bigint, terms binary, weights binary"
    return map_batches(
        weights.select("term", "weight", "texts"), pack_partition, schema
    )


def _unpack_weights(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = zip(
        packed["weights"].to_pylist(), pc.binary_length(packed["terms"]).to_pylist()
    )
    weights = (
        np.frombuffer(data, f"i{8 * len(data) // n_term_bytes}")
        for data, n_term_bytes in rows
    )
    return _unpack_int64(packed["terms"]), np.concatenate(
        [np.zeros(0, np.int64), *weights]
    )


def _sum_weights_by_term(terms: np.ndarray, weights: np.ndarray) -> pd.Series:
    lookup = pd.Series(weights, terms)
    return lookup if lookup.index.is_unique else lookup.groupby(level=0).sum()


def _sums(
    lookup: pd.Series, indices: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the weights' high and low bits over segments of the given lengths. Index -1 marks a missing term."""
    offsets = np.append(0, np.cumsum(lengths))
    weights = pd.api.extensions.take(
        lookup.to_numpy(), indices, allow_fill=True, fill_value=0
    )
    parts = weights >> _COUNT_LOW_BITS, weights & 2**_COUNT_LOW_BITS - 1
    return tuple(np.diff(np.append(0, part.cumsum())[offsets]) for part in parts)


def _sum_frequent_weights(
    texts: DataFrame, frequent_df: DataFrame, n_buckets: int, has_rare: bool
) -> DataFrame:
    """Emit a row per text with its `length` and weight sums, plus a `length` 0 row per `bucket` of unmatched terms."""
    packed = frequent_df.select("terms", "weights").toArrow()
    broadcast_weights = scratch_broadcast(
        texts.sparkSession, _sum_weights_by_term(*_unpack_weights(packed))
    )
    added_fields = StructType.fromDDL(
        "length bigint, high bigint, low bigint, bucket int, terms binary"
    )
    schema = StructType([texts.schema["document"], *added_fields])

    def look_up_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = broadcast_weights.value
        for batch, vocab, word_ids, row_ids in _with_words(batches):
            doc_ids = batch["document"]
            lengths = np.bincount(row_ids)
            hashes = _hash_words(vocab, _WORD_SEED)
            bigram_hashes = (
                hashes[word_ids]
                ^ _hash_words(vocab, _CONTEXT_SEED)[np.roll(word_ids, 1)]
            )
            word_idx = lookup.index.get_indexer(hashes)[word_ids]
            bigram_idx = lookup.index.get_indexer(bigram_hashes)
            high, low = np.add(
                _sums(lookup, word_idx, lengths), _sums(lookup, bigram_idx, lengths)
            )
            arbitrary_buckets = (low % n_buckets).astype(np.int32)
            yield pa.record_batch(
                [
                    doc_ids,
                    lengths,
                    high,
                    low,
                    arbitrary_buckets,
                    pa.repeat(b"", len(low)),
                ],
                schema.names,
            )
            word_misses = np.flatnonzero(word_idx < 0)
            bigram_misses = np.flatnonzero(bigram_idx < 0)
            if has_rare and len(
                unmatched := np.append(
                    hashes[word_ids[word_misses]], bigram_hashes[bigram_misses]
                )
            ):
                unmatched_row_ids = row_ids[np.append(word_misses, bigram_misses)]
                keys, packed_terms = _pack_by_key(
                    unmatched_row_ids * n_buckets + unmatched % n_buckets, unmatched
                )
                zeros = [np.zeros_like(keys)] * 3
                buckets = (keys % n_buckets).astype(np.int32)
                yield pa.record_batch(
                    [doc_ids.take(keys // n_buckets), *zeros, buckets, packed_terms],
                    schema.names,
                )

    return map_batches(
        texts.select("document", _spaced_words()), look_up_weights, schema
    )


def _add_rare_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash join `_sum_frequent_weights` rows to a bucket's weights, which must come first and are held in memory."""
    build_batches = []
    for batch in batches:
        build_batches.append(batch)
        if batch["weights"].null_count:
            break
    else:
        return
    packed = (
        pa.Table.from_batches(build_batches).select(["terms", "weights"]).drop_null()
    )
    lookup = _sum_weights_by_term(*_unpack_weights(packed))
    del build_batches, packed
    for probe_batch in chain([batch.filter(batch["weights"].is_null())], batches):
        indices = lookup.index.get_indexer(_unpack_int64(probe_batch["terms"]))
        high, low = _sums(
            lookup, indices, pc.binary_length(probe_batch["terms"]).to_numpy() // 8
        )
        sums = {
            "high": probe_batch["high"].to_numpy() + high,
            "low": probe_batch["low"].to_numpy() + low,
        }
        yield pa.record_batch(
            {
                "document": probe_batch["document"],
                "length": probe_batch["length"],
                **sums,
            }
        )


def sum_weights(
    texts: DataFrame, packed_weights: DataFrame, n_buckets: int, broadcast_bytes: int
) -> DataFrame:
    """Return each `document`'s `copies`, `length` in bigrams, and per-copy `total` of stored `pack_weights` weights."""
    frequent_df, rare_df = split_by_frequency(packed_weights, "texts", broadcast_bytes)
    sums = _sum_frequent_weights(
        texts, frequent_df, n_buckets, has_rare=rare_df is not None
    )
    if rare_df is not None:
        union_df = sums.unionByName(rare_df.drop("texts"), allowMissingColumns=True)
        bucketed_df = union_df.repartitionById(
            n_buckets, "bucket"
        ).sortWithinPartitions(F.isnull("weights"))
        sums = map_batches(
            bucketed_df,
            _add_rare_weights,
            union_df.select("document", "length", "high", "low").schema,
        )
    copies = F.count_if(F.col("length") > 0).cast("int")
    total = F.sum("high") / copies * 2**_COUNT_LOW_BITS + F.sum("low") / copies
    return sums.groupBy("document").agg(
        copies.alias("copies"), F.max("length").alias("length"), total.alias("total")
    )
