"""Store a tokenized corpus as files sorted by document ID, with random access to individual documents.

Each task writes one document ID range to a file in the `seekable` format. A Parquet `manifest` lists each file's
ID range and global token offset. Every task attempt uses a unique file name, and only the attempt that Spark
accepts is recorded in the manifest, so partial output from a lost executor is never read.
"""

import json
import os
from collections.abc import Collection, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from msgsift.llm.frames import text_or_empty
from msgsift.llm.seekable import TokenFile, TokenFileWriter
from msgsift.llm.word_cache import TOKEN_ID, WordCache, cut, flatten
from msgsift.llm.workers import (
    SLICE_BYTES,
    create_file,
    open_file,
    cache_per_worker,
    split_batches,
)
from msgsift.operators.ordering import running_sums
from msgsift.runtime import materialize
from msgsift.sources import files

_MANIFEST_SCHEMA = "file_no int, file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
_WORDS_PER_SEQUENCE = 256


def _is_plain_byte_level(description: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with the standard regex and no normalizer, prefix or suffix."""
    pre_tokenizer = description["pre_tokenizer"] or {}
    model = description["model"]
    affixes = (
        pre_tokenizer.get("add_prefix_space"),
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    )
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and model.get("type") == "BPE"
    )
    return bool(is_byte_level) and not description["normalizer"] and not any(affixes)


class TextEncoder:
    """Hugging Face tokenizer wrapper that encodes full texts, using a word cache when the result is identical."""

    def __init__(self, description: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = (
            WordCache(self._encode_words)
            if _is_plain_byte_level(json.loads(description))
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, sequences: list, **options) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(
            sequences, add_special_tokens=False, **options
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in batches, then split the token IDs at word boundaries using cumulative byte lengths."""
        encoded_batches = (
            self._ids([batch], is_pretokenized=True)
            for batch in batched(words, _WORDS_PER_SEQUENCE)
        )
        token_ids = np.concatenate([np.zeros(0, TOKEN_ID), *encoded_batches])
        _, word_offsets = flatten(pa.array(words, pa.large_string()))
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[token_ids]), word_offsets, "right"
        )
        return (
            cut(token_ids, token_offsets * TOKEN_ID.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs for each text. `texts` must not contain nulls."""
        cached_ids = self._cache.encode(texts) if self._cache else None
        bypass_mask = np.full(len(texts), cached_ids is None)
        for added_token in self._added:
            bypass_mask |= pc.match_substring(texts, added_token).to_numpy(
                zero_copy_only=False
            )
        for i, bypass_cache in enumerate(bypass_mask):
            yield (
                self._ids([texts[i].as_py()])
                if bypass_cache
                else np.frombuffer(cached_ids[i].as_py(), TOKEN_ID)
            )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, publish a new version at `path`, and return its manifest.

    Texts are never truncated; null or empty texts encode to just `end_id`. Document IDs are integers, sorted with
    nulls last. Duplicate rows are preserved and other columns are ignored. Empty input produces an empty manifest.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError(f"The end id must fit 32 bits, unlike {end_id}")
    spark = docs.sparkSession
    get_encoder = cache_per_worker(
        spark, Tokenizer.from_file(tokenizer_path).to_str(), TextEncoder
    )
    sort_keys = F.asc_nulls_last("id"), F.xxhash64("text")
    texts_df = docs.select(
        F.col(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )

    with files.publishing(spark, files.qualify_path(spark, path)) as version_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is None:
                return
            task = TaskContext.get()
            file_name = f"tokens-{task.partitionId():06}-{task.taskAttemptId()}.zst"
            with create_file(f"{version_dir}/{file_name}") as stream:
                writer = TokenFileWriter(
                    stream,
                    id_width=2 if max(get_encoder().n_ids, end_id + 1) <= 2**16 else 4,
                )
                for batch in split_batches(chain([first_batch], batches), "text"):
                    for doc_id, token_ids in zip(
                        batch["id"].to_pylist(),
                        get_encoder().encode(batch["text"]),
                        strict=True,
                    ):
                        writer.add(doc_id, np.append(token_ids, end_id))
                writer.finish()
            id_range = min(writer.doc_ids, default=None), max(
                writer.doc_ids, default=None
            )
            file_stats = (
                pa.array([value], pa.int64())
                for value in (*id_range, writer.n_documents, writer.n_tokens)
            )
            columns = [
                pa.array([task.partitionId()], pa.int32()),
                pa.array([file_name]),
                *file_stats,
            ]
            yield pa.record_batch(
                columns, [field.split()[0] for field in _MANIFEST_SCHEMA.split(",")]
            )

        file_stats_df = materialize(
            texts_df.orderBy(*sort_keys).mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        cumulative_df = running_sums(
            file_stats_df.withColumn("corpus", F.lit(0)),
            "corpus",
            F.asc("file_no"),
            ["n_tokens"],
        )
        start_offset = F.col("n_tokens_running") - F.col("n_tokens")
        cumulative_df.select(
            *file_stats_df.columns, start_offset.alias("start")
        ).write.parquet(f"{version_dir}/manifest")
    return spark.read.parquet(f"{version_dir}/manifest")


def _read_documents_at(
    token_file: TokenFile, indices: np.ndarray, start_offset: int
) -> Iterator[pa.RecordBatch]:
    token_counts = np.diff(token_file.starts)
    batch_ids = np.cumsum(token_counts[indices]) * TOKEN_ID.itemsize // SLICE_BYTES
    for batch_indices in np.split(
        indices, np.flatnonzero(np.diff(batch_ids, prepend=-1))
    )[1:]:
        doc_ids = [
            token_file.doc_ids[i] if i < len(token_file.doc_ids) else None
            for i in batch_indices
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": start_offset + token_file.starts[batch_indices],
                "n_tokens": token_counts[batch_indices],
                "token_ids": [token_file[i].tobytes() for i in batch_indices],
            }
        )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and packed `token_ids`.

    If `doc_ids` is given, files are pruned by ID range and only the matching frames are decompressed.
    Unknown IDs are ignored. A frame checksum mismatch raises an error.
    """
    version_dir = files.current_version(spark, files.qualify_path(spark, path))
    requested_ids = None if doc_ids is None else np.fromiter(doc_ids, np.int64)

    def should_read_file(first_id: int | None, last_id: int | None) -> bool:
        return requested_ids is None or (
            first_id is not None
            and ((first_id <= requested_ids) & (requested_ids <= last_id)).any()
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if should_read_file(entry["first_id"], entry["last_id"]):
                with open_file(f"{version_dir}/{entry['file']}") as stream:
                    token_file = TokenFile(stream)
                    indices = (
                        np.arange(len(token_file))
                        if requested_ids is None
                        else np.flatnonzero(np.isin(token_file.doc_ids, requested_ids))
                    )
                    yield from _read_documents_at(token_file, indices, entry["start"])

    manifest_df = spark.read.parquet(f"{version_dir}/manifest")
    partitioned_by_file_df = manifest_df.repartitionById(
        max(1, manifest_df.count()), "file_no"
    )
    return partitioned_by_file_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )
