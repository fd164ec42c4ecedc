"""Allow or block URLs using host and path-prefix rules. URLs are never shuffled, regardless of host skew.

Spark sorts the rules by XXH64 digest and writes them to Arrow files, which each executor fetches once and its workers
memory-map. Even millions of rules therefore use no heap and are held once per machine. A lookup is a binary search
over the digests, followed by a string comparison to rule out hash collisions.

The index has one entry per rule, plus one per host listing the path lengths of its rules. A URL costs one lookup
per label of its host, with further lookups only for domains that have rules.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.llm.frames import lower_ascii, text_or_empty, unique_column_name
from msgsift.llm.workers import create_file
from msgsift.runtime import materialize, resolve_output_dir
from msgsift.sources import files

ALLOW, BLOCK = "allow", "block"
# Target size of an index shard. Each shard is built by one task, and every executor stores all shards on disk.
ARRAY_BYTES = 128 << 20
MAX_INDEX_BYTES = 16 << 30
_SPARK_XXHASH_SEED = 42
_FIXED_BYTES_PER_ENTRY = 32


def search_entries(
    entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> np.ndarray:
    """Return each key's row index in `entries` (sorted by `digest`), or -1. Hash collisions are probed linearly."""
    sorted_digests = entries["digest"].to_numpy()
    rows = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    positions = np.searchsorted(sorted_digests, digests)
    while len(pending):
        digest_matches = (positions < len(sorted_digests)) & (
            sorted_digests.take(positions, mode="clip") == digests[pending]
        )
        pending = pending[digest_matches]
        positions = positions[digest_matches]
        key_matches = pc.equal(
            entries["key"].take(positions), keys.take(pending)
        ).to_numpy(zero_copy_only=False)
        rows[pending[key_matches]] = positions[key_matches]
        pending = pending[~key_matches]
        positions = positions[~key_matches] + 1
    return rows


def _entries(rules: DataFrame) -> DataFrame:
    """Build one index entry per `key`, holding a rule's `verdict`, a host's `path_lengths`, or both."""
    rule_entries = rules.select(F.concat("host", "path").alias("key"), "verdict")
    host_entries = rules.select(
        F.col("host").alias("key"), F.length("path").alias("path_length")
    )
    strictest_verdict = F.max("verdict").alias("verdict")
    combined = rule_entries.unionByName(host_entries, allowMissingColumns=True)
    return combined.groupBy("key").agg(
        strictest_verdict, F.collect_set("path_length").alias("path_lengths")
    )


@dataclass(frozen=True)
class RuleIndex:
    """Hash-partitioned rule index: each shard's file name (None if empty) and the maximum label count of any host."""

    arrays: Sequence[str | None]
    max_labels: int

    @classmethod
    def build(
        cls,
        rules: DataFrame,
        array_bytes: int = ARRAY_BYTES,
        max_bytes: int = MAX_INDEX_BYTES,
    ) -> "RuleIndex":
        """Build an index from a table of `host`, `path` and `verdict`, for use in this Spark application.

        A null path is treated as empty and matches any URL on the host. Block takes precedence among duplicate rules.
        Raises ValueError for a missing host, an unknown verdict or a non-empty path without a leading slash.
        """
        spark = rules.sparkSession
        host = F.col("host")
        path = F.col("path")
        rules = rules.select(
            lower_ascii(text_or_empty("host")),
            text_or_empty("path"),
            text_or_empty("verdict"),
        )
        rules = materialize(rules.toDF("host", "path", "verdict"))
        is_valid = (
            host.rlike(r"\A[^/?#]+\z")
            & path.rlike(r"\A(/|\z)")
            & F.col("verdict").isin(ALLOW, BLOCK)
        )
        invalid_rule, size, max_labels = rules.agg(
            F.min(F.when(~is_valid, F.concat_ws(" ", "verdict", host, path))),
            F.zeroifnull(
                F.sum(
                    2 * (F.octet_length(host) + _FIXED_BYTES_PER_ENTRY)
                    + F.octet_length(path)
                )
            ),
            F.zeroifnull(F.max(F.regexp_count(host, F.lit(r"\.")) + 1)),
        ).first()
        if invalid_rule is not None:
            raise ValueError(f"Invalid rule: {invalid_rule}")
        if size > max_bytes:
            raise ValueError(
                f"The rules may take {size} bytes on every executor, more than the {max_bytes} allowed"
            )
        index_dir = files.qualify_path(spark, resolve_output_dir(spark))
        n_shards = max(1, math.ceil(size / array_bytes))

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                name = f"url-rules-{uuid.uuid4().hex}.arrow"
                with create_file(f"{index_dir}/{name}") as stream, pa.ipc.new_file(
                    stream, batches[0].schema
                ) as writer:
                    writer.write_batch(pa.concat_batches(batches))
                yield pa.record_batch(
                    {"remainder": [TaskContext.get().partitionId()], "name": [name]}
                )

        entries = _entries(rules).withColumn("digest", F.xxhash64("key"))
        partitioned = entries.repartitionById(
            n_shards, F.pmod("digest", F.lit(n_shards)).cast("int")
        )
        manifest = partitioned.sortWithinPartitions("digest").mapInArrow(
            write_shard, "remainder bigint, name string"
        )
        shard_files = dict(manifest.collect())
        for name in shard_files.values():
            spark.sparkContext.addFile(f"{index_dir}/{name}")
        return cls(
            [shard_files.get(shard_id) for shard_id in range(n_shards)], max_labels
        )

    def _look_up(self, keys: list[str], column: str) -> Iterator[tuple[int, object]]:
        """Yield (position in `keys`, value of `column`) for each key found in the index."""
        hashes = (
            xxhash.xxh64_intdigest(key.encode(), _SPARK_XXHASH_SEED) for key in keys
        )
        digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
        key_array = pa.array(keys, pa.string())
        shard_ids = digests % len(self.arrays)
        for shard_id, name in enumerate(self.arrays):
            if name is not None and len(
                indices := np.flatnonzero(shard_ids == shard_id)
            ):
                with pa.memory_map(SparkFiles.get(name)) as mapped_file:
                    entries = pa.ipc.open_file(mapped_file).get_batch(0)
                    rows = search_entries(
                        entries, digests[indices], key_array.take(indices)
                    )
                    yield from zip(
                        indices[rows >= 0].tolist(),
                        entries[column].take(rows[rows >= 0]).to_pylist(),
                    )

    def longest_rules(
        self, hosts: list[str], paths: list[str]
    ) -> list[tuple[str | None, str | None]]:
        """Return the longest matching rule and its verdict for each URL, breaking ties by the longer host."""
        url_indices, domains = [], []
        for url_idx, host in enumerate(hosts):
            labels = host.rsplit(".", self.max_labels)
            for depth in range(1, min(len(labels), self.max_labels) + 1):
                url_indices.append(url_idx)
                domains.append(".".join(labels[-depth:]))

        domain_indices, keys = [], []
        for domain_idx, lengths in self._look_up(domains, "path_lengths"):
            domain_indices += [domain_idx] * len(lengths)
            keys += [
                domains[domain_idx] + paths[url_indices[domain_idx]][:length]
                for length in lengths
            ]

        matches = [
            (key_idx, verdict)
            for key_idx, verdict in self._look_up(keys, "verdict")
            if verdict
        ]
        matches.sort(
            key=lambda rule: (len(keys[rule[0]]), len(domains[domain_indices[rule[0]]]))
        )
        longest_by_url = {
            url_indices[domain_indices[key_idx]]: (keys[key_idx], verdict)
            for key_idx, verdict in matches
        }
        return [
            longest_by_url.get(url_idx, (None, None)) for url_idx in range(len(hosts))
        ]


def _url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(text_or_empty(url_col), "://([^/?#]*)([^?#]*)", group)


def classify_urls(
    pages: DataFrame, index: RuleIndex, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add or replace `host`, `path`, the longest matching `rule` and its `verdict` (`default` if none matches).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The host is everything
    between the first `://` and the path, with ASCII letters lowercased. A null URL, or one without `://`, has an
    empty host and path and matches no rule. The row count and all other columns are preserved.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW} or {BLOCK}, not {default}"
        )

    @F.arrow_udf("struct<rule string, verdict string>")
    def find_longest_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = index.longest_rules(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    match_col = unique_column_name(pages, "_found")
    return (
        pages.withColumns(
            {"host": lower_ascii(_url_part(url_col, 1)), "path": _url_part(url_col, 2)}
        )
        .withColumn(match_col, find_longest_rule("host", "path"))
        .withColumns(
            {
                "rule": F.col(match_col)["rule"],
                "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
            }
        )
        .drop(match_col)
    )
