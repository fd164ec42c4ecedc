"""Remove lines that duplicate an earlier line of the corpus, exactly or within a small edit distance.

Two lines within k edits share a variant formed by deleting at most k units from each, so a join on variant hashes
finds them (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Three steps keep that
join small without losing a match:

1. Identical lines are first deduplicated map-side, keeping the earliest occurrence.
2. Only lines that share an anchor with another line can have a match, so only they emit variants.
3. Lines that produce a variant by deleting the same positions are interchangeable as witnesses (reference lines).
   So a line is only compared with the earliest for each set of positions, however many lines share the variant.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from msgsift.llm.frames import (
    WHITE_SPACE,
    bind,
    broadcast_if_small,
    document_key,
    salted_join,
    join_groups,
    broadcast_or_salted_join,
    text_or_empty,
    unique_column_name,
)
from msgsift.llm.line_edits import EditBound
from msgsift.llm.workers import split_batches
from msgsift.runtime import materialize

_VARIANTS_PER_BATCH = 100_000


def _build_schema(
    df: DataFrame, passthrough_col: str, extra_fields_ddl: str
) -> StructType:
    return StructType(
        [df.schema[passthrough_col], *StructType.fromDDL(extra_fields_ddl)]
    )


def _describe_lines(
    bound: EditBound, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_slices = cache(bound.anchor_slices)
    for batch in split_batches(batches, "text"):
        row_indices = []
        line_nos = []
        digests = []
        anchors = []
        offsets = [0]
        for row_idx, text in enumerate(
            batch["text"].cast(pa.large_binary()).to_pylist()
        ):
            for line_no, line in enumerate(text.split(b"\n")):
                if words := line.split():
                    units = bound.units(words)
                    anchors += {
                        xxh3_64_intdigest(b" ".join(units[span]), idx)
                        for idx, span in anchor_slices(len(units))
                    }
                    row_indices.append(row_idx)
                    line_nos.append(line_no)
                    digests.append(xxh3_128_digest(b" ".join(words)))
                    offsets.append(len(anchors))
        yield pa.record_batch(
            {
                "document": batch["document"].take(pa.array(row_indices, pa.int32())),
                "line_no": pa.array(line_nos, pa.int32()),
                "digest": pa.array(digests, pa.binary()),
                "anchors": pa.ListArray.from_arrays(
                    offsets, np.array(anchors, np.uint64).view(np.int64)
                ),
            }
        )


def _emit_variants(
    bound: EditBound, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(locations: pa.Array, pending: list) -> pa.RecordBatch:
        row_indices, keys, gaps = zip(*pending)
        keys_and_gaps = (np.concatenate(parts).view(np.int64) for parts in (keys, gaps))
        return pa.record_batch(
            [
                locations.take(np.repeat(row_indices, list(map(len, keys)))),
                *keys_and_gaps,
            ],
            column_names,
        )

    column_names = ["place", "key", "gaps"]
    for batch in split_batches(batches, "line"):
        pending, n_variants = [], 0
        for row_idx, line in enumerate(batch["line"].to_pylist()):
            for keys, gaps in bound.variants(line):
                if n_variants >= _VARIANTS_PER_BATCH:
                    yield build_batch(batch["place"], pending)
                    pending, n_variants = [], 0
                pending.append((row_idx, keys, gaps))
                n_variants += len(keys)
        yield build_batch(batch["place"], pending)


def _filter_duplicate_keys(keyed: DataFrame) -> DataFrame:
    """Keep the rows whose `key` occurs more than once. Only the keys are shuffled to find them."""
    duplicate_keys = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    return broadcast_or_salted_join(
        keyed, duplicate_keys, ["key"], "place", "left_semi"
    )


def _line_numbers(locations: DataFrame) -> DataFrame:
    return locations.groupBy("place.document").agg(
        F.collect_set("place.line_no").alias("line_nos")
    )


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the location (`place`) and bytes (`line`) of each line that shares an anchor with another."""
    anchors = distinct_lines.select("place", F.explode("anchors").alias("key"))
    candidate_line_nos = materialize(_line_numbers(_filter_duplicate_keys(anchors)))

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "line_nos",
            lambda i: F.struct(
                i.alias("line_no"), lines[i].cast("binary").alias("line")
            ),
        )

    candidate_docs = texts.join(broadcast_if_small(candidate_line_nos), "document")
    lines = candidate_docs.select(
        "document", F.inline(bind(F.split("text", "\n"), select_lines))
    )
    return materialize(
        lines.select(F.struct("document", "line_no").alias("place"), "line")
    )


def _find_near_duplicate_lines(
    candidate_lines: DataFrame, bound: EditBound
) -> DataFrame:
    """Return the `place` of each candidate line within the edit bound of an earlier one. May contain duplicates."""
    schema = _build_schema(candidate_lines, "place", "key bigint, gaps bigint")
    variants = materialize(
        _filter_duplicate_keys(
            candidate_lines.mapInArrow(partial(_emit_variants, bound), schema)
        )
    )
    earliest = variants.groupBy("key", "gaps").agg(
        F.min("place").alias("place"), F.count("*").alias("n")
    )
    witnesses = earliest.groupBy("key").agg(
        F.collect_set("place").alias("witnesses"), F.sum("n").alias("n")
    )
    candidate_pairs = materialize(
        join_groups(variants.drop("gaps"), materialize(witnesses), "key", "n")
        .select(
            "place",
            F.explode(
                F.filter("witnesses", lambda witness: witness < F.col("place"))
            ).alias("witness"),
        )
        .distinct()
    )

    @F.arrow_udf("boolean")
    def matches(lines: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            [
                bound.matches(line.as_py(), other.as_py())
                for line, other in zip(lines, others)
            ],
            pa.bool_(),
        )

    # Salt the join: one line can be the witness for a whole group of near-duplicates, making it a hot key.
    paired = salted_join(
        candidate_pairs, candidate_lines.toDF("witness", "other"), ["witness"], "place"
    )
    return (
        paired.join(candidate_lines.hint("merge"), "place")
        .filter(matches("line", "other"))
        .select("place")
    )


def _lines_to_keep(texts: DataFrame, bound: EditBound) -> DataFrame:
    """Return the `line_nos` of non-blank lines that duplicate no earlier line, for each `document` that has any."""
    schema = _build_schema(
        texts, "document", "line_no int, digest binary, anchors array<bigint>"
    )
    lines = texts.mapInArrow(partial(_describe_lines, bound), schema)
    earliest = F.min(F.struct("document", "line_no")).alias("place")
    distinct = materialize(
        lines.groupBy("digest")
        .agg(earliest, F.first("anchors").alias("anchors"))
        .drop("digest")
    )
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(texts, distinct), bound
    )
    flagged = distinct.select("place.*", F.lit(False).alias("repeats")).union(
        near_duplicates.select("place.*", F.lit(True))
    )
    kept_line_nos = F.array_except(
        F.collect_list("line_no"),
        F.collect_list(F.when(F.col("repeats"), F.col("line_no"))),
    )
    return flagged.groupBy("document").agg(kept_line_nos.alias("line_nos"))


def drop_duplicate_lines(
    docs: DataFrame,
    bound: EditBound = EditBound(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove from each text the lines within the edit bound of an earlier line, even if that line is also removed.

    Lines may have any length and are split on line feeds. They are ordered by document id, nulls last, then by line
    number. Blank lines are kept. Adds or replaces `n_lines` (the original line count) and `removed_lines` (zero-based
    line numbers). Each input row produces one output row, with its other columns unchanged. A text may become empty;
    a null text stays null and counts as one blank line. Rows with the same id and text are treated as one document
    and get the same result.
    """
    key_col = unique_column_name(docs, "_document")
    kept_col = unique_column_name(docs, "_kept")
    keyed = docs.withColumn(key_col, document_key(id_col, text_col))
    texts = keyed.select(
        F.col(key_col).alias("document"), text_or_empty(text_col).alias("text")
    )
    joined = keyed.join(
        _lines_to_keep(texts, bound).toDF(key_col, kept_col).hint("merge"),
        key_col,
        "left",
    )

    def rewrite_text(lines: Column) -> Column:
        line_nos = F.sequence(F.lit(0), F.size(lines) - 1)
        duplicate_or_blank = F.array_except(
            line_nos, F.coalesce(kept_col, F.array().cast("array<int>"))
        )

        def remove_lines(removed: Column) -> Column:
            text = F.array_join(
                F.transform(F.array_except(line_nos, removed), lambda i: lines[i]), "\n"
            )
            return F.struct(
                text.alias("text"),
                F.size(lines).alias("n_lines"),
                removed.alias("removed"),
            )

        return bind(
            F.filter(duplicate_or_blank, lambda i: lines[i].rlike(f"[^{WHITE_SPACE}]")),
            remove_lines,
        )

    result = F.col(kept_col)
    text = F.when(F.isnotnull(text_col), result["text"])
    return (
        joined.withColumn(
            kept_col, bind(F.split(text_or_empty(text_col), "\n"), rewrite_text)
        )
        .withColumns(
            {
                text_col: text,
                "n_lines": result["n_lines"],
                "removed_lines": result["removed"],
            }
        )
        .drop(key_col, kept_col)
    )
