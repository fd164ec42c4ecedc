import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from msgsift.llm import line_dedup, queries
from msgsift.llm.line_dedup import drop_duplicate_lines
from msgsift.llm.line_edits import EditBound, within_edit_distance
from tests.llm.samples import (
    assert_extra_columns_unchanged,
    row_counter,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for left_unit in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_unit in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_unit != right_unit),
                )
            )
    return row[-1]


def brute_force_dedup_lines(rows, bound: EditBound):
    """Deduplicate lines by edit distance, pruning candidates by length and content to skip most full comparisons."""
    seen_by_length = defaultdict(dict)
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            if units := tuple(bound.units(line.encode().split())):
                unit_set, max_edits = set(units), bound.max_edits
                lengths = range(
                    max(len(units) - max_edits, bound.min_length),
                    len(units) + max_edits + 1,
                )
                candidates = (
                    candidate
                    for length in lengths
                    for candidate in seen_by_length[length].items()
                )
                matches = (
                    len(unit_set - other_set) <= max_edits
                    and edit_distance(units, other) <= max_edits
                    for other, other_set in candidates
                )
                if units in seen_by_length[len(units)] or (
                    len(units) >= bound.min_length and any(matches)
                ):
                    removed.append(line_no)
                seen_by_length[len(units)][units] = unit_set
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(lines), removed


def mutated_lines(seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    lines = [rng.choices("abcdé", k=length) for length in (2, 4, 5, 6, 8, 12, 16)]
    while len(lines) < 240:
        words = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcdé", k=rng.randint(0, 1)
            )
        lines.append(words)
    rng.shuffle(lines)
    text_lines = [rng.choice([" ", " \t"]).join(words) for words in lines]
    return [
        (-start, "\n".join(text_lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@settings(max_examples=500)
@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_within_edit_distance_matches_reference(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    "bound", [EditBound(), EditBound(2), EditBound(0), EditBound(1, "character", 8)]
)
def test_removes_near_duplicates_of_earlier_lines(
    spark, little_room, monkeypatch, bound
):
    monkeypatch.setattr(line_dedup, "_VARIANTS_PER_BATCH", 50)
    rows = mutated_lines(seed=bound.max_edits)
    assert_rows(
        drop_duplicate_lines(make_documents(spark, rows), bound),
        brute_force_dedup_lines(rows, bound),
    )


def test_query_matches_brute_force(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in corpus["documents"]]
    assert_rows(
        queries.deduplicated_lines(spark, corpus.path),
        brute_force_dedup_lines(rows, EditBound()),
    )


def test_boilerplate_line_is_kept_only_in_first_document(spark):
    text = F.format_string(
        "Posted by user%d in the general forum\n\nPage %d", "id", "id"
    )
    deduped = drop_duplicate_lines(
        spark.range(20_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert deduped.filter(
        F.col("text") != F.format_string("\nPage %d", "doc_id")
    ).select("doc_id").collect() == [(0,)]


def test_edge_case_rows(spark):
    deduped = drop_duplicate_lines(make_edge_case_documents(spark))
    assert row_counter(deduped, "doc_id", "text") == {
        (1, "alpha beta gamma delta epsilon"): 2,
        (2, None): 1,
        (3, ""): 1,
        (4, "one text here"): 1,
        (4, "quite another passage entirely"): 1,
        (None, ""): 1,
        (None, "nobody numbered this"): 1,
    }
    assert_extra_columns_unchanged(deduped)
    assert drop_duplicate_lines(make_edge_case_documents(spark).limit(0)).isEmpty()
