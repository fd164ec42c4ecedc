"""Edge-case inputs for the corpus operators. All texts, addresses and numbers here are synthetic."""

import random
from collections import Counter

from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgsift.sources.tables import create_local_df
from tests.support import collect_rows

LONG_TEXT = "\n".join(
    " ".join(f"w{line * pos % 9973}" for pos in range(1, 40))
    for line in range(1, 3_000)
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\xa0\u2003\x85\x1c",
    "Two words",
    "two  WORDS\n",
    "Twowords",
    "ÉCOLE İstanbul ẞ Kelvin \u212a 😀😀 中文文本 e\u0301\x00 it's we'LL\n\n next  <|endoftext|> 12,5½ ▁x",
    "a@b.c@d.e x.@mail.example.com. 1.2.3.4.5 256.1.1.1 0001.2.3.4 😀 4111 1111-1111 1111 +1 (555) 555-0100). +12",
    "7" * 6_000 + ".1.1.1 " + "a" * 3_000 + "@",
    LONG_TEXT,
    LONG_TEXT.replace("w17 ", "w18 ", 1),
]
_FUZZ_FRAGMENTS = [
    *" \n\t\xa0\x85\u2003\u3000\x1c\x00'sté1½.,<|中😀▁",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(_FUZZ_FRAGMENTS) | st.characters(exclude_categories=["Cs", "Cn"])
).map("".join)
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://example.net",
    "http://EXAMPLE.Net/en/x?a=/b#c",
    "http://a.b.example.net/EN/",
    "http://notexample.net/en/",
    "http://example.net:80/",
    "http://net?x=/",
    "://net/",
    "x://É.ORG/fr/\n?y://example.com/de/",
    "http://example.com/de",
    "http://" + "a." * 5_000 + "example.com/de/",
]

# Covers null IDs, a duplicate row, and two texts that share an ID.
EDGE_CASE_ROWS = [
    (1, "alpha beta gamma delta epsilon"),
    (1, "alpha beta gamma delta epsilon"),
    (2, None),
    (3, ""),
    (4, "one text here"),
    (4, "quite another passage entirely"),
    (None, "alpha beta gamma delta epsilon"),
    (None, "nobody numbered this"),
]
# Output and intermediate column names used by the operators, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "_digest _winner _place _document _KEPT _source _draw _least _found _copies digest rank document fingerprint "
    "n_tokens token_ids n_copies copy_no shuffle_key repetition_rate score label id key word n pii host a.b"
).split()


def make_documents(spark, rows) -> DataFrame:
    return create_local_df(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        "doc_id bigint, text string",
    )


def make_edge_case_documents(spark) -> DataFrame:
    """Return `EDGE_CASE_ROWS` with a null source and each of `COLLIDING_COLUMN_NAMES` set to its own name."""
    extra_columns = {"source": F.lit(None).cast("string")} | {
        name: F.lit(name) for name in COLLIDING_COLUMN_NAMES
    }
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)


def texts_by_doc_id(corpus) -> dict[int, str]:
    return dict(
        sorted((row["doc_id"], row["text"] or "") for row in corpus["documents"])
    )


def row_counter(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def assert_extra_columns_unchanged(df: DataFrame, *overwritten_columns: str) -> None:
    for row in collect_rows(df):
        assert all(
            row[name] == name
            for name in COLLIDING_COLUMN_NAMES
            if name not in overwritten_columns
        )
    assert len(set(df.columns)) == len(df.columns)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component[src] != component[dst]
    ]:
        for src, dst in unmerged_edges:
            component[src] = component[dst] = min(component[src], component[dst])
    return component


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def clustered_fingerprints(seed: int) -> list[int]:
    """Generate a dense cluster of fingerprints, plus random walks whose steps sometimes just exceed the radius."""
    rng, fingerprints = random.Random(seed), set()
    varying_bits = rng.sample(range(64), 11) + [63]
    fingerprints.update(
        sum(1 << bit for bit in set(rng.sample(varying_bits, 4))) for _ in range(150)
    )
    for _ in range(10):
        bits = rng.getrandbits(64)
        for _ in range(25):
            fingerprints.add(
                bits := bits
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    return sorted(map(signed, fingerprints))
