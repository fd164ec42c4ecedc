"""Corpus operators exposed as `(spark, data_dir)` queries over the `documents`, `labels` and `pages` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsift.llm import pii
from msgsift.llm.byte_bpe import encode_documents
from msgsift.llm.exact_dedup import find_exact_duplicates
from msgsift.llm.hamming import as_hex
from msgsift.llm.line_dedup import drop_duplicate_lines
from msgsift.llm.mixing import mix_sources
from msgsift.llm.near_dedup import find_near_duplicates
from msgsift.llm.token_files import read_token_files, write_token_files
from msgsift.llm.toxicity import THRESHOLD, ToxicityScorer
from msgsift.llm.url_filter import ALLOW, BLOCK, RuleIndex, classify_urls
from msgsift.llm.word_cache import vocabulary_file
from msgsift.runtime import resolve_output_dir, repartition_if_small
from msgsift.sources.tables import create_local_df

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
URL_RULES = (
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
)

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        _read(spark, data_dir, "documents").select("doc_id", "text")
    )


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic 20% holdout set for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityScorer:
    """Fit a toxicity scorer on all labelled documents outside the holdout set."""
    return ToxicityScorer.fit(
        _read_texts(spark, data_dir),
        _read(spark, data_dir, "labels").filter(~is_held_out()),
    )


def encode_and_check(docs: DataFrame) -> DataFrame:
    """Replace the text with `n_tokens`, `token_ids`, and SHA-256 digests of the token IDs and decoded text."""
    encoded_df = encode_documents(docs, vocabulary_file(RANKS_FILE), decode=True)
    digest_cols = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(digest_cols).drop("decoded")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the canonical document to keep."""
    return find_exact_duplicates(_read_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle fingerprint and connected component of near-duplicates."""
    return find_near_duplicates(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", as_hex("fingerprint")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests to verify that encoding is lossless."""
    return encode_and_check(_read_texts(spark, data_dir)).drop("token_ids")


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read them back to return each document's offset, length and checksum."""
    output_path = resolve_output_dir(spark, output_dir)
    write_token_files(
        _read(spark, data_dir, "documents"),
        output_path,
        vocabulary_file(TOKENIZER_FILE),
        END_ID,
    )
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .drop("token_ids")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized sample with each source weighted by the square root of its size."""
    return mix_sources(_read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of the four base PII kinds, a digest of those spans, and all spans with scores."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return pii.find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        F.col("pii.score").alias("scores"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES`, and allow/block verdict."""
    index = RuleIndex.build(
        create_local_df(spark, URL_RULES, "verdict string, host string, path string")
    )
    return classify_urls(
        _read(spark, data_dir, "pages").select("page_id", "url"), index
    ).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that differ from an earlier line by at most one word."""
    return drop_duplicate_lines(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    scored_df = toxicity_model(spark, data_dir).score(_read_texts(spark, data_dir))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )
