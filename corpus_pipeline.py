"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `labels` tables. All stages
except the last preserve the input columns, regardless of their names. Every stage treats null text as empty,
handles a null id or source like any other value, and returns an empty result for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from msgsift.llm.exact_dedup import drop_exact_duplicates
from msgsift.llm.mixing import mix_sources
from msgsift.llm.near_dedup import drop_near_duplicates
from msgsift.llm.queries import encode_and_check, toxicity_model
from msgsift.runtime import resolve_output_dir, repartition_if_small
from msgsift.sources import files
from msgsift.sources.sinks import publish_table, read_published


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Duplicate rows get the same result."""
    return toxicity_model(spark, sf_dir).drop_toxic(repartition_if_small(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id."""
    return drop_exact_duplicates(repartition_if_small(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=2
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to weight each source by the square root of its size, then shuffle them."""
    required_columns = ("doc_id", "text", "source")
    aliases = [
        name if name in required_columns else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return mix_sources(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, plus digests of the ids and of the decoded text."""
    return encode_and_check(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Apply the stages to `documents`, publishing each result as Parquet and reading it back for the next.

    With `resume`, start at the first stage that has no published table in the output directory.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        path = f"{output_root}/{name}"
        resume = resume and files.is_published(spark, path)
        docs = (
            read_published(spark, path)
            if resume
            else publish_table(stage(spark, docs, sf_dir), path)
        )
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    builder = SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    run(
        builder.appName("corpus pipeline").getOrCreate(),
        data_dir,
        output_dir,
        resume=True,
    )
