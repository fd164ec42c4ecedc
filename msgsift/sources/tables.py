"""Standard input tables, stored as `<name>.parquet` files or directories under one data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETTINGS_SCHEMA = """
    data_path string, output_dir string, random_state int, test_size double, preprocessing_mode string,
    use_placeholders boolean, vectorizer_mode string, svd_components int, model_name string,
    threshold double, min_precision_for_recommendation double,
    model_params struct<max_iter int, n_estimators int, max_depth int, learning_rate double>
"""

SCHEMAS = {
    "corpus_rows": "msg_id bigint, v1 string, v2 string, c2 string, c3 string, c4 string",
    "corpus_files": "file_id bigint, file_path string, content binary",
    "inbox": "inbox_id bigint, sender_id bigint, sent_at timestamp, received_at timestamp, text string",
    "lemma_forms": "form string, lemma string",
    "stop_words": "word string",
    "run_configs": f"run_id bigint, {_SETTINGS_SCHEMA}",
    "run_scores": "run_id bigint, msg_id bigint, target string, score double",
    "history_files": "output_dir string, content string",
    "run_results": f"""
        result_id bigint, output_dir string, recorded_at timestamp, config struct<{_SETTINGS_SCHEMA}>,
        model_name string, vectorizer_mode string, preprocessing_mode string,
        accuracy double, spam_precision double, spam_recall double, spam_f1 double, weighted_f1 double,
        pr_auc double, threshold double,
        confusion_matrix_threshold struct<
            labels array<string>, matrix array<array<bigint>>, tn bigint, fp bigint, fn bigint, tp bigint>
    """,
}


def is_table_path(path: str) -> bool:
    """Check for a `.parquet` suffix, which jobs use to distinguish Parquet tables from plain files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table and validate that it has the required columns.

    The schema is inferred from the Parquet footer, since an explicit schema would read missing columns as null.
    """
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return require_columns(
        df, StructType.fromDDL(SCHEMAS[table_name]).names, table_name
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str = "The input"
) -> DataFrame:
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df


def create_local_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which produces a local relation without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
