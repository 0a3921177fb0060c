"""The forum's raw Parquet tables, and small tables built from job parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from askmill.sources import folders

_QUESTION_SCHEMA = (
    "id bigint, owneruserid bigint, creationdate timestamp_ntz, closeddate string, score int,"
    " title string, body string"
)
_CSV_RECORD_SCHEMA = "record_no bigint, file_name string, record string"

# Timestamps are in UTC, stored without a time zone.
SCHEMAS = {
    "questions": _QUESTION_SCHEMA,
    "question_tags": "id bigint, tag_pos int, tag string",
    "question_updates": f"update_id bigint, updated_at timestamp_ntz, {_QUESTION_SCHEMA}",
    "answers": (
        "id bigint, owneruserid bigint, creationdate timestamp_ntz, parentid bigint, score int,"
        " body string"
    ),
    "question_csv": _CSV_RECORD_SCHEMA,
    "tag_csv": _CSV_RECORD_SCHEMA,
    "stop_words": "word string, word_list string",
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return folders.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` with its declared schema."""
    path = table_path(data_dir, name)
    folders.require_path(spark, path, f"the {name} table")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameter or model values, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
