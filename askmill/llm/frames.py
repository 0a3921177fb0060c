"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askmill.llm.batches import SLICE_BYTES, text_chunk_ranges

MAX_BROADCAST_BYTES = 64 << 20
_BROADCAST_ROW_BYTES = 64

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[..., Mapping[str, Sequence]],
    schema: str,
    extra_columns: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to slices of the ``text`` column and add the columns in ``schema``.

    Only the UDF inputs are sent to Python, and no shuffle is needed. As with ``withColumn``, an
    output column replaces any existing column with the same name.
    """
    output_schema = arrow_schema(schema)

    @arrow_udf(schema)
    def process_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(
                dict(
                    batch_fn(*(array[start:stop] for array in (texts, *extra_arrays)))
                ),
                output_schema,
            )
            for start, stop in text_chunk_ranges(texts, slice_bytes)
        ]
        return (
            pa.Table.from_batches(batches, output_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Spark would re-evaluate a deterministic UDF for each filter on its output.
    batch_udf = process_batch.asNondeterministic()
    struct_col = temp_column_name("results")
    return (
        docs.withColumn(
            struct_col, batch_udf(col("text").cast("string"), *extra_columns)
        )
        .withColumns({name: col(struct_col)[name] for name in output_schema.names})
        .drop(struct_col)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if a materialized table's estimated size fits ``MAX_BROADCAST_BYTES``.

    Larger tables are left to a shuffle join. ``payload_bytes`` is the size of each row beyond a
    few numeric columns.
    """
    estimated_bytes = (
        df.agg(F.sum(lit(payload_bytes) + _BROADCAST_ROW_BYTES)).first()[0] or 0
    )
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is null or appears in the materialized table ``ids``."""
    excluded_ids = broadcast_if_small(ids.select("doc_id"))
    docs_with_id = docs.where(col("doc_id").isNotNull())
    return docs_with_id.join(
        excluded_ids, docs_with_id["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as it finishes.

    A job with many materialized steps then only needs enough disk space for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
