"""Column expressions for MLlib vectors and weight arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    inline,
    lit,
    size,
    struct,
    transform,
    unwrap_udt,
)


def vector_to_struct(vector: Column) -> Column:
    """Return a vector's stored entries as ``struct<indices, values>`` without densifying it."""
    unwrapped = unwrap_udt(vector)
    dense_indices = transform(unwrapped["values"], lambda _, index: index)
    return struct(
        coalesce(unwrapped["indices"], dense_indices).alias("indices"),
        unwrapped["values"].alias("values"),
    )


def explode_vector(vector: Column) -> Column:
    """Explode a vector into one (index, value) row per stored entry."""
    entries = vector_to_struct(vector)
    return inline(arrays_zip(entries["indices"], entries["values"]))


def vector_size(vector: Column) -> Column:
    """Return the number of dimensions of a vector."""
    unwrapped = unwrap_udt(vector)
    return coalesce(unwrapped["size"], size(unwrapped["values"]))


def vector_sum(vector: Column) -> Column:
    """Return the sum of a vector's entries."""
    return aggregate(unwrap_udt(vector)["values"], lit(0.0), lambda acc, x: acc + x)


def argmax(weights: Column) -> Column:
    """Return the 0-based index of the first maximum in an array, or -1 if there is none."""
    index = array_position(weights, array_max(weights)) - 1
    return coalesce(index.cast("int"), lit(-1))
