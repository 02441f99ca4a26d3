"""Expressions over array columns. All arithmetic is in double precision."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrow_udf,
    lit,
    split,
    sqrt,
    try_element_at,
    when,
)

from tastemill.functions.arrow import (
    from_bytes,
    to_bytes,
    to_lists,
    to_matrix,
    to_unit_matrix,
)


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def unit(vector: Column | str) -> Column:
    """L2-normalize a non-zero vector."""
    return arrow_udf(lambda batch: to_lists(to_unit_matrix(batch)), "array<double>")(
        vector
    )


def is_nonzero(vector: Column | str) -> Column:
    """Return whether the vector has at least one non-zero element."""
    return (array_min(vector) != 0) | (array_max(vector) != 0)


def pack_vector(vector: Column | str) -> Column:
    """Pack a non-null float vector as binary, which Spark sends to Python far faster than an array."""
    return arrow_udf(lambda batch: to_bytes(to_matrix(batch, dtype="f4")), "binary")(
        vector
    )


def unpack_vector(vector: Column | str, size: int) -> Column:
    """Unpack the output of ``pack_vector`` into a float array."""
    return arrow_udf(lambda batch: to_lists(from_bytes(batch, size)), "array<float>")(
        vector
    )


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from a single string, since ``lit`` makes a JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def search_sorted(
    value: Column, sorted_values: Sequence[float], element_type: str
) -> Column:
    """Count the ascending ``sorted_values`` that are at most ``value``, using binary search."""
    sorted_array = array_literal(sorted_values, element_type)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(
        array_literal(steps, "int"),
        lit(0),
        lambda n, step: when(
            try_element_at(sorted_array, n + step) <= value, n + step
        ).otherwise(n),
    )
