"""Schemas, readers and helpers for the Parquet tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.config import require
from tastemill.sources.storage import table_path

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, epoch_s bigint",
    "movies": "item_id bigint, title string, genres string",
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "movie_lines": "line_id bigint, line_bytes binary",
    "trials": (
        "run_id bigint, model_type string, embedding_size double, epochs double, "
        "batch_size double, test_size double, validation_split double, objective double, "
        "log_odds boolean, measured_on string, data_id string, failure string"
    ),
    "predictions": "run_id bigint, user_id bigint, item_id bigint, label int, score float",
    "user_factors": "run_id bigint, user_id bigint, vec array<float>",
    "item_factors": "run_id bigint, item_id bigint, vec array<float>",
    "dense_layers": "run_id bigint, layer_no int, kernel array<array<float>>, bias array<float>",
    "scaler_knots": "run_id bigint, feature string, knot int, level double, value double",
    "epoch_metrics": (
        "run_id bigint, epoch int, role string, n_rows bigint, loss double, accuracy double"
    ),
    "histories": (
        "file_name string, loss array<double>, accuracy array<double>, "
        "val_loss array<double>, val_accuracy array<double>"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a file stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    pattern = table_path(folder, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(pattern)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match a table in ``SCHEMAS``. Raise if any are missing."""
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(df, schema.names, name)
    return df.select(*[df[field.name].cast(field.dataType) for field in schema])


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise if the DataFrame is missing any of the given columns."""
    missing = [column for column in columns if column not in df.columns]
    require(not missing, f"{table_name} lacks the columns {missing}")


def checksum(df: DataFrame) -> str:
    """Return the row count and a content digest, independent of row order and partitioning."""
    # xxhash64 skips nulls, so each column's null flag is hashed as well.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid a Python worker task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
    return df if records else df.limit(0)
