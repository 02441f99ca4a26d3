"""Read and parse headerless ``::``-delimited rating and movie files.

Lines are parsed with column expressions instead of the CSV reader, which would interpret quotes,
accept signed or non-ASCII numbers and lose the original bytes of a malformed line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    size,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from tastemill.sources.storage import exists, stage, table_path
from tastemill.sources.tables import conform_to_schema

SEPARATOR = "::"
RATING_COLUMNS = ("user_id", "item_id", "rating", "epoch_s")
MOVIE_COLUMNS = ("item_id", "title", "genres")

# The regex each field must match after trimming spaces, and the data type it is cast to.
_ID_PATTERN = "[0-9]{1,18}"
_RATING_FIELDS = (
    (_ID_PATTERN, "bigint"),
    (_ID_PATTERN, "bigint"),
    (r"(?:[0-9]++(?:\.[0-9]++)?)?", "double"),
    ("[0-9]{0,10}", "bigint"),
)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``valid`` flag and typed columns, which are null on invalid lines."""
    line_pattern = _build_line_pattern(*[pattern for pattern, _ in _RATING_FIELDS])
    validated = lines.withColumn("valid", col("line_text").rlike(line_pattern))
    typed_cols = {}
    for index, (name, (_, data_type)) in enumerate(zip(RATING_COLUMNS, _RATING_FIELDS)):
        # Valid lines have colons only in separators, so use substring_index, far faster than split.
        field = substring_index(
            substring_index("line_text", ":", 2 * index + 1), ":", -1
        )
        typed_cols[name] = when(validated["valid"], trim(field).try_cast(data_type))
    return validated.withColumns(typed_cols)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse Latin-1 ``line_bytes`` into a ``valid`` flag and typed columns. Empty fields are null."""
    split_df = lines.withColumn(
        "_fields", split(decode("line_bytes", "ISO-8859-1"), SEPARATOR)
    )
    is_valid = size("_fields").between(2, 3) & get("_fields", 0).rlike(
        _build_line_pattern(_ID_PATTERN)
    )
    item_id, title, genres = (
        when(col("valid"), nullif(get("_fields", index), lit(""))) for index in range(3)
    )
    typed_cols = {
        "item_id": trim(item_id).try_cast("bigint"),
        "title": title,
        "genres": genres,
    }
    return (
        split_df.withColumn("valid", is_valid).withColumns(typed_cols).drop("_fields")
    )


def get_latest_movies(parsed: DataFrame) -> DataFrame:
    """Deduplicate by item, keeping the valid line with the highest ``line_id``."""
    latest = max_by(struct("title", "genres"), "line_id").alias("latest")
    return (
        parsed.filter("valid")
        .groupBy("item_id")
        .agg(latest)
        .select("item_id", "latest.*")
    )


def read_ratings(
    spark: SparkSession, path: str, skip_malformed: bool = False
) -> DataFrame:
    """Scan ``user_id::item_id::rating::epoch_s`` files. Blank lines are always skipped."""
    parsed = parse_rating_lines(
        spark.read.text(path).withColumn("line_text", col("value"))
    )
    return _filter_valid_lines(parsed, skip_malformed).select(*RATING_COLUMNS)


def read_movies(
    spark: SparkSession, path: str, skip_malformed: bool = False
) -> DataFrame:
    """Read Latin-1 ``item_id::title::genres`` files, keeping the last line for each item."""
    line_position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path).select(
        "value",
        col("value").cast("binary").alias("line_bytes"),
        line_position.alias("line_id"),
    )
    return get_latest_movies(
        _filter_valid_lines(parse_movie_lines(lines), skip_malformed)
    )


def read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read ratings and movies from ``folder``, each from ``<name>.parquet`` or ``<name>.dat``.

    Text input is parsed once and materialized because downstream steps scan it several times.
    """

    def read_table(
        name: str, read_text: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        if exists(spark, table_path(folder, name)):
            return conform_to_schema(spark.read.parquet(table_path(folder, name)), name)
        return stage(read_text(spark, f"{folder}/{name}.dat"))

    return read_table("ratings", read_ratings), read_table("movies", read_movies)


def _build_line_pattern(*field_patterns: str) -> str:
    return (
        r"\A" + SEPARATOR.join(f" *+{pattern} *+" for pattern in field_patterns) + r"\z"
    )


def _filter_valid_lines(parsed: DataFrame, skip_malformed: bool) -> DataFrame:
    if skip_malformed:
        return parsed.filter("valid")
    malformed_error = raise_error(concat(lit("malformed line: "), col("value")))
    return parsed.filter(
        when(col("valid"), True).when(trim("value") != "", malformed_error)
    )
