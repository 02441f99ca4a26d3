"""Read the Parquet tables in a corpus directory and resolve tokenizer file paths."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tastemill.config import require
from tastemill.sources.storage import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file; operators send its contents to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    require(
        bool(folder), "name the folder of the tokenizer files, or set TOKENIZER_DIR"
    )
    return os.path.join(folder, name)
