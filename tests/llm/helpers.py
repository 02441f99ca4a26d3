"""Helpers for building small test corpora. All texts here and in the test modules are synthetic."""

import random
import re

import duckdb
from pyspark.sql.functions import lit

from tastemill.llm.joins import BROADCAST_VALUES_SETTING
from tastemill.llm.tables import SCHEMAS
from tastemill.sources.tables import create_small_df
from tests.helpers import force_blocked_execution

# Output and temporary column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "row added key count n size weight start rank root group digest tree fingerprint n_tokens "
    "n_hit spans hits copies place keep threshold score layout site chapter _range _salt"
).split()


def prose(seed, n_words, n_distinct=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


LONG_TEXT = "\n".join(prose(line, 100) for line in range(1200))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "one",
    "ÀB Éé\x00 ΣΑΣ ́a b\x1cc 😀 ▁x",
    "  twice,  twice. \r\n\n",
    "  twice,  twice. \r\n\n",
    "x" * 3000,
    LONG_TEXT,
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def table(spark, name, rows):
    return create_small_df(spark, SCHEMAS[name], rows)


def documents(spark, texts, ids=None):
    """Create a documents DataFrame with null language, source and length. IDs default to 0..n-1."""
    ids = range(len(texts)) if ids is None else ids
    return table(
        spark, "documents", [(i, text, None, None, None) for i, text in zip(ids, texts)]
    )


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("theirs")))


def disable_broadcast_joins(spark):
    force_blocked_execution(spark)
    spark.conf.set(BROADCAST_VALUES_SETTING, "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")


def query(sql, **dataframes):
    """Run SQL in DuckDB against the given Spark DataFrames and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()
