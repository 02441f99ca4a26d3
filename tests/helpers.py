"""Helpers for building test inputs and comparing results."""

import math
import os
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.jobs.catalog import all_jobs
from tastemill.operators.blocks import BLOCK_ROWS_SETTING
from tastemill.sources.tables import SCHEMAS, create_small_df

NAN = float("nan")
SECONDS_PER_DAY = 86_400

JOBS = all_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


def table(spark, name, rows):
    """Create a DataFrame with the schema of an input table."""
    return create_small_df(spark, SCHEMAS[name], rows)


def write_rows(folder, name, rows, part="part-0"):
    """Write the rows to an input table as a single Parquet part file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = Path(folder) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path / f"{part}.parquet")


def read_pandas(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def load_embeddings(folder, entity, run_id):
    """Return the sorted ids and the embedding matrix of a stored run."""
    factors = read_pandas(folder, f"{entity}_factors").sort_values(f"{entity}_id")
    factors = factors[factors.run_id == run_id]
    return factors[f"{entity}_id"].to_numpy(), np.stack(factors.vec).astype(float)


def query(folder, sql):
    """Run SQL in DuckDB against the tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{folder}/{name}.parquet"
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert equal schemas and rows, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def assert_counts_within_tolerance(actual, expected):
    """Assert that each group's sample count is within five standard deviations of its mean."""
    assert set(actual.keys()) <= set(expected.keys())
    for group, mean in expected.items():
        assert abs(actual.get(group, 0) - mean) <= 5 * math.sqrt(mean) + 2, group


def compute_roc_auc(labels, scores):
    labels = np.asarray(labels)
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    rank_sum = pd.Series(np.asarray(scores)).rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def compute_quantile_level(value, knots):
    levels = np.linspace(0, 1, len(knots))
    if value <= knots[0] or value >= knots[-1]:
        return float(value > knots[0])
    return (
        levels[knots == value].mean()
        if value in knots
        else np.interp(value, knots, levels)
    )


def compute_raw_scores(folder, run_id, pairs):
    """Compute a stored run's raw score for each user-item pair. Unknown ids get zero vectors."""
    embeddings = []
    for entity in ("user", "item"):
        ids, vectors = load_embeddings(folder, entity, run_id)
        embeddings.append(
            pd.DataFrame(vectors, ids)
            .reindex(pairs[f"{entity}_id"], fill_value=0)
            .values
        )
    layers = read_pandas(folder, "dense_layers").sort_values("layer_no")
    layers = layers[layers.run_id == run_id]
    if layers.empty:
        return (embeddings[0] * embeddings[1]).sum(axis=1)
    ratings = read_pandas(folder, "ratings")
    counts = ratings.groupby("user_id").rating.count()
    levels = np.linspace(0, 1, min(1000, len(ratings)))
    knots = np.quantile(ratings.user_id.map(counts), levels).round(8)
    activations = np.column_stack(
        [
            *embeddings,
            [compute_quantile_level(counts.get(u, 0), knots) for u in pairs.user_id],
        ]
    )
    for depth, layer in enumerate(layers.itertuples()):
        kernel = np.stack(layer.kernel).astype(float)
        activations = (
            activations.clip(min=0) if depth else activations[:, : len(kernel)]
        ) @ kernel + layer.bias
    return activations[:, 0]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def force_blocked_execution(spark):
    """Disable automatic broadcast joins and set a very small block size."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set(BLOCK_ROWS_SETTING, "16")
