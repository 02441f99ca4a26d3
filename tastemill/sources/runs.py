"""Storage for the trial log and the artifacts of training runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, greatest, lit
from pyspark.sql.types import StructType

from tastemill.config import (
    FRACTION_PARAMS,
    INTEGER_PARAMS,
    RunParams,
    require,
    require_choice,
)
from tastemill.session import run_concurrently
from tastemill.sources.storage import (
    exists,
    has_data_files,
    glob_paths,
    read_json,
    table_path,
    write_json,
)
from tastemill.sources.tables import (
    SCHEMAS,
    conform_to_schema,
    read_table,
    create_small_df,
)

ARTIFACTS = (
    "predictions",
    "user_factors",
    "item_factors",
    "dense_layers",
    "scaler_knots",
    "epoch_metrics",
)
MAX_TRIALS = 100_000
INCIDENT_SCHEMA = (
    "run_id bigint, attempt int, cause string, message string, at timestamp"
)

_FACTOR_ARTIFACTS = ("user_factors", "item_factors")
_PARAMS_SCHEMA = (
    "model_type string, embedding_size double, batch_size double, epochs double, "
    "test_size double, validation_split double"
)
_OUTCOME_SCHEMA = "objective double, log_odds boolean, measured_on string, data_id string, failure string"


@dataclass(frozen=True)
class EvaluationBasis:
    """The data an objective was evaluated on. Only objectives with the same basis are comparable.

    ``data_id`` is a checksum of the dataset. ``measured_on`` is 'holdout' for a random split of it,
    'test' if all of it was the test set, or 'fit' if all of it was also the training set.
    """

    measured_on: str
    data_id: str

    def __post_init__(self) -> None:
        require_choice("measured_on", self.measured_on, ("holdout", "test", "fit"))


@dataclass(frozen=True)
class Trial:
    """One row of the trial log. A lower objective is better; a failed run has ``failure`` set.

    ``log_odds`` indicates that the model outputs the log-odds of a like, which holds for all runs
    trained by this package. If a log has no such column, the output is treated as a probability.
    Those logs also record neither a run's ``basis`` nor its failure reason.
    """

    run_id: int
    params: RunParams
    objective: float | None = None
    log_odds: bool = True
    basis: EvaluationBasis | None = None
    failure: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> Trial:
        params = RunParams.from_logged(row.asDict())
        basis = row.measured_on and EvaluationBasis(row.measured_on, row.data_id)
        return cls(
            row.run_id, params, row.objective, bool(row.log_odds), basis, row.failure
        )


def select_best_trial(trials: Iterable[Trial]) -> Trial | None:
    """Return the trial with the lowest objective (earliest on ties), or None if all failed."""
    finished = [trial for trial in trials if trial.objective is not None]
    return min(
        finished, key=lambda trial: (trial.objective, trial.run_id), default=None
    )


class RunStore:
    """A folder containing the ``trials`` table and one table per artifact type.

    Tables are partitioned by ``run_id``, so a run can be replaced or loaded independently of the
    others. Replacing a run adds a ``version`` subpartition, which is committed once its log row is
    written; earlier versions are not cleaned up automatically. Folders that hold the same tables
    as unpartitioned files are read-only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read the log or an artifact table for all runs. A missing table is returned as empty."""
        path = table_path(self.folder, name)
        if not exists(self.spark, path):
            return create_small_df(self.spark, SCHEMAS[name])
        if has_data_files(self.spark, path):
            return read_table(self.spark, self.folder, name)
        version_entries = [
            f"{run_id}L, {version}"
            for run_id, version in self._versions("[1-9]*").items()
        ]
        latest_version_expr = (
            f"nvl(map({', '.join(version_entries)})[run_id], 0)"
            if version_entries
            else "0"
        )
        df = self.spark.read.schema(f"{SCHEMAS[name]}, version int").parquet(path)
        return df.filter(f"version = {latest_version_expr}").select(
            StructType.fromDDL(SCHEMAS[name]).names
        )

    def artifact(self, name: str, trial: Trial | None) -> DataFrame:
        """Read one artifact of a run. The result is empty if ``trial`` is None."""
        run_filter = col("run_id") == trial.run_id if trial else lit(False)
        return self.table(name).filter(run_filter).drop("run_id")

    def artifacts(self, trial: Trial) -> dict[str, DataFrame]:
        """Return all stored artifacts of a run, keyed by name."""
        return {name: self.artifact(name, trial) for name in self._kept_artifacts()}

    def log(self) -> DataFrame:
        """Return the trial log with its integer parameters cast to int."""
        int_columns = [col(name).cast("int") for name in INTEGER_PARAMS]
        return self.table("trials").select(
            "run_id", "model_type", *int_columns, *FRACTION_PARAMS, "objective"
        )

    def trials(self) -> list[Trial]:
        """Return the logged trials, ordered by run id."""
        rows = self.table("trials").orderBy("run_id").take(MAX_TRIALS + 1)
        require(len(rows) <= MAX_TRIALS, f"the log holds more than {MAX_TRIALS} trials")
        return [Trial.from_row(row) for row in rows]

    def finished(self) -> list[Trial]:
        """Return the logged trials that have an objective, ordered by run id."""
        return [trial for trial in self.trials() if trial.objective is not None]

    def next_run_id(self) -> int:
        """Return the largest logged run id plus one."""
        return max((trial.run_id for trial in self.trials()), default=0) + 1

    def searched(self) -> list[Trial]:
        """Return the trials of the most recently published search."""
        run_ids = set(self._published().get("run_ids", ()))
        return [trial for trial in self.trials() if trial.run_id in run_ids]

    def best(self, model_type: str | None = None) -> Trial | None:
        """Return the best run evaluated on the current basis, optionally filtered by model type.

        The current basis is that of the latest run, or of the search published after it. Runs with
        an unknown basis are always eligible. Training accuracy does not measure generalization, so
        a run evaluated on its own training data is selected only if there is no other.
        """
        runs = [
            run
            for run in self.finished()
            if model_type in (None, run.params.model_type)
        ]
        runs = [
            run for run in runs if not run.basis or run.basis.measured_on != "fit"
        ] or runs
        search = self._published() if any(run.basis for run in runs) else {}
        published_recency = dict.fromkeys(
            search.get("run_ids", ()), search.get("last_run_id", 0) + 0.5
        )
        basis_by_recency = {
            published_recency.get(run.run_id, run.run_id): run.basis
            for run in runs
            if run.basis
        }
        current_basis = (
            basis_by_recency[max(basis_by_recency)] if basis_by_recency else None
        )
        return select_best_trial(
            run for run in runs if run.basis in (None, current_basis)
        )

    def find(self, params: RunParams) -> Trial:
        """Return the best run with these parameters. Fractions may be rounded to two decimals."""
        trials_df = self.table("trials")
        for name in ("model_type", *INTEGER_PARAMS):
            trials_df = trials_df.filter(col(name) == getattr(params, name))
        max_diff = greatest(
            *[F.abs(col(name) - getattr(params, name)) for name in FRACTION_PARAMS]
        )
        candidates_df = trials_df.filter(F.round(max_diff, 9) <= 0.005)
        best_row = candidates_df.orderBy(
            max_diff, asc_nulls_last("objective"), "run_id"
        ).first()
        if best_row is None:
            raise LookupError(f"no run in {self.folder} has the parameters {params}")
        return Trial.from_row(best_row)

    def named(self, name: str) -> Trial:
        """Return the latest finished run with the given ``RunParams.name``."""
        matches = [trial for trial in self.finished() if trial.params.name == name]
        if not matches:
            raise LookupError(f"no finished run in {self.folder} is named {name}")
        return matches[-1]

    def lacks_vectors(self, trial: Trial) -> bool:
        """Return whether the run is logged but has no stored embeddings."""
        existing_tables = [
            name
            for name in ("trials", *_FACTOR_ARTIFACTS)
            if exists(self.spark, self._path(name, trial))
        ]
        return existing_tables == ["trials"]

    def save(self, trial: Trial, artifacts: Mapping[str, DataFrame]) -> None:
        """Save or replace a run. The log is written last, so an interrupted save is not visible."""
        self._require_writable()
        version = self._versions("*", trial.run_id).get(trial.run_id, -1) + 1

        def get_version_path(name: str) -> str:
            return f"{self._path(name, trial)}/version={version}"

        def write_partition(name: str, df: DataFrame) -> None:
            typed_df = conform_to_schema(
                df.withColumn("run_id", lit(trial.run_id)), name
            ).drop("run_id")
            typed_df.write.mode("overwrite").parquet(get_version_path(name))

        uncommitted_artifacts = [
            name for name in ARTIFACTS if exists(self.spark, get_version_path(name))
        ]
        empty_dfs = {
            name: create_small_df(self.spark, SCHEMAS[name])
            for name in uncommitted_artifacts
        }
        run_concurrently(
            self.spark,
            *[
                partial(write_partition, *entry)
                for entry in {**empty_dfs, **artifacts}.items()
            ],
        )
        basis = astuple(trial.basis) if trial.basis else (None, None)
        row = (
            *astuple(trial.params),
            trial.objective,
            trial.log_odds,
            *basis,
            trial.failure,
        )
        schema = f"{_PARAMS_SCHEMA}, {_OUTCOME_SCHEMA}"
        write_partition(
            "trials", create_small_df(self.spark, schema, [row]).coalesce(1)
        )

    def record_incident(
        self, run_id: int, attempt: int, cause: str, message: str
    ) -> None:
        """Record a failed run attempt without launching a Spark job or logging a trial."""
        values = run_id, attempt, cause, message, datetime.now(timezone.utc).isoformat()
        incident = dict(zip(StructType.fromDDL(INCIDENT_SCHEMA).names, values))
        write_json(
            self.spark, f"{self.folder}/incidents/{uuid.uuid4().hex}.json", incident
        )

    def incidents(self) -> DataFrame:
        """Return all failed run attempts, including those that were retried successfully."""
        path = f"{self.folder}/incidents"
        if not exists(self.spark, path):
            return create_small_df(self.spark, INCIDENT_SCHEMA)
        return self.spark.read.schema(INCIDENT_SCHEMA).json(path)

    def copy_from(self, source: RunStore) -> None:
        """Copy the runs missing from this store from ``source``, in one pass per table."""
        existing_run_ids = {trial.run_id for trial in self.trials()}
        if existing_run_ids.issuperset(trial.run_id for trial in source.trials()):
            return
        self._require_writable()
        is_new = ~col("run_id").isin(sorted(existing_run_ids))

        def copy_table(name: str) -> None:
            new_runs_df = (
                source.table(name).filter(is_new).withColumn("version", lit(0))
            )
            writer = new_runs_df.write.partitionBy("run_id", "version")
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(table_path(self.folder, name))

        run_concurrently(
            self.spark,
            *[partial(copy_table, name) for name in source._kept_artifacts()],
        )
        copy_table("trials")

    def publish(self, trials: Sequence[Trial]) -> None:
        """Publish these logged trials as the current search and write its best parameters."""
        best_trial = select_best_trial(trials)
        run_ids = [trial.run_id for trial in trials]
        self.write_best_params(best_trial and best_trial.params)
        search_metadata = {
            "run_ids": run_ids,
            "last_run_id": max(self._versions("*"), default=0),
        }
        write_json(self.spark, f"{self.folder}/search.json", search_metadata)

    def write_best_params(self, params: RunParams | None) -> None:
        """Write the best parameters as a JSON object, which is empty if ``params`` is None."""
        write_json(
            self.spark,
            f"{self.folder}/best_params.json",
            asdict(params) if params else {},
        )

    def read_best_params(self) -> RunParams:
        """Read the published best parameters. Integers may have been written as floats."""
        reader = self.spark.read.schema(_PARAMS_SCHEMA).options(
            mode="FAILFAST", multiLine=True
        )
        row = reader.json(f"{self.folder}/best_params.json").first()
        return RunParams.from_logged(row.asDict())

    def _published(self) -> dict:
        return read_json(self.spark, f"{self.folder}/search.json") or {}

    def _require_writable(self) -> None:
        """Reject unpartitioned tables: adding partitions would hide their files from readers."""
        for name in ("trials", *ARTIFACTS):
            path = table_path(self.folder, name)
            require(
                not has_data_files(self.spark, path),
                f"{path} is flat; copy it to a new store",
            )

    def _kept_artifacts(self) -> list[str]:
        return [
            name
            for name in ARTIFACTS
            if exists(self.spark, table_path(self.folder, name))
        ]

    def _path(self, name: str, trial: Trial) -> str:
        return f"{table_path(self.folder, name)}/run_id={trial.run_id}"

    def _versions(
        self, version_glob: str, run_id_glob: int | str = "*"
    ) -> dict[int, int]:
        """Map each run id to its latest logged version, among those matching the glob patterns."""
        log_glob = f"{table_path(self.folder, 'trials')}/run_id={run_id_glob}/version={version_glob}/*.parquet"
        partitions = [
            path.split("/")[-3:-1] for path in glob_paths(self.spark, log_glob)
        ]
        return dict(
            sorted(
                [int(segment.split("=")[1]) for segment in partition]
                for partition in partitions
            )
        )
