"""File utilities for storage shared by all executors, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tastemill.session import is_local

_MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUCCESS_MARKER = "_SUCCESS"
# Parquet v2 stores integers as bit-packed deltas, whereas v1 uses eight bytes per value.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_SCOPED_SCRATCH: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_scratch", default=None
)
# Per session: the number of open short_lived_shuffles contexts and the original setting value.
_SHUFFLE_CLEANUP_STATE: dict[SparkSession, tuple[int, str]] = {}
_SHUFFLE_CLEANUP_LOCK = Lock()


@dataclass(frozen=True)
class ManagedFolder:
    """A folder that this application created and can therefore safely delete."""

    _files: Any
    _location: Any

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It gets a new folder in the scratch space of its
    default file system, which goes when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        tmp_dir = spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        fs, hadoop_path = _resolve_hadoop_path(
            spark, f"{tmp_dir}/tastemill-{uuid.uuid4().hex}"
        )
        fs.mkdirs(hadoop_path)
        ManagedFolder(fs, hadoop_path).remove_at_exit()
        folder = fs.makeQualified(hadoop_path).toString()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tastemill/{app_id}/{prefix}-{uuid.uuid4().hex}"


def stage(frame: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize a DataFrame as a new scratch table that is deleted when the application exits.

    Unlike a cache, the table survives executor loss, supports column pruning and gives the
    optimizer accurate size statistics. See ``write_table`` for ``compact``.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    _get_writer(frame, compact).mode("errorifexists").option(
        _MARK_SUCCESS_SETTING, False
    ).parquet(path)
    scratch_folder = ManagedFolder(*_resolve_hadoop_path(spark, path))
    scoped_folders = _SCOPED_SCRATCH.get()
    if scoped_folders is None:
        scratch_folder.remove_at_exit()
    else:
        scoped_folders.append(scratch_folder)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the tables staged in this context, including via ``run_concurrently``."""
    scoped_folders: list[ManagedFolder] = []
    token = _SCOPED_SCRATCH.set(scoped_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH.reset(token)
        for scratch_folder in scoped_folders:
            scratch_folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query ends instead of at garbage collection.

    Use this for steps whose results are all staged or collected, so that no shuffle is reused.
    The setting is session-wide, so when contexts overlap, the last one to exit restores it.
    """
    with _SHUFFLE_CLEANUP_LOCK:
        ref_count, original_value = _SHUFFLE_CLEANUP_STATE.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        _SHUFFLE_CLEANUP_STATE[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            ref_count, _ = _SHUFFLE_CLEANUP_STATE.pop(spark)
            if ref_count > 1:
                _SHUFFLE_CLEANUP_STATE[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def short_lived_files(spark: SparkSession) -> Iterator[None]:
    """Clean up both the staged tables and the shuffle files of a step that persists its results."""
    with short_lived_scratch(), short_lived_shuffles(spark):
        yield


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of ``stage`` for rows too large for a columnar file."""
    get_shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    scoped_folders = _SCOPED_SCRATCH.get()
    if scoped_folders is not None:
        path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        scoped_folders.append(
            ManagedFolder(*_resolve_hadoop_path(frame.sparkSession, path))
        )
    return checkpointed_df


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``: a Parquet file or a folder of them."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def write_table(
    frame: DataFrame, folder: str, name: str, *partition_by: str, compact: bool = False
) -> DataFrame:
    """Write or overwrite table ``name`` in ``folder`` and return a DataFrame that reads it.

    Use ``compact`` for large tables of ids and timestamps. Avoid it for the small side of a join,
    because the optimizer uses file size to decide whether to broadcast.
    """
    path = table_path(folder, name)
    writer = (
        _get_writer(frame, compact)
        .mode("overwrite")
        .option(_MARK_SUCCESS_SETTING, True)
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_temporary_table(frame: DataFrame, folder: str, name: str) -> ManagedFolder:
    """Write a table with ``write_table`` and return a handle for the caller to delete it."""
    write_table(frame, folder, name)
    return ManagedFolder(
        *_resolve_hadoop_path(frame.sparkSession, table_path(folder, name))
    )


def write_raw_files(frame: DataFrame, path: str, suffix: str, terminator: str) -> None:
    """Write a single column as raw bytes to a new folder, with ``terminator`` after each value.

    Each non-empty partition produces one file whose name ends with ``suffix``.
    """
    spark = frame.sparkSession
    values_df = frame.select(frame[0].cast("string"))
    values_df.write.mode("errorifexists").option(_MARK_SUCCESS_SETTING, False).text(
        path, "none", terminator
    )
    fs, output_path = _resolve_hadoop_path(spark, path)
    for part_file in (status.getPath() for status in fs.listStatus(output_path)):
        stem, _, extension = part_file.toString().rpartition(".")
        if extension == "txt" and not fs.rename(
            part_file, _resolve_hadoop_path(spark, stem + suffix)[1]
        ):
            raise OSError(f"could not give a file the name {stem}{suffix}")
    fs.createNewFile(_resolve_hadoop_path(spark, f"{path}/{_SUCCESS_MARKER}")[1])


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the tables in ``folder`` that ``write_table`` committed."""
    markers = glob_paths(spark, f"{table_path(folder, '*')}/{_SUCCESS_MARKER}")
    return sorted(path.split("/")[-2].removesuffix(".parquet") for path in markers)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (first_fs, first_path), (second_fs, second_path) = _resolve_hadoop_path(
        spark, first
    ), _resolve_hadoop_path(spark, second)
    return first_fs.makeQualified(first_path).equals(
        second_fs.makeQualified(second_path)
    )


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a data file or a folder that directly contains data files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return any(
        status.isFile() and status.getPath().getName()[0] not in "._"
        for status in statuses
    )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON document as a single line."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write((json.dumps(value, sort_keys=True) + "\n").encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document, or None if it is missing or an interruption left it empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes() or "null")
    finally:
        stream.close()


def has_settings(spark: SparkSession, path: str, settings: Any) -> bool:
    """Return whether these settings are stored at ``path``. Raise if the stored ones differ."""
    stored = read_json(spark, path)
    expected = json.loads(json.dumps(settings))
    if stored not in (None, expected):
        raise ValueError(f"{path} records {stored}, not {expected}; use another folder")
    return stored is not None


def _get_writer(frame: DataFrame, compact: bool) -> DataFrameWriter:
    return frame.write.options(**_COMPACT_WRITE_OPTIONS) if compact else frame.write


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
