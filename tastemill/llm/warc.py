"""Deduplicated web archives: each payload is stored once and other captures reference it.

Pages and archives are both converted to DataFrames with ``RECORD_SCHEMA``. Only the headers are
shuffled, keyed by payload digest, and they are first aggregated to one row per digest, so any
number of records may share a payload. File I/O uses Spark's text source, so any file system works,
a retried task leaves no partial file, and an archive of any size is read as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    nvl,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.llm import warc_format
from tastemill.llm.batches import SLICE_BYTES, map_texts, slice_batches
from tastemill.llm.joins import join_small_int_column
from tastemill.llm.warc_format import BLANK_LINE
from tastemill.operators.joins import lookup_join
from tastemill.operators.sampling import repeat_rows
from tastemill.sources.storage import stage, write_raw_files

# ``payload`` and ``payload_bytes`` are null for revisits; ``refers_to*`` are null for responses.
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, "
    "http_head binary, payload_digest string, payload_bytes bigint, payload binary, "
    "refers_to string, refers_to_url string, refers_to_date string"
)
# Below this payload size, a revisit record saves almost no space.
MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
_REFERENCE_COLUMNS = {
    "refers_to": "record_id",
    "refers_to_url": "url",
    "refers_to_date": "date",
}
_CAPTURE_COLUMNS = [name for name in _COLUMNS if name not in ("record_id", "payload")]
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
# Approximate size of a record, excluding its payload.
_HEADER_BYTES = 1000
# Status of a page ID: keep its record, replace it with a revisit, or ambiguous (null or repeated).
_STAYS, _GOES, _UNCLEAR = range(3)


def to_response_records(pages: DataFrame, date: str = UNKNOWN_DATE) -> DataFrame:
    """Convert each ``page_id, url, html`` row to a response record captured at ``date``.

    The payload is the full HTML in UTF-8, with null treated as empty. A null or empty URL becomes
    ``about:blank`` and a null ID stays null. Other columns are ignored, whatever their names.
    """
    payload = nvl("html", lit("")).cast("binary")
    columns = {
        "record_type": lit("response"),
        "page_id": col("page_id").cast("bigint"),
        "url": expr("nvl(nullif(url, ''), 'about:blank')"),
        "date": lit(date),
        "http_head": format_string(_HTTP_HEAD, length(payload)).cast("binary"),
        "payload_digest": sha1(payload),
        "payload_bytes": length(payload).cast("bigint"),
        "payload": payload,
        **dict.fromkeys(_REFERENCE_COLUMNS, lit(None).cast("string")),
    }
    records = pages.select([column.alias(name) for name, column in columns.items()])
    return _assign_record_ids(records, monotonically_increasing_id()).select(_COLUMNS)


def deduplicate(records: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Deduplicate payloads of at least ``min_bytes`` and assign new IDs to all records.

    Among responses with the same SHA-1, the one with the largest ``page_id`` is kept. Null sorts
    lowest, and ties are broken by the later date and then the greater URL. The other responses and
    any existing revisits become revisits of it. A revisit whose payload is not in the input keeps
    its reference. Every input row yields one record, so among duplicate rows one is kept and the
    rest become revisits. Empty input gives empty output. IDs depend only on content, not on row
    order or partitioning.
    """
    headers = _expand_copies(records.select(_CAPTURE_COLUMNS), count("*"))
    is_eligible = (col("record_type") == "revisit") | (
        col("payload_bytes") >= min_bytes
    )
    first_copies = headers.withColumn(
        "record_type", expr("if(copy = 0, record_type, NULL)")
    )
    linked = _attach_original_response(
        headers, first_copies, "date", "url", "record_id"
    )
    is_duplicate = is_eligible & (col("record_id") != col("original.record_id"))
    revisits = linked.filter(
        is_duplicate | (col("record_type") == "revisit")
    ).withColumns(
        {
            "record_type": lit("revisit"),
            **{
                name: nvl(f"original.{source}", name)
                for name, source in _REFERENCE_COLUMNS.items()
            },
        }
    )
    revisits = stage(revisits.drop("original", "payload_bytes"))
    responses = _exclude_revisits(records, headers, revisits, min_bytes)
    return responses.unionByName(revisits, allowMissingColumns=True).select(_COLUMNS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes``, and ``payload`` if present, from its response.

    Adds ``original``, a struct of that response's ``page_id, date, url, record_id``. It is null for
    responses and for revisits whose payload is not in the input. If several responses share a
    digest, one is chosen as in ``deduplicate``. ``records`` is scanned multiple times, so it should
    be materialized first.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    records, is_revisit = records.drop("original"), col("record_type").eqNullSafe(
        "revisit"
    )
    linked = _attach_original_response(
        records.filter(is_revisit),
        records,
        "date",
        "url",
        "record_id",
        *payload_columns,
    )
    linked = linked.withColumns(
        {name: col(f"original.{name}") for name in payload_columns}
    )
    linked = linked.withColumn("original", col("original").dropFields(*payload_columns))
    return records.filter(~is_revisit).unionByName(linked, allowMissingColumns=True)


def write_archives(records: DataFrame, path: str) -> None:
    """Write one ``.warc.gz`` file per partition to a new directory, one gzip member per record."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(slice_batches(batches, "payload")):
            rows = batch.to_pylist()
            warcinfo = (
                [] if batch_index else [warc_format.build_warcinfo_record(rows[0])]
            )
            encoded = [*warcinfo, *map(warc_format.encode_record, rows)]
            members = [warc_format.compress_record(record)[:-1] for record in encoded]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = map_texts(records.select(_COLUMNS), compress, "member binary")
    write_raw_files(members, path, ".warc.gz", terminator="\0")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the responses and revisits from a directory of ``.warc.gz`` and ``.warc`` files.

    Adds the source path as ``file``. A response's digest and size are computed from its bytes, even
    if ``payloads`` is false. Other record types are skipped, and a corrupt file fails the job.
    Compressed files are streamed, while an uncompressed file must fit in a task's memory.
    """
    separator = BLANK_LINE.decode()
    compressed = spark.read.text(path, lineSep=separator, pathGlobFilter="*.warc.gz")
    uncompressed = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    fields = StructType.fromDDL(f"{RECORD_SCHEMA}, file string")
    schema = StructType(
        [field for field in fields if payloads or field.name != "payload"]
    )

    def parse(lines: DataFrame) -> DataFrame:
        chunks = lines.select("_metadata.file_path", col("value").cast("binary"))
        return map_texts(
            chunks,
            lambda batches: _parse_archive_chunks(batches, to_arrow_schema(schema)),
            schema,
        )

    return parse(compressed).union(parse(uncompressed))


def _parse_archive_chunks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Parse file chunks into record batches.

    Neither file type is ever split, so all chunks of a file reach the same task in order.
    """
    slices = slice_batches(batches, "value")
    chunks = (chunk for batch in slices for chunk in zip(*batch.to_pydict().values()))
    rows, buffered_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        try:
            for record in warc_format.decode_records(
                chunk + BLANK_LINE for _, chunk in file_chunks
            ):
                rows.append(record | {"file": file})
                buffered_bytes += _HEADER_BYTES + record.get("payload_bytes", 0)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        except ValueError as error:
            raise ValueError(f"{file} is damaged: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, schema)


def _attach_original_response(
    df: DataFrame, records: DataFrame, *columns: str
) -> DataFrame:
    """Add ``original``: the response with the row's digest and the largest ``page_id, *columns``.

    It is null unless several records share that digest.
    """
    response = when(col("record_type") == "response", struct("page_id", *columns))
    digests = records.groupBy("payload_digest").agg(
        F.max(response).alias("original"), count("*").alias("_n_records")
    )
    shared_digests = stage(digests.filter("_n_records > 1"))
    return lookup_join(df, shared_digests, "payload_digest", count="_n_records").drop(
        "_n_records"
    )


def _exclude_revisits(
    records: DataFrame, headers: DataFrame, revisits: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the records that are not in ``revisits``, with the new IDs of their headers.

    Records are filtered by page ID through a bitmap, which avoids shuffling the payloads. Only
    records with a null or duplicate page ID are shuffled and distinguished by content.
    """
    tagged_ids = headers.select("page_id", lit(_STAYS).alias("fate")).union(
        revisits.select("page_id", lit(_GOES))
    )
    is_ambiguous = isnull("page_id") | (count_if(col("fate") == _STAYS) > 1)
    status = when(is_ambiguous, _UNCLEAR).otherwise(F.max("fate")).alias("fate")
    statuses = stage(
        tagged_ids.groupBy("page_id").agg(status).filter(f"fate != {_STAYS}")
    )
    rows = records.select(col("page_id").alias("doc_id"), *_CAPTURE_COLUMNS, "payload")
    rows = join_small_int_column(
        rows, statuses.toDF("doc_id", "fate"), "fate", _UNCLEAR
    ).drop("doc_id")
    unambiguous = rows.filter(f"fate = {_STAYS} AND page_id IS NOT NULL").drop("fate")
    unambiguous = _assign_record_ids(unambiguous, lit(0))
    if statuses.filter(f"fate = {_UNCLEAR}").isEmpty():
        return unambiguous
    ambiguous = rows.filter(f"fate = {_UNCLEAR} OR page_id IS NULL").drop("fate")
    n_retained = when(col("payload_bytes") < min_bytes, count("*")).otherwise(1)
    retained = _expand_copies(ambiguous, n_retained).join(
        revisits, "record_id", "left_anti"
    )
    return unambiguous.unionByName(retained.drop("copy"))


def _expand_copies(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each distinct row ``n_copies`` (an aggregate) times, with a unique ID per ``copy``."""
    counted = stage(df.groupBy(df.columns).agg(n_copies.alias("n_copies")))
    copies = repeat_rows(counted, "n_copies", "copy")
    return _assign_record_ids(copies, col("copy")).drop("n_copies")


def _assign_record_ids(df: DataFrame, copy_index: Column) -> DataFrame:
    """Set ``record_id`` to a name-based UUID of the capture columns and ``copy_index``."""
    hex_digest = md5(
        concat(to_json(struct(*_CAPTURE_COLUMNS)), copy_index.cast("string"))
    )
    uuid = regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return df.withColumn("record_id", concat(lit("<urn:uuid:"), uuid, lit(">")))
