"""Write WARC archives, make them seekable, and read records through an index.

An archive gzipped as a single stream is not splittable, so one task must read it sequentially.
`normalise_archives` decompresses it once, writes each record as a separate gzip member, and stores
the offsets in a sidecar index. Any subset of records can then be read in parallel.

Tasks access files through `pyarrow.fs`, so folders must be URIs that all executors can open.
Writes are atomic and deterministic, so failed tasks can be retried safely.
"""

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainhouse.llm.rows import broadcast_if_small, find_exact_duplicates
from grainhouse.llm.warc_records import (
    END_OF_RECORD,
    CorruptArchiveError,
    build_record,
    parse_fields,
    payload_digest,
    read_content_block,
    read_header,
)
from grainhouse.operators.joins import get_shuffle_partitions
from grainhouse.sources.files import HadoopPath
from grainhouse.sources.scratch import materialize

_INDEX_SUFFIX = ".index.jsonl"
_RECORDS_PER_BATCH = 256

# Maps index column names to the WARC header fields they are copied from.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_RESULT_SCHEMA = "source string, path string, n_records long, error string"
_RECORDS_SCHEMA = (
    "record_type string, record_id string, url string, refers_to string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def write_archives(
    pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0, level: int = 1
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`), each archive as a single gzip stream.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records. Record ids have the form `<urn:page:ID>`, and
    `date` is the capture time. Null HTML is written as an empty payload and a null URL as `about:blank`.
    Pages with a null id are always responses, and duplicate rows are not dropped.

    Returns the `path` of each archive. Files not in this list should be ignored.
    """
    folder = _ensure_folder(pages.sparkSession, folder)
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(nvl(html, '')) AS html"
    )
    revisits = find_exact_duplicates(
        pages.where(octet_length("html") >= min_revisit_bytes),
        "page_id",
        col("html"),
        F.max,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            compressor = zlib.compressobj(level, wbits=31)
            compressed = bytearray()
            for page_id, url, html, original_id in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                refers_to = None if original_id is None else f"<urn:page:{original_id}>"
                compressed += compressor.compress(
                    build_record(
                        f"<urn:page:{page_id}>",
                        url or "about:blank",
                        date,
                        html,
                        refers_to,
                    )
                )
            compressed += compressor.flush()
            path = f"{folder}/{hashlib.sha1(compressed).hexdigest()}.warc.gz"
            with _atomic_write(path) as archive:
                archive.write(compressed)
            yield pa.record_batch({"path": [path]})

    return materialize(
        pages.join(broadcast_if_small(revisits), "page_id", "left").mapInArrow(
            write_partition, "path string"
        )
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file under `folder`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(folder).select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Rewrite the archive at each `path` into `folder` with one gzip member per record and a sidecar index.

    Record bytes are preserved regardless of the original member boundaries. Archives are streamed, so a
    task holds at most one compressed record in memory. Null and duplicate paths are skipped.

    Returns `source`, the new `path`, `n_records` and `error`. For a corrupt archive, the records before
    the corruption are kept and `error` describes the problem.
    """
    folder = _ensure_folder(archives.sparkSession, folder)
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalise_archive(path, folder, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    source_paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(archives))
    )
    return materialize(source_paths.mapInArrow(normalise_partition, _RESULT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type, id, URL and location of each record in the normalised archives in `folder`."""
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST")
        .json(folder)
    )
    archive_name = substring_index("_metadata.file_name", _INDEX_SUFFIX, 1)
    return index.withColumn(
        "path", concat(lit(f"{HadoopPath(spark, folder)}/"), archive_name)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index`, which may be any subset of the index rows.

    Returns `record_type`, `record_id`, `url`, `refers_to`, `payload` (without the HTTP header),
    `payload_bytes` and `payload_digest`. Revisit records have a null payload and report the size and
    digest of the original payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = sorted(zip(*(column.to_pylist() for column in batch.columns)))
            for path, archive_entries in groupby(entries, key=lambda entry: entry[0]):
                with _open_input_file(path) as archive:
                    for chunk in batched(archive_entries, _RECORDS_PER_BATCH):
                        records = [
                            _parse_record(archive.read_at(length, offset))
                            for _, offset, length in chunk
                        ]
                        yield pa.RecordBatch.from_pylist(records, schema)

    return index.select("path", "offset", "length").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    path = f"{folder}/{hashlib.sha1(source.encode()).hexdigest()}.warc.gz"
    result = {"source": source, "path": path, "n_records": 0}
    offset = 0
    with _open_input_file(source) as source_file, _atomic_write(
        path + _INDEX_SUFFIX
    ) as index, _atomic_write(path) as archive:
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=source_file, mode="rb"), level
            ):
                entry = {
                    column: fields.get(name) for column, name in _INDEXED_FIELDS.items()
                }
                index.write(
                    json.dumps(
                        {"offset": offset, "length": len(member), **entry}
                    ).encode()
                    + b"\n"
                )
                offset += archive.write(member)
                result["n_records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            result["error"] = str(exc)
    return result


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) for each record in a decompressed stream."""
    while header := read_header(stream):
        compressor = zlib.compressobj(level, wbits=31)
        chunks = [
            compressor.compress(header.raw),
            *map(compressor.compress, read_content_block(stream, header)),
        ]
        yield header.fields, b"".join(
            [*chunks, compressor.compress(END_OF_RECORD), compressor.flush()]
        )


def _parse_record(member: bytes) -> dict:
    stream = io.BytesIO(zlib.decompress(member, wbits=31))
    header = read_header(stream)
    fields = header.fields
    payload = b"".join(read_content_block(stream, header))
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    record = {column: fields.get(name) for column, name in _INDEXED_FIELDS.items()}
    if record["record_type"] != "revisit":
        return {
            **record,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        }
    content_length = parse_fields(http_header).get("content-length", "")
    return {
        **record,
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": int(content_length) if content_length.isdecimal() else None,
        "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2]
        or None,
    }


def _ensure_folder(spark: SparkSession, folder: str) -> str:
    location = HadoopPath(spark, folder)
    location.make_folder()
    return str(location)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it to `uri` on success."""
    fs, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid4().hex}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)
