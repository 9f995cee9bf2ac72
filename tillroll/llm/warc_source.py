"""The `warc` Spark data source, for local files and any filesystem that PyArrow supports.

Filters on header columns are pushed down to the reader, which decodes payloads only for matching
records. Options: `payload=false` reads headers only; `partitionBytes` is the size limit for packing
small files into one partition; `fileBytes` is the size at which the writer rolls to a new file.

The writer commits files by listing them in manifests, and readers load only the listed files.
Orphan files from failed or retried tasks are never read, and nothing is renamed or deleted.
"""

import io
import operator
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import SLICE_BYTES, Batches
from tillroll.llm.warc_format import (
    MalformedWarcError,
    encode_record,
    extract_http_payload,
    read_records,
)
from tillroll.sources.filesystem import qualify_path

# Headers exposed as top-level columns. The rest go in the `headers` map, with lowercase keys.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_COLUMNS, pa.string())
    | {
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_PUSHDOWN_FILTERS = (
    *_COMPARISONS,
    api.In,
    api.IsNull,
    api.IsNotNull,
    api.EqualNullSafe,
)

_MANIFEST_PREFIX = "_manifest-"
_ROWS_PER_BATCH = 4096


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read the records matching the pushed-down predicate `where` from a WARC file or directory.

    A corrupt file fails the job with an error naming the file. Prefer this function to
    `spark.read.format("warc")`: Spark 4.1 applies the filters most recently pushed down to a
    Python data source to every use of the same DataFrame.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    records_df = (
        spark.read.format("warc").options(**options).load(qualify_path(spark, path))
    )
    # This always-true, nondeterministic predicate stops Spark from pushing down later filters.
    return records_df.where(where).where(spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, path: str, **options: object) -> None:
    """Atomically append records to a directory.

    The input has a `block` column and, optionally, any header columns and a `headers` map.
    """
    spark = records_df.sparkSession
    spark.dataSource.register(WarcSource)
    records_df.write.format("warc").options(**options).save(
        qualify_path(spark, path), mode="append"
    )


class WarcSource(api.DataSource):
    """Data source that exposes WARC files as a table with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"],
            with_payload=self.options.get("payload", "true").lower() != "false",
            partition_bytes=int(self.options.get("partitionBytes", 16 * 2**20)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or name a new folder"
            )
        writer = WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", 128 * 2**20))
        )
        # Write an empty manifest so that even the first job's files are hidden until it commits.
        writer.commit([])
        return writer


class WarcReader(api.DataSourceReader):
    """Streams files without splitting them: one large file or several small ones per partition."""

    def __init__(self, path: str, with_payload: bool, partition_bytes: int) -> None:
        self._path = path
        self._with_payload = with_payload
        self._partition_bytes = partition_bytes
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        file_groups, group_bytes = [[]], 0
        for file in sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        ):
            if file_groups[-1] and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(paths) for paths in file_groups]

    def read(self, partition: api.InputPartition) -> Batches:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) == _ROWS_PER_BATCH or batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_path(self._path)
        header_names = {
            column: header.lower() for column, header in HEADER_COLUMNS.items()
        }
        try:
            with io.BufferedReader(filesystem.open_input_file(path), 2**20) as file:
                for headers, read_block in read_records(file):
                    row = {
                        column: headers.pop(name, None)
                        for column, name in header_names.items()
                    }
                    row.update(
                        content_length=int(headers.pop("content-length")),
                        headers=headers,
                    )
                    if not all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        continue
                    if self._with_payload:
                        is_http = (row["content_type"] or "").startswith(
                            "application/http"
                        )
                        row["payload"] = (
                            extract_http_payload(read_block())
                            if is_http
                            else read_block()
                        )
                    yield row
        except MalformedWarcError as error:
            raise MalformedWarcError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes WARC files, using unique file names for each task attempt."""

    def __init__(self, path: str, file_bytes: int) -> None:
        self._path, self._file_bytes = path, file_bytes

    def write(self, iterator: Batches) -> _WarcCommitMessage:
        filesystem, directory = _resolve_path(self._path)
        gzip_members = (_encode(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_member in gzip_members:
            file_names.append(f"records-{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{directory}/{file_names[-1]}", None, 2**20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(gzip_members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, directory = _resolve_path(self._path)
        filesystem.create_dir(directory)
        file_names = [name for message in messages for name in message.names]
        with filesystem.open_output_stream(
            f"{directory}/{_MANIFEST_PREFIX}{uuid.uuid4().hex}"
        ) as manifest:
            # The trailing newline marks the manifest as complete; without it no file is committed.
            manifest.write(" ".join(file_names).encode() + b"\n")


def _encode(row: dict) -> bytes:
    headers = {header: row.get(column) for column, header in HEADER_COLUMNS.items()}
    return encode_record(headers | dict(row.get("headers") or ()), row["block"] or b"")


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or an unescaped Hadoop-style URI to a filesystem and path."""
    if ":/" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(path.rstrip("/"), safe=":/@"))


def _list_archives(path: str) -> list[fs.FileInfo]:
    """List WARC files at or under `path`, skipping uncommitted ones where manifests exist."""
    filesystem, root = _resolve_path(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    files = [entry for entry in entries if entry.is_file]
    committed_by_dir: dict[str, set[str]] = {}
    for manifest in (
        file for file in files if file.base_name.startswith(_MANIFEST_PREFIX)
    ):
        with filesystem.open_input_stream(manifest.path) as stream:
            names, _, _ = stream.read().decode().rpartition("\n")
        committed_by_dir.setdefault(posixpath.dirname(manifest.path), set()).update(
            names.split()
        )

    def is_visible(file: fs.FileInfo) -> bool:
        directory, name = posixpath.split(file.path)
        if directory in committed_by_dir:
            return name in committed_by_dir[directory]
        return name.endswith((".warc", ".warc.gz"))

    return list(filter(is_visible, files))


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    columns = (*HEADER_COLUMNS, "content_length")
    return (
        isinstance(predicate, _PUSHDOWN_FILTERS) and predicate.attribute[0] in columns
    )


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    match predicate:
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case api.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)
