"""Repartitioning of wide rows by explicit partition index, with reduced shuffle size."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

# Bytes buffered per task before serializing. Above the task limit, blobs are too small to pay off.
_GATHERED_BYTES = 32 * 2**20
_MAX_PACKED_TASKS = 2000

# Above this ratio of distinct values, strings do not benefit from dictionary encoding.
_UNIQUE_RATIO_THRESHOLD = 0.9


def get_advisory_partition_bytes(df: DataFrame) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    size = df.sparkSession.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.match(r"(\d+)(.?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def repartition_by_index(
    rows: DataFrame, num_partitions: int, index: Column
) -> DataFrame:
    """Assign each row to partition `index` modulo `num_partitions`.

    Rows with the same target partition are shuffled together as compressed Parquet blobs. A
    row-based shuffle is several times larger for data with many repeated strings.
    """
    assigned = rows.withColumn("_task", pmod(index, lit(num_partitions)).cast("int"))
    if num_partitions > _MAX_PACKED_TASKS:
        return assigned.repartitionById(num_partitions, "_task").drop("_task")

    def serialize_by_partition(
        batches: list[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        remaining = pa.Table.from_batches(batches).sort_by("_task")
        for group in remaining["_task"].value_counts().to_pylist():
            chunk = remaining[: group["counts"]]
            remaining = remaining[group["counts"] :]
            partition_id = pa.array([group["values"]], pa.int32())
            yield pa.record_batch(
                {
                    "_task": partition_id,
                    "pack": [_serialize_to_parquet(chunk.drop_columns("_task"))],
                }
            )

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _GATHERED_BYTES:
                yield from serialize_by_partition(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from serialize_by_partition(buffer)

    def deserialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["pack"]:
                yield from pq.ParquetFile(blob.as_buffer()).iter_batches(
                    use_threads=False
                )

    blobs = assigned.mapInArrow(serialize_batches, "_task int, pack binary")
    return blobs.repartitionById(num_partitions, "_task").mapInArrow(
        deserialize_batches, rows.schema
    )


def _serialize_to_parquet(rows: pa.Table) -> bytes:
    """Serialize rows to Parquet, omitting statistics since they only help with data skipping.

    High-cardinality strings, such as IDs, use delta encoding. With dictionary encoding, the bits
    per row would grow with the row count.
    """
    delta_encodings = {
        name: "DELTA_BYTE_ARRAY"
        for name, values in zip(rows.column_names, rows.columns)
        if pa.types.is_string(values.type)
        and len(values.unique()) > _UNIQUE_RATIO_THRESHOLD * len(rows)
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[
            name for name in rows.column_names if name not in delta_encodings
        ],
        column_encoding=delta_encodings,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()
