"""Bucketed storage for document blocks, with message passing for corpus-wide lookups.

Some jobs need a corpus-level lookup at nearly every position of every text. One row per position would shuffle
many times the corpus size, so documents are instead stored once, in blocks of a few megabytes. Each block
deduplicates its requests, which also reduces key skew, and the responses are joined back without shuffling the block.
"""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import ArrayType, LongType, StructType

from metercast.llm.memory import release_memory
from metercast.llm.ragged import flatten_strings, to_list_array
from metercast.operators.skew import get_num_partitions
from metercast.session import new_scratch_path

BLOCK_BYTES = 8 << 20
MESSAGE_SCHEMA = "address long, parcel binary"

_LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(BLOCK_BYTES),
    "parquet.page.size.row.check.min": "1",
}


def _with_arrow_batch_bytes(df: DataFrame, max_bytes: int) -> DataFrame:
    """Rebind ``df`` to a cloned session with Arrow batches of about ``max_bytes``, leaving other jobs unaffected."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", max_bytes)
    isolated_session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    isolated_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())

    df.createGlobalTempView(view_name)
    isolated_df = isolated_session.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return isolated_df


def store_blocks(
    df: DataFrame,
    build_block: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
    block_bytes: int,
) -> DataFrame:
    """Pack each batch of about ``block_bytes`` into one row with ``build_block`` and store it with a ``block`` id.

    Blocks are written to the shared scratch directory, bucketed so that joins do not shuffle them. There is one bucket
    per core or per input file, whichever gives more, so that the data per task does not grow with the corpus.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_block, batches)
        release_memory()

    spark = df.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(max(get_num_partitions(df), len(df.inputFiles())), max_buckets)
    blocks = _with_arrow_batch_bytes(df, block_bytes).mapInArrow(build_blocks, schema)
    writer = blocks.withColumn("block", monotonically_increasing_id()).write.bucketBy(
        num_buckets, "block"
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_path(spark, "blocks"),
        **_LARGE_ROW_PARQUET_OPTIONS,
    )
    stored_blocks = spark.table(table_name)
    # Bucketing requires a catalog entry, but the entry can be dropped once the DataFrame is resolved.
    spark.sql(f"DROP TABLE {table_name}")
    return stored_blocks


def store_text_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Store whole documents as blocks ``(rows, n_bytes, block)``, where ``n_bytes`` is their total ``text`` size."""

    def build_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_bytes = len(flatten_strings(batch["text"])[0])
        return pa.record_batch(
            {
                "rows": to_list_array(batch.to_struct_array(), [len(batch)]),
                "n_bytes": [n_bytes],
            }
        )

    schema = StructType().add("rows", ArrayType(docs.schema)).add("n_bytes", LongType())
    return store_blocks(docs, build_block, schema, block_bytes)


def flatten_list_column(
    block: pa.Table | pa.RecordBatch, column: str = "rows"
) -> pa.Array:
    """Return the elements of a list column of a single block."""
    return block[column][0].values


def pack_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress fixed-width records, so that constant and small fields take little space."""
    byte_planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_records(payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decompress payloads from :func:`pack_records` and concatenate their records."""
    width = dtype.itemsize
    byte_planes = [
        np.frombuffer(zstandard.decompress(value.as_py()), np.uint8).reshape(width, -1)
        for value in payloads
    ]
    return np.frombuffer(b"".join(plane.T.tobytes() for plane in byte_planes), dtype)


def make_records(dtype: np.dtype, size: int, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array of ``size`` records from ``fields``. A scalar value is applied to every record."""
    records = np.empty(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def parcels(records: np.ndarray, addresses: np.ndarray) -> pa.Table:
    """Group records by destination address and pack each group into one ``MESSAGE_SCHEMA`` row."""
    order = np.argsort(addresses, kind="stable")
    unique_addresses, group_starts = np.unique(addresses[order], return_index=True)
    payloads = [
        pack_records(group) for group in np.split(records.take(order), group_starts)[1:]
    ]
    return pa.table(
        {
            "address": pa.array(unique_addresses, pa.int64()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def emit_messages(
    blocks: DataFrame, build_messages: Callable[[pa.RecordBatch], pa.Table]
) -> DataFrame:
    """Apply ``build_messages`` to each block and return the resulting ``MESSAGE_SCHEMA`` rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from build_messages(batch.slice(i, 1)).to_batches()

    return blocks.mapInArrow(process_partition, MESSAGE_SCHEMA)


def cogroup_blocks(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each block and the responses, if any, whose ``address`` matches its block id."""

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        result = func(block, block_responses)
        release_memory()
        return result

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("address"))
        .applyInArrow(process_block, schema)
    )
