"""Shared schema conventions and helpers for document tables.

A table requires the columns ``doc_id`` (an integer) and ``text``. Null text is treated as empty. IDs should be
unique, but this is not required: where identity matters, a document is a distinct (ID, text) pair.
A null ID is treated as a regular ID and sorts last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    struct,
    when,
    xxhash64,
)

from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

DOCUMENT_KEY = ("doc_id", "text_key")

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above them.
_ROW_INDEX_BITS = 33


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes documents sharing an ID."""
    return xxhash64("text").alias("text_key")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``DOCUMENT_KEY`` and the text, to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("long"), text_key(), text_or_empty())


def pack_other_columns(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Pack all columns except ``exclude`` into a ``row`` struct, to avoid name collisions with intermediate columns."""
    names = df.drop(*exclude).columns
    return struct(*[col("`" + name.replace("`", "``") + "`") for name in names]).alias(
        "row"
    )


def _freeze_partitioning(df: DataFrame) -> DataFrame:
    """Pin the partitioning of ``df``. Otherwise each job recomputes file splits based on the active executors."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.javaRDD(), df._jdf.schema()), spark
    )


def _zip_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Zip two DataFrames with matching partition sizes into struct pairs. PySpark's zip would pickle each row."""
    spark = left.sparkSession
    pairs = left._jdf.javaRDD().zip(right._jdf.javaRDD()).rdd()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        left._jdf.encoder(), right._jdf.encoder()
    )
    return DataFrame(spark._jsparkSession.createDataset(pairs, encoder).toDF(), spark)


def _compute_keep_flags(
    positions: DataFrame, keys_to_drop: DataFrame, drop_repeats: bool
) -> DataFrame:
    """Add a ``stays`` flag to each ``(document, place)`` row, indicating whether to keep it."""
    cutoffs = keys_to_drop.select(
        struct(*DOCUMENT_KEY).alias("document"), lit(-1).cast("long").alias("last_kept")
    )
    if drop_repeats:
        occurrences = positions.groupBy("document").agg(
            F.min("place"), count("*").alias("copies")
        )
        cutoffs = cutoffs.union(occurrences.filter(col("copies") > 1).drop("copies"))
    cutoffs = cutoffs.groupBy("document").agg(F.min("last_kept").alias("last_kept"))
    keep_flag = coalesce(col("place") <= col("last_kept"), lit(True)).alias("stays")
    return skew_aware_join(positions, cutoffs, ["document"], ["place"], "left").select(
        "document", "place", keep_flag
    )


def drop_documents(
    docs: DataFrame, keys_to_drop: DataFrame, drop_repeats: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOCUMENT_KEY`` is not in ``keys_to_drop``, preserving all columns.

    With ``drop_repeats``, keep only the first row of each document, in table order. Text is never shuffled:
    only the keys are joined, and the resulting keep flags are zipped back onto each partition in row order.
    ``docs`` must therefore have the same row order on every read, as stored tables do; otherwise the job fails.
    """
    key = struct(col("doc_id").cast("long").alias("doc_id"), text_key()).alias(
        "document"
    )
    keyed = _freeze_partitioning(docs.select(key, pack_other_columns(docs)))
    positions = materialize(
        keyed.select("document", monotonically_increasing_id().alias("place"))
    )
    if positions.isEmpty():
        return docs
    partition_id = shiftright("place", _ROW_INDEX_BITS).cast("int")
    keep_flags = _compute_keep_flags(
        positions, keys_to_drop, drop_repeats
    ).repartitionById(keyed.rdd.getNumPartitions(), partition_id)
    flagged = _zip_rows(keyed, keep_flags.sortWithinPartitions("place")).toDF(
        "own", "verdict"
    )
    is_aligned = col("own.document") == col("verdict.document")
    order_error = raise_error(
        "The documents came in another order when they were read again. Store them first."
    )
    return flagged.filter(
        when(is_aligned, col("verdict.stays")).otherwise(order_error)
    ).select("own.row.*")
