"""Skew-aware joins and row numbering for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from metercast.session import is_single_machine, materialize

_SALT_BUCKETS_PER_TASK = 4
_SLOT_BYTES = 8
_FILTER_WORDS, _KEYS_PER_WORD = 1 << 20, 4


def get_num_partitions(df: DataFrame) -> int:
    """Return the larger of the default parallelism and the session's shuffle partition count."""
    spark = df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    # Ignore Spark's default of 200 on a single machine, where it would only split the series into tiny batches.
    shuffle_partitions = (
        spark.conf.get(conf_key, "1")
        if is_single_machine(spark)
        else spark.conf.get(conf_key)
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def repartition_for_compute(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for CPU-bound work.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce many model fits into a few tasks.
    """
    return df.repartition(get_num_partitions(df), *keys)


def _is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan is only a scan with projections and filters, and therefore cheap to recompute."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes as a fixed-width slot plus any variable-length payload."""
    payload_bytes = lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            payload_bytes,
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            payload_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        payload_bytes = key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return coalesce(payload_bytes.cast("long"), lit(0)) + _SLOT_BYTES


def _fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, measured rather than estimated, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    row_bytes = sum(
        _estimate_value_bytes(df[i], field.dataType)
        for i, field in enumerate(df.schema)
    )
    return threshold >= 0 and (df.select(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _find_hot_keys(facts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, each with a ``_salts`` count proportional to its row share.

    There are at most ``_SALT_BUCKETS_PER_TASK`` hot keys per task, so the result is safe to broadcast.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * get_num_partitions(facts)
    counts = facts.groupingSets([list(join_keys), []], *join_keys).agg(
        count("*").alias("_rows"), grouping_id().alias("_total")
    )
    top_counts = materialize(counts.orderBy(desc("_rows")).limit(num_buckets + 1))
    num_salts = ceil(
        col("_rows") * num_buckets / (top_counts.agg(F.max("_rows")).first()[0] or 1)
    ).cast("int")
    return top_counts.filter((col("_total") == 0) & (num_salts > 1)).select(
        *join_keys, num_salts.alias("_salts")
    )


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a smaller dimension on potentially skewed keys, such as a request or customer ID.

    Dimensions can also grow large, so the dimension is computed once and measured. If small enough, it is
    broadcast to avoid shuffling the facts; AQE would only detect this after the shuffle. Otherwise, fact rows
    with hot keys are salted by ``salt_cols``, and only the dimension rows for those keys are replicated.
    Omit ``salt_cols`` if the keys cannot be skewed. Streaming input is never salted, since its keys cannot be
    counted in advance.
    """
    if not _is_plain_scan(dimension):
        dimension = materialize(dimension)
    if _fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(join_keys), how)
    if not salt_cols or facts.isStreaming:
        return facts.join(dimension.hint("merge"), list(join_keys), how)
    hot_keys = broadcast(_find_hot_keys(facts, join_keys))
    num_salts = coalesce("_salts", lit(1))
    # Hashing the partition ID spreads even exact duplicates and, unlike a random salt, is stable across task retries.
    salt = pmod(F.hash(*salt_cols, spark_partition_id()), num_salts)
    salted_facts = facts.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", salt
    )
    replicated_dim = dimension.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop("_salts")
        .join(replicated_dim.drop("_salts").hint("merge"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter facts with a Bloom filter, without shuffling them. An exact join must follow to drop false positives.

    ``keys`` is read twice, and its column types must match the facts. The filter sets three bits per key in a
    single word. Its broadcast size is capped; beyond a few million keys, only the false positive rate increases.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(
        key_hash, lit(min(keys.count() // _KEYS_PER_WORD + 1, _FILTER_WORDS))
    )
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, n).bitwiseAND(63).cast("int") for n in (32, 40, 48)
    ]
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = col("_bits").bitwiseAND(bitmask) == bitmask
    return facts.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & might_contain,
        "left_semi",
    )


def with_distributed_row_number(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group without sending an entire group, or the whole table, to one task.

    Rows are range-partitioned evenly, then sorted and numbered within each partition. The group's row count in
    earlier partitions is added as an offset. ``group_keys`` must not be null, and ``order_by`` must break all ties.
    """
    partitioned = df.repartitionByRange(
        get_num_partitions(df), *group_keys, *order_by
    ).sortWithinPartitions(*group_keys, *order_by)
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitioning.
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    range_keys = [*group_keys, "_range"]

    # The input has one row per group and range, so each window has at most as many rows as there are tasks.
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*group_keys).orderBy("_range")
    ) - col("_rows")
    range_stats = partitioned.groupBy(*range_keys).agg(
        count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    offsets = materialize(
        range_stats.select(
            *range_keys, (preceding_count + 1 - col("_first_id")).alias("_shift")
        )
    )
    return skew_aware_join(partitioned, offsets, range_keys).select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )
