"""Sharding with jump consistent hashing (Lamping and Veach 2014). Uses only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from metercast.llm.documents import pack_other_columns
from metercast.operators.skew import with_distributed_row_number

# The multiplier of the 64-bit linear congruential generator in the paper.
_LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. Even with 2^31 shards, the probability of this many jumps is below 2^-170.
_MAX_JUMPS = 128


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards - 1``. Adding a shard moves keys only to the new shard."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"There must be at least one shard and fewer than 2^31, not {num_shards}."
        )
    # Use decimals to hold the full product, which would overflow a long before the modulus is applied.
    uint64_type = "decimal(20, 0)"
    modulus = lit(str(2**64)).cast(uint64_type)

    def make_state(seed: Column, shard: Column, target: Column) -> Column:
        return struct(
            seed.alias("seed"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        seed = ((state["seed"] * _LCG_MULTIPLIER + 1) % modulus).cast(uint64_type)
        random_value = call_function("div", seed, lit(2**33)) + 1
        next_state = make_state(
            seed, state["target"], (state["target"] + 1) * (float(2**31) / random_value)
        )
        return when(state["target"] < num_shards, next_state).otherwise(state)

    initial_state = make_state(
        pmod(key.cast(uint64_type), modulus).cast(uint64_type), lit(0), lit(0)
    )
    return aggregate(
        sequence(lit(1), lit(min(num_shards, _MAX_JUMPS))), initial_state, jump
    )["shard"].cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Map a key of any type to a shard. The key is hashed as a string, so widening its type does not change the shard."""
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace ``shard``, determined only by ``key`` and ``num_shards``, and ``slot``, the index within the shard.

    Slots are consecutive from 0 and ordered by key, with a row hash as the tiebreaker. They are numbered by range, so
    no task holds a whole shard. Null keys share one shard and sort first. Duplicate rows each get a slot. Texts (null,
    empty or long) and all other columns pass through, and empty input returns no rows.
    """
    sharded = df.select(
        shard_for_key(col(key), num_shards).alias("shard"),
        col(key).alias("key"),
        pack_other_columns(df, ["shard", "slot"]),
    ).withColumn("tie", xxhash64(col("row").cast("string")))
    numbered = with_distributed_row_number(sharded, ["shard"], ["key", "tie"], "place")
    return numbered.select("row.*", "shard", (col("place") - 1).alias("slot"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by ``shard``."""
    assign_shards(df, num_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
