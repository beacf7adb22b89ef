"""Skew-aware lookups against a bucket index, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

BUCKET_KEYS = ["table", "key"]
MAX_TILE_MEMBERS = 512


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two 64-bit fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def probe_buckets(
    probes: DataFrame, index: DataFrame, tile_size: int = MAX_TILE_MEMBERS
) -> DataFrame:
    """Join each probe ``(table, key, fingerprint)`` to all index entries ``(table, key, member)`` in its bucket.

    Returns rows ``(table, key, fingerprint, members)`` instead of exploded pairs. A skewed bucket is salted into
    tiles of about ``tile_size`` members, and its probes into the same number of groups (``lane``). Each
    ``(tile, lane)`` pair has its own join key, so a probe gets one row per tile and no task gets the whole bucket.
    """
    tile_counts = index.groupBy(*BUCKET_KEYS).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = materialize(tile_counts.filter(col("tiles") > 1))
    num_tiles = coalesce("tiles", lit(1))
    all_salts = explode(sequence(lit(0), num_tiles - 1))

    salted_members = (
        skew_aware_join(index, skewed_buckets, BUCKET_KEYS, ["member"], "left")
        .groupBy(
            *BUCKET_KEYS, "tiles", pmod(xxhash64("member"), num_tiles).alias("tile")
        )
        .agg(collect_list("member").alias("members"))
        .select(*BUCKET_KEYS, "tile", all_salts.alias("lane"), "members")
    )
    salted_probes = skew_aware_join(
        probes, skewed_buckets, BUCKET_KEYS, ["fingerprint"], "left"
    ).select(
        *BUCKET_KEYS,
        all_salts.alias("tile"),
        pmod(xxhash64("fingerprint"), num_tiles).alias("lane"),
        "fingerprint"
    )
    return salted_probes.join(
        salted_members.hint("merge"), [*BUCKET_KEYS, "tile", "lane"]
    ).drop("tile", "lane")
