"""A bucketed, merge-on-read Parquet table that supports upserts by key."""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from metercast.operators.skew import skew_aware_join, get_num_partitions
from metercast.sources import files
from metercast.sources.schemas import Schema, to_ddl
from metercast.sources.stores import conform_to_schema, create_empty_df

BUCKET_BYTES = 128 << 20

_MANIFEST = "_manifest.json"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Manifest:
    """Table metadata: ``buckets`` maps each bucket to its versions and their sizes in bytes, oldest first.

    Buckets use extendible hashing (Fagin et al. 1979). A table starts with ``first`` buckets, and a split
    redistributes a bucket's keys to buckets whose modulus is larger by a power of two. Each bucket holds the hashes
    with one remainder of its modulus, and the bucket IDs of each modulus follow those of the previous modulus.
    """

    first: int
    buckets: dict[int, dict[str, int]]

    @classmethod
    def parse(cls, data: dict | list) -> Self:
        """Build a manifest from decoded JSON. The list format holds each bucket's versions without their sizes."""
        if isinstance(data, list):
            return cls(
                len(data),
                {
                    bucket: dict.fromkeys(versions, 0)
                    for bucket, versions in enumerate(data)
                },
            )
        return cls(
            data["first"],
            {int(bucket): sizes for bucket, sizes in data["buckets"].items()},
        )

    def _modulus(self, bucket: int) -> int:
        return self.first << (bucket // self.first + 1).bit_length() - 1

    def bucket_of(self, key_hash: str) -> Column:
        """Return the bucket ID column, given the SQL expression for the key hash."""
        levels = {
            modulus: list(ids)
            for modulus, ids in groupby(sorted(self.buckets), self._modulus)
        }
        id_exprs = [
            f"pmod({key_hash}, {modulus}L) + {modulus - self.first}L"
            for modulus in levels
        ]
        branches = [
            f"WHEN {expr} IN ({str(ids)[1:-1]}) THEN {expr}"
            for expr, ids in zip(id_exprs, levels.values())
        ]
        return F.expr(
            f"CASE {' '.join(branches)} END" if len(levels) > 1 else id_exprs[0]
        )

    def emptied(self, split_counts: dict[int, int]) -> Self:
        """Return a manifest with each bucket in ``split_counts`` replaced by that many empty ones (a power of two)."""
        unchanged_buckets = {
            bucket: sizes
            for bucket, sizes in self.buckets.items()
            if bucket not in split_counts
        }
        new_buckets = (
            bucket + self._modulus(bucket) * (count - 1 + i)
            for bucket, count in split_counts.items()
            for i in range(count)
        )
        return type(self)(
            self.first, unchanged_buckets | {bucket: {} for bucket in new_buckets}
        )


def _repartition_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition by bucket so that each task does not write a file to every bucket."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", "bucket")
    # The rebalance hint is ignored without AQE, which Spark disables for the micro-batches of a stateful stream.
    return df.repartitionById(num_buckets, col("bucket").cast("int"))


@dataclass(frozen=True)
class KeyedTable:
    """A table stored under ``path`` where upserting a key replaces all existing rows for that key.

    Keys are hashed into buckets on the ``bucket_by`` columns, which default to all ``keys``. Each write is a delta
    containing only the changed keys, and a bucket is compacted after ``compact_after`` deltas. The cost of writes,
    compactions and key lookups is therefore proportional to the buckets they touch. The initial bucket count is
    ``buckets``, which defaults to the session's parallelism. A bucket that exceeds ``bucket_bytes`` is split without
    affecting the others, so lookup cost stays constant as the table grows. A key never spans multiple buckets.

    Writes are atomic and idempotent: each goes to a new directory that becomes visible only once its commit marker
    exists, so a failed write leaves the table unchanged. Nothing is deleted: directories that the latest manifest
    does not reference are left to the storage retention policy. Concurrent writers are not supported.

    ``keys`` must not be null. If keys may be skewed, set ``spread_by`` to columns that distinguish a key's rows.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    spread_by: Sequence[str] = ()
    compact_after: int = 16
    bucket_by: Sequence[str] = ()
    buckets: int | None = None
    bucket_bytes: int = BUCKET_BYTES

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot unaffected by later writes, pruned to the buckets of the rows in ``near`` if given."""
        manifest = self._manifest()
        if manifest is None:
            return create_empty_df(self.spark, self.schema)
        if near is None:
            return self._current(manifest, list(manifest.buckets))
        buckets_df = near.select(manifest.bucket_of(self._key_hash())).distinct()
        return self._current(manifest, [bucket for (bucket,) in buckets_df.collect()])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows for their keys, and return the rows as written."""
        manifest = self._manifest() or Manifest.parse(
            [[]] * (self.buckets or get_num_partitions(rows))
        )
        version, written_buckets = self._write(rows, manifest)
        manifest = self._rewrite(
            manifest,
            {b: 1 for b in written_buckets if self._is_cluttered(manifest.buckets[b])},
        )
        self._rewrite(manifest, self._splits(manifest, written_buckets))
        return self._scan((version, bucket) for bucket in written_buckets).select(
            *self.schema
        )

    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(f'CAST({name} AS {self.schema[name]})' for name in self.bucket_by or self.keys)})"

    def _is_cluttered(self, version_sizes: dict[str, int]) -> bool:
        base_size, *delta_sizes = version_sizes.values()
        return len(delta_sizes) >= self.compact_after or sum(delta_sizes) > max(
            base_size, self.bucket_bytes
        )

    def _splits(self, manifest: Manifest, buckets: Sequence[int]) -> dict[int, int]:
        """Return the split count for each compacted, oversized bucket, targeting buckets at most half full."""
        sizes = {
            b: sum(manifest.buckets[b].values())
            for b in buckets
            if len(manifest.buckets[b]) == 1
        }
        oversized_buckets = [
            bucket for bucket, size in sizes.items() if size > self.bucket_bytes
        ]
        if not oversized_buckets:
            return {}
        by_bucket = self._current(manifest, oversized_buckets).groupBy(
            manifest.bucket_of(self._key_hash())
        )
        key_counts = dict(
            by_bucket.agg(count_distinct(F.expr(self._key_hash()))).collect()
        )
        extra_buckets = {
            b: min(2 * sizes[b] // self.bucket_bytes, key_counts[b] - 1)
            for b in oversized_buckets
        }
        return {
            bucket: 1 << count.bit_length()
            for bucket, count in extra_buckets.items()
            if count
        }

    def _rewrite(self, manifest: Manifest, split_counts: dict[int, int]) -> Manifest:
        """Rewrite each bucket in ``split_counts`` into that many buckets. A count of 1 only compacts it."""
        new_manifest = manifest.emptied(split_counts)
        if split_counts:
            self._write(self._current(manifest, list(split_counts)), new_manifest)
        return new_manifest

    def _current(self, manifest: Manifest, buckets: Sequence[int]) -> DataFrame:
        df = self._scan(
            (version, bucket)
            for bucket in buckets
            for version in manifest.buckets[bucket]
        )
        deltas = [
            (version, bucket)
            for bucket in buckets
            for version in list(manifest.buckets[bucket])[1:]
        ]
        if deltas:
            latest_versions_df = (
                self._scan(deltas)
                .groupBy(*self.keys)
                .agg(F.max("version").alias("newest"))
            )
            if self.spread_by:
                df = skew_aware_join(
                    df, latest_versions_df, self.keys, self.spread_by, "left"
                )
            else:
                df = df.join(latest_versions_df, list(self.keys), "left")
            df = df.filter(col("newest").isNull() | (col("version") == col("newest")))
        return df.select(*self.schema)

    def _write(self, rows: DataFrame, manifest: Manifest) -> tuple[str, list[int]]:
        """Write a new version, add it to ``manifest`` and commit. Return the version name and the buckets written."""
        version_numbers = [
            int(name.removeprefix("version=")[:10])
            for name in files.list_child_names(self.spark, self.path)
        ]
        version = f"{max(version_numbers, default=-1) + 1:010d}-{uuid.uuid4().hex}"
        version_dir = f"{self.path}/version={version}"
        bucketed_df = conform_to_schema(rows, self.schema, self.path).withColumn(
            "bucket", manifest.bucket_of(self._key_hash())
        )
        _repartition_by_bucket(bucketed_df, len(manifest.buckets)).write.partitionBy(
            "bucket"
        ).parquet(version_dir)

        child_names = files.list_child_names(self.spark, version_dir)
        written_buckets = [
            int(name.removeprefix("bucket="))
            for name in child_names
            if name.startswith("bucket=")
        ]
        for bucket in written_buckets:
            manifest.buckets[bucket][version] = files.size(
                self.spark, f"{version_dir}/bucket={bucket}"
            )
        files.write_bytes(
            self.spark,
            f"{version_dir}/{_MANIFEST}",
            json.dumps(asdict(manifest)).encode(),
        )
        files.touch(self.spark, f"{version_dir}/{_COMPLETE}")
        return version, written_buckets

    def _manifest(self) -> Manifest | None:
        for name in reversed(files.list_child_names(self.spark, self.path)):
            if files.exists(self.spark, f"{self.path}/{name}/{_COMPLETE}"):
                return Manifest.parse(
                    json.loads(
                        files.read_bytes(self.spark, f"{self.path}/{name}/{_MANIFEST}")
                    )
                )
        return None

    def _scan(self, partitions: Iterable[tuple[str, int]]) -> DataFrame:
        schema = {**self.schema, "version": "string", "bucket": "bigint"}
        paths = [
            f"{self.path}/version={version}/bucket={bucket}"
            for version, bucket in partitions
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*paths)
        )
