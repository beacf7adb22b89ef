"""Tests for block storage and multi-hop routing of records to their destination addresses."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from metercast.llm import blocks
from metercast.llm.routes import FAN_OUT, Route
from tests.llm.corpus import documents

MESSAGE_DTYPE = np.dtype([("sender", "i8"), ("number", "i4")])
KEY_COUNT_DTYPE = np.dtype([("key", "i8"), ("count", "i4"), ("block", "i8")])
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BLOCK_NUMBERS = [
    (partition << 33) + offset
    for partition in range(3)
    for offset in range(7 - partition)
]


@pytest.mark.parametrize(
    ("size", "fan_out", "spans"),
    [
        (1, 2, []),
        (4096, 4096, []),
        (4097, 4096, [65]),
        (27, 3, [9, 3]),
        (28, 3, [27, 9, 3]),
        (10**7, 4096, [3163]),
    ],
)
def test_route_uses_minimum_hops_for_fan_out(size, fan_out, spans):
    assert Route(size, fan_out).spans == spans


def test_route_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="two ways"):
        Route(5, 1)


@pytest.mark.parametrize(
    ("route", "addresses"),
    [
        (Route(20), range(20)),
        (Route(20, 5), range(20)),
        (Route(21, 3, 7), BLOCK_NUMBERS),
    ],
)
def test_records_are_delivered_exactly_once_in_per_sender_order(
    spark, route, addresses
):
    dtype = MESSAGE_DTYPE
    destinations = np.random.default_rng(0).choice(addresses, (6, 200))

    def send(batches):
        for sender in pa.Table.from_batches(batches)["id"].to_pylist():
            messages = route.parcels(
                blocks.make_records(dtype, 200, sender=sender, number=np.arange(200)),
                destinations[sender],
            )
            assert len(messages) <= route.fan_out
            yield from messages.to_batches()

    def receive(messages):
        records = blocks.unpack_records(messages["parcel"], dtype)
        by_sender = records[np.argsort(records["sender"], kind="stable")]
        return pa.table(
            {
                "address": messages["address"][:1],
                "letters": [list(map(list, by_sender.tolist()))],
            }
        )

    messages_df = spark.range(6, numPartitions=3).mapInArrow(
        send, blocks.MESSAGE_SCHEMA
    )
    actual = route.at_each_address(
        messages_df, dtype, receive, "address long, letters array<array<long>>"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (address, np.argwhere(destinations == address).tolist())
        for address in addresses
    ]


def test_message_count_and_size_stay_bounded_for_ten_million_addresses():
    def build_messages(num_addresses: int) -> pa.Table:
        keys = np.sort(
            np.random.default_rng(0).integers(num_addresses << 32, size=600_000)
        )
        return Route(num_addresses).parcels(
            blocks.make_records(KEY_COUNT_DTYPE, len(keys), key=keys, count=1, block=5),
            keys >> 32,
        )

    baseline = build_messages(64)
    scaled = build_messages(10**7)
    assert len(scaled) <= FAN_OUT and scaled.nbytes < 2 * baseline.nbytes


def test_blocks_are_split_by_byte_size_without_changing_session_config(
    spark, monkeypatch
):
    original_save = DataFrameWriter.saveAsTable
    observed_limits = []

    def spy_save(*args, **kwargs):
        observed_limits.append(spark.conf.get(BATCH_BYTES_SETTING))
        original_save(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save)
    blocks_df = blocks.store_text_blocks(
        documents(spark, [(n, "x" * 1000) for n in range(40)], partitions=2), 4000
    )
    sizes = [row.n_bytes for row in blocks_df.collect()]
    route = Route.to_blocks(blocks_df)
    assert sum(sizes) == 40_000 and max(sizes) <= 5000
    max_blocks_per_partition = np.bincount(
        [row.block >> 33 for row in blocks_df.collect()]
    ).max()
    assert (route.size, route.per_partition) == (
        2 * max_blocks_per_partition,
        max_blocks_per_partition,
    )
    assert (
        observed_limits == [spark.conf.get(BATCH_BYTES_SETTING)]
        and blocks_df.sparkSession is spark
    )
    assert not spark.catalog.listTables("global_temp")
