"""A multi-stage shuffle with bounded fan-out that keeps messages (batches of records) large as the corpus grows.

A larger corpus has more shards, pages and blocks. With one message per sender and address, messages would shrink to
single records, which compress poorly and are dominated by overhead. Instead, each sender partitions its records into
a bounded number of address ranges. A relay merges several senders' records for one range, about as much data as one
address receives, and repartitions them into narrower ranges, until each range is a single address.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, spark_partition_id

from metercast.llm import blocks
from metercast.llm.memory import release_memory
from metercast.operators.skew import get_num_partitions

# Up to 32 GB of blocks needs no relay stage, and one stage is enough for 128 TB.
FAN_OUT = 4096

_ADDRESSES_PER_TASK = 8
# A block id stores its row index in this many low bits and its partition id in the bits above.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class Route:
    """A shuffle plan for ``size`` addresses in which each sender or relay emits at most ``fan_out`` messages.

    Addresses are either zero-based indices or block ids, with at most ``per_partition`` blocks per partition.
    Records passed to one :meth:`parcels` call for the same address arrive in one message, in their original order.
    """

    size: int
    fan_out: int = FAN_OUT
    per_partition: int = 0

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(
                f"A route must fan out at least two ways, not {self.fan_out}."
            )

    @classmethod
    def to_blocks(cls, stored_blocks: DataFrame, fan_out: int = FAN_OUT) -> "Route":
        """Create a route whose addresses are the ids of the stored blocks."""
        max_indices = stored_blocks.agg(
            F.max(shiftright("block", _ROW_INDEX_BITS)),
            F.max(col("block") % (1 << _ROW_INDEX_BITS)),
        ).first()
        num_partitions, per_partition = ((index or 0) + 1 for index in max_indices)
        return cls(num_partitions * per_partition, fan_out, per_partition)

    @property
    def spans(self) -> list[int]:
        """The number of addresses per range at each relay stage. All stages use the same fan-out."""
        num_stages = next(
            depth for depth in count(1) if self.fan_out**depth >= self.size
        )
        stage_fan_out = next(
            width
            for width in count(int(self.size ** (1 / num_stages)))
            if width**num_stages >= self.size
        )
        return [stage_fan_out**remaining for remaining in range(num_stages - 1, 0, -1)]

    def parcels(
        self, records: np.ndarray, addresses: np.ndarray, completed_stages: int = 0
    ) -> pa.Table:
        """Pack records into messages for the next stage. Messages for a relay include each record's final address."""
        remaining_spans = self.spans[completed_stages:]
        if not remaining_spans:
            return blocks.parcels(records, addresses)
        partition_ids, row_indices = np.divmod(addresses, 1 << _ROW_INDEX_BITS)
        addressed_records = blocks.make_records(
            _addressed_dtype(records.dtype),
            len(records),
            address=addresses,
            record=records,
        )
        return blocks.parcels(
            addressed_records,
            (partition_ids * self.per_partition + row_indices) // remaining_spans[0],
        )

    def grouped(self, df: DataFrame, *extra_keys: str) -> GroupedData:
        """Group by ``address`` and ``extra_keys``, repartitioning so each task has few groups regardless of core count."""
        num_partitions = max(get_num_partitions(df), self.size // _ADDRESSES_PER_TASK)
        return df.repartition(num_partitions, "address", *extra_keys).groupBy(
            "address", *extra_keys
        )

    def _relayed(
        self, messages: DataFrame, record_dtype: np.dtype, stage: int
    ) -> DataFrame:
        def forward_messages(group: pa.Table) -> pa.Table:
            addressed_records = blocks.unpack_records(
                group["parcel"], _addressed_dtype(record_dtype)
            )
            return self.parcels(
                addressed_records["record"], addressed_records["address"], stage + 1
            )

        # Salt by partition id: a retried task may batch its records differently, but they keep the same salt.
        salted = messages.withColumn("lane", spark_partition_id() % self.spans[stage])
        return self.grouped(salted, "lane").applyInArrow(
            forward_messages, blocks.MESSAGE_SCHEMA
        )

    def delivered(self, messages: DataFrame, record_dtype: np.dtype) -> DataFrame:
        """Run the output of :meth:`parcels` through all relay stages, leaving unwrapped records keyed by final address."""
        for stage in range(len(self.spans)):
            messages = self._relayed(messages, record_dtype, stage)
        return messages

    def at_each_address(
        self,
        messages: DataFrame,
        record_dtype: np.dtype,
        handler: Callable[[pa.Table], pa.Table],
        schema: str = blocks.MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Deliver the messages, group them by final address and apply ``handler`` to each group."""

        def process_group(group: pa.Table) -> pa.Table:
            result = handler(group)
            release_memory()
            return result

        return self.grouped(self.delivered(messages, record_dtype)).applyInArrow(
            process_group, schema
        )


def _addressed_dtype(record_dtype: np.dtype) -> np.dtype:
    return np.dtype([("address", "i8"), ("record", record_dtype)])
