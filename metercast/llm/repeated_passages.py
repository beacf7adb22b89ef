"""Exact substring deduplication: remove passages found in an earlier document, using one suffix array per shard.

Identical windows must land in the same shard, so the data is partitioned by content. There are three stages:

1. Select an anchor for every window and count anchors across the corpus. If an anchor occurs only once, its
   windows are unique.
2. Shuffle the remaining windows as short excerpts, partitioned by anchor, or by their own bytes if the anchor is a
   hot key. Each shard's suffix and longest common prefix (LCP) arrays identify the first document with each window.
3. Send the match results back to the stored document blocks and remove the duplicate spans.

Hashes are used only for partitioning. Matches are determined by comparing bytes, so the result is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from metercast.llm import blocks
from metercast.llm.anchors import AnchorPartitioner, Runs
from metercast.llm.documents import pack_other_columns, text_or_empty
from metercast.llm.ragged import (
    flatten_strings,
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    chunk_slices,
    to_struct_array,
)
from metercast.llm.routes import FAN_OUT, Route
from metercast.llm.suffix_arrays import build_permuted_lcp, build_suffix_array
from metercast.session import materialize

MIN_LENGTH = 50
HOT_ANCHOR_THRESHOLD = 20_000

_EXCERPT_BATCH_SIZE = 1 << 17
_EXCERPTS_PER_SUFFIX_ARRAY = 1 << 15
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_ANCHOR_COUNT_DTYPE = np.dtype([("key", "i8"), ("count", "i4"), ("block", "i8")])
_SHARED_ANCHOR_DTYPE = np.dtype([("key", "i8"), ("is_crowded", "?")])
_MATCH_RESULT_DTYPE = np.dtype([("number", "i4"), ("repeated_windows", "i4")])
_RESULT_SCHEMA = (
    "n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"
)


def _deduplicate_excerpts(
    excerpts: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each excerpt's dictionary code, plus a representative row index and the minimum document id per code."""
    buffer = pa.py_buffer(np.ascontiguousarray(excerpts))
    encoded = pa.Array.from_buffers(
        pa.binary(excerpts.shape[1]), len(excerpts), [None, buffer]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    unique_indices = np.empty(n_distinct, np.int64)
    min_doc_ids = np.full(n_distinct, _NULL_ID_SENTINEL)
    unique_indices[codes] = np.arange(len(codes))
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return codes, unique_indices, min_doc_ids


@dataclass(frozen=True)
class _PassageMatcher:
    """Executor-side matching stages. An excerpt is a byte row holding a run's text, zero padding and window count."""

    anchoring: AnchorPartitioner
    crowded_anchor: int
    to_shards: Route
    to_blocks: Route

    @property
    def _width(self) -> int:
        return self.anchoring.length + self.anchoring.choices

    @property
    def excerpt_layout(self) -> np.dtype:
        """The record dtype of a shuffled excerpt, including the fields that identify its source."""
        source_fields = [("doc_id", "i8"), ("block", "i8"), ("number", "i4")]
        return np.dtype([*source_fields, ("route", "u2"), ("bytes", "u1", self._width)])

    def count_anchors(self, block: pa.RecordBatch) -> pa.Table:
        """Count the anchors in one block and emit each count to the anchor's shard."""
        runs = self.anchoring.runs(
            *flatten_strings(blocks.flatten_list_column(block).field("text"))
        )
        keys, counts = np.unique(runs.keys, return_counts=True)
        records = blocks.make_records(
            _ANCHOR_COUNT_DTYPE,
            len(keys),
            key=keys,
            count=counts,
            block=block["block"][0].as_py(),
        )
        return self.to_shards.parcels(records, keys >> 32)

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        """Find one shard's anchors that occur more than once in the corpus and emit them to their source blocks."""
        records = blocks.unpack_records(messages["parcel"], _ANCHOR_COUNT_DTYPE)
        anchor_codes = pa.array(records["key"]).dictionary_encode().indices.to_numpy()
        totals = np.bincount(anchor_codes, records["count"])[anchor_codes]
        shared = records[totals > 1]
        is_hot = totals[totals > 1] > self.crowded_anchor
        responses = blocks.make_records(
            _SHARED_ANCHOR_DTYPE, len(shared), key=shared["key"], is_crowded=is_hot
        )
        return self.to_blocks.parcels(responses, shared["block"])

    def _excerpts(
        self, rows: pa.StructArray, responses: pa.Table
    ) -> Iterator[tuple[Runs, np.ndarray, np.ndarray]]:
        """Yield batches of a block's runs that have shared anchors, with their excerpts and document ids."""
        data, offsets = flatten_strings(rows.field("text"))
        shared = blocks.unpack_records(responses["parcel"], _SHARED_ANCHOR_DTYPE)
        runs = self.anchoring.runs(data, offsets)
        anchor_indices = (
            pc.index_in(runs.keys, pa.array(shared["key"])).fill_null(-1).to_numpy()
        )
        runs = runs.take(anchor_indices >= 0)
        is_hot = shared["is_crowded"][anchor_indices[anchor_indices >= 0]]

        doc_ids = rows.field("doc_id").fill_null(_NULL_ID_SENTINEL).to_numpy()
        byte_windows = sliding_window_view(np.pad(data, (0, self._width)), self._width)
        for batch_slice in chunk_slices(
            np.where(is_hot, runs.windows, 1), _EXCERPT_BATCH_SIZE
        ):
            batch = runs.take(batch_slice)
            hot_mask = is_hot[batch_slice]
            single_windows = self.anchoring.single_windows(data, batch.take(hot_mask))
            batch = Runs(
                *map(np.concatenate, zip(batch.take(~hot_mask), single_windows))
            )
            excerpts = byte_windows[batch.starts] * (
                np.arange(self._width)
                < batch.windows[:, None] + self.anchoring.length - 1
            )
            excerpts[:, -1] = batch.windows
            yield batch, excerpts, doc_ids[
                np.searchsorted(offsets, batch.starts, "right") - 1
            ]

    def send_excerpts(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Deduplicate one block's excerpts per batch and emit each to its shard with its minimum document id."""
        messages = [blocks.parcels(np.empty(0), np.empty(0, np.int64))]
        code_offset = 0
        for runs, excerpts, doc_ids in self._excerpts(
            blocks.flatten_list_column(block), responses
        ):
            _, unique_indices, min_doc_ids = _deduplicate_excerpts(excerpts, doc_ids)
            keys = runs.keys[unique_indices]
            excerpt_ids = code_offset + np.arange(len(unique_indices))
            source_fields = {
                "doc_id": min_doc_ids,
                "block": block["block"][0].as_py(),
                "number": excerpt_ids,
            }
            records = blocks.make_records(
                self.excerpt_layout,
                len(keys),
                **source_fields,
                route=keys,
                bytes=excerpts[unique_indices],
            )
            messages.append(self.to_shards.parcels(records, keys >> 32))
            code_offset += len(unique_indices)
        return pa.concat_tables(messages).combine_chunks()

    def _first_holders(self, excerpts: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """For each window of each excerpt, return the minimum document id among the excerpts that contain it."""
        length = self.anchoring.length
        window_counts = excerpts[:, -1].astype(np.int64)
        data = excerpts[np.arange(self._width) < window_counts[:, None] + length - 1]
        is_window = np.arange(self.anchoring.choices) < window_counts[:, None]
        starts = (
            sizes_to_offsets(window_counts + length - 1)[:-1, None]
            + np.arange(self.anchoring.choices)
        )[is_window]
        suffix_doc_ids = np.full(len(data), _NULL_ID_SENTINEL)
        suffix_doc_ids[starts] = np.repeat(doc_ids, window_counts)

        order = build_suffix_array(data)
        group_starts = np.flatnonzero(build_permuted_lcp(data, order)[order] < length)
        suffix_doc_ids[order] = np.repeat(
            np.minimum.reduceat(suffix_doc_ids[order], group_starts),
            np.diff(group_starts, append=len(order)),
        )
        min_doc_ids = np.full(is_window.shape, _NULL_ID_SENTINEL)
        min_doc_ids[is_window] = suffix_doc_ids[starts]
        return min_doc_ids

    def judge_excerpts(self, messages: pa.Table) -> pa.Table:
        """Find one shard's windows that occur in a document with a smaller id and emit bitmasks to their source blocks."""
        records = blocks.unpack_records(messages["parcel"], self.excerpt_layout)
        route_order = np.argsort(records["route"], kind="stable")
        route_sizes = np.unique_counts(records["route"]).counts
        route_offsets = sizes_to_offsets(route_sizes)
        masks = np.zeros(len(records), np.int64)
        for route_slice in chunk_slices(route_sizes, _EXCERPTS_PER_SUFFIX_ARRAY):
            batch_indices = route_order[
                route_offsets[route_slice.start] : route_offsets[route_slice.stop]
            ]
            excerpts = records["bytes"][batch_indices]
            doc_ids = records["doc_id"][batch_indices]
            codes, unique_indices, min_doc_ids = _deduplicate_excerpts(
                excerpts, doc_ids
            )
            is_repeated = (
                self._first_holders(excerpts[unique_indices], min_doc_ids)[codes]
                < doc_ids[:, None]
            )
            masks[batch_indices] = is_repeated @ (
                1 << np.arange(self.anchoring.choices)
            )
        hits = np.flatnonzero(masks)
        matches = blocks.make_records(
            _MATCH_RESULT_DTYPE,
            len(hits),
            number=records["number"][hits],
            repeated_windows=masks[hits],
        )
        return self.to_blocks.parcels(matches, records["block"][hits])

    def _repeated_windows(
        self, rows: pa.StructArray, n_bytes: int, responses: pa.Table
    ) -> np.ndarray:
        """Return a mask of the block positions whose window also occurs in a document with a smaller id."""
        matches = blocks.unpack_records(
            responses.filter(pc.field("is_verdict"))["parcel"], _MATCH_RESULT_DTYPE
        )
        is_repeated = np.zeros(n_bytes, bool)
        code_offset = 0
        bit_positions = np.arange(self.anchoring.choices, dtype=np.int32)
        for runs, excerpts, doc_ids in self._excerpts(
            rows, responses.filter(~pc.field("is_verdict"))
        ):
            codes, _, min_doc_ids = _deduplicate_excerpts(excerpts, doc_ids)
            batch_matches = matches[
                (matches["number"] >= code_offset)
                & (matches["number"] < code_offset + len(min_doc_ids))
            ]
            masks = np.zeros(len(min_doc_ids), np.int32)
            masks[batch_matches["number"] - code_offset] = batch_matches[
                "repeated_windows"
            ]
            masks = np.where(
                doc_ids > min_doc_ids[codes], (1 << runs.windows) - 1, masks[codes]
            ).astype(np.int32)
            run_indices, window_offsets = np.nonzero(
                masks[:, None] >> bit_positions & 1
            )
            is_repeated[runs.starts[run_indices] + window_offsets] = True
            code_offset += len(min_doc_ids)
        return is_repeated

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove all bytes covered by repeated windows from one block."""
        rows = blocks.flatten_list_column(block)
        data, offsets = flatten_strings(rows.field("text"))
        edges = np.flatnonzero(
            np.diff(
                self._repeated_windows(rows, len(data), responses),
                prepend=False,
                append=False,
            )
        )
        starts = edges[::2]
        ends = edges[1::2] + self.anchoring.length - 1
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        # Offset by the row index so that spans from adjacent documents are not merged.
        first_spans, lengths = merge_spans(starts + row_indices, ends + row_indices)
        starts = starts[first_spans]
        row_indices = row_indices[first_spans]

        segment_lengths = np.diff(
            np.column_stack([starts, starts + lengths]).ravel(),
            prepend=0,
            append=len(data),
        )
        kept_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        kept_offsets = sizes_to_offsets(
            np.diff(offsets)
            - np.bincount(row_indices, lengths, len(rows)).astype(np.int64)
        )
        spans = to_struct_array(
            start=starts - offsets[row_indices],
            end=starts - offsets[row_indices] + lengths,
        )
        columns = {
            "row": rows.field("row"),
            "n_bytes": np.diff(offsets),
            "removed_spans": to_list_array(
                spans, np.bincount(row_indices, minlength=len(rows))
            ),
            "kept": pa.array(
                [part.tobytes() for part in np.split(kept_bytes, kept_offsets[1:-1])],
                pa.binary(),
            ),
        }
        return pa.table(columns)


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = blocks.BLOCK_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every passage of at least ``min_length`` UTF-8 bytes that occurs in a document with a smaller ``doc_id``.

    Replaces ``text`` with ``n_bytes``, ``removed_spans`` (maximal byte ranges, end exclusive) and ``kept`` (the
    remaining bytes). Existing columns with these names are overwritten; all others pass through. ``kept`` is binary
    because a span boundary may split a character. Passages are matched against the original input, never cross
    document boundaries, and may repeat within the first document that contains them. The tuning parameters do not
    affect the result: ``block_bytes``, ``hot_anchor_threshold`` (the count above which an anchor's windows are spread
    across all shards) and ``fan_out`` (the number of shards or blocks above which the shuffle uses relay stages).

    Nothing is removed from null or short texts. Rows with the same id, including duplicate rows, are not deduplicated
    against each other, and null ids sort last. Empty input returns no rows.
    """
    if min_length < 8:
        raise ValueError(f"Passages must be at least 8 bytes long, not {min_length}.")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    rows = docs.select(
        col("doc_id").cast("long"),
        text_or_empty(),
        pack_other_columns(docs, ["text", *result_schema.names]),
    )
    text_blocks = blocks.store_text_blocks(rows, block_bytes)
    num_shards = (text_blocks.agg(F.sum("n_bytes")).first()[0] or 0) // block_bytes + 1
    to_shards = Route(num_shards, fan_out)
    to_blocks = Route.to_blocks(text_blocks, fan_out)
    matcher = _PassageMatcher(
        AnchorPartitioner(min_length, num_shards),
        hot_anchor_threshold,
        to_shards,
        to_blocks,
    )

    anchor_counts = blocks.emit_messages(text_blocks, matcher.count_anchors)
    shared_anchors = to_shards.at_each_address(
        anchor_counts, _ANCHOR_COUNT_DTYPE, matcher.find_shared_anchors
    )
    shared_anchors = materialize(
        to_blocks.delivered(shared_anchors, _SHARED_ANCHOR_DTYPE)
    )
    excerpts = blocks.cogroup_blocks(
        text_blocks, shared_anchors, matcher.send_excerpts, blocks.MESSAGE_SCHEMA
    )
    matches = to_shards.at_each_address(
        excerpts, matcher.excerpt_layout, matcher.judge_excerpts
    )
    matches = to_blocks.delivered(matches, _MATCH_RESULT_DTYPE)
    responses = shared_anchors.withColumn("is_verdict", lit(False)).union(
        matches.withColumn("is_verdict", lit(True))
    )
    deduplicated = blocks.cogroup_blocks(
        text_blocks,
        responses,
        matcher.cut,
        StructType([rows.schema["row"], *result_schema]).toNullable(),
    )
    return deduplicated.select("row.*", *result_schema.names)
