"""Positional inverted index with phrase and proximity search.

The index is partitioned by document into segments of a few megabytes. This keeps each segment's posting lists short,
even for the most frequent term, and co-locates all the postings needed for a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from metercast.llm.blocks import BLOCK_BYTES
from metercast.llm.documents import select_keyed_text, text_or_empty
from metercast.llm.memory import release_memory
from metercast.llm.ragged import (
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    parent_indices,
    local_indices,
    chunk_slices,
    to_struct_array,
)
from metercast.llm.words import ROW_BYTES, split_words, iter_text_chunks
from metercast.operators.skew import repartition_for_compute
from metercast.session import new_scratch_path

WORD_BYTE_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
QUERY_BLOCK_BYTES = 4 << 20

# Each row stores a term's delta-encoded word positions within a segment. The row for the empty term is the
# directory, which instead lists the segment's documents in word position order.
_DIRECTORY_TERM = ""
_INDEX_SCHEMA = "segment long, term string, gaps array<int>, documents array<struct<doc_id long, text_key long, n_words long>>"
_MATCH_SCHEMA = (
    "doc_id long, text_key long, item_id string, start long, end long, is_exact boolean"
)
_CANDIDATE_BATCH_SIZE = 1 << 19


def _build_segment_index(segment_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"], WORD_BYTE_PATTERN)
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype(np.int32)
    term_counts = np.bincount(words.codes)
    gaps = np.diff(positions, prepend=np.int32(0))
    term_offsets = sizes_to_offsets(term_counts)[:-1]
    gaps[term_offsets] = positions[term_offsets]
    directory = to_struct_array(
        doc_id=docs["doc_id"], text_key=docs["text_key"], n_words=words.sizes
    )
    columns = {
        "segment": np.full(len(term_counts) + 1, segment_id),
        "term": pa.concat_arrays([words.distinct, pa.array([_DIRECTORY_TERM])]),
        "gaps": to_list_array(gaps, np.append(term_counts, 0)),
        "documents": to_list_array(
            directory, np.append(np.zeros_like(term_counts), len(docs))
        ),
    }
    return pa.record_batch(columns)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`build_index`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Index every word position without a shuffle, write the result to Parquet, and return the stored index.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    ``path`` must not exist yet and defaults to a shared scratch location. The index can be reused across searches.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], segment_bytes):
                yield _build_segment_index(next(segment_ids), batch[chunk])
                release_memory()

    path = path or new_scratch_path(docs.sparkSession, "index")
    writer = (
        select_keyed_text(docs)
        .mapInArrow(index_partition, _INDEX_SCHEMA)
        .write.option("parquet.enable.dictionary", "false")
    )
    writer.parquet(path, compression="zstd")
    return read_index(docs.sparkSession, path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``(doc_id, text_key, n_words)`` for each indexed input row."""
    return index.filter(col("term") == _DIRECTORY_TERM).select(inline("documents"))


@dataclass(frozen=True)
class _Phrases:
    """Sliding word windows for a block of query items.

    ``codes`` index into ``terms``. Short windows are padded by repeating their last word and offset.
    """

    terms: pa.Array
    item_ids: pa.Array
    items: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = split_words(items["text"].combine_chunks(), WORD_BYTE_PATTERN)
        window_lengths = np.minimum(words.sizes, window)
        window_counts = np.where(words.sizes > 0, words.sizes - window_lengths + 1, 0)
        item_idx = parent_indices(window_counts)
        offsets = np.minimum(
            np.arange(window), window_lengths[item_idx, None] - 1
        ).astype(np.int32)
        codes = words.codes[
            (sizes_to_offsets(words.sizes)[item_idx] + local_indices(window_counts))[
                :, None
            ]
            + offsets
        ]
        return cls(
            words.distinct, items["item_id"].combine_chunks(), item_idx, codes, offsets
        )


class _SegmentPostings:
    """One segment's posting lists for the query terms, stored as a sorted array of packed (term, position) keys."""

    def __init__(self, rows: pa.Table, phrases: _Phrases):
        self.phrases = phrases
        self.documents = rows["documents"].combine_chunks().flatten()
        self.bounds = sizes_to_offsets(self.documents.field("n_words").to_numpy())

        term_rows = pa.table(
            {"code": pc.index_in(rows["term"], phrases.terms), "gaps": rows["gaps"]}
        )
        term_rows = term_rows.drop_null().sort_by("code")
        self.sizes = np.zeros(len(phrases.terms), np.int64)
        self.sizes[term_rows["code"].to_numpy()] = pc.list_value_length(
            term_rows["gaps"]
        ).to_numpy()
        self.firsts = sizes_to_offsets(self.sizes)[:-1]
        cumulative_gaps = sizes_to_offsets(
            term_rows["gaps"].combine_chunks().flatten().to_numpy()
        )
        postings = cumulative_gaps[1:] + np.repeat(
            (np.arange(len(self.sizes)) << 32) - cumulative_gaps[self.firsts],
            self.sizes,
        )
        self.postings = np.append(postings, np.iinfo(np.int64).max)

    def _intersect(self, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item index, document index, and first and last position of each window match, in batches.

        Candidate starts are the rarest term's positions minus its offset. The other posting lists, from rarest to most
        frequent, keep candidates where their term occurs at its expected position or up to ``slop`` positions later.
        """
        windows = np.flatnonzero(self.sizes[self.phrases.codes].all(axis=1))
        frequency_order = np.argsort(self.sizes[self.phrases.codes[windows]], axis=1)
        codes = np.take_along_axis(
            self.phrases.codes[windows], frequency_order, 1
        ).astype(np.int64)
        offsets = np.take_along_axis(self.phrases.offsets[windows], frequency_order, 1)
        rarest_sizes = self.sizes[codes[:, 0]]

        for chunk in chunk_slices(
            rarest_sizes, _CANDIDATE_BATCH_SIZE // (slop + 1) + 1
        ):
            window_idx = chunk.start + parent_indices(rarest_sizes[chunk])
            anchor_positions = (
                self.postings[
                    self.firsts[codes[window_idx, 0]]
                    + local_indices(rarest_sizes[chunk])
                ]
                & 0xFFFFFFFF
            )
            doc_idx = np.repeat(
                np.searchsorted(self.bounds, anchor_positions, "right") - 1, slop + 1
            )
            start = (
                (anchor_positions - offsets[window_idx, 0])[:, None]
                - np.arange(slop + 1)
            ).ravel()
            candidates = np.stack(
                [
                    np.repeat(window_idx, slop + 1),
                    doc_idx,
                    start,
                    self.bounds[doc_idx + 1],
                    start,
                ]
            )
            candidates = candidates[:, start >= self.bounds[doc_idx]]
            for step in range(codes.shape[1]):
                window_idx, doc_idx, start, first, last = candidates
                term_key = codes[window_idx, step] << 32
                expected_position = start + offsets[window_idx, step]
                position = (
                    self.postings[
                        np.searchsorted(self.postings, term_key + expected_position)
                    ]
                    - term_key
                )
                np.minimum(first, position, out=first)
                np.maximum(last, position, out=last)
                candidates = candidates[
                    :,
                    (position <= expected_position + slop)
                    & (position < self.bounds[doc_idx + 1]),
                ]
            window_idx, doc_idx, _, first, last = candidates
            yield self.phrases.items[windows[window_idx]], doc_idx, first, last

    def matches(self, slop: int) -> pa.Table:
        """Return the merged word spans covered by each item's matching windows in each document."""
        spans = [np.empty((4, 0), np.int64)]
        for item_idx, doc_idx, first, last in self._intersect(slop):
            # Offset the positions so that spans from different items or documents are never merged.
            group_offset = (item_idx << 33) + doc_idx
            first_indices, lengths = merge_spans(
                first + group_offset, last + 1 + group_offset
            )
            start = first[first_indices] - self.bounds[doc_idx[first_indices]]
            spans.append(
                np.stack(
                    [
                        item_idx[first_indices],
                        doc_idx[first_indices],
                        start,
                        start + lengths,
                    ]
                )
            )
        item_idx, doc_idx, start, end = np.concatenate(spans, axis=1)
        columns = {
            "doc_id": self.documents.field("doc_id").take(doc_idx),
            "text_key": self.documents.field("text_key").take(doc_idx),
            "item_id": self.phrases.item_ids.take(item_idx),
        }
        return pa.table(
            columns
            | {
                "start": start,
                "end": end,
                "is_exact": np.full(len(item_idx), slop == 0),
            }
        )


def _search_block(
    index: DataFrame, items: DataFrame, window: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    phrases = _Phrases.of(items.toArrow(), window)
    terms = spark.createDataFrame(
        pa.table(
            {"term": pa.concat_arrays([phrases.terms, pa.array([_DIRECTORY_TERM])])}
        )
    )
    broadcast_phrases = spark.sparkContext.broadcast(vars(phrases))

    def search_segment(rows: pa.Table) -> pa.Table:
        segment = _SegmentPostings(rows, _Phrases(**broadcast_phrases.value))
        return pa.concat_tables(
            [segment.matches(allowed_slop) for allowed_slop in sorted({0, slop})]
        )

    filtered_index = index.join(broadcast(terms), "term", "left_semi")
    return (
        repartition_for_compute(filtered_index, ["segment"])
        .groupBy("segment")
        .applyInArrow(search_segment, _MATCH_SCHEMA)
    )


def search(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    query_block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search for windows of items ``(item_id, text)``, returning ``(doc_id, text_key, item_id, start, end, is_exact)``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. ``start`` and ``end``
    are word positions in the document, with ``end`` exclusive; overlapping matches are merged into one row. A nonzero
    ``slop`` also returns proximity matches, where each word may occur up to ``slop`` positions later, to tolerate a
    few inserted words. Exact matches appear again among the proximity matches. Item IDs are returned as strings.

    The items' total size is computed first, then they are searched in blocks of about ``query_block_bytes`` to bound
    the size of each broadcast.
    """
    items = items.select(col("item_id").cast("string"), text_or_empty()).distinct()
    n_blocks = (
        items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    ) // query_block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    block_matches = [
        _search_block(index, items.filter(block_id == i), window, slop)
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.union, block_matches)
