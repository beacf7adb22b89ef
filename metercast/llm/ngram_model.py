"""An n-gram language model that stores its counts in a log-frequency Bloom filter."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import DoubleType, StructType

from metercast.llm import blocks, bloom
from metercast.llm.documents import pack_other_columns
from metercast.llm.memory import release_memory
from metercast.llm.ragged import sizes_to_offsets, local_indices
from metercast.llm.routes import FAN_OUT, Route
from metercast.llm.unigrams import (
    PSEUDO_COUNT,
    Vocabulary,
    count_tokens,
    sum_by_text,
    tokenize,
)
from metercast.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    iter_text_chunks,
    hash_words,
)
from metercast.session import materialize

MAX_BROADCAST_BYTES = 128 << 20

_NGRAMS_PER_PAGE = 1 << 21
_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "u4")])
_REQUEST_DTYPE = np.dtype([("key", "u8"), ("block", "i8")])
_RESPONSE_DTYPE = np.dtype([("page", "u4"), ("level", "u1")])


def _ngram_keys(tokens: TokenizedTexts, order: int) -> np.ndarray:
    """Return hash keys, where ``[n - 1, i]`` is the key of the n-gram ending at token i.

    Each text is treated as preceded by an end token. The key is 0 if the text has too few tokens before token i.
    """
    unigrams = hash_words(tokens.distinct)[tokens.codes]
    positions = local_indices(tokens.sizes)
    keys = [unigrams]
    for length in range(2, order + 1):
        keys.append(
            np.where(
                positions >= length - 2, bloom.mix64(np.roll(keys[-1], 1)) + unigrams, 0
            )
        )
    return np.stack(keys)


@dataclass(frozen=True)
class _DirichletSmoothing:
    """Smooth each order with the next lower one as a prior of ``prior_weight`` observations (MacKay and Peto 1995)."""

    order: int
    prior_weight: float
    smoothed_total: float

    def scores(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return each text's log10 probability. ``lookup_levels`` maps distinct keys to their quantised counts."""
        tokens = tokenize(texts)
        keys = _ngram_keys(tokens, self.order)
        encoded = pa.array(keys.ravel()).dictionary_encode()
        levels = lookup_levels(encoded.dictionary.to_numpy())[
            encoded.indices.to_numpy()
        ].reshape(keys.shape)

        counts = bloom.dequantize_counts(levels[0])
        probs = (counts + PSEUDO_COUNT) / self.smoothed_total
        for order_keys, order_levels in zip(keys[1:], levels[1:]):
            context_counts = np.where(order_keys != 0, np.roll(counts, 1), 0)
            # An n-gram cannot be more frequent than its sub-n-grams, so capping its count removes many false positives.
            counts = np.minimum(
                bloom.dequantize_counts(order_levels),
                np.minimum(counts, context_counts),
            )
            probs = (counts + self.prior_weight * probs) / (
                context_counts + self.prior_weight
            )
        return pa.array(sum_by_text(np.log10(np.minimum(probs, 1)), tokens))


@dataclass(frozen=True)
class NgramModel:
    """A Bloom filter stored as one ``(address, words)`` row per non-empty page, plus the exact vocabulary."""

    pages: DataFrame
    n_pages: int
    order: int
    vocabulary: Vocabulary


def train_ngram_model(
    docs: DataFrame,
    order: int = 2,
    bits_per_entry: int = bloom.BITS_PER_ENTRY,
    fan_out: int = FAN_OUT,
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in ``text`` and store the quantised counts in a Bloom filter.

    Nothing is pruned: the filter grows with the corpus, by ``bits_per_entry`` for each level of each n-gram.
    Counts are pre-aggregated before the shuffle to avoid hot keys, and each page is built by its own task.
    With more than ``fan_out`` pages, counts are routed through intermediate shuffles; the filter is the same.
    Null text is treated as empty, duplicate rows are counted again, and an empty table gives an empty model.
    """
    vocabulary = count_tokens(docs)
    n_pages = vocabulary.n_tokens * order // _NGRAMS_PER_PAGE + 1
    page_route = Route(n_pages, fan_out)

    def count_chunk(texts: pa.Array) -> pa.Table:
        keys = _ngram_keys(tokenize(texts), order)
        keys, counts = np.unique(keys[keys != 0], return_counts=True)
        records = blocks.make_records(_COUNT_DTYPE, len(keys), key=keys, count=counts)
        return page_route.parcels(records, bloom.page_index(keys, n_pages))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], blocks.BLOCK_BYTES):
                yield from count_chunk(batch["text"][chunk]).to_batches()
        release_memory()

    def build_filter_page(messages: pa.Table) -> pa.Table:
        records = blocks.unpack_records(messages["parcel"], _COUNT_DTYPE)
        keys = pa.array(records["key"]).dictionary_encode()
        counts = np.bincount(keys.indices.to_numpy(), records["count"])
        page = bloom.build_page(keys.dictionary.to_numpy(), counts, bits_per_entry)
        return pa.table({"address": messages["address"][:1], "words": [page.tobytes()]})

    partial_counts = docs.select("text").mapInArrow(count_ngrams, blocks.MESSAGE_SCHEMA)
    pages = materialize(
        page_route.at_each_address(
            partial_counts,
            _COUNT_DTYPE,
            build_filter_page,
            "address long, words binary",
        )
    )
    return NgramModel(pages, n_pages, order, vocabulary)


def _collect_filter(model: NgramModel) -> bloom.LogFrequencyFilter:
    """Concatenate the pages on the driver, fetching one partition at a time to avoid a second copy in memory."""
    sizes = np.ones(model.n_pages, np.int64)
    for page_id, n_bytes in model.pages.select(
        "address", octet_length("words")
    ).collect():
        sizes[page_id] = n_bytes // 8
    offsets = sizes_to_offsets(sizes)
    words = np.zeros(sizes.sum(), np.uint64)
    for page_id, page in model.pages.coalesce(model.n_pages).toLocalIterator(
        prefetchPartitions=True
    ):
        words[offsets[page_id] : offsets[page_id + 1]] = np.frombuffer(page, np.uint64)
    return bloom.LogFrequencyFilter(words, offsets)


def _score_with_distributed_filter(
    docs: DataFrame, model: NgramModel, smoothing: _DirichletSmoothing, fan_out: int
) -> DataFrame:
    """Score without collecting the filter: each text block requests the levels of its distinct keys from the pages."""
    n_pages = model.n_pages
    packed = docs.select(pack_other_columns(docs, ["text", "score"]), "text")
    text_blocks = blocks.store_text_blocks(packed, blocks.BLOCK_BYTES)
    page_route = Route(n_pages, fan_out)
    block_route = Route.to_blocks(text_blocks, fan_out)

    def build_requests(block: pa.RecordBatch) -> pa.Table:
        keys = _ngram_keys(
            tokenize(blocks.flatten_list_column(block).field("text")), smoothing.order
        )
        keys = np.sort(pc.unique(keys.ravel()).to_numpy())
        requests = blocks.make_records(
            _REQUEST_DTYPE, len(keys), key=keys, block=block["block"][0].as_py()
        )
        return page_route.parcels(requests, bloom.page_index(keys, n_pages))

    def probe_page(
        group_key: tuple[pa.Scalar], page: pa.Table, messages: pa.Table
    ) -> pa.Table:
        requests = blocks.unpack_records(messages["parcel"], _REQUEST_DTYPE)
        words = np.frombuffer(
            page["words"][0].as_py() if len(page) else bytes(8), np.uint64
        )
        levels = bloom.LogFrequencyFilter(words, sizes_to_offsets([len(words)])).levels(
            requests["key"]
        )
        responses = blocks.make_records(
            _RESPONSE_DTYPE, len(levels), page=group_key[0].as_py(), level=levels
        )
        return block_route.parcels(responses, requests["block"])

    def score_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        responses = blocks.unpack_records(messages["parcel"], _RESPONSE_DTYPE)
        texts = blocks.flatten_list_column(block)
        # Pages are range-partitioned by key and preserve request order, so responses can omit the keys.
        ordered_levels = responses["level"][
            np.argsort(responses["page"], kind="stable")
        ]
        scores = smoothing.scores(
            texts.field("text"),
            lambda keys: ordered_levels[np.argsort(np.argsort(keys))],
        )
        return pa.Table.from_struct_array(texts).append_column("score", scores)

    requests = page_route.grouped(
        page_route.delivered(
            blocks.emit_messages(text_blocks, build_requests), _REQUEST_DTYPE
        )
    )
    responses = (
        page_route.grouped(model.pages)
        .cogroup(requests)
        .applyInArrow(probe_page, blocks.MESSAGE_SCHEMA)
    )
    responses = block_route.delivered(responses, _RESPONSE_DTYPE)
    scored = blocks.cogroup_blocks(
        text_blocks,
        responses,
        score_block,
        packed.schema.toNullable().add("score", DoubleType()),
    )
    output_schema = (
        StructType([*docs.drop("score").schema]).add("score", DoubleType()).toNullable()
    )
    return scored.select("row.*", "text", "score").to(output_schema)


def with_ngram_scores(
    docs: DataFrame,
    model: NgramModel,
    prior_weight: float = 2000.0,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add or replace ``score``, the model's log10 probability of the full ``text``, including its end token.

    Counts are read by repeated membership probes and smoothed towards the next lower order, weighted as
    ``prior_weight`` observations. Counts are quantised and the false-positive rate for unseen n-grams is about 1%,
    so scores are close to those from exact counts but biased upwards.

    The filter is broadcast if its measured size is at most ``broadcast_bytes``. Otherwise it stays distributed and
    lookups are shuffled to it, in multiple stages beyond ``fan_out`` pages or blocks. Both paths give the same scores.

    Returns one row per input row, including duplicates. Null or empty text is scored on its end token alone.
    An empty model gives a score of 0. Other columns pass through unchanged, including nulls.
    """
    smoothing = _DirichletSmoothing(
        model.order, prior_weight, model.vocabulary.smoothed_total
    )
    if (
        model.pages.agg(F.sum(octet_length("words"))).first()[0] or 0
    ) > broadcast_bytes:
        return _score_with_distributed_filter(docs, model, smoothing, fan_out)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        vars(_collect_filter(model))
    )

    def score(texts: pa.Array) -> pa.Array:
        return smoothing.scores(
            texts, bloom.LogFrequencyFilter(**broadcast_filter.value).levels
        )

    return docs.drop("score").withColumn(
        "score", apply_text_udf(score, "double", may_merge=True)
    )
