"""Byte-level BPE encoding and decoding, implemented as joins against distinct-word and vocabulary lookup tables."""

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from metercast.llm import blocks
from metercast.llm.documents import pack_other_columns, text_or_empty
from metercast.llm.memory import release_memory
from metercast.llm.ragged import flatten_strings, to_list_array, sizes_to_offsets
from metercast.llm.words import get_most_frequent_words
from metercast.operators.skew import repartition_for_compute
from metercast.session import materialize, materialize_wide

MAX_BROADCAST_WORDS = 1 << 19
# Splitting a text into an array of words roughly doubles its size.
BLOCK_BYTES = 2 * blocks.BLOCK_BYTES

# A word includes its leading whitespace and ends at the next whitespace or at punctuation following its letters.
# The tokenizer always splits at these boundaries too, so a word's token ids do not depend on its context.
WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?:(?![.,;:!?])\S++)?|\S++)|\s++"
# Bytes that byte-level vocabularies map to themselves. All others map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_FREQUENCY_SORT_KEYS = [("rarity", "ascending"), ("word", "ascending")]
# Token ids decoded per row. Passing a row to Python costs far more than an extra join.
_IDS_PER_ROW = 16
_POSITION_DTYPE = np.dtype("u4")
_WORD_BLOCK_SCHEMA = (
    "n_words array<int>, words array<string>, n_recurring int, positions binary"
)
_ENCODED_SCHEMA = "token_ids array<int>, ids_sha256 string"


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a byte-level BPE tokenizer from a JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Truncation and padding are disabled. Raises ``ValueError`` if a word's token ids could depend on the
    surrounding words.
    """
    config_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise ValueError(
            "The tokenizer must be byte-level BPE with no normalizer, prefix space or dropout."
        )
    for token in config["added_tokens"]:
        if (
            token["rstrip"]
            or token["single_word"]
            or re.search(r"\S\s|[^\W\d_][.,;:!?]", token["content"])
        ):
            raise ValueError(
                f"The added token {token['content']!r} reaches beyond one word."
            )
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_word_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a batch into one block: distinct words by descending frequency, and texts as word indices."""
    encoded = docs["words"].flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes)
    order = pc.sort_indices(
        pa.table({"rarity": -counts, "word": encoded.dictionary}), _FREQUENCY_SORT_KEYS
    ).to_numpy()
    columns = {
        "n_words": to_list_array(docs["words"].value_lengths(), [len(docs)]),
        "words": to_list_array(encoded.dictionary.take(order), [len(order)]),
        "n_recurring": pa.array([np.count_nonzero(counts > 1)], pa.int32()),
        "positions": [
            blocks.pack_records(np.argsort(order).astype(_POSITION_DTYPE)[codes])
        ],
        "rows": to_list_array(docs["row"], [len(docs)]),
    }
    return pa.record_batch(columns)


def _store_word_blocks(
    docs: DataFrame, row_struct: Column, block_bytes: int
) -> DataFrame:
    words_df = docs.select(
        row_struct,
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
    )
    schema = StructType.fromDDL(_WORD_BLOCK_SCHEMA).add(
        "rows", ArrayType(words_df.schema["row"].dataType)
    )
    return blocks.store_blocks(words_df, _build_word_block, schema, block_bytes)


def _encode_words(words_df: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Add the token ``ids`` of each ``word``. This is the only place where BPE merges are applied.

    Consecutive rows with the same word reuse one encoding, even across batches, so a word's rows are streamed
    and never need to be held in memory together.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        last_word, ids = [], []
        for batch in batches:
            dict_array = batch["word"].dictionary_encode()
            unique_words = dict_array.dictionary.to_pylist()
            cached_ids = ids[-1:] if unique_words[:1] == last_word else []
            encodings = tokenizer_bc.value.encode_batch_fast(
                unique_words[len(cached_ids) :], add_special_tokens=False
            )
            last_word = unique_words[-1:]
            ids = cached_ids + [encoding.ids for encoding in encodings]
            yield batch.append_column(
                "ids", pa.array(ids, pa.list_(pa.int32())).take(dict_array.indices)
            )
        release_memory()

    return words_df.mapInArrow(
        encode_partition,
        StructType([*words_df.schema]).add("ids", ArrayType(IntegerType())),
    )


def _find_rare_words(word_blocks: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Return each block's words that are missing from the broadcast lookup table, with the block id as ``address``."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, words in zip(batch["block"], batch["words"]):
                rare_idx = np.flatnonzero(
                    pc.index_in(words.values, frequent_bc.value["word"]).is_null()
                ).astype(np.int32)
                columns = {
                    "address": pa.repeat(block_id, len(rare_idx)),
                    "position": rare_idx,
                    "word": words.values.take(rare_idx),
                }
                yield pa.record_batch(columns)

    return word_blocks.select("block", "words").mapInArrow(
        extract_rare_words, "address long, position int, word string"
    )


def _join_token_ids(block: pa.Table, frequent: pa.Table, rare: pa.Table) -> pa.Table:
    """Look up a block's words in the frequent and rare tables and assemble each document's token ids and checksum."""
    indices = (
        pc.index_in(blocks.flatten_list_column(block, "words"), frequent["word"])
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    indices[rare["position"].to_numpy()] = len(frequent) + np.arange(len(rare))
    lookup = pa.chunked_array(
        [*frequent["ids"].chunks, *rare["ids"].chunks], frequent["ids"].type
    ).combine_chunks()
    ids_by_word = lookup.take(indices).take(
        blocks.unpack_records(block["positions"], _POSITION_DTYPE)
    )

    doc_offsets = ids_by_word.offsets.to_numpy()[
        sizes_to_offsets(blocks.flatten_list_column(block, "n_words").to_numpy())
    ]
    ids_uint32 = ids_by_word.values.to_numpy().astype("<u4")
    digests = [
        hashlib.sha256(ids_uint32[start:end]).hexdigest()
        for start, end in pairwise(doc_offsets)
    ]
    token_ids = to_list_array(ids_by_word.values, np.diff(doc_offsets))
    return pa.table(
        {
            "row": blocks.flatten_list_column(block),
            "token_ids": token_ids,
            "ids_sha256": digests,
        }
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``ids_sha256``, the checksum of the ids as little-endian uint32.

    Spark splits the texts into words, each distinct word in the corpus is encoded once, and the ids are joined
    back by position. Up to ``max_broadcast_words`` of the most common words, the hot keys of that join, are
    broadcast; the rest use a shuffle join, with one row per word per block of ``block_bytes``. The ids match
    those that ``tokenizer``, from :func:`load_tokenizer`, produces for the whole text without adding special tokens.

    Returns one row per input row, including duplicates, and no rows for empty input. Null or empty text has no ids,
    and long text is not truncated. At least one other column is required. Other columns pass through unchanged,
    including nulls, unless their names collide with an output column.
    """
    sc = docs.sparkSession.sparkContext
    encoded_schema = StructType.fromDDL(_ENCODED_SCHEMA)
    tokenizer_bc = sc.broadcast(tokenizer)
    word_blocks = _store_word_blocks(
        docs, pack_other_columns(docs, ["text", *encoded_schema.names]), block_bytes
    )

    recurring_df = word_blocks.select(
        explode(F.slice("words", 1, col("n_recurring"))).alias("word")
    )
    frequent_df = get_most_frequent_words(
        materialize_wide(recurring_df.groupBy("word").count()), max_broadcast_words
    )
    frequent_bc = sc.broadcast(
        _encode_words(frequent_df.select("word"), tokenizer_bc)
        .toArrow()
        .combine_chunks()
    )

    # Each block requests a word only once. Sorting by word lets one pass both encode the words and serve the requests.
    sorted_requests = repartition_for_compute(
        _find_rare_words(word_blocks, frequent_bc), ["word"]
    ).sortWithinPartitions("word")
    rare_ids = _encode_words(sorted_requests, tokenizer_bc).drop("word")

    def join_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _join_token_ids(block, frequent_bc.value, responses)

    schema = StructType([*encoded_schema]).add(
        "row", word_blocks.schema["rows"].dataType.elementType
    )
    return blocks.cogroup_blocks(word_blocks, rare_ids, join_ids, schema).select(
        "row.*", *encoded_schema.names
    )


def _build_vocab_table(tokenizer: Tokenizer) -> pa.Table:
    """Build a lookup table from token id to bytes. Its size depends on the vocabulary, not the corpus."""
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable)}
    vocab = tokenizer.get_vocab()
    token_bytes = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocab
    ]
    return pa.table(
        {"token_id": pa.array(vocab.values(), pa.int32()), "piece": token_bytes}
    )


def _concat_token_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive token bytes into texts. Each text starts at a non-null ``row`` and may span batches."""

    def decode_batch(rows: list[pa.Array], buffers: list[bytearray]) -> pa.RecordBatch:
        decoded = [buffer.decode(errors="replace") for buffer in buffers]
        return pa.record_batch({"row": pa.concat_arrays(rows), "text": decoded})

    pending_row: list[pa.Array] = []
    buffers: list[bytearray] = []
    for batch in batches:
        data, offsets = flatten_strings(batch["piece"])
        continuation, *new_texts = np.split(
            data, offsets[np.flatnonzero(batch["row"].is_valid())]
        )
        if buffers:
            buffers[-1].extend(continuation.tobytes())
        if new_texts:
            rows = batch["row"].drop_null()
            buffers.extend(map(bytearray, new_texts))
            if len(buffers) > 1:
                yield decode_batch([*pending_row, rows[:-1]], buffers[:-1])
            pending_row, buffers = [rows[-1:]], buffers[-1:]
    if buffers:
        yield decode_batch(pending_row, buffers)
    release_memory()


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, including special tokens.

    Ids are broadcast-joined to the vocabulary table. The join preserves partitioning and row order, so the token
    bytes are concatenated without a shuffle. Invalid UTF-8 is replaced with U+FFFD. Null ids, unknown ids and
    null arrays decode to an empty string. Rows and other columns are handled as in :func:`encode`.
    """
    packed_df = encoded_df.select(
        pack_other_columns(encoded_df, ["token_ids", "text"]), "token_ids"
    )
    starts = sequence(
        lit(0), greatest(size("token_ids") - 1, lit(0)), lit(_IDS_PER_ROW)
    )
    chunks_df = packed_df.withColumn("start", explode(starts))
    piece_cols = [f"piece_{i}" for i in range(_IDS_PER_ROW)]
    vocab_df = broadcast(
        materialize(
            encoded_df.sparkSession.createDataFrame(_build_vocab_table(tokenizer))
        )
    )
    for i, name in enumerate(piece_cols):
        token_id = get("token_ids", col("start") + i)
        chunks_df = chunks_df.join(
            vocab_df.toDF(f"id_{i}", name), token_id == col(f"id_{i}"), "left"
        )
    chunk_bytes = concat(*[coalesce(name, lit(b"")) for name in piece_cols])
    bytes_df = chunks_df.select(
        when(col("start") == 0, col("row")).alias("row"), chunk_bytes.alias("piece")
    )
    schema = StructType([bytes_df.schema["row"]]).add("text", StringType())
    return bytes_df.mapInArrow(_concat_token_bytes, schema).select("row.*", "text")
