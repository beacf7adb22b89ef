"""Predefined reports over a directory with the ``documents`` and ``benchmark`` tables, one row per document.

Reports contain checksums instead of full texts and id lists, so results are cheap to store and compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from metercast.llm import bpe
from metercast.llm.decontamination import measure_contamination
from metercast.llm.documents import read_table, text_or_empty
from metercast.llm.fill_in_middle import apply_fim, invert_fim
from metercast.llm.fingerprints import fingerprint_to_hex
from metercast.llm.language_id import train_language_model, with_languages
from metercast.llm.near_duplicates import find_near_duplicate_groups
from metercast.llm.ngram_model import train_ngram_model, with_ngram_scores
from metercast.llm.personal_data import BASE_RECOGNIZERS, with_personal_data
from metercast.llm.positional_index import build_index
from metercast.llm.repeated_passages import remove_repeated_passages
from metercast.llm.sharding import assign_shards, shard_for_key
from metercast.llm.unigrams import compute_unigram_scores

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given deterministic fold. Documents with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _count_spans(kind: str, spans: Column) -> Column:
    return (
        size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def _span_summary_columns(spans: Column, base_kinds: list[str]) -> list[Column]:
    """Return a span count for each of ``base_kinds``, a checksum of those spans, and all spans as a string."""

    def serialize_spans(selected_spans: Column) -> Column:
        return array_join(
            transform(
                selected_spans,
                lambda span: concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    base_spans = serialize_spans(
        F.filter(spans, lambda span: span.kind.isin(base_kinds))
    )
    counts = [_count_spans(kind, spans) for kind in base_kinds]
    return [
        *counts,
        sha2(base_spans, 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count, with checksums of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer()
    encoded = bpe.encode(_read_texts(spark, data_dir), tokenizer).withColumn(
        "n_tokens", size("token_ids").cast("long")
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot, size and checksum, and its shard if one more shard were added."""
    records = _read_texts(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key(col("doc_id"), NUM_SHARDS + 1)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes duplicate an earlier document in passages of 50+ bytes, with a checksum of the rest."""
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match the benchmark exactly or approximately, and which items match."""
    report = measure_contamination(
        build_index(_read_texts(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with bigram and unigram models trained on four fifths of the corpus."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _is_in_fold(1, 5))
    model = train_ngram_model(docs.filter(~col("held_out")))
    scored = compute_unigram_scores(with_ngram_scores(docs, model), model.vocabulary)
    train_tokens = lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.select(
        "doc_id",
        fingerprint_to_hex(col("fingerprint")).alias("fingerprint"),
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language switches, holding out a quarter of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _is_in_fold(2, 4))
    predicted = with_languages(
        docs.drop("lang"), train_language_model(docs.filter(~col("held_out")))
    )
    n_switches = (
        greatest(size("lang_runs") - 1, lit(0)).cast("long").alias("n_switches")
    )
    return predicted.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score"), n_switches
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII span offsets and counts per base kind. The PII values are not included."""
    summary_columns = _span_summary_columns(
        col("personal_data"), [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    )
    return with_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id", *summary_columns
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split, with checksums of the transformed and restored text."""
    transformed = apply_fim(_read_texts(spark, data_dir)).withColumn(
        "output_sha256", sha2("text", 256)
    )
    split_columns = [col("n_units").alias("n"), "form", "prefix_chars", "middle_chars"]
    return invert_fim(transformed).select(
        "doc_id",
        *split_columns,
        "output_sha256",
        sha2("text", 256).alias("restored_sha256"),
    )
