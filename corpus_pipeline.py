"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, including extra columns and their nulls. Empty input produces empty output.
No stage shuffles or truncates text: a very long text is processed whole and needs about 20x its size in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, xxhash64

from metercast.llm import bpe
from metercast.llm.decontamination import drop_contaminated
from metercast.llm.documents import read_table, text_or_empty
from metercast.llm.language_id import (
    filter_by_language_confidence,
    train_language_model,
)
from metercast.llm.near_duplicates import drop_near_duplicates
from metercast.llm.secret_scan import redact_secrets
from metercast.session import materialize_wide


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no recognized language: other scripts, gibberish, and null or empty text.

    The language model is trained on the labelled rows. If there are none, only documents without any letters
    are dropped. Duplicate rows are preserved.
    """
    model = train_language_model(docs)
    return (
        filter_by_language_confidence(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the ``benchmark`` table.

    Null texts and uncontaminated duplicate rows are preserved.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``(doc_id, token_ids, n_tokens, round_trips)``.

    ``round_trips`` is true if the ids decode back to the original text. Null or empty text has no tokens.
    """
    tokenizer = bpe.load_tokenizer()
    checksum = xxhash64(text_or_empty())
    encoded = bpe.encode(
        docs.select("doc_id", "text", checksum.alias("original")), tokenizer
    )
    decoded = bpe.decode(
        encoded.select(
            "doc_id", "original", "token_ids", col("token_ids").alias("ids")
        ),
        tokenizer,
    )
    return decoded.select(
        "doc_id",
        col("ids").alias("token_ids"),
        size("ids").cast("long").alias("n_tokens"),
        (checksum == col("original")).alias("round_trips"),
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_wide(stage(spark, docs, sf_dir))
    return docs
