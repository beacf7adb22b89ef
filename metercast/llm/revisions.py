"""Compare each text with its edited version and, as a baseline, with another text. Uses only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    sha2,
    when,
    xxhash64,
)

from metercast.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_texts,
    simhash_similarity,
    with_neighbour_counts,
)
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

_TEXT_COLUMNS = ["text", "edited_text", "next_text"]


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Compare the texts of each ``(doc_id, text, edited_text, next_text)`` row; ``next_text`` is some row's ``text``.

    Returns one row per input row with ``n_chars``, ``edited_sha256``, hex ``fingerprint`` and ``edited_fingerprint``,
    the SimHash similarity of ``text`` to the other two texts (``near_edited`` and ``near_next``), and ``n_near``, the
    number of other rows with a near-duplicate fingerprint. The fingerprint of ``next_text`` is looked up with a join,
    so ``near_next`` is null if no row has that text.

    Null texts are treated as empty. Ids may be null or duplicated, and duplicate rows are preserved. Other columns
    are ignored, long texts are not truncated, and empty input returns no rows.
    """
    derived_columns = {
        "n_chars": length("text").cast("long"),
        "edited_sha256": sha2("edited_text", 256),
        "text_key": xxhash64("text"),
        "next_key": xxhash64("next_text"),
        # The task that assigns a row's id also fingerprints both of its texts, so duplicate rows stay distinct.
        "number": monotonically_increasing_id(),
    }
    group_keys = ["doc_id", *derived_columns]
    enriched = (
        revisions.select("doc_id", *_TEXT_COLUMNS)
        .fillna("", _TEXT_COLUMNS)
        .withColumns(derived_columns)
    )
    unpivoted = enriched.selectExpr(
        *group_keys, "stack(2, false, text, true, edited_text) AS (is_edited, text)"
    )

    is_edited = col("is_edited")
    fingerprint = col("fingerprint")
    original, edited = (
        F.max(when(condition, fingerprint)) for condition in (~is_edited, is_edited)
    )
    fingerprinted = fingerprint_texts(unpivoted, [*group_keys, "is_edited"]).groupBy(
        *group_keys
    )
    pairs = materialize(
        fingerprinted.agg(
            original.alias("fingerprint"), edited.alias("edited_fingerprint")
        )
    )

    fingerprint_lookup = pairs.groupBy(col("text_key").alias("next_key")).agg(
        F.min("fingerprint").alias("next_fingerprint")
    )
    return skew_aware_join(
        with_neighbour_counts(pairs),
        fingerprint_lookup,
        ["next_key"],
        ["number"],
        "left",
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_to_hex(fingerprint).alias("fingerprint"),
        fingerprint_to_hex(col("edited_fingerprint")).alias("edited_fingerprint"),
        simhash_similarity(fingerprint, col("edited_fingerprint")).alias("near_edited"),
        simhash_similarity(fingerprint, col("next_fingerprint")).alias("near_next"),
        "n_near",
    )
