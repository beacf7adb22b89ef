"""Near-duplicate detection and removal based on the Hamming distance between SimHash fingerprints."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from metercast.llm.components import connected_components
from metercast.llm.documents import DOCUMENT_KEY, drop_documents, select_keyed_text
from metercast.llm.fingerprints import explode_shingles, compute_simhash
from metercast.llm.pigeonhole import find_similar_fingerprints
from metercast.llm.words import apply_text_udf
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def _tokenize_ascii(texts: pa.Array) -> pa.Array:
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning one ``(doc_id, text_key, fingerprint, component_id, is_kept)`` row per document.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words (or all words of
    a shorter text) has weight 1, and tied bits are 0. Fingerprints within Hamming distance ``max_distance`` are
    linked. ``component_id`` is the smallest ID in the connected component, and ``is_kept`` marks that document.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.

    Null or empty text has fingerprint 0 and is matched normally. Duplicate rows count once. A null ID is kept,
    and used as the component ID, only if the group has no other ID. If different texts share the smallest ID,
    the smallest ``text_key`` breaks the tie. Other columns are ignored, and an empty table gives no rows.
    """
    terms = explode_shingles(
        select_keyed_text(docs),
        DOCUMENT_KEY,
        apply_text_udf(_tokenize_ascii, "array<string>"),
        shingle_words,
    )
    fingerprinted = materialize(compute_simhash(terms, DOCUMENT_KEY, col("term") != ""))

    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_similar_fingerprints(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    components = skew_aware_join(
        distinct_fingerprints, roots, ["fingerprint"], how="left"
    )
    components = materialize(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )

    canonical_by_root = components.groupBy("root").agg(F.min("first").alias("kept"))
    canonical_by_fingerprint = skew_aware_join(
        components, canonical_by_root, ["root"], ["fingerprint"]
    ).select("fingerprint", "kept")
    return skew_aware_join(
        fingerprinted, canonical_by_fingerprint, ["fingerprint"], DOCUMENT_KEY
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("kept.doc_id").alias("component_id"),
        (sort_key == col("kept")).alias("is_kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group from :func:`find_near_duplicate_groups`, even if that row is duplicated."""
    duplicates = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        ~col("is_kept")
    )
    return drop_documents(docs, duplicates, drop_repeats=True)
