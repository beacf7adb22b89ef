"""SimHash fingerprints (Charikar 2002) and Hamming search with permuted block tables (Manku, Jain and Das Sarma 2007).

Uses only native DataFrame operations; no Python runs on the executors.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from metercast.llm.buckets import (
    BUCKET_KEYS,
    MAX_TILE_MEMBERS,
    hamming_distance,
    probe_buckets,
)
from metercast.llm.documents import pack_other_columns, text_or_empty
from metercast.operators.skew import skew_aware_join
from metercast.session import materialize

FINGERPRINT_BITS = 64
MAX_TERM_WEIGHT = 32

# Each 64-bit sum packs the counters for two fingerprint bits into its lower and upper halves.
_HALF_BITS = FINGERPRINT_BITS // 2
# Approximate cost of shuffling one table entry, measured in candidate comparisons.
_ENTRY_COST = 40


def explode_shingles(
    df: DataFrame, keys: Sequence[str], words: Column, length: int
) -> DataFrame:
    """Return one ``(*keys, term)`` row per space-joined shingle of ``length`` words, including duplicates.

    Shorter inputs produce a single shingle of all their words, and empty inputs produce an empty string.
    """
    # The lambda also excludes this step from the codegen loop below, which would recompute the keys for every word.
    tokenized = df.select(
        *keys, F.filter(words, lambda word: word != "").alias("words")
    )
    starts = sequence(lit(0), greatest(size("words") - length, lit(0)))
    term = concat_ws(
        " ", *[get("words", col("start") + offset) for offset in range(length)]
    )
    return tokenized.withColumn("start", explode(starts)).select(
        *keys, term.alias("term")
    )


def compute_simhash(terms: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of each key's terms.

    For each bit, a term adds its integer ``weight`` if that bit is set in its XXH64 hash and subtracts it
    otherwise. Bits with a positive total are set in the fingerprint, so a tie gives 0.
    """
    hashed = terms.select(
        *keys, xxhash64("term").alias("hash"), weight.cast("long").alias("weight")
    )
    packed_sums = [
        f"sum((hash >>> {bit} & {1 << _HALF_BITS | 1}) * weight) AS tally_{bit}"
        for bit in range(_HALF_BITS)
    ]
    aggregated = hashed.groupBy(*keys).agg(
        F.sum("weight").alias("cast_votes"), *map(expr, packed_sums)
    )
    bit_weights = [
        f"(tally_{bit % _HALF_BITS} >>> {bit - bit % _HALF_BITS} & {(1 << _HALF_BITS) - 1})"
        for bit in range(FINGERPRINT_BITS)
    ]
    bits = [
        f"if(2 * {bit_weight} - cast_votes > 0, 1L << {bit}, 0L)"
        for bit, bit_weight in enumerate(bit_weights)
    ]
    return aggregated.select(*keys, expr(" | ".join(bits)).alias("fingerprint"))


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_words: int = 3
) -> DataFrame:
    """Return one ``(*keys, fingerprint)`` row per key, with the 64-bit SimHash of its full ``text``.

    Terms are shingles of ``shingle_words`` lowercased words. Each is weighted by its frequency times its byte
    length, with the length capped at ``MAX_TERM_WEIGHT``. This downweights shingles of short function words,
    which are common to all texts. The fingerprint depends only on the text.

    Null or empty text gives 0, and an empty table gives no rows. Rows with the same key, including null, are
    aggregated, so repeating a row does not change its fingerprint. Other columns are ignored.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(
        *[col(key).alias(name) for key, name in zip(keys, key_aliases)], text_or_empty()
    )
    terms = explode_shingles(
        texts, key_aliases, split(lower("text"), r"\s+"), shingle_words
    )
    return compute_simhash(
        terms, key_aliases, least(octet_length("term"), lit(MAX_TERM_WEIGHT))
    ).toDF(*keys, "fingerprint")


def simhash_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format the fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def _table_masks(radius: int, blocks: int) -> list[Column]:
    """Return a bitmask of each permuted table's leading blocks. Any pair within ``radius`` matches under some mask."""
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"A radius of {radius} needs more than {radius} and at most {FINGERPRINT_BITS} blocks, not {blocks}."
        )
    bounds = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    masks = [sum(leading) for leading in combinations(block_masks, blocks - radius)]
    return [
        lit(int.from_bytes(mask.to_bytes(FINGERPRINT_BITS // 8), signed=True)).cast(
            "long"
        )
        for mask in masks
    ]


def choose_block_count(n_fingerprints: int, radius: int) -> int:
    """Return the block count that minimises the cost of shuffling tables and checking false-positive candidates."""

    def estimate_cost(blocks: int) -> float:
        return comb(blocks, radius) * (
            _ENTRY_COST
            + n_fingerprints / 2 ** (FINGERPRINT_BITS * (blocks - radius) / blocks)
        )

    return min(
        range(radius + 1, FINGERPRINT_BITS + 1),
        key=estimate_cost,
        default=FINGERPRINT_BITS,
    )


def find_hamming_neighbours(
    fingerprinted: DataFrame,
    radius: int = 3,
    blocks: int | None = None,
    max_tile_members: int = MAX_TILE_MEMBERS,
) -> DataFrame:
    """Find all fingerprints within ``radius`` bits of each distinct ``fingerprint``, including itself.

    Returns ``(fingerprint, neighbours)`` rows, where ``neighbours`` lists ``(fingerprint, copies)``. A fingerprint's
    neighbours may span several rows, but each appears exactly once. More ``blocks`` mean more tables with longer
    keys and do not change the result; the default scales with corpus size. Null fingerprints are excluded.
    """
    non_null = fingerprinted.filter(col("fingerprint").isNotNull())
    fingerprint_counts = materialize(
        non_null.groupBy("fingerprint").agg(count("*").alias("copies"))
    )
    masks = _table_masks(
        radius, blocks or choose_block_count(fingerprint_counts.count(), radius)
    )
    entries = fingerprint_counts.select(
        posexplode(
            array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
        ).alias(*BUCKET_KEYS),
        "fingerprint",
        struct("fingerprint", "copies").alias("member"),
    )

    def is_first_match(member: Column) -> Column:
        differing_bits = member["fingerprint"].bitwiseXOR(col("fingerprint"))
        first_table = coalesce(
            *[
                when(differing_bits.bitwiseAND(mask) == 0, n)
                for n, mask in enumerate(masks)
            ]
        )
        return (bit_count(differing_bits) <= radius) & (first_table == col("table"))

    candidates = probe_buckets(
        entries.drop("member"), entries.drop("fingerprint"), max_tile_members
    )
    matches = candidates.select(
        "fingerprint", F.filter("members", is_first_match).alias("neighbours")
    )
    return matches.filter(size("neighbours") > 0)


def with_neighbour_counts(
    fingerprinted: DataFrame, radius: int = 3, blocks: int | None = None
) -> DataFrame:
    """Add or replace ``n_near``: the count of other rows within ``radius`` bits, or null if ``fingerprint`` is null."""
    packed = materialize(
        fingerprinted.select(
            "fingerprint", pack_other_columns(fingerprinted, ["n_near"])
        )
    )
    n_matches = aggregate(
        "neighbours",
        lit(0).cast("long"),
        lambda total, neighbour: total + neighbour["copies"],
    )
    counts = (
        find_hamming_neighbours(packed, radius, blocks)
        .groupBy("fingerprint")
        .agg((F.sum(n_matches) - 1).alias("n_near"))
    )
    return skew_aware_join(
        packed, counts, ["fingerprint"], ["fingerprint"], "left"
    ).select("row.*", "n_near")
