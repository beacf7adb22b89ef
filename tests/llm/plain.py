"""Naive reference implementations of the operators, written for clarity rather than performance."""

import re
from collections import Counter
from hashlib import sha256
from math import log10

from xxhash import xxh64_intdigest

from tests.llm.corpus import Document


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def runs(tokens: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length, 0) + 1)
        if tokens
    ]


def simhash(weights: dict[str, int]) -> int:
    hashes = [
        (xxh64_intdigest(term.encode(), 42), weight) for term, weight in weights.items()
    ]
    bit_sums = [
        sum(weight if value >> bit & 1 else -weight for value, weight in hashes)
        for bit in range(64)
    ]
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def shingle_simhash(text: str | None) -> int:
    return simhash(Counter(map(" ".join, runs(words(text), 4))))


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_component(start: int, nodes: set[int], radius: int) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            node
            for node in nodes - visited
            if any(hamming_distance(node, source) <= radius for source in frontier)
        }
    return visited


def jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def without_repeats(docs: list[Document], length: int) -> list[tuple]:
    """Remove passages seen in lower-ID documents and return (ID, removed spans, remaining bytes) per document."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen_rank: dict[bytes, float] = {}
    results = []
    for rank, doc_id, data in sorted(ranked, key=lambda row: row[0]):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank.setdefault(data[start : start + length], rank) < rank:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def contamination(
    text: str | None, items: list[tuple], window: int, slop: int
) -> tuple[int, int, list[str]]:
    """Return the word count, the matched word count and the IDs of the matching benchmark items."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    doc_words = words(text, pattern)
    matched_positions = set()
    matched_item_ids = set()
    vocabulary = set(doc_words)
    for item_id, item_text in items:
        for phrase in filter(
            vocabulary.issuperset, runs(words(item_text, pattern), window)
        ):
            for start in range(len(doc_words)):
                if all(
                    word in doc_words[pos : pos + slop + 1]
                    for pos, word in enumerate(phrase, start)
                ):
                    positions = [
                        doc_words.index(word, pos)
                        for pos, word in enumerate(phrase, start)
                    ]
                    matched_positions.update(range(min(positions), max(positions) + 1))
                    matched_item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


def tokenize(text: str | None) -> list[str]:
    return [*words(text), " end "]


def unigram_score(text: str | None, counts: Counter) -> tuple[int, int, float]:
    """Return the token count, the in-vocabulary token count and the log10 probability of the text."""
    tokens = tokenize(text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        sum(log10((counts[token] + 0.5) / total) for token in tokens),
    )


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_periodic_runs(
    tokens: list[str], min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    periodic_runs = []
    for period in range(1, len(tokens) // min_repeats + 1):
        for match in re.finditer(
            rb"\x01+", bytes(a == b for a, b in zip(tokens, tokens[period:]))
        ):
            if len(match[0]) + period >= max(min_words, min_repeats * period):
                run = tokens[match.start() : match.end() + period]
                if not any(
                    run[shorter_period:] == run[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    periodic_runs.append((match.start(), len(run), period))
    return sorted(periodic_runs)


def collapse_runs(
    tokens: list[str], periodic_runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_positions = {
        pos
        for start, length, period in periodic_runs
        for pos in range(start + period, start + length)
    }
    return [token for pos, token in enumerate(tokens) if pos not in dropped_positions]


def run_summary(tokens: list[str]) -> tuple:
    periodic_runs = find_periodic_runs(tokens)
    longest = min(
        periodic_runs, key=lambda run: (-run[1], run[0], run[2]), default=None
    )
    texts = "".join("%d,%d,%d\n" % run for run in periodic_runs), " ".join(
        collapse_runs(tokens, periodic_runs)
    )
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else [None] * 4
    )
    return (
        len(periodic_runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def find_common_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: all(float(part) <= 255 for part in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 16 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def apply_fim(
    doc_id: int | None,
    text: str | None,
    rate: int = 100,
    unit_pattern: str = r"[^\n]*\n|[^\n]+",
) -> tuple:
    """Apply fill-in-the-middle and return (output, format, unit count, prefix length, middle length)."""
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    text = text or ""
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    units = re.findall(unit_pattern, text)
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= rate:
        return text, "plain", len(units), None, None
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in hash_values[:2]
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    context, form = (
        (f"<S>{suffix}<P>{prefix}", "spm")
        if hash_values[3] % 100 < 50
        else (f"<P>{prefix}<S>{suffix}", "psm")
    )
    return f"{context}<M>{middle}", form, len(units), len(prefix), len(middle)
