"""Test the predefined report queries on the sample tables against the reference implementations."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from metercast.llm import queries
from tests.llm import plain
from tests.llm.corpus import collect_dicts


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def report(spark, sample_dir, texts):
    """Provide a function that runs a query and returns the requested columns keyed by document ID."""

    def run_query(query, *columns: str) -> dict[int, tuple]:
        rows = collect_dicts(query(spark, sample_dir))
        assert sorted(row["doc_id"] for row in rows) == sorted(texts)
        return {row["doc_id"]: tuple(row[name] for name in columns) for row in rows}

    return run_query


def sha256_hex(content: bytes | str) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_token_round_trip(report, texts, tokenizer):
    token_ids = {
        doc_id: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (
            len(token_ids[doc_id]),
            sha256_hex(token_ids[doc_id].tobytes()),
            sha256_hex(text),
        )
        for doc_id, text in texts.items()
    }
    assert (
        report(queries.token_round_trip, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_shard_manifest(report, texts):
    expected, shard_counts = {}, Counter()
    for doc_id in sorted(texts):
        key = xxh64_intdigest(str(doc_id).encode(), 42)
        data = texts[doc_id].encode()
        shard = plain.jump_hash(key, 40)
        expected[doc_id] = (
            len(data) + 16,
            zlib.crc32(data),
            "key",
            shard,
            shard_counts[shard],
            plain.jump_hash(key, 41),
        )
        shard_counts[shard] += 1
    assert (
        report(
            queries.shard_manifest,
            "size",
            "text_crc32",
            "law",
            "shard",
            "slot",
            "grown_shard",
        )
        == expected
    )


def test_repeated_passages(report, texts):
    expected = {
        doc_id: (
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256_hex(remaining_bytes),
        )
        for doc_id, spans, remaining_bytes in plain.without_repeats(
            list(texts.items()), 50
        )
    }
    assert (
        report(
            queries.repeated_passages, "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_benchmark_overlap(report, texts, sample_dir):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    hits = {
        doc_id: plain.contamination(text, items, 10, 0)
        for doc_id, text in texts.items()
    }
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256_hex(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in hits.items()
    }
    assert (
        report(
            queries.benchmark_overlap,
            "n_words",
            "n_hit",
            "n_items",
            "items_sha256",
            "contaminated",
        )
        == expected
    )


def test_language_model_scores(report, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if not held_out[doc_id]
        for token in plain.tokenize(text)
    )
    columns = ("held_out", "train_tokens", "n_tokens", "n_known", "base_score", "score")
    actual = report(queries.language_model_scores, *columns)
    for doc_id, text in texts.items():
        assert actual[doc_id][:2] == (held_out[doc_id], counts.total())
        assert actual[doc_id][2:5] == pytest.approx(
            plain.unigram_score(text, counts), rel=1e-10
        )
    assert sum(row[5] - row[4] for row in actual.values() if row[0]) > 0


def test_near_duplicates(report, texts):
    fingerprints = {
        doc_id: plain.shingle_simhash(text) for doc_id, text in texts.items()
    }
    groups = {
        doc_id: plain.find_connected_component(value, set(fingerprints.values()), 4)
        for doc_id, value in fingerprints.items()
    }
    expected = {
        doc_id: (
            f"{fingerprints[doc_id]:016x}",
            min(
                other_id
                for other_id in texts
                if fingerprints[other_id] in groups[doc_id]
            ),
        )
        for doc_id in texts
    }
    assert report(queries.near_duplicates, "fingerprint", "component_id") == expected


def test_document_languages(report, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    actual = report(queries.document_languages, "held_out", "lang_pred")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, (held_out, _) in actual.items()
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, (held_out, lang) in actual.items()
                if held_out
            ]
        )
        >= 0.95
    )


def test_personal_data_spans(report, texts):
    kinds = ("email", "ip", "card", "phone")
    actual = report(
        queries.personal_data_spans,
        *[f"n_{kind}" for kind in kinds],
        "base_sha256",
        "spans",
    )
    assert any(spans for *_, spans in actual.values())
    for doc_id, text in texts.items():
        spans = plain.find_common_pii_spans(text)
        serialized_spans, counts = ",".join(
            "%s:%d:%d" % span for span in spans
        ), Counter(kind for kind, _, _ in spans)
        assert actual[doc_id] == (
            *[counts[kind] for kind in kinds],
            sha256_hex(serialized_spans),
            serialized_spans,
        )


def test_infilling_round_trip(report, texts):
    columns = (
        "output_sha256",
        "form",
        "n",
        "prefix_chars",
        "middle_chars",
        "restored_sha256",
    )
    actual = report(queries.infilling_round_trip, *columns)
    for doc_id, text in texts.items():
        output, *split_metadata = plain.apply_fim(doc_id, text)
        assert actual[doc_id] == (sha256_hex(output), *split_metadata, sha256_hex(text))
