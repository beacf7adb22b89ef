"""Word-level language identification with a conditional random field (CRF), supporting mixed-language texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, pmod, xxhash64

from metercast.functions.naming import literal_map
from metercast.llm.crf import LinearChainCRF, SequenceBatch, fit_crf
from metercast.llm.documents import pack_other_columns
from metercast.llm.ragged import (
    sliding_uint64,
    flatten_strings,
    to_list_array,
    parent_indices,
    to_struct_array,
)
from metercast.llm.words import TokenizedTexts, apply_text_udf, split_words
from metercast.sources.schemas import to_ddl

UNDETERMINED = "und"
WORD_BYTE_PATTERN = rb"[0-9a-z\x80-\xFF]"
MAX_LANGUAGES = 256
MIN_SCORE = 0.4
MIN_FAMILIARITY = 0.5

_FEATURE_BITS = 16
_NGRAM_BYTES = (2, 3)
_AFFIX_BYTES = (3, 4)
_MIN_LEXICON_COUNT = 3
_MEAN_RUN_WORDS = 20
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "lang_score": "double",
    "lang_familiarity": "double",
    "lang_runs": "array<struct<lang string, n_words long>>",
}


def _hash_features(values: np.ndarray, template_id: int) -> np.ndarray:
    """Map 32-bit values to feature indices for one feature template, using multiplicative hashing."""
    return (values + np.uint32(template_id * 0x01F35A7B)) * np.uint32(
        0x9E3779B1
    ) >> 32 - _FEATURE_BITS


def _build_sequences(words: TokenizedTexts, lexicon: pa.Table) -> SequenceBatch:
    """Build one CRF sequence per text, with features for each distinct word.

    The features are the word's byte n-grams, its prefixes and suffixes, and its language label in the lexicon.
    """
    data, offsets = flatten_strings(
        pc.binary_join_element_wise(" ", words.distinct, " ", "")
    )
    windows = sliding_uint64(data)[:-1].astype(np.uint32)
    sizes = np.diff(offsets)
    word_ids = np.arange(len(sizes))
    word_indices = parent_indices(sizes)
    remaining_bytes = offsets[1:][word_indices] - np.arange(len(data))

    lexicon_labels = (
        lexicon["label"]
        .take(pc.index_in(words.distinct, lexicon["word"]))
        .fill_null(-1)
        .to_numpy()
    )
    templates = [(word_ids, lexicon_labels.astype(np.uint32))]
    templates += [
        (
            word_indices[remaining_bytes >= size],
            windows[remaining_bytes >= size] << 32 - 8 * size,
        )
        for size in _NGRAM_BYTES
    ]
    for size in _AFFIX_BYTES:
        eligible_ids = np.flatnonzero(sizes >= size + 2)
        for starts in (offsets[eligible_ids] + 1, offsets[eligible_ids + 1] - 1 - size):
            templates.append((eligible_ids, windows[starts] << 32 - 8 * size))
    features = [
        _hash_features(values ^ values >> 16, template_id)
        for template_id, (_, values) in enumerate(templates)
    ]

    feature_word_ids = np.concatenate([ids for ids, _ in templates])
    return SequenceBatch(
        words.codes,
        words.sizes,
        feature_word_ids,
        np.concatenate(features, dtype=np.int64),
    )


def _extract_trigrams(distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and value of each byte trigram in the space-padded words, skipping words with digits."""
    data, offsets = flatten_strings(
        pc.binary_join_element_wise(" ", distinct_words, " ", "")
    )
    word_indices = parent_indices(np.diff(offsets))
    digit_counts = np.bincount(
        word_indices[(data >= ord("0")) & (data <= ord("9"))],
        minlength=len(distinct_words),
    )
    starts = np.flatnonzero(
        (word_indices[:-2] == word_indices[2:]) & (digit_counts == 0)[word_indices[2:]]
    )
    return (
        word_indices[starts],
        sliding_uint64(data)[starts].astype(np.uint32) & 0xFFFFFF,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language ID model: languages, a ``(word, label)`` lexicon of distinctive words, known trigrams and the CRF."""

    languages: list[str]
    lexicon: pa.Table
    spellings: pa.Array
    field: LinearChainCRF

    def _familiarity(
        self, words: TokenizedTexts, text_indices: np.ndarray
    ) -> np.ndarray:
        word_indices, trigrams = _extract_trigrams(words.distinct)
        known_counts, total_counts = (
            np.bincount(
                text_indices,
                np.bincount(word_indices, weights, len(words.distinct))[words.codes],
                len(words.sizes),
            )
            for weights in (np.asarray(pc.is_in(trigrams, self.spellings)), None)
        )
        return known_counts / total_counts.clip(1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the fields described in :func:`with_languages` for a batch of texts."""
        is_classifiable = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        ) & bool(self.languages)
        words = split_words(
            texts.take(pa.array(np.arange(len(texts)), mask=~is_classifiable)),
            WORD_BYTE_PATTERN,
        )
        marginals, _ = self.field.forward_backward(
            _build_sequences(words, self.lexicon)
        )
        text_indices = parent_indices(words.sizes)
        label_names = pa.array([UNDETERMINED, *self.languages])
        mean_probs = np.stack(
            [np.bincount(text_indices, probs, len(texts)) for probs in marginals.T]
        ) / words.sizes.clip(1)

        labels = marginals.argmax(axis=1)
        starts = np.flatnonzero(
            np.diff(labels, prepend=-1) | np.diff(text_indices, prepend=-1)
        )
        runs = to_struct_array(
            lang=label_names.take(labels[starts] + 1),
            n_words=np.diff(starts, append=len(labels)),
        )
        return to_struct_array(
            lang_pred=label_names.take(
                np.where(words.sizes > 0, mean_probs.argmax(axis=0) + 1, 0)
            ),
            lang_score=mean_probs.max(axis=0).clip(0, 1),
            lang_familiarity=self._familiarity(words, text_indices),
            lang_runs=to_list_array(
                runs, np.bincount(text_indices[starts], minlength=len(texts))
            ),
        )


def _sample_training_docs(labelled: DataFrame, docs_per_language: int) -> pa.Table:
    """Sample ``(lang, text)`` rows by text hash, so the sample is independent of row order and duplicates."""
    eligible = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    text_hash = xxhash64("text")
    doc_counts = dict(
        eligible.groupBy("lang").agg(count_distinct(text_hash)).take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

    bucket = (
        pmod(text_hash, literal_map(doc_counts)[col("lang")]) if doc_counts else lit(0)
    )
    sampled = (
        eligible.withColumn("lot", bucket)
        .filter(col("lot") < docs_per_language)
        .distinct()
    )
    return (
        sampled.orderBy("lot", "lang", "text")
        .limit(docs_per_language * len(doc_counts))
        .toArrow()
        .sort_by("lang")
    )


def _frequent_trigrams(words: TokenizedTexts) -> pa.Array:
    word_indices, trigrams = _extract_trigrams(words.distinct)
    distinct, codes = np.unique(trigrams, return_inverse=True)
    return pa.array(
        distinct[
            np.bincount(codes, np.bincount(words.codes)[word_indices])
            >= _MIN_LEXICON_COUNT
        ]
    )


def _build_lexicon(
    words: TokenizedTexts, labels: np.ndarray, n_labels: int
) -> pa.Table:
    """Build a lexicon of recurring words that have the same label in at least 90% of their occurrences."""
    flat_indices = words.codes.astype(np.int64) * n_labels + labels
    counts = np.bincount(
        flat_indices, minlength=len(words.distinct) * n_labels
    ).reshape(-1, n_labels)
    distinctive_ids = np.flatnonzero(
        counts.max(axis=1) >= np.maximum(_MIN_LEXICON_COUNT, 0.9 * counts.sum(axis=1))
    )
    return pa.table(
        {
            "word": words.distinct.take(distinctive_ids),
            "label": counts[distinctive_ids].argmax(axis=1),
        }
    )


def train_language_model(
    labelled: DataFrame, docs_per_language: int = 200, epochs: int = 30
) -> LanguageModel:
    """Train a language ID model on a bounded sample, using only ``text`` and ``lang``.

    The sample has about ``docs_per_language`` distinct texts per language, and never more on average. Texts are
    sampled from the entire table and are not truncated. Labels are document-level, so runs of words are shuffled
    into a synthetic code-switched sequence from which the CRF learns its transitions.

    Rows with a null language or no letters are ignored. If no usable rows remain, the model has no languages
    and labels every text as undetermined.
    """
    sample = _sample_training_docs(labelled, docs_per_language)
    languages = sample["lang"].combine_chunks().dictionary_encode()
    words = split_words(sample["text"].combine_chunks(), WORD_BYTE_PATTERN)
    labels = np.repeat(languages.indices.to_numpy(), words.sizes)
    n_labels = max(len(languages.dictionary), 1)
    lexicon = _build_lexicon(words, labels, n_labels)

    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
    order = np.argsort(rng.permutation(len(labels) + 1)[run_ids], kind="stable")
    code_switched = _build_sequences(
        TokenizedTexts(words.distinct, words.codes[order], np.array([len(order)])),
        lexicon,
    )
    crf = fit_crf(code_switched, labels[order], n_labels, 1 << _FEATURE_BITS, epochs)
    return LanguageModel(
        languages.dictionary.to_pylist(), lexicon, _frequent_trigrams(words), crf
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_state = model.languages, model.lexicon, model.spellings, vars(model.field)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(model_state)

    def predict(texts: pa.Array) -> pa.Array:
        *model_args, crf_params = broadcast_state.value
        return LanguageModel(*model_args, LinearChainCRF(**crf_params)).predict(texts)

    return apply_text_udf(predict, to_ddl(_PREDICTION_FIELDS)).alias("found")


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``lang_score``, ``lang_familiarity`` and ``lang_runs``, using only ``text``.

    Forward-backward over the full text gives per-word language probabilities. ``lang_pred`` is the language with the
    highest mean probability, ``lang_score``; ties go to the first language. ``lang_runs`` lists ``(lang, n_words)``
    for each run of words with the same most likely language. These fields only compare the trained languages.
    ``lang_familiarity``, the fraction of trigrams known from training, indicates whether a text is in any of them.

    Text that is null, empty or has no letters is labelled ``und`` with score 0. Returns one row per input row,
    including duplicates. Other columns pass through unchanged, including nulls. Texts are never truncated,
    and memory use is about 20 times the text size.
    """
    return docs.select(
        pack_other_columns(docs, list(_PREDICTION_FIELDS)),
        _predict_language(docs, model),
    ).select("row.*", "found.*")


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Return the rows, unchanged, whose language prediction meets both ``min_score`` and ``min_familiarity``.

    Drops undetermined texts, unseen scripts and gibberish. The defaults keep bilingual texts and
    drop texts with no dominant language.
    """
    prediction = col("found")
    is_confident = (prediction["lang_score"] >= min_score) & (
        prediction["lang_familiarity"] >= min_familiarity
    )
    scored = docs.select(pack_other_columns(docs), _predict_language(docs, model))
    return scored.filter(
        (prediction["lang_pred"] != UNDETERMINED) & is_confident
    ).select("row.*")
