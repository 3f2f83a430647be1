"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

Each sentence gets a logistic score from its words and their stems, and the document score is their noisy-OR,
1 - prod(1 - p). Training uses only document labels, but the fitted sentence scores locate the toxic content.

Null text is treated as empty, and text without words scores 0. Texts are scored in chunks of sentences and never
truncated. Every row is scored, including duplicates, and empty input produces empty output. Output columns overwrite
input columns with the same name. A model trained without examples of both classes flags nothing as toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallygraph.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    offsets_to_row_indices,
    prefix_sums,
)
from tallygraph.llm.sampling import LabelledTexts, collect_labelled_sample
from tallygraph.llm.tasks import (
    iter_text_chunks,
    lists,
    apply_text_udf,
    records,
    sanitize_text,
    with_struct_fields,
)
from tallygraph.llm.words import SliceHasher, find_casefolded_words, translate

THRESHOLD = 0.5

_SCORE_SCHEMA = (
    "score double, offending array<struct<start: int, sentence: string, score: double>>"
)
_IS_SENTENCE_TERMINATOR = bytes(byte in b".!?" for byte in range(256))
_STEM_BYTES = (4, 5, 6, 7)
_STEPS, _BIAS_STEPS, _STEP_SIZE = 400, 120, 0.2
_SHARPNESS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model where a sentence's logit is `bias` plus the weights of its words and stems, keyed by hash."""

    words: pd.Index
    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        sentences, doc_offsets = split_sentences(texts)
        hazard = np.concatenate(
            [np.zeros(0), *map(self._hazards, iter_text_chunks(sentences))]
        )
        doc_idx = offsets_to_row_indices(doc_offsets)
        scores = -np.expm1(-hazard)
        toxic_idx = np.flatnonzero(scores >= THRESHOLD)
        char_offsets = prefix_sums(pc.utf8_length(sentences).to_numpy())
        start = (
            char_offsets[toxic_idx] - char_offsets[doc_offsets[doc_idx[toxic_idx]]]
        ).astype(np.int32)
        offending = records(
            start=start, sentence=sentences.take(toxic_idx), score=scores[toxic_idx]
        )
        document_scores = -np.expm1(
            -np.bincount(doc_idx, hazard, len(texts)).astype(float)
        )
        return records(
            score=document_scores,
            offending=lists(np.searchsorted(toxic_idx, doc_offsets), offending),
        )

    def _hazards(self, sentences: pa.Array) -> np.ndarray:
        """Return the hazard, -log(1 - p), of each sentence."""
        sentence_idx, word_idx, has_words = _find_word_occurrences(
            sentences, self.words
        )
        return (
            np.logaddexp(
                0,
                self.bias
                + np.bincount(sentence_idx, self.weights[word_idx], len(sentences)),
            )
            * has_words
        )


def split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split after each newline and each space following `.`, `!` or `?`. Return the sentences and per-text offsets."""
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= translate(data[:-1], _IS_SENTENCE_TERMINATOR).view(bool) & (
        data[1:] == ord(" ")
    )
    text_starts = text_offsets[text_offsets < len(data)]
    is_boundary[text_starts + 1] = data[text_starts] == ord("\n")
    is_boundary[text_offsets] = True
    sentence_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, sentence_offsets, pa.string()), np.searchsorted(
        sentence_offsets, text_offsets
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
    join_key: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on a sample of the labelled documents, bounded by `max_rows` and `max_bytes`."""
    return fit_noisy_or(
        collect_labelled_sample(
            docs, labels, label_col, max_rows, max_bytes, join_key, text_col
        )
    )


def fit_noisy_or(
    sample: LabelledTexts, l2_penalty: float = 0.3, dropout: float = 0.25
) -> ToxicityModel:
    """Fit a noisy-OR model by maximising the L2-regularised log-likelihood of the document labels with projected Adam.

    Weights are constrained to be non-negative so that benign words cannot offset toxic ones. Every word associated
    with toxic documents is a candidate feature, and weaker associations are regularised more strongly.

    A single toxic word can explain a document's label, leaving no gradient for the others, so each step masks
    a `dropout` fraction of the words. The final steps disable dropout and update only the bias, because a bias that
    compensates for masked words would accumulate over the sentences of a long, non-toxic text. For the same reason
    the final logits are scaled up. This changes no sentence prediction, but stops many low scores from adding up
    to a false positive.
    """
    if sample.labels.all() or not sample.labels.any():
        return ToxicityModel(pd.Index(np.zeros(0, np.uint64)), np.zeros(0), -np.inf)
    vocabulary, llr = _select_toxic_words(sample)
    sentence_idx, word_idx, doc_idx, n_unmatched = _build_bags_of_words(
        sample, vocabulary
    )
    is_toxic = sample.labels
    n_docs = len(sample.labels)

    params = np.append(
        np.zeros(len(vocabulary)),
        np.log(is_toxic.sum() / (n_unmatched.sum() + len(doc_idx) + 1)),
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    rng = np.random.default_rng(0)
    for step in range(1, _STEPS + 1):
        bias_only = step > _STEPS - _BIAS_STEPS
        keep_mask = bias_only | (rng.random(len(vocabulary)) >= dropout)
        logit = params[-1] + np.bincount(
            sentence_idx, (params[:-1] * keep_mask)[word_idx], len(doc_idx)
        )
        hazard = np.bincount(
            doc_idx, np.logaddexp(0, logit), n_docs
        ) + n_unmatched * np.logaddexp(0, params[-1])
        grad_hazard = np.where(is_toxic, -1 / np.expm1(np.clip(hazard, 1e-12, 50)), 1)
        grad_logit = grad_hazard[doc_idx] * _sigmoid(logit)
        grad_bias = grad_logit.sum() + grad_hazard @ n_unmatched * _sigmoid(params[-1])
        grad_weights = (
            np.bincount(word_idx, grad_logit[sentence_idx], len(vocabulary)) * keep_mask
            + l2_penalty * params[:-1] / llr
        )
        gradient = np.append(grad_weights, grad_bias)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        updates = (
            _STEP_SIZE
            * min(1, 2 - 2 * step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        trainable = slice(-1 if bias_only else 0, None)
        params[trainable] -= updates[trainable]
        params[:-1] = np.maximum(params[:-1], 0)
    is_nonzero = params[:-1] > 0
    return ToxicityModel(
        vocabulary[is_nonzero],
        _SHARPNESS * params[:-1][is_nonzero],
        _SHARPNESS * float(params[-1]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` and `offending`, the sentences scoring at least `THRESHOLD` with their `start` character offsets."""
    return with_struct_fields(
        docs, _build_score_column(docs, model, text_col), "score", "offending"
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Filter to rows scoring below `THRESHOLD`, leaving their columns unchanged."""
    return docs.where(_build_score_column(docs, model, text_col)["score"] < THRESHOLD)


def _build_score_column(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    return apply_text_udf(
        docs.sparkSession, model, _SCORE_SCHEMA, sanitize_text(text_col)
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word and stem. Stems let inflections of a rare word share weights."""
    words = find_casefolded_words(texts)
    hasher = SliceHasher(words.data)
    text_idx = offsets_to_row_indices(words.bounds)
    parts = [(text_idx, hasher(words.starts, words.ends))]
    for stem_length in _STEM_BYTES:
        longer_idx = np.flatnonzero(words.ends - words.starts > stem_length)
        parts.append(
            (
                text_idx[longer_idx],
                ~hasher(
                    words.starts[longer_idx], words.starts[longer_idx] + stem_length
                ),
            )
        )
    return tuple(map(np.concatenate, zip(*parts)))


def _find_word_occurrences(
    sentences: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (sentence, vocabulary word) index pairs and a mask of sentences containing any word."""
    sentence_idx, hashes = _hash_words_and_stems(sentences)
    word_idx = vocabulary.get_indexer(hashes)
    matched_idx = np.flatnonzero(word_idx >= 0)
    pairs = np.unique(sentence_idx[matched_idx] << 32 | word_idx[matched_idx])
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.bincount(sentence_idx, minlength=len(sentences)) > 0,
    )


def _select_toxic_words(
    sample: LabelledTexts, min_llr: float = 4
) -> tuple[pd.Index, np.ndarray]:
    """Return words overrepresented in toxic documents, adjusted for size, and their log-likelihood ratios (LLR)."""
    toxic_hashes = [
        _hash_distinct_words(chunk)
        for chunk in iter_text_chunks(sample.texts.filter(sample.labels))
    ]
    words, toxic_counts = np.unique(np.concatenate(toxic_hashes), return_counts=True)
    words, clean_counts, clean_total = pd.Index(words), np.zeros(len(words)), 1
    for chunk in iter_text_chunks(sample.texts.filter(~sample.labels)):
        word_idx = words.get_indexer(_hash_distinct_words(chunk))
        clean_counts += np.bincount(word_idx[word_idx >= 0], minlength=len(words))
        clean_total += len(word_idx)
    base_rate = max(toxic_counts.sum(), 1) / (toxic_counts.sum() + clean_total + 1)
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate)
    )
    llr[toxic_rate <= base_rate] = 0
    ranked_idx = np.argsort(-llr, kind="stable")
    ranked_idx = ranked_idx[llr[ranked_idx] >= min_llr]
    return words[ranked_idx], llr[ranked_idx]


def _hash_distinct_words(texts: pa.Array) -> np.ndarray:
    """Return word and stem hashes, deduplicated within each text."""
    text_idx, hashes = _hash_words_and_stems(texts)
    codes, hashes = pd.factorize(hashes)
    return hashes[pd.unique(text_idx << 32 | codes) & 0xFFFFFFFF]


def _build_bags_of_words(
    sample: LabelledTexts, vocabulary: pd.Index
) -> tuple[np.ndarray, ...]:
    """Build sparse bag-of-words features for the sentences that contain a vocabulary word.

    Return the (sentence, word) index pairs, each matched sentence's document index, and the per-document count of
    sentences with only out-of-vocabulary words.
    """
    parts, n_docs, n_sentences = [], 0, 0
    for chunk in iter_text_chunks(sample.texts):
        sentences, doc_offsets = split_sentences(chunk)
        sentence_idx, word_idx, is_unmatched = _find_word_occurrences(
            sentences, vocabulary
        )
        matched_idx, sentence_idx = np.unique(sentence_idx, return_inverse=True)
        is_unmatched[matched_idx], doc_idx = False, offsets_to_row_indices(doc_offsets)
        parts.append(
            (
                sentence_idx + n_sentences,
                word_idx,
                doc_idx[matched_idx] + n_docs,
                np.bincount(doc_idx, is_unmatched, len(chunk)),
            )
        )
        n_docs = n_docs + len(chunk)
        n_sentences = n_sentences + len(matched_idx)
    return tuple(map(np.concatenate, zip(*parts)))
