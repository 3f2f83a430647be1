"""Score document quality with a k-nearest-neighbours (k-NN) classifier in a latent semantic space.

Each text is represented as a bag of hashed terms: words, word shapes with their trailing punctuation, and bigram
reuse distances. Latent semantic analysis (LSA) of the labelled documents reduces these features to a few
dimensions. The labelled vectors are broadcast, and every document is compared against all of them.

Null text is treated as empty, and text with no words scores 0. Long texts are scored in full, in 1 MB chunks, using
up to 24 extra bytes per distinct bigram. All labelled documents tied for the k-th neighbour are included in the vote.
Duplicate rows are scored independently, empty input produces empty output, and an existing `score` column is
overwritten. If there are no labels, any text containing words scores 0.5.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallygraph.llm.arrays import splitmix64, offsets_to_row_indices
from tallygraph.llm.sampling import LabelledTexts, collect_labelled_sample
from tallygraph.llm.tasks import iter_text_chunks, apply_text_udf, sanitize_text
from tallygraph.llm.words import (
    SliceHasher,
    WordSpans,
    find_words,
    split_off_long_texts,
    translate,
)

QUALITY_THRESHOLD = 0.5

# Bucket counts per term type: words, word shapes with punctuation, and bigram reuse distances.
_BUCKETS = (512, 1008, 16)
_BLOCK_ROWS = 256
_SHAPE_OF_BYTE = bytes(
    1 * chr(byte).isupper() + 2 * chr(byte).isdigit() if byte < 128 else 0
    for byte in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model holding the LSA projection and the labelled documents as unit vectors in the latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def __call__(self, texts: pa.Array) -> pa.Array:
        terms = term_vectors(texts)
        latent = _normalize_rows(terms @ self.projection)
        scores = [
            self._vote(latent[start : start + _BLOCK_ROWS])
            for start in range(0, len(latent), _BLOCK_ROWS)
        ]
        return pa.array(np.concatenate(scores) * terms.any(axis=1))

    def _vote(self, latent: np.ndarray) -> np.ndarray:
        """Return the mean label of the nearest neighbours, weighted by inverse cosine distance."""
        if not len(self.labels):
            return np.full(len(latent), 0.5)
        similarities = latent @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        row, neighbour = np.nonzero(
            similarities >= np.partition(similarities, kth, axis=1)[:, kth, None]
        )
        weight = 1 / (1.001 - similarities[row, neighbour].astype(float))
        return np.bincount(
            row, weight * self.labels[neighbour], len(latent)
        ) / np.bincount(row, weight, len(latent))


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square roots of its term frequencies, normalized within each term type."""
    short_texts, long_texts = split_off_long_texts(texts)
    words = find_words(short_texts)
    unigrams, shapes, bigrams = _hash_terms(words)
    counts = _count_terms(
        (unigrams, shapes, _bucketize_distances(_bigram_reuse_distances(bigrams))),
        offsets_to_row_indices(words.bounds),
        len(texts),
    )
    for row, chunks in long_texts.items():
        counts[row] = _count_terms_in_chunks(chunks)
    n_words = counts[:, : _BUCKETS[0]].sum(axis=1, keepdims=True)
    return np.sqrt(
        counts.astype(np.float32) / np.maximum(n_words, 1).astype(np.float32)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a model on a sample of labelled documents. `max_rows` also caps the broadcast size, at 200 bytes per row."""
    return fit_knn_model(
        collect_labelled_sample(docs, labels, label, max_rows, max_bytes, key, text)
    )


def fit_knn_model(
    sample: LabelledTexts, n_components: int = 48, neighbours: int = 9
) -> QualityModel:
    """Compute the leading singular vectors of the sample's term matrix and project the sample onto them."""
    gram = np.zeros((sum(_BUCKETS), sum(_BUCKETS)), np.float32)
    for terms in map(term_vectors, iter_text_chunks(sample.texts)):
        gram += terms.T @ terms
    projection = np.random.default_rng(0).standard_normal(
        (len(gram), n_components), np.float32
    )
    for _ in range(12):
        projection = np.linalg.qr(gram @ projection + 1e-6 * projection).Q
    vectors = [
        _normalize_rows(term_vectors(chunk) @ projection)
        for chunk in iter_text_chunks(sample.texts)
    ]
    vectors = np.concatenate([np.zeros((0, n_components), np.float32), *vectors])
    return QualityModel(projection, vectors, sample.labels, neighbours)


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a `score` column in [0, 1]: the weighted fraction of nearest neighbours labelled as high quality."""
    return docs.withColumn("score", _score_column(docs, model, text))


def remove_low_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Keep rows that score at least `QUALITY_THRESHOLD`, leaving their columns unchanged."""
    return docs.filter(_score_column(docs, model, text) >= QUALITY_THRESHOLD)


def _score_column(docs: DataFrame, model: QualityModel, text: str) -> Column:
    return apply_text_udf(docs.sparkSession, model, "double", sanitize_text(text))


def _hash_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes of each word, its shape plus trailing punctuation, and the bigram it starts."""
    hash_slices = SliceHasher(words.data)
    text_idx = offsets_to_row_indices(words.bounds)
    unigrams = hash_slices(words.starts, words.ends)
    is_last = np.diff(text_idx, append=-1) != 0

    byte_shapes = translate(words.data, _SHAPE_OF_BYTE)
    word_shapes = (
        4 * byte_shapes[words.starts] + byte_shapes[words.ends - 1] + 16
    ).astype(np.uint64)
    punctuation = hash_slices(
        words.ends, np.where(is_last, words.ends, np.roll(words.starts, -1))
    )
    bigrams = splitmix64(
        unigrams
        + splitmix64(
            np.where(is_last, 0, np.roll(unigrams, -1)) + text_idx.astype(np.uint64)
        )
    )
    return unigrams, splitmix64(punctuation + word_shapes), bigrams


def _bigram_reuse_distances(bigrams: np.ndarray) -> np.ndarray:
    """Return the distance from each bigram to its previous occurrence, or 0 for a first occurrence."""
    order = np.argsort(bigrams, kind="stable")
    repeat_idx = np.flatnonzero(bigrams[order[1:]] == bigrams[order[:-1]])
    distances = np.zeros(len(bigrams), np.int64)
    distances[order[repeat_idx + 1]] = order[repeat_idx + 1] - order[repeat_idx]
    return distances


def _bucketize_distances(distances: np.ndarray) -> np.ndarray:
    """Bucket distances on a log scale by their number of base-4 digits."""
    return np.minimum((np.frexp(distances)[1] + 1) // 2, _BUCKETS[2] - 1)


def _count_terms(
    terms_by_type: Sequence[np.ndarray], text_idx: np.ndarray | int, n_texts: int
) -> np.ndarray:
    flat_indices = [
        (text_idx * n + (terms % n).astype(np.int64), n)
        for terms, n in zip(terms_by_type, _BUCKETS)
    ]
    return np.hstack(
        [
            np.bincount(idx, minlength=n_texts * n).reshape(n_texts, n)
            for idx, n in flat_indices
        ]
    )


def _count_terms_in_chunks(chunks: Iterable[bytes]) -> np.ndarray:
    """Count terms in a long text, carrying over each chunk's last word and tracking each bigram's last position."""
    counts = np.zeros(sum(_BUCKETS), np.int64)
    carryover = b""
    word_offset = 0
    seen_bigrams = np.zeros(0, np.uint64)
    last_seen = np.zeros(0, np.int64)
    for chunk in itertools.chain(chunks, [b""]):
        words = find_words(pa.array([carryover + chunk]))
        unigrams, shapes, bigrams = (
            terms[:-1] if chunk else terms for terms in _hash_terms(words)
        )
        carryover = (
            words.data[words.starts[-1] :].tobytes() if len(words.starts) else b""
        )

        distinct, first_pos = np.unique(bigrams, return_index=True)
        last_pos = (
            word_offset
            + len(bigrams)
            - 1
            - np.unique(bigrams[::-1], return_index=True)[1]
        )
        insert_idx = np.searchsorted(seen_bigrams, distinct)
        is_seen = insert_idx < np.searchsorted(seen_bigrams, distinct, "right")
        distances = _bigram_reuse_distances(bigrams)
        distances[first_pos[is_seen]] = (
            word_offset + first_pos[is_seen] - last_seen[insert_idx[is_seen]]
        )
        last_seen[insert_idx[is_seen]] = last_pos[is_seen]
        seen_bigrams = np.insert(seen_bigrams, insert_idx[~is_seen], distinct[~is_seen])
        last_seen = np.insert(last_seen, insert_idx[~is_seen], last_pos[~is_seen])

        counts += _count_terms(
            (unigrams, shapes, _bucketize_distances(distances)), 0, 1
        )[0]
        word_offset += len(bigrams)
    return counts


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
