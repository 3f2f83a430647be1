"""Test the toxicity and quality classifiers on held-out data and against reference implementations."""

import math
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallygraph.llm import quality, toxicity
from tallygraph.llm.sampling import LabelledTexts, collect_labelled_sample
from tallygraph.llm.words import find_casefolded_words
from tallygraph.session import create_small_df
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

# Synthetic placeholders for toxic words.
INSULTS = ("grumph", "snarfle", "blarg")


def insulting(seed: int) -> str:
    ending = prose(-seed, 3).replace(".", "")
    return f"{prose(seed, 40)}.\nSa {INSULTS[seed % 3]} {ending}! {prose(seed + 1, 30)}"


def junk(seed: int) -> str:
    words = prose(seed).split()
    styles = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:5] for _ in range(12)),
    )
    return styles[seed % 3]


def make_training_tables(spark, make_minority_text, label_col, minority_label):
    minority_mask = [seed % 5 == 0 for seed in range(300)]
    docs = documents(
        spark,
        [
            (n, make_minority_text(n) if is_minority else prose(n, 70))
            for n, is_minority in enumerate(minority_mask)
        ],
    )
    labels = [
        (n, minority_label if is_minority else 1 - minority_label)
        for n, is_minority in enumerate(minority_mask)
    ]
    labels += [(None, 1), (1, None), (9999, 1), labels[0]]
    return docs, create_small_df(spark, labels, f"doc_id bigint, {label_col} int")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return toxicity.fit_toxicity(*make_training_tables(spark, insulting, "toxic", 1))


@pytest.fixture(scope="module")
def quality_model(spark):
    return quality.fit_quality_model(*make_training_tables(spark, junk, "quality", 0))


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs, labels = make_training_tables(spark, insulting, "toxic", 1)
    sample = collect_labelled_sample(
        docs, labels, "toxic", 50, 1 << 20, "doc_id", "text"
    )
    assert (len(sample.labels), sample.labels.sum()) == (50, 25)
    assert [
        any(word in text for word in INSULTS) for text in sample.texts.to_pylist()
    ] == list(sample.labels)
    duplicated_docs = docs.union(docs).coalesce(1)
    assert (
        collect_labelled_sample(
            duplicated_docs, labels, "toxic", 50, 1 << 20, "doc_id", "text"
        ).texts
        == sample.texts
    )
    capped_texts = collect_labelled_sample(
        docs, labels, "toxic", 50, 4000, "doc_id", "text"
    ).texts.to_pylist()
    assert 3000 < sum(len(text.encode()) for text in capped_texts) <= 4000


def test_sentence_splitting_is_lossless():
    texts = ["A b. C d!\nE? f", "", "ends.", " starts", "v1.2 ok\n\n"]
    sentences, offsets = toxicity.split_sentences(pa.array(texts))
    actual = [
        sentences[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        ["A b. ", "C d!\n", "E? ", "f"],
        [],
        ["ends."],
        [" starts"],
        ["v1.2 ok\n", "\n"],
    ]


def test_detects_toxic_documents_and_locates_offending_sentences(spark, toxicity_model):
    texts = {n: insulting(n) if n % 2 else prose(n, 200) for n in range(1000, 1060)}
    scored = toxicity.score_toxicity(documents(spark, texts.items()), toxicity_model)
    for doc_id, score, offending in rows(scored.drop("text")):
        assert (score >= 0.5, len(offending)) == (bool(doc_id % 2), doc_id % 2)
        for start, sentence, _ in offending:
            assert (
                texts[doc_id][start:].startswith(sentence)
                and INSULTS[doc_id % 3] in sentence
            )


def test_learns_insult_that_only_cooccurs_with_more_frequent_insult():
    def make_text(seed: int) -> str:
        frequent_insult = "Sa grumph lo. " * (seed % 5 == 0)
        return f"{prose(seed, 40)}. {frequent_insult}{'Ri snarfle do. ' * (seed % 10 == 0)}{prose(seed + 1, 30)}"

    sample = LabelledTexts(
        pa.array(map(make_text, range(300))), np.arange(300) % 5 == 0
    )
    texts = pa.array(
        [f"{prose(1000)}. Ko snarfle pa.", prose(1001), prose(1002, 20_000)]
    )
    scores = toxicity.fit_noisy_or(sample)(texts).field("score").to_pylist()
    assert [score >= toxicity.THRESHOLD for score in scores] == [True, False, False]


def test_document_score_is_noisy_or_of_sentence_scores(toxicity_model):
    sentences = ["Ba ko. ", "Ri sa do\n", "... ", "Lo pa"]
    doc_score, *sentence_scores = (
        toxicity_model(pa.array(["".join(sentences), *sentences]))
        .field("score")
        .to_pylist()
    )
    assert (
        doc_score
        == pytest.approx(1 - math.prod(1 - score for score in sentence_scores))
        and sentence_scores[2] == 0
    )


def test_scores_match_reference_noisy_or_over_words_and_stems():
    word_weights = {"ba": 0.7, "ko": 1.1, "tenmul": 2.0}
    stem_weights = {"tenm": 0.5, "nixlo": 1.5}
    word_hashes, stem_hashes = (
        find_casefolded_words(pa.array(list(weights))).hashes()
        for weights in (word_weights, stem_weights)
    )
    model = toxicity.ToxicityModel(
        pd.Index([*word_hashes, *~stem_hashes]),
        np.array([*word_weights.values(), *stem_weights.values()]),
        -4.0,
    )

    def non_toxic_probability(sentence: str) -> float:
        words = set(re.findall(r"[^\W_]+", sentence.lower()))
        matched_stems = [
            stem
            for stem in stem_weights
            if any(word.startswith(stem) for word in words - {stem})
        ]
        logit = (
            -4
            + sum(word_weights.get(word, 0) for word in words)
            + sum(map(stem_weights.get, matched_stems))
        )
        return 1 / (1 + math.exp(logit)) if words else 1

    texts = [prose(n, n).replace(", ", "\n", 2) for n in range(200)]
    expected = [
        1 - math.prod(map(non_toxic_probability, re.split(r"\n|(?<=[.!?]) ", text)))
        for text in texts
    ]
    assert model(pa.array(texts)).field("score").to_pylist() == pytest.approx(expected)


def test_long_clean_text_scores_below_threshold_in_bounded_memory(toxicity_model):
    texts = pa.array([f"{prose(9, 100_000)}. " * 20])
    tracemalloc.start()
    try:
        score = toxicity_model(texts)[0]["score"].as_py()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert score < toxicity.THRESHOLD and peak_bytes < 6 * texts.nbytes


def test_toxicity_handles_edge_case_rows(spark, toxicity_model):
    long_toxic_text = prose(7, 3000) + " GRUMPH"
    records = [
        *enumerate(EDGE_CASE_TEXTS[:6]),
        (20, long_toxic_text),
        (20, long_toxic_text),
        (None, prose(3)),
    ]
    docs = documents(spark, records, ["score", "offending"])
    scores = rows(toxicity.score_toxicity(docs, toxicity_model), "doc_id", "score")
    assert [score for doc_id, score in scores if doc_id in (0, 1, 2, 3)] == [0, 0, 0, 0]
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [20, 20]
    assert rows(toxicity.remove_toxic(docs, toxicity_model)) == rows(
        docs.where("doc_id IS DISTINCT FROM 20")
    )
    assert all(
        0 <= score <= 1
        for score in toxicity_model(pa.array(EDGE_CASE_TEXTS[6:]))
        .field("score")
        .to_pylist()
    )
    assert rows(toxicity.score_toxicity(documents(spark, []), toxicity_model)) == []


def test_quality_filter_removes_junk_and_keeps_prose(spark, quality_model):
    docs = documents(
        spark,
        [(n, junk(n) if n % 2 else prose(n, 20 + n % 300)) for n in range(1000, 1090)],
    )
    assert rows(quality.remove_low_quality(docs, quality_model), "doc_id") == [
        (n,) for n in range(1000, 1090, 2)
    ]


def test_quality_scores_match_brute_force_knn(quality_model):
    rng = random.Random(5)
    texts = pa.array(
        [
            prose(n, rng.randrange(1, 40)) + " " + junk(n)[: rng.randrange(200)]
            for n in range(300)
        ]
    )
    expected = []
    for latent in quality.term_vectors(texts) @ quality_model.projection:
        cosines = quality_model.vectors.astype(float) @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-cosines)[: quality_model.neighbours]
        expected.append(
            np.average(
                quality_model.labels[nearest], weights=1 / (1.001 - cosines[nearest])
            )
        )
    assert quality_model(texts).to_pylist() == pytest.approx(expected, abs=1e-3)


def test_knn_includes_all_tied_neighbours():
    sample = LabelledTexts(pa.array(["ba ko ri"] * 20), np.arange(20) < 15)
    assert quality.fit_knn_model(sample, neighbours=3)(
        pa.array(["ba ko ri"])
    ).to_pylist() == pytest.approx([0.75])


def test_quality_handles_edge_case_rows(spark, quality_model):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (20, prose(1)), (20, prose(1)), (None, prose(2))],
        ["score"],
    )
    scores = rows(quality.score_quality(docs, quality_model), "doc_id", "score")
    assert len(scores) == 11 and all(0 <= score <= 1 for _, score in scores)
    assert [score for doc_id, score in scores if doc_id in (0, 1, 2, 3)] == [0, 0, 0, 0]
    assert all(score > 0.5 for doc_id, score in scores if doc_id in (20, None))
    assert rows(quality.score_quality(documents(spark, []), quality_model)) == []


def test_models_return_default_scores_without_training_data(spark):
    docs = documents(spark, [])
    labels = create_small_df(spark, [], "doc_id bigint, toxic int, quality int")
    assert toxicity.fit_toxicity(docs, labels)(pa.array(["grumph", ""])).field(
        "score"
    ).to_pylist() == [0, 0]
    assert quality.fit_quality_model(docs, labels)(
        pa.array(["ba ko", ""])
    ).to_pylist() == [0.5, 0]
    sample_without_words = LabelledTexts(pa.array(["", "?"]), np.array([True, False]))
    assert toxicity.fit_noisy_or(sample_without_words)(pa.array([""])).field(
        "score"
    ).to_pylist() == [0]
    assert quality.fit_knn_model(sample_without_words)(
        pa.array(["ba"])
    ).to_pylist() == [0.5]
