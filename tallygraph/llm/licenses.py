"""Detect license notices using only DataFrame functions, without a shuffle.

Multinomial logistic regression on sparse word n-grams scores each paragraph for every license family and an unknown
class. The model is calibrated on held-out sentence templates. Each family that outscores the unknown class is checked
against its matching templates, so a paragraph can have several findings. A finding is confirmed if the paragraph grants
the license by its full name or contains nearly all the bigrams of a statement from the license text. Negated grants are
ignored. Paragraphs without an anchor word can never be confirmed, so they are skipped without affecting the result.

Null or empty text has no findings. Text is never truncated. Ties between templates go to the most specific license,
and a document's most restrictive family takes precedence. Every row gets its own result, including duplicates. Empty
input produces empty output, and input columns that share a name with an output column are overwritten.
"""

from __future__ import annotations

import json
import random
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import column, project_without_pushdown
from tallygraph.llm import license_notices as notices
from tallygraph.llm.license_notices import FAMILIES, PROPRIETARY
from tallygraph.llm.sampling import presample_by_hash
from tallygraph.llm.tasks import sanitize_text
from tallygraph.storage import checkpoint, scratch_scope

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *FAMILIES)
MIN_SIMILARITY = 0.8

# A paragraph ends at a blank line or at a line break after a sentence; other line breaks are soft wraps.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

_EXAMPLES_PER_FAMILY = 240
_BACKGROUND_BYTES = 20_000
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """N-gram weights and intercepts for each of `CLASSES`, with calibration applied directly to both."""

    weights: dict[str, list[float]]
    intercepts: list[float]

    def logits(self, ngrams: Column) -> Column:
        weights = _nested_literal(self.weights, "map<string, array<double>>")
        intercepts = _nested_literal(self.intercepts, "array<double>")
        return F.aggregate(
            ngrams,
            intercepts,
            lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    def calibrated(self, temperature: float, unknown_shift: float) -> LicenseModel:
        intercepts = [value / temperature for value in self.intercepts]
        return replace(
            self,
            weights={
                ngram: [value / temperature for value in row]
                for ngram, row in self.weights.items()
            },
            intercepts=[intercepts[0] + unknown_shift, *intercepts[1:]],
        )


def fit_license_model(
    docs: DataFrame, background_rows: int = 2000, text: str = "text"
) -> LicenseModel:
    """Train and calibrate the license classifier.

    Positives are synthetic notices, alone or combined with corpus paragraphs. Negatives are those paragraphs and
    sentences that resemble notices. One paragraph of up to 20 kB is sampled from each of at most `background_rows`
    documents. Every fifth sentence template is held out entirely to tune the temperature and the unknown-class shift
    by log loss.
    """
    phrases = [
        *notices.NOTICE_TEMPLATES,
        *notices.NEGATIVE_TEMPLATES,
        *(statement.text for statement in notices.STATEMENTS),
    ]
    phrases += [f"under {name}" for _, _, name in _list_license_names()]
    vocabulary = sorted(
        {
            ngram
            for phrase in phrases
            for ngram in _words(phrase) + _extract_bigrams(phrase)
        }
    )
    with scratch_scope():
        examples_df = checkpoint(
            _build_training_examples(docs, background_rows, text, vocabulary)
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features"
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-3, standardization=False, maxIter=30
        )
        lr_model = estimator.fit(
            vectorizer.transform(examples_df.filter("NOT held_out"))
        )
        weights = dict(
            zip(
                vocabulary, lr_model.coefficientMatrix.toArray().T.tolist(), strict=True
            )
        )
        model = LicenseModel(weights, lr_model.interceptVector.toArray().tolist())
        return model.calibrated(
            *_fit_calibration(examples_df.filter("held_out"), model)
        )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, text: str = "text"
) -> DataFrame:
    """Add `findings`, the distinct applicable `licenses`, and their most restrictive `family` (or `unknown`).

    Each finding has a 0-based `paragraph` index, `family`, `license`, `probability` and `similarity`. Proprietary
    findings apply only if no license is granted, since many open licenses begin with "All rights reserved".
    """
    paragraphs = F.transform(
        _split_paragraphs(text),
        lambda body, i: F.struct(i.alias("number"), body.alias("body")),
    )
    candidates = F.filter(paragraphs, lambda paragraph: _has_anchor(paragraph["body"]))
    findings = F.flatten(
        F.transform(
            candidates,
            lambda paragraph: _classify_paragraph(
                paragraph["number"], paragraph["body"], model
            ),
        )
    )
    passthrough_cols = [name for name in docs.columns if name.lower() != "findings"]
    scanned_df = docs.select(
        *map(column, passthrough_cols),
        project_without_pushdown(findings.alias("findings")),
    )
    grants = F.filter("findings", lambda finding: finding["family"] != PROPRIETARY)
    applicable = F.when(F.size(grants) > 0, grants).otherwise(F.col("findings"))
    strictest_family = F.get(
        F.array_intersect(F.lit(list(FAMILIES)), applicable["family"]), 0
    )
    licenses = F.array_sort(F.array_distinct(applicable["license"]))
    return scanned_df.withColumns(
        {"licenses": licenses, "family": F.coalesce(strictest_family, F.lit(UNKNOWN))}
    )


def select_anchor_words() -> list[str]:
    """Return a small set of long words, at least one of which must appear in any confirmed paragraph.

    A name match requires a grant phrase. A statement match requires a minimum bigram overlap, so anchors are added
    until the bigrams that contain no anchor are too few to reach it.
    """
    anchors = {
        "license",
        *(max(_words(phrase), key=len) for phrase in notices.GRANT_PHRASES),
    }
    for statement in notices.STATEMENTS:
        bigrams, words = _extract_bigrams(statement.text), sorted(
            _words(statement.text), key=len
        )
        while (
            sum(anchors.isdisjoint(bigram.split()) for bigram in bigrams)
            >= MIN_SIMILARITY * len(bigrams) - 1e-9
        ):
            anchors.add(words.pop())
    return sorted(anchors)


def _list_license_names() -> list[tuple[str, str, str]]:
    """Return (family, SPDX identifier, name) for every license name, both unversioned and with each version."""
    return [
        (family, "-".join([spdx, *version]), " ".join([name, *version]))
        for family, spdx, names, versions in notices.LICENSES
        for name in names
        for version in [(), *zip(versions)]
    ]


def _build_templates(family: str) -> list[dict]:
    """Build a family's templates, each with either a `name` to match in full or a statement's bigrams (`pairs`)."""
    templates = [
        {"license": spdx, "pairs": _extract_bigrams(text)}
        for statement_family, spdx, text in notices.STATEMENTS
        if statement_family == family
    ]
    for _, spdx, name in (
        entry for entry in _list_license_names() if entry[0] == family
    ):
        normalized = reduce(
            lambda text, rule: re.sub(*rule, text),
            notices.NAME_NORMALIZATION_RULES,
            f" {' '.join(_words(name))} ",
        )
        templates.append({"license": spdx, "name": normalized})
    return templates


def _words(text: str) -> list[str]:
    return re.findall(
        r"[^\W\d_]+|\d+",
        reduce(
            lambda text, rule: re.sub(*rule, text), notices.SPELLING_RULES, text.lower()
        ),
    )


def _extract_bigrams(text: str) -> list[str]:
    words = _words(text)
    return sorted({f"{first} {second}" for first, second in zip(words, words[1:])})


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, so it is sent to Spark in one call and parsed once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark does not eliminate common subexpressions inside lambdas."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def _split_paragraphs(text: str) -> Column:
    return F.split(
        F.replace(F.lower(sanitize_text(text)), F.lit("licence"), F.lit("license")),
        PARAGRAPH_BREAK,
    )


def _has_anchor(paragraph: Column) -> Column:
    """Check for an anchor word. Cheap substring checks run first, so few paragraphs reach the word-boundary regex."""
    anchors = select_anchor_words()
    return reduce(or_, map(paragraph.contains, anchors)) & paragraph.rlike(
        rf"(?:{'|'.join(anchors)})(?!\p{{L}})"
    )


def _apply_regex_rules(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, rule: F.regexp_replace(acc, *rule), rules, text)


def _tokenize(paragraph: Column) -> Column:
    return F.regexp_extract_all(
        _apply_regex_rules(paragraph, notices.SPELLING_RULES),
        F.lit(r"\p{L}+|\p{N}+"),
        0,
    )


def _extract_ngrams(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct unigrams and bigrams that are in the vocabulary."""

    def append_bigrams(words: Column) -> Column:
        return F.concat(
            words,
            F.transform(
                words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
            ),
        )

    return F.array_intersect(
        _let(words, append_bigrams), _nested_literal(list(vocabulary), "array<string>")
    )


def _log_sum_exp(logits: Column) -> Column:
    max_logit = F.array_max(logits)
    return max_logit + F.log(
        F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
    )


def _best_template(words: Column, ngrams: Column, templates: Column) -> Column:
    """Return the similarity and license of the best-matching template, breaking ties by the most specific license."""

    def score_template(template: Column, normalized: Column) -> Column:
        is_granted = normalized.contains(template["name"]) & normalized.rlike(
            f" (?:{'|'.join(notices.GRANT_PHRASES)}) "
        )
        overlap = F.array_size(
            F.array_intersect(template["pairs"], ngrams)
        ) / F.array_size(template["pairs"])
        similarity = F.coalesce(overlap, is_granted.cast("double")).alias("similarity")
        return F.struct(
            similarity,
            F.length(template["license"]),
            template["license"].alias("license"),
        )

    normalized = _apply_regex_rules(
        F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")),
        notices.NAME_NORMALIZATION_RULES,
    )
    return _let(
        normalized,
        lambda bound: F.array_max(
            F.transform(templates, lambda template: score_template(template, bound))
        ),
    )


def _classify_paragraph(
    paragraph_index: Column, paragraph: Column, model: LicenseModel
) -> Column:
    """Return a paragraph's findings. Each family's probability is computed pairwise against the unknown class."""
    families = _nested_literal(
        [
            {"name": name, "label": label, "templates": _build_templates(name)}
            for label, name in enumerate(FAMILIES, start=1)
        ],
        "array<struct<name: string, label: int,"
        " templates: array<struct<license: string, name: string, pairs: array<string>>>>>",
    )

    def build_findings(words: Column, ngrams: Column, logits: Column) -> Column:
        def match_family(family: Column) -> Column:
            return _let(
                _best_template(words, ngrams, family["templates"]),
                lambda template: F.struct(
                    paragraph_index.alias("paragraph"),
                    family["name"].alias("family"),
                    template["license"].alias("license"),
                    (1 / (1 + F.exp(logits[0] - logits[family["label"]]))).alias(
                        "probability"
                    ),
                    template["similarity"].alias("similarity"),
                ),
            )

        predicted = F.filter(
            families, lambda family: logits[family["label"]] > logits[0]
        )
        return F.filter(
            F.transform(predicted, match_family),
            lambda finding: finding["similarity"] >= MIN_SIMILARITY,
        )

    def classify_words(words: Column) -> Column:
        ngrams = _extract_ngrams(words, list(model.weights))
        return _let(
            ngrams,
            lambda bound: _let(
                model.logits(bound), lambda logits: build_findings(words, bound, logits)
            ),
        )

    return _let(_tokenize(paragraph), classify_words)


def _generate_synthetic_sentences() -> list[dict]:
    """Generate sentences with a `label` and a per-template `held_out` flag. The unknown class is oversampled 4x."""
    rng = random.Random(0)
    names = _list_license_names()
    sentences = []
    for label in [0, 0, 0, *range(len(CLASSES))] * _EXAMPLES_PER_FAMILY:
        eligible_names = [
            name for family, _, name in names if label == 0 or family == CLASSES[label]
        ]
        templates = (
            list(
                enumerate(
                    notices.NOTICE_TEMPLATES if label else notices.NEGATIVE_TEMPLATES
                )
            )
            if eligible_names
            else []
        )
        statements = (
            [text for family, _, text in notices.STATEMENTS if family == CLASSES[label]]
            if label
            else [""] * 3
        )
        template_index, template = rng.choice(
            templates + [(0, text) for text in statements] * 3
        )
        text = template.format(rng.choice(eligible_names or [""])).lower()
        sentences.append(
            {"text": text, "label": label, "held_out": template_index % 5 == 4}
        )
    return sentences


def _build_training_examples(
    docs: DataFrame, background_rows: int, text: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Return `grams`, `label` and `held_out` in a single partition and a fixed order, so training is reproducible."""
    sample_hash, row_id = F.col("draw"), F.col("row")
    paragraph = _let(
        _split_paragraphs("text"),
        lambda paragraphs: F.get(
            paragraphs, (sample_hash % F.size(paragraphs)).cast("int")
        ),
    )
    presampled_df = presample_by_hash(
        docs.select(sanitize_text(text).alias("text")),
        docs.count(),
        background_rows,
        "text",
    )
    background_df = presampled_df.select(
        sample_hash, project_without_pushdown(paragraph.alias("body"))
    )
    background_df = background_df.filter(
        (F.octet_length("body") <= _BACKGROUND_BYTES) & ~_has_anchor(F.col("body"))
    )
    sampled_df = (
        background_df.orderBy(sample_hash)
        .limit(background_rows)
        .select(_extract_ngrams(_tokenize(F.col("body")), vocabulary))
    )
    background_ngrams = sorted(ngrams for (ngrams,) in sampled_df.collect()) or [[]]

    synthetic = _nested_literal(
        _generate_synthetic_sentences(),
        "array<struct<text: string, label: int, held_out: boolean>>",
    )
    sentences_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(synthetic).alias("row", "sentence")
    )
    context = F.get(
        _nested_literal(background_ngrams, "array<array<string>>"),
        row_id % len(background_ngrams),
    )
    # Apply feature dropout so that no single n-gram dominates, and add background context to about half the examples.
    retained = F.filter(
        _extract_ngrams(_tokenize(F.col("sentence.text")), vocabulary),
        lambda ngram: F.xxhash64(row_id, ngram) % 10 != 0,
    )
    ngrams = F.when(F.xxhash64(row_id, F.lit("context")) % 2 == 0, retained).otherwise(
        F.array_union(retained, context)
    )
    return sentences_df.select(
        ngrams.alias("grams"), "sentence.label", "sentence.held_out"
    )


def _fit_calibration(held_out: DataFrame, model: LicenseModel) -> tuple[float, float]:
    """Grid-search for the temperature and unknown-class shift that minimize log loss."""
    scored_df = held_out.select(
        "label", project_without_pushdown(model.logits(F.col("grams")).alias("logits"))
    )
    grid_df = scored_df.withColumn("temperature", F.explode(F.lit(list(_TEMPERATURES))))
    grid_df = grid_df.withColumn("shift", F.explode(F.lit(list(_UNKNOWN_SHIFTS))))
    calibrated = F.transform(
        "logits",
        lambda x, i: x / F.col("temperature") + (i == 0).cast("int") * F.col("shift"),
    )
    loss = _let(
        calibrated, lambda logits: _log_sum_exp(logits) - logits[F.col("label")]
    )
    losses_df = grid_df.groupBy("temperature", "shift").agg(F.avg(loss).alias("loss"))
    return tuple(losses_df.orderBy("loss", "temperature", "shift").first())[:2]
