"""Test the queries and the pipeline on the sample tables, and each stage on edge-case rows."""

import hashlib
import zlib
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from tallygraph.llm import queries
from tallygraph.llm.__main__ import main
from tallygraph.llm.bpe import read_ranks
from tallygraph.llm.training_shards import iterate_sequences
from tallygraph.sources.tables import read_table
from tallygraph.storage import stage
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_vocabulary_path
from tests.llm.test_tokens import make_tiktoken_encoding


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.fixture(scope="module")
def leaked(sql):
    query = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    return set(sql.sql(query).fetchall())


@pytest.fixture(scope="module")
def library():
    return make_tiktoken_encoding(read_ranks(get_vocabulary_path(queries.RANK_FILE)))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_and_token_counts_match_tiktoken(spark, data_dir, texts, library):
    token_ids = {
        doc_id: library.encode_ordinary(text) for doc_id, text in texts.items()
    }
    digests = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(" ".join(map(str, token_ids[doc_id]))),
            sha256(texts[doc_id]),
        )
        for doc_id in texts
    ]
    assert sorted(rows(queries.bpe_round_trip(spark, data_dir))) == sorted(digests)
    counts = [
        (
            doc_id,
            len(text.encode()),
            len(token_ids[doc_id]),
            len(token_ids[doc_id]) > 512,
        )
        for doc_id, text in texts.items()
    ]
    assert sorted(rows(queries.token_counts(spark, data_dir))) == sorted(counts)


def test_cli_writes_shards_matching_manifest(spark, data_dir, texts, library, tmp_path):
    main(["training_order", "--data", data_dir, "--output", str(tmp_path)])
    manifest = sorted(
        rows(
            spark.read.parquet(f"{tmp_path}/training_order"),
            "slot",
            "n_tokens",
            "ids_sha256",
        )
    )
    assert sum(n for _, n, _ in manifest) == sum(
        len(library.encode_ordinary(text)) + 1 for text in texts.values()
    )
    stored_digests = [
        hashlib.sha256(ids.tobytes()).hexdigest()
        for ids in iterate_sequences(tmp_path / "training_data")
    ]
    assert stored_digests == [digest for _, _, digest in manifest]


def test_fingerprints_are_formatted_as_16_hex_digits(spark, tmp_path):
    records = [(doc_id, f"Word {doc_id % 40}") for doc_id in range(80)]
    documents(spark, [*records, (99, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, xxhash.xxh64_hexdigest(text.lower().encode(), 42), doc_id % 40)
        for doc_id, text in records
    ]
    assert sorted(rows(queries.simhash_groups(spark, str(tmp_path)))) == [
        *expected,
        (99, "0" * 16, 99),
    ]


def test_detects_all_declared_licenses(spark, data_dir, texts):
    license_by_marker = {
        "GNU General": "GPL-3.0",
        "MIT License": "MIT",
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_marker["All rights reserved"] = "all-rights-reserved"
    expected = {
        doc_id: sorted(
            name for marker, name in license_by_marker.items() if marker in text
        )
        for doc_id, text in texts.items()
    }
    assert (
        dict(rows(queries.license_scan(spark, data_dir), "doc_id", "licenses"))
        == expected
    )


def test_blocks_suspicious_hosts_when_no_rule_matches(spark, data_dir):
    verdicts = rows(
        queries.url_verdicts(spark, data_dir).filter("rule IS NULL"), "host", "verdict"
    )
    # In the sample data, only the suspicious hosts contain a hyphen.
    assert (
        all((verdict == "block") == ("-" in host) for host, verdict in verdicts)
        and len(verdicts) > 100
    )


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder", "accuracy"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.98),
        (queries.toxicity_scores, "toxic", 5, 0, 0.94),
    ],
)
def test_held_out_accuracy(
    spark, data_dir, sql, texts, query, label, modulus, remainder, accuracy
):
    labels = dict(sql.sql(f"SELECT doc_id, {label} FROM labels").fetchall())
    scored = rows(query(spark, data_dir), "doc_id", "held_out", "predicted")
    assert {doc_id: held_out for doc_id, held_out, _ in scored} == {
        k: zlib.crc32(b"%d" % k) % modulus == remainder for k in texts
    }
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted in scored
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)


def test_detects_all_verbatim_benchmark_leaks(spark, data_dir, leaked):
    detected = set(rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"))
    assert leaked <= detected and len(detected) <= 1.2 * len(leaked)


def test_pipeline_stages_filter_and_encode_documents(
    spark, data_dir, texts, leaked, library
):
    docs, ids_by_stage = read_table(spark, data_dir, "documents"), [set(texts)]
    columns = docs.columns
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir), name)
        ids_by_stage.append({doc_id for (doc_id,) in rows(docs, "doc_id")})
        assert (
            docs.columns == columns
            and ids_by_stage[-1] < ids_by_stage[-2]
            and len(ids_by_stage[-1]) > 0.8 * len(ids_by_stage[-2])
        )
    assert len({texts[doc_id] for doc_id in ids_by_stage[-1]}) == len(ids_by_stage[-1])
    assert ids_by_stage[-1].isdisjoint(doc_id for doc_id, _ in leaked)
    encoded = sorted(
        rows(
            corpus_pipeline.run(spark, data_dir),
            "doc_id",
            "token_ids",
            "decodes_to_text",
        )
    )
    assert encoded == [
        (doc_id, library.encode_ordinary(texts[doc_id]), True)
        for doc_id in sorted(ids_by_stage[-1])
    ]


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, texts, library, name, apply
):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *[(None, texts[0])] * 2],
        ["score", "token_ids", "fingerprint"],
    )
    result = apply(spark, docs, data_dir)
    if name == "bpe":
        assert [decodes for (decodes,) in rows(result, "decodes_to_text")] == [
            True
        ] * 10
    else:
        id_counts = Counter(doc_id for (doc_id,) in rows(result, "doc_id"))
        assert result.columns == docs.columns and set(rows(result)) <= set(rows(docs))
        if name == "quality":
            assert id_counts[None] == 2 and id_counts.keys().isdisjoint(range(4))
        else:
            assert id_counts == Counter(
                [0, *range(3, 8), None]
                if name == "near_duplicates"
                else [*range(8), None, None]
            )
    assert rows(apply(spark, docs.limit(0), data_dir)) == []
