"""Tests for the pre-tokenizer and both BPE implementations against their reference libraries."""

import json
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
import tokenizers

from tallygraph.llm import bpe, pretokens
from tallygraph.llm.token_counts import MergeTable, count_tokens
from tallygraph.session import create_small_df
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, get_vocabulary_path

_PARTS = [
    "'",
    "'s",
    "'re",
    "'l",
    "l",
    "d",
    "a",
    "aa",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "\x00",
]
_PARTS += ["1", "½", "é", "漢", "😀", "!", "=", "<|", "<|endoftext|>"]
_RNG = random.Random(0)
TRICKY = ["".join(_RNG.choices(_PARTS, k=_RNG.randrange(12))) for _ in range(5000)]
TRICKY += [text or "" for text in EDGE_CASE_TEXTS] + [
    prose(1, 500),
    "=" * 1001,
    " " * 777 + "x",
    "ab" * 3000,
]


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test",
        pat_str=pretokens.PRETOKEN_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def table():
    return MergeTable.from_file(get_vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))


def test_pretokenizer_matches_reference_regex():
    pieces, bounds = pretokens.PreTokenizer().split(pa.array(TRICKY))
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    assert [pieces[a:b] for a, b in zip(bounds, bounds[1:])] == [
        regex.findall(pretokens.PRETOKEN_PATTERN, t) for t in TRICKY
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_backtracking_encoder_matches_tiktoken(name):
    ranks = bpe.read_ranks(get_vocabulary_path(name))
    encoded = pretokens.Tokenizer(bpe.BacktrackingEncoder(ranks)).encode(
        pa.array(TRICKY)
    )
    assert encoded.to_pylist() == make_tiktoken_encoding(ranks).encode_ordinary_batch(
        TRICKY
    )
    assert bpe.Decoder(ranks)(encoded).to_pylist() == [text.encode() for text in TRICKY]


def test_backtracking_encoder_matches_tiktoken_on_random_vocabularies():
    rng = random.Random(1)
    for _ in range(30):
        tokens = {
            "".join(rng.choices("ab", k=rng.randrange(2, 6))).encode(): None
            for _ in range(20)
        }
        ranks = {
            token: rank
            for rank, token in enumerate(
                [*(bytes([byte]) for byte in range(256)), *tokens]
            )
        }
        encoder = bpe.BacktrackingEncoder(ranks)
        reference = make_tiktoken_encoding(ranks)
        for text in (
            "".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(50)
        ):
            assert encoder.encode(text) == reference.encode_ordinary(text)


def test_vectorized_bpe_matches_huggingface_tokenizers(table, library):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(TRICKY, add_special_tokens=False)
    ]
    assert table.tokenizer().encode(pa.array(TRICKY)).to_pylist() == expected


def test_full_cache_does_not_affect_token_counts(table, library):
    tokenizer = pretokens.Tokenizer(table.merge, capacity=40)
    texts = [prose(seed) for seed in range(12)]
    counts = [tokenizer.count(pa.array([text]))[0].as_py() for text in texts]
    assert counts == [len(library.encode(text).ids) for text in texts]
    assert len(tokenizer.known) <= 40


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable.from_file(get_vocabulary_path("word_bpe_49k.json"))
    with open(get_vocabulary_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="after the merges"):
        MergeTable.from_file(tmp_path / "reversed.json")


def test_count_tokens_handles_edge_cases(spark, table, library):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|>b"]),
        (4, "one"),
        (None, "two words"),
    ]
    counts_df = count_tokens(documents(spark, records, ["n_tokens", "N_BYTES"]), table)
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "").ids))
        for doc_id, text in records
    ]
    assert sorted(rows(counts_df, "doc_id", "n_bytes", "n_tokens"), key=repr) == sorted(
        expected, key=repr
    )
    assert rows(count_tokens(documents(spark, []), table)) == []


def test_round_trip_handles_edge_cases(spark, ranks):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|>b"]),
        (4, "one"),
        (None, "two words"),
    ]
    docs = documents(spark, records, ["token_ids", "decoded"])
    reference = make_tiktoken_encoding(ranks)
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in records
    ]
    for result in (
        bpe.encode_and_decode(docs, ranks),
        bpe.decode(bpe.encode(docs, ranks), ranks),
    ):
        assert sorted(
            rows(result, "doc_id", "token_ids", "decoded"), key=repr
        ) == sorted(expected, key=repr)
    assert rows(bpe.encode_and_decode(documents(spark, []), ranks)) == []


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_id_lists = [
        None,
        [],
        [ranks[b"a"], None],
        [-1],
        [10**6],
        [ranks[b"a"], ranks[b"\xff"]],
    ]
    decoded_df = bpe.decode(
        create_small_df(
            spark, enumerate(token_id_lists), "n int, token_ids array<int>"
        ),
        ranks,
    )
    assert [value for _, value in rows(decoded_df, "n", "decoded")] == [
        None,
        b"",
        None,
        None,
        None,
        b"a\xff",
    ]


def test_invalid_utf8_is_read_as_the_replacement_character(spark, ranks):
    # The input is deliberately invalid UTF-8.
    docs = create_small_df(spark, [(b"a\xffb\xe2",)], "text binary")
    assert rows(bpe.encode_and_decode(docs, ranks), "decoded") == [("a�b�".encode(),)]
