"""Byte-level BPE encoding and decoding with a tiktoken rank file.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes.
Instead of replaying the merges, the encoder therefore takes the longest matching token, checks that it is compatible
with the previous one, and backtracks on failure. No position is entered twice, so encoding takes linear time.

Null text is treated as empty and produces no ids; special tokens are encoded as ordinary text. Texts are never
truncated. Duplicate rows are preserved, empty input produces empty output, and an input column with the same name
as an output column is overwritten.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.llm.arrays import from_byte_buffer, to_byte_buffer, prefix_sums
from tallygraph.llm.pretokens import TOKENIZER_CHUNK_BYTES, Tokenizer
from tallygraph.llm.tasks import (
    lists,
    apply_text_udf,
    records,
    broadcast_with_code,
    sanitize_text,
    with_struct_fields,
)

MAX_CACHED_PAIRS = 400_000

_UNRANKED, _NO_TOKEN = 2**31, -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    with open(path, "rb") as file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, file))
        }


class BacktrackingEncoder:
    """Encodes pre-tokens. Bytes are stored as Latin-1 strings (one character per byte) for Aho-Corasick matching."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes."
            )
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.automaton.add_word(token)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def __call__(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(pretokens)
        text = data.tobytes().decode("latin-1")
        boundaries = offsets.tolist()
        ids = [
            self.encode(text[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ]
        return lists(
            prefix_sums(list(map(len, ids))),
            np.fromiter(chain.from_iterable(ids), np.int32),
        )

    def encode(self, pretoken: str) -> list[int]:
        ranks, pair_cache = self.ranks, self.compatible
        if pretoken in ranks:
            return [ranks[pretoken]]
        # For each start position, the largest token end offset that has not been tried yet.
        max_ends = [0] * len(pretoken)
        for last_index, length in self.automaton.iter(pretoken):
            max_ends[last_index + 1 - length] = last_index + 1
        starts, ids, start = [0], [_NO_TOKEN], 0
        while start < len(pretoken):
            end = max_ends[start]
            if end == start:
                start = starts.pop()
                ids.pop()
                continue
            max_ends[start] = end - 1
            token_id = ranks.get(pretoken[start:end])
            if token_id is None:
                continue
            is_compatible = pair_cache.get((ids[-1], token_id))
            if is_compatible is None:
                is_compatible = self._learn(
                    ids[-1], token_id, pretoken[starts[-1] : end], start - starts[-1]
                )
            if is_compatible:
                starts.append(start)
                ids.append(token_id)
                start = end
        return ids[1:]

    def _learn(
        self, left_id: int, right_id: int, pair_text: str, boundary: int
    ) -> bool:
        """Check and cache whether BPE merges reproduce a token pair, or a single token if it has no predecessor."""
        if len(self.compatible) >= MAX_CACHED_PAIRS:
            self.compatible.clear()
        get_rank = self.ranks.get
        offsets = list(range(len(pair_text) + 1))
        ranks = [
            get_rank(pair_text[i : i + 2], _UNRANKED) for i in range(len(pair_text) - 1)
        ]
        while (
            ranks
            and (min_rank := min(ranks)) < _UNRANKED
            and offsets[(i := ranks.index(min_rank)) + 1] != boundary
        ):
            del offsets[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank(
                    pair_text[offsets[i - 1] : offsets[i + 1]], _UNRANKED
                )
            if i < len(ranks):
                ranks[i] = get_rank(pair_text[offsets[i] : offsets[i + 2]], _UNRANKED)
        is_compatible = self.compatible[left_id, right_id] = ranks == (
            [_UNRANKED] if boundary else []
        )
        return is_compatible


class Decoder:
    """Decodes token id lists to bytes. Returns null for a list that is null or contains a null or unknown id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        unknown_id = len(self.tokens) - 1
        tokens = self.tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        row_offsets = prefix_sums(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        data, token_offsets = to_byte_buffer(pc.fill_null(tokens, b""))
        cumulative_nulls = np.searchsorted(
            np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False)), row_offsets
        )
        is_decodable = pc.and_(ids.is_valid(), pa.array(np.diff(cumulative_nulls) == 0))
        return pc.if_else(
            is_decodable, from_byte_buffer(data, token_offsets[row_offsets]), None
        )


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Add a `token_ids` column with the BPE encoding of each text."""
    encode_fn = Tokenizer(BacktrackingEncoder(ranks)).encode
    return docs.withColumn(
        "token_ids",
        apply_text_udf(
            docs.sparkSession,
            encode_fn,
            "array<int>",
            sanitize_text(text_col),
            TOKENIZER_CHUNK_BYTES,
        ),
    )


def decode(
    df: DataFrame, ranks: Mapping[bytes, int], ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column. See `Decoder` for how invalid lists are handled."""
    broadcast_decoder = broadcast_with_code(df.sparkSession, Decoder(ranks))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_decoder.value, batches)

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")(column(ids)))


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], text_col: str = "text"
) -> DataFrame:
    """Add `token_ids` and `decoded` in a single Python UDF pass. `decoded` is computed only from the token ids."""
    tokenizer = Tokenizer(BacktrackingEncoder(ranks))
    decoder = Decoder(ranks)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return records(token_ids=ids, decoded=decoder(ids))

    return_type = "token_ids array<int>, decoded binary"
    result = apply_text_udf(
        docs.sparkSession,
        round_trip,
        return_type,
        sanitize_text(text_col),
        TOKENIZER_CHUNK_BYTES,
    )
    return with_struct_fields(docs, result, "token_ids", "decoded")
