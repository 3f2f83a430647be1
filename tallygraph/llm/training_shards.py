"""Write a tokenised corpus to binary shards in training order, for sequential reads.

Documents are concatenated, each followed by an EOS token, and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot, and each shard holds a contiguous range of slots. A slot therefore always
maps to the same file and byte offset, so an interrupted run can resume with a single seek.

Each record stores a sequence as 2-byte little-endian unsigned integers (4-byte for over 65,536 ids), followed by
a token-width delimiter of line feeds that lets readers verify alignment. The last sequence is padded with EOS tokens.

Documents are sorted by the MD5 of their id (as a string), a line feed and their text. The shards therefore depend only
on the rows and the key, not on input files, partitioning or query plan, and duplicate texts are spread across tasks.
The corpus is tokenised once, and only compressed token ids are shuffled: first by digest, then by slot. Each task also
sends a token count row to every digest range, so each range can compute its global offset without a counting pass.

A null id or text is treated as empty, and an empty text yields only its EOS token. Long texts span multiple sequences.
Duplicate rows are kept and end up adjacent. Empty input produces no shards. Other columns are never read.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm.arrays import from_byte_buffer, prefix_sums
from tallygraph.llm.feistel import Permutation
from tallygraph.llm.pretokens import TOKENIZER_CHUNK_BYTES, Tokenizer
from tallygraph.llm.tasks import iter_text_chunks, broadcast_with_code, sanitize_text
from tallygraph.llm.token_counts import MergeTable
from tallygraph.session import bind_to_session, side_session, create_small_df
from tallygraph.storage import join_path

# Spark output file names contain the task's partition id and a per-task file counter.
_FILE_NAME_PATTERN = r"part-(\d+)-[^/]*-c(\d+)\.txt$"
_READ_BYTES = 4 << 20
_CORRUPT_SHARD_MESSAGE = "The shard is damaged: a record does not end where it should."
_PRIMER_TEXTS, _PRIMER_CHARACTERS = 500, 2000


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. It is written last, so its absence indicates an incomplete write."""

    key: str
    sequence_length: int
    id_bytes: int
    end_id: int
    n_tokens: int
    shard_sequences: int
    task_shards: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        return (self.sequence_length + 1) * self.id_bytes

    @property
    def order(self) -> Permutation:
        return Permutation(self.n_sequences, self.key)

    def holding(self, n_tokens: int, n_tasks: int) -> ShardLayout:
        """Return a copy of this layout sized for `n_tokens` tokens, written by at most `n_tasks` tasks."""
        n_shards = -(-n_tokens // (self.sequence_length * self.shard_sequences))
        return replace(
            self, n_tokens=n_tokens, task_shards=max(1, -(-n_shards // n_tasks))
        )

    def first_slot(self, file_name: str) -> int:
        task_idx, file_idx = map(int, re.search(_FILE_NAME_PATTERN, file_name).groups())
        return (task_idx * self.task_shards + file_idx) * self.shard_sequences

    def sequences(self, records: bytes | np.ndarray) -> np.ndarray:
        """Decode complete records into token ids, one sequence per row, validating the delimiters."""
        rows = np.frombuffer(records, f"<u{self.id_bytes}").reshape(
            -1, self.sequence_length + 1
        )
        if (rows[:, -1] != int.from_bytes(b"\n" * self.id_bytes)).any():
            raise ValueError(_CORRUPT_SHARD_MESSAGE)
        return rows[:, :-1]


class TokenIdCodec:
    """Zstandard codec for shuffling token ids. `primer` is a sample of ids used as the compression dictionary."""

    def __init__(self, primer: bytes):
        self.primer = primer
        dictionary = zstandard.ZstdCompressionDict(
            primer, zstandard.DICT_TYPE_RAWCONTENT
        )
        self.pack = zstandard.ZstdCompressor(level=5, dict_data=dictionary).compress
        self.unpack = zstandard.ZstdDecompressor(dict_data=dictionary).decompress

    def __reduce__(self):
        return TokenIdCodec, (self.primer,)

    def pack_rows(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [self.pack(ids[start:end]) for start, end in itertools.pairwise(offsets)],
            pa.binary(),
        )

    def unpack_rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytearray]:
        """Decompress and concatenate the `ids` column, yielding chunks of a few megabytes."""
        buffer = bytearray()
        for compressed in (
            row for batch in batches for row in batch["ids"].to_pylist()
        ):
            buffer += self.unpack(compressed)
            if len(buffer) >= _READ_BYTES:
                yield buffer
                buffer = bytearray()
        if buffer:
            yield buffer


def write_training_shards(
    docs: DataFrame,
    merge_table: MergeTable,
    end_id: int,
    path: str,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> ShardLayout:
    """Write `shards` and `layout` under `path`; neither may already exist. The same `key` gives the same order.

    EOS strings inside a document are encoded as ordinary text so they cannot be mistaken for document boundaries.
    """
    id_bytes = 2 if max(merge_table.n_ids, end_id + 1) <= 1 << 16 else 4
    base_layout = ShardLayout(
        key, sequence_length, id_bytes, end_id, 0, shard_sequences, 1
    )
    observation = Observation()
    with side_session(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": _READ_BYTES}
    ) as spark:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
        texts_df = _assign_digest_ranges(
            bind_to_session(spark, docs), id_col, text_col, n_ranges
        )
        tokenizer = broadcast_with_code(
            spark, merge_table.tokenizer(recognise_added=False)
        )
        codec = broadcast_with_code(
            spark,
            TokenIdCodec(
                _build_compression_dictionary(texts_df, merge_table, base_layout)
            ),
        )
        encoded_df = texts_df.mapInArrow(
            lambda batches: _encode_documents(
                batches, tokenizer.value, codec.value, base_layout, n_ranges
            ),
            "range int, digest binary, ids binary, n_before bigint, n_tokens bigint",
        )
        # Token count rows have a null digest, so they sort before the documents in their range.
        sorted_df = encoded_df.repartitionById(n_ranges, "range").sortWithinPartitions(
            F.asc_nulls_first("digest")
        )
        fragments_df = sorted_df.drop("range", "digest").mapInArrow(
            lambda batches: _split_into_sequences(
                batches, codec.value, base_layout, n_ranges
            ),
            "task int, slot bigint, offset int, ids binary, n_tokens bigint",
        )
        # Slots are contiguous, so the range partition boundaries are known without a sampling pass.
        partitioned_df = fragments_df.repartitionById(
            n_ranges, "task"
        ).sortWithinPartitions("slot", "offset")
        sequences_df = partitioned_df.select("ids", "n_tokens").mapInArrow(
            lambda batches: _assemble_sequences(batches, codec.value, base_layout),
            "ids binary, n_tokens bigint",
        )
        output_df = sequences_df.observe(
            observation, F.max("n_tokens").alias("n_tokens")
        ).select(F.col("ids").cast("string"))
        writer = output_df.write.option("maxRecordsPerFile", shard_sequences)
        writer.text(
            join_path(path, "shards"), compression="none", lineSep="\n" * id_bytes
        )
        layout = base_layout.holding(observation.get["n_tokens"] or 0, n_ranges)
    layout_df = create_small_df(
        docs.sparkSession, [(json.dumps(asdict(layout)),)], "value string"
    )
    layout_df.coalesce(1).write.text(join_path(path, "layout"), compression="none")
    return layout


def read_training_shards(
    spark: SparkSession, path: str, from_slot: int = 0
) -> DataFrame:
    """Read sequences starting at `from_slot`, as `slot`, `shard`, `sequence` (index in the corpus) and binary `ids`."""
    layout = ShardLayout(
        **json.loads(spark.read.text(join_path(path, "layout")).first().value)
    )
    permutation = layout.order
    sequence_bytes = layout.sequence_length * layout.id_bytes

    def split_records(content: Column) -> Column:
        def extract_ids(start: Column) -> Column:
            is_aligned = F.substring(
                content, start + sequence_bytes, layout.id_bytes
            ) == F.lit(b"\n" * layout.id_bytes)
            return F.when(
                is_aligned, F.substring(content, start, sequence_bytes)
            ).otherwise(F.raise_error(F.lit(_CORRUPT_SHARD_MESSAGE)))

        return F.transform(
            F.sequence(F.lit(1), F.col("length").cast("int"), F.lit(layout.stride)),
            extract_ids,
        )

    def get_sequence_indices(slots: pa.Array) -> pa.Array:
        return pa.array(permutation.backward(slots.to_numpy()))

    task_idx, file_idx = (
        F.regexp_extract("path", _FILE_NAME_PATTERN, group).cast("bigint")
        for group in (1, 2)
    )
    shard = task_idx * layout.task_shards + file_idx
    files_df = (
        spark.read.format("binaryFile")
        .load(join_path(path, "shards"))
        .filter(F.col("length") > 0)
    )
    # Bind the file content to a lambda argument so it is read once; a column reference would copy it for each record.
    exploded_records = F.posexplode(
        F.transform(F.array("content"), split_records)[0]
    ).alias("place", "ids")
    records_df = files_df.filter(shard >= from_slot // layout.shard_sequences).select(
        shard.alias("shard"), exploded_records
    )
    slot = F.col("shard") * layout.shard_sequences + F.col("place")
    sequence = F.arrow_udf(get_sequence_indices, "bigint")(slot)
    return records_df.filter(slot >= from_slot).select(
        slot.alias("slot"), "shard", sequence.alias("sequence"), "ids"
    )


def iterate_sequences(local_dir: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in slot order for a training loop, reading from a locally mounted directory without Spark."""
    layout = ShardLayout(
        **json.loads(
            "".join(
                file.read_text() for file in Path(local_dir, "layout").glob("part-*")
            )
        )
    )
    for first_slot, file in sorted(
        (layout.first_slot(file.name), file)
        for file in Path(local_dir, "shards").glob("part-*")
    ):
        with file.open("rb") as shard:
            shard.seek(max(0, from_slot - first_slot) * layout.stride)
            while records := shard.read(
                max(1, _READ_BYTES // layout.stride) * layout.stride
            ):
                yield from layout.sequences(records)


def _assign_digest_ranges(
    docs: DataFrame, id_col: str, text_col: str, n_ranges: int
) -> DataFrame:
    """Return each `text` with its MD5 `digest` and its `range`, one of `n_ranges` equal-width digest buckets."""
    digest = F.md5(
        F.concat(sanitize_text(id_col), F.lit("\n"), sanitize_text(text_col))
    )
    digest_prefix = F.conv(F.substring("digest", 1, 8), 16, 10).cast("bigint")
    return docs.select(
        digest.alias("digest"), sanitize_text(text_col).alias("text")
    ).select(
        F.shiftright(digest_prefix * n_ranges, 32).cast("int").alias("range"),
        F.unhex("digest").alias("digest"),
        "text",
    )


def _build_compression_dictionary(
    texts_df: DataFrame, merge_table: MergeTable, layout: ShardLayout
) -> bytes:
    """Build a Zstandard dictionary from sample token ids. It affects only shuffle compression, not the output."""
    prefixes = texts_df.select(F.substring("text", 1, _PRIMER_CHARACTERS)).take(
        _PRIMER_TEXTS
    )
    sample = pa.array(["\n".join(prefix for (prefix,) in prefixes)])
    return _tokenize_with_end_token(
        sample, merge_table.tokenizer(recognise_added=False), layout
    )[0].tobytes()


def _tokenize_with_end_token(
    texts: pa.Array, tokenizer: Tokenizer, layout: ShardLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids in the storage dtype, with an EOS token after each text, and the per-text offsets."""
    encoded = tokenizer.encode(texts)
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], layout.end_id)
    return ids.astype(f"<u{layout.id_bytes}"), offsets + np.arange(len(offsets))


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Tokenizer,
    codec: TokenIdCodec,
    layout: ShardLayout,
    n_ranges: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenise and compress a partition's documents, then emit one token count row per digest range.

    Each count row holds this partition's token count in earlier ranges (`n_before`) and in total (`n_tokens`).
    """
    column_names = ["range", "digest", "ids", "n_before", "n_tokens"]
    token_counts = np.zeros(n_ranges, np.int64)
    for batch in batches:
        chunks = [
            _tokenize_with_end_token(texts, tokenizer, layout)
            for texts in iter_text_chunks(batch["text"], TOKENIZER_CHUNK_BYTES)
        ]
        np.add.at(
            token_counts,
            batch["range"].to_numpy(),
            np.concatenate([np.diff(offsets) for _, offsets in chunks]),
        )
        compressed = pa.concat_arrays([codec.pack_rows(*chunk) for chunk in chunks])
        nulls = pa.nulls(len(batch), pa.int64())
        yield pa.record_batch(
            [batch["range"], batch["digest"], compressed, nulls, nulls], column_names
        )
    if token_counts.any():
        range_ids = np.arange(n_ranges, dtype=np.int32)
        nulls = pa.nulls(n_ranges, pa.binary())
        yield pa.record_batch(
            [
                range_ids,
                nulls,
                nulls,
                np.cumsum(token_counts) - token_counts,
                np.full(n_ranges, token_counts.sum()),
            ],
            column_names,
        )


def _sum_token_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, int, Iterable[pa.RecordBatch]]:
    """Sum the leading count rows. Return the range's token offset, the corpus token count and the document batches."""
    n_before = n_tokens = 0
    for batch in batches:
        n_before += pc.sum(batch["n_before"], min_count=0).as_py()
        n_tokens += pc.sum(batch["n_tokens"], min_count=0).as_py()
        if (n_count_rows := batch["ids"].null_count) < len(batch):
            return (
                n_before,
                n_tokens,
                itertools.chain([batch.slice(n_count_rows)], batches),
            )
    return n_before, n_tokens, []


def _split_into_sequences(
    batches: Iterable[pa.RecordBatch],
    codec: TokenIdCodec,
    base_layout: ShardLayout,
    n_tasks: int,
) -> Iterator[pa.RecordBatch]:
    """Split a partition's tokens at sequence boundaries. Sequences that span chunks are emitted as fragments."""
    position, n_tokens, doc_batches = _sum_token_counts(iter(batches))
    layout = base_layout.holding(n_tokens, n_tasks)
    sequence_length = base_layout.sequence_length
    for data in codec.unpack_rows(doc_batches):
        ids = np.frombuffer(data, f"<u{layout.id_bytes}")
        start, position = position, position + len(ids)
        if position == n_tokens:
            ids = np.append(
                ids, np.full(-position % sequence_length, layout.end_id, ids.dtype)
            )
        fragment_starts = np.maximum(
            np.arange(start - start % sequence_length, position, sequence_length), start
        )
        slots = layout.order.forward(fragment_starts // sequence_length)
        yield pa.record_batch(
            {
                "task": (slots // (layout.task_shards * layout.shard_sequences)).astype(
                    np.int32
                ),
                "slot": slots,
                "offset": (fragment_starts % sequence_length).astype(np.int32),
                "ids": codec.pack_rows(
                    ids, np.append(fragment_starts - start, len(ids))
                ),
                "n_tokens": np.full(len(slots), n_tokens),
            }
        )


def _assemble_sequences(
    batches: Iterable[pa.RecordBatch], codec: TokenIdCodec, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    sequence_bytes = layout.sequence_length * layout.id_bytes
    remainder = b""
    for batch in batches:
        for fragments in codec.unpack_rows([batch]):
            data = remainder + fragments
            offsets = np.arange(0, len(data) + 1, sequence_bytes)
            remainder = data[offsets[-1] :]
            ids = from_byte_buffer(np.frombuffer(data, np.uint8), offsets)
            yield pa.record_batch(
                {"ids": ids, "n_tokens": pa.repeat(batch["n_tokens"][0], len(ids))}
            )
