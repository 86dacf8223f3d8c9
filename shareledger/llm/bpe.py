"""Column functions for byte-level BPE encoding and decoding with a published vocabulary.

Neither requires a shuffle. The vocabulary is broadcast, and within a batch each distinct word is
split once and each distinct pre-token goes through the `PairMerger` once.
"""

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shareledger.llm.arrays import lengths_to_offsets
from shareledger.llm.frames import configure_session, sanitize_text
from shareledger.llm.rank_queue import PairMerger
from shareledger.sources.files import Location

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern that the published rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
_MAX_IDS = 1 << 20
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


class Tokenizer:
    """Encodes and decodes columns using `ranks`, which must include all 256 single-byte tokens."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(ranks.values()) >= _MAX_IDS:
            raise ValueError(f"a vocabulary may have at most {_MAX_IDS} ids")
        configure_session(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to the multilingual one in `$TOKENIZER_DIR`."""
        path = (
            path
            or f"file:{Path(os.environ['TOKENIZER_DIR'], MULTILINGUAL_RANKS).resolve()}"
        )
        return cls(spark, parse_ranks(Location(spark, path).read_text()))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation or special tokens.

        Null or empty text yields an empty array. Pairs of equal rank merge leftmost first.
        Rows are encoded independently, so duplicate rows get the same ids.
        """
        vocabulary = self._vocabulary

        def encode_batch(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        # Mark as nondeterministic, or Spark would re-encode for every Python UDF that uses the ids.
        return F.arrow_udf(encode_batch, "array<int>").asNondeterministic()(
            sanitize_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode `ids` to bytes. Return null if the array is null or has a null or unknown id."""
        vocabulary = self._vocabulary

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return F.arrow_udf(decode_batch, "binary")(ids)


def parse_ranks(text: str) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in text.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """Broadcast state that workers use to encode and decode batches."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._merger = PairMerger(ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = _split_segments(texts)
        segments = segments.dictionary_encode()
        pre_tokens, segment_offsets = _pre_tokenize(segments.dictionary)
        pre_tokens = pre_tokens.dictionary_encode()
        ids = _gather_and_concat(
            self._ids_of(pre_tokens.dictionary), pre_tokens.indices, segment_offsets
        )
        return _gather_and_concat(ids, segments.indices, text_offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, b"")

    def _ids_of(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens, using an exact vocabulary match even if merging would not reach it."""
        exact_ids = pc.index_in(pre_tokens, self._tokens)
        to_merge = pc.if_else(exact_ids.is_null(), pre_tokens, b"").to_numpy(
            zero_copy_only=False
        )
        merged = self._merger.merge(to_merge).to_arrow().cast(pa.list_(pa.int32()))
        singletons = pa.ListArray.from_arrays(np.arange(len(pre_tokens) + 1), exact_ids)
        return pc.if_else(exact_ids.is_null(), merged, singletons)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )


def _get_bytes_and_boundaries(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, text offsets and a mask of guaranteed pre-token boundaries.

    A space followed by non-whitespace in the same text starts a pre-token, whatever precedes it.
    """
    data = np.frombuffer(
        b"".join(texts.cast(pa.large_binary()).to_numpy(False)), np.uint8
    )
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
    is_boundary[offsets - 1] = False
    return data, offsets, is_boundary


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return independently encodable segments and each text's offset into them."""
    data, offsets, boundaries = _get_bytes_and_boundaries(texts)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *buffers
    ), boundaries.searchsorted(offsets)


def _pre_tokenize(segments: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return pre-tokens and each segment's offset into them, scanning runs of segments at once."""
    data, offsets, is_boundary = _get_bytes_and_boundaries(segments)
    run_ends = offsets[~is_boundary[offsets]].tolist()
    pre_tokens = []
    for start, end in zip([0, *run_ends], run_ends):
        pre_tokens += _PRE_TOKEN.findall(data[start:end].tobytes().decode())
    pre_tokens = pa.array(pre_tokens, pa.string()).cast(pa.binary())
    return pre_tokens, lengths_to_offsets(
        pc.binary_length(pre_tokens).to_numpy()
    ).searchsorted(offsets)


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather `lists` at `indices` and concatenate them within each range given by `offsets`."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)
