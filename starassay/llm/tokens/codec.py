"""Encoding and decoding whole batches of text with a rebuilt SentencePiece model.

No token can span two bytes that stand side by side in no piece, so a text can be cut there without
changing its encoding. The resulting *segments* are mostly words, and repeat so often that a worker
sends each to the tokenizer once and remembers the answer.
"""

from __future__ import annotations

import os
from functools import cached_property
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starassay.llm.arrays import (
    binary_array,
    get_binary_buffers,
    lengths_to_offsets,
    parent_indices_at,
    index_in,
)
from starassay.llm.tokens.normalizer import Normalizer
from starassay.llm.tokens.piece_model import SPACE_MARKER, PieceType, PieceModel

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_MAX_MODEL_BYTES = 2**26
_REMEMBERED_SEGMENTS = 2**20
_REMEMBERED_SEGMENT_BYTES = 32
_SEGMENTS_PER_CALL = 2**12
_SEGMENTS_PER_INPUT = 256
_ID_BYTES = np.dtype(np.int32).itemsize


class EncodedBatch(NamedTuple):
    """Flattened token ``ids`` for a batch, with ``offsets`` marking the text boundaries."""

    ids: np.ndarray
    offsets: np.ndarray


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model file of at most 64 MiB. Defaults to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name a model or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL_FILE}"
        )
    path = (
        path
        or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL_FILE}"
    )
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .where(f"length <= {_MAX_MODEL_BYTES}")
    )
    rows = files_df.select("content").take(2)
    if len(rows) != 1:
        raise ValueError(
            f"{path} is not one model file of at most {_MAX_MODEL_BYTES} bytes"
        )
    return bytes(rows[0].content)


def shared_codec(
    spark: SparkSession, path: str | None = None, threads: int = 1
) -> Broadcast[Codec]:
    """Broadcast a codec that each Python worker builds once and reuses across a job's tasks."""
    return spark.sparkContext.broadcast(Codec(read_model(spark, path), threads))


class Codec:
    """A SentencePiece model that works on Arrow arrays. Its parts are built on first use.

    Args:
        proto: The content of the model file.
        threads: How many threads encode a batch. The first codec in a process sizes the pool.
    """

    def __init__(self, proto: bytes, threads: int = 1) -> None:
        self.proto, self._threads = proto, threads
        self._known_segments = self._known_ids = pa.array([], pa.large_binary())

    @cached_property
    def model(self) -> PieceModel:
        """The parsed model."""
        return PieceModel.parse(self.proto)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode full UTF-8 texts as token ids, without adding BOS or EOS tokens."""
        data, text_offsets = get_binary_buffers(self._normalizer(texts))
        segment_offsets = self._cuts(data, text_offsets)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        packed_ids = self._look_up(segments.dictionary)
        id_bytes, id_offsets = get_binary_buffers(packed_ids.take(segments.indices))
        first_segments = np.searchsorted(segment_offsets, text_offsets)
        ids = np.frombuffer(id_bytes, np.int32)
        offsets = id_offsets[first_segments] // _ID_BYTES
        if not self.model.byte_fallback:
            ids, offsets = self._fuse_unknown(ids, offsets)
        return EncodedBatch(ids, offsets)

    def parity(self, texts: pa.Array, encoded: EncodedBatch) -> list[bool]:
        """Check whether the sentencepiece library produces the same ids for each original text."""
        expected = self._library.encode(texts.to_pylist(), num_threads=self._threads)
        actual = np.split(encoded.ids, encoded.offsets[1:-1])
        return [
            ids.tolist() == expected_ids
            for ids, expected_ids in zip(actual, expected, strict=True)
        ]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token id sequences to text. Out-of-vocabulary ids map to the unknown piece."""
        model = self.model
        ids = np.where((ids >= 0) & (ids < len(model.pieces)), ids, model.unknown_id)
        data, piece_offsets = get_binary_buffers(self._surfaces.take(ids))
        starts = piece_offsets[offsets[:-1]]
        ends = piece_offsets[offsets[1:]]
        to_strip = np.flatnonzero(
            (starts < ends) & (model.adds_prefix or model.trims_spaces)
        )
        while len(to_strip):
            to_strip = to_strip[
                self._is_marked[ids[parent_indices_at(piece_offsets, starts[to_strip])]]
            ]
            starts[to_strip] += 1
            # If the model trims spaces, keep stripping past pieces that contain only the space marker.
            at_next_piece = (
                piece_offsets[parent_indices_at(piece_offsets, starts[to_strip])]
                == starts[to_strip]
            )
            to_strip = to_strip[
                at_next_piece & (starts < ends)[to_strip] & model.trims_spaces
            ]
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return pa.array(
            [data[start:end].decode(errors="replace") for start, end in spans],
            pa.large_string(),
        )

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the segment boundaries."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(_byte_pairs(data))
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return each distinct segment's token ids packed as bytes, tokenizing on a cache miss."""
        segment_indices = index_in(self._known_segments, segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )
        is_miss = cache_indices < 0
        packed_ids = self._known_ids.take(pa.array(cache_indices, mask=is_miss))
        if is_miss.any():
            packed_ids = pc.replace_with_mask(
                packed_ids, is_miss, self._learn(segments.filter(is_miss))
            )
        return packed_ids

    def _learn(self, segments: pa.Array) -> pa.Array:
        """Encode new segments and cache the short ones, unless the cache is full."""
        strings = segments.cast(pa.large_string())
        starts = range(0, len(strings), _SEGMENTS_PER_CALL)
        batches = (
            strings.slice(start, _SEGMENTS_PER_CALL).to_pylist() for start in starts
        )
        packed_ids = pa.concat_arrays(map(self._tokenize, batches))
        if len(self._known_segments) < _REMEMBERED_SEGMENTS:
            is_cacheable = pc.less_equal(
                pc.binary_length(segments), _REMEMBERED_SEGMENT_BYTES
            )
            self._known_segments = pa.concat_arrays(
                [self._known_segments, segments.filter(is_cacheable)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, packed_ids.filter(is_cacheable)]
            )
        return packed_ids

    def _tokenize(self, segments: list[str]) -> pa.Array:
        inputs = list(batched(segments, _SEGMENTS_PER_INPUT))
        results = self._tokenizer.encode_batch(inputs, is_pretokenized=True)
        lengths = np.concatenate([np.bincount(result.word_ids) for result in results])
        ids = np.fromiter(
            chain.from_iterable(result.ids for result in results), np.int32
        )
        return binary_array(ids.tobytes(), lengths_to_offsets(lengths) * _ID_BYTES)

    def _fuse_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive unknown tokens within a text, including across segment boundaries."""
        is_unknown = ids == self.model.unknown_id
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = str(self._threads > 1).lower()
        os.environ["RAYON_NUM_THREADS"] = str(self._threads)
        return self.model.tokenizer()

    @cached_property
    def _normalizer(self) -> Normalizer:
        return Normalizer(self.model)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(map(self.model.surface, self.model.pieces), pa.large_binary())

    @cached_property
    def _is_marked(self) -> np.ndarray:
        return np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in self.model.pieces]
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: those at a character boundary that occur in no piece."""
        separable = np.arange(2**16) & 0xC0 != 0x80
        text_pieces = (
            p
            for p in self.model.pieces
            if p.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
        )
        # 0xFF is a safe separator because it never occurs in valid UTF-8.
        separable[_byte_pairs(b"\xff".join(map(self.model.surface, text_pieces)))] = (
            False
        )
        return separable


def _byte_pairs(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8)
    return values[:-1].astype(np.uint16) << 8 | values[1:]
