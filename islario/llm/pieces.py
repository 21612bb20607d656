"""SentencePiece encoding through a sharded lookup table of distinct chunks, and decoding.

A *chunk* is a run of whitespace markers plus the following word. If no piece contains a marker after a non-marker
character, no piece crosses a chunk boundary, and a text's token IDs are the concatenation of its chunks' IDs. Each
distinct chunk in the corpus is therefore tokenized once, in its shard, and its IDs are joined back to every occurrence.
"""

from collections.abc import Iterator
from functools import cached_property, partial
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from islario.llm.corpus import limit_arrow_batch_size
from islario.llm.lookup import (
    BLOCK_BYTES,
    TextBlock,
    LookupItems,
    explode_copies,
    build_keyed_texts,
    run_sharded_lookup,
)
from islario.llm.ragged import Ragged, lengths_to_bounds, hash_spans, iter_batch_ranges

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE_BYTE = ord(" ")
# Number of bytes converted to Python objects per batch.
_BATCH_SIZE = 1 << 18
_MAX_CHUNKS_PER_BATCH = 1 << 20


def _load_processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _check_chunkable(model: bytes) -> None:
    processor = _load_processor(model)
    probe = " A  \N{LATIN SMALL LIGATURE FI}\te\N{COMBINING ACUTE ACCENT}\N{LATIN SMALL LETTER E WITH ACUTE}\n "
    if processor.normalize(probe) != f" {probe}".replace(" ", _WORD_BOUNDARY_MARKER):
        raise ValueError(
            "The model must mark spaces, add a leading marker and change nothing else"
        )
    if any(
        _WORD_BOUNDARY_MARKER
        in processor.id_to_piece(piece_id).lstrip(_WORD_BOUNDARY_MARKER)
        for piece_id in range(len(processor))
    ):
        raise ValueError("The model has pieces that cross whitespace markers")


def _serialize_rows(rows: Ragged) -> bytes:
    return (
        np.array([len(rows)], np.uint32).tobytes()
        + rows.lengths.astype(np.uint32).tobytes()
        + rows.values.tobytes()
    )


def _deserialize_rows(payloads: list[bytes], dtype: type) -> tuple[Ragged, np.ndarray]:
    """Return the concatenated rows of all payloads and the row bounds of each payload."""
    row_counts = [int.from_bytes(payload[:4], "little") for payload in payloads]
    lengths = b"".join(
        payload[4 : 4 + 4 * count]
        for payload, count in zip(payloads, row_counts, strict=True)
    )
    values = b"".join(
        payload[4 + 4 * count :]
        for payload, count in zip(payloads, row_counts, strict=True)
    )
    return Ragged(
        np.frombuffer(values, dtype),
        lengths_to_bounds(np.frombuffer(lengths, np.uint32)),
    ), lengths_to_bounds(row_counts)


def _deduplicate_chunks(
    chunks: Ragged, shard_count: int
) -> tuple[LookupItems, np.ndarray]:
    """Return the distinct chunks as lookup items sorted by shard and value, and each input chunk's index into them."""
    dict_encoded = chunks.to_binary().dictionary_encode()
    dictionary = Ragged.from_binary(dict_encoded.dictionary)
    shard_ids = (
        hash_spans(dictionary.values, dictionary.bounds[:-1], dictionary.lengths)
        % shard_count
    )
    order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
    order = order[np.argsort(shard_ids[order], kind="stable")].astype(np.int64)
    distinct_chunks = dictionary.take_many(order)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    items = LookupItems(
        shard_ids[order],
        lambda start, end: _serialize_rows(distinct_chunks.between(start, end)),
    )
    return items, inverse_order[dict_encoded.indices.to_numpy()]


def _split_into_chunks(block: TextBlock) -> tuple[LookupItems, Ragged]:
    """Return the block's distinct chunks, and each text as a list of indices into them."""
    texts = Ragged.from_binary(
        pc.replace_substring(block.texts.to_binary(), _WORD_BOUNDARY_MARKER, " ")
    )
    is_non_empty = texts.lengths > 0
    prefixed = np.insert(texts.values, texts.bounds[:-1][is_non_empty], _SPACE_BYTE)
    bounds = lengths_to_bounds(texts.lengths + is_non_empty)
    is_chunk_start = np.append(prefixed == _SPACE_BYTE, True)
    is_chunk_start[1:] &= prefixed != _SPACE_BYTE
    is_chunk_start[bounds] = True
    chunks = Ragged(prefixed, np.flatnonzero(is_chunk_start))
    items, chunk_indices = _deduplicate_chunks(chunks, block.shards)
    return items, Ragged(chunk_indices, np.searchsorted(chunks.bounds, bounds))


def _encode_chunks(chunks: Ragged, model: bytes, id_type: type) -> Ragged:
    processor = _load_processor(model)
    marker_only_ids = [processor.piece_to_id(_WORD_BOUNDARY_MARKER)]
    ids = []
    token_counts = []
    for start, end in iter_batch_ranges(chunks.bounds, _BATCH_SIZE):
        # Strip the leading marker: SentencePiece adds it back, except for empty input.
        words = [
            chunk[1:] for chunk in chunks.between(start, end).to_binary().to_pylist()
        ]
        tokenized = [
            word_ids or marker_only_ids
            for word_ids in processor.encode(words, num_threads=1)
        ]
        ids.append(np.fromiter(chain.from_iterable(tokenized), id_type))
        token_counts += map(len, tokenized)
    return Ragged(np.concatenate(ids), lengths_to_bounds(token_counts))


class _ChunkShard:
    """A ``Shard`` of the lookup table that maps chunks to token IDs."""

    def __init__(self, model: bytes, id_type: type):
        self.model = model
        self.id_type = id_type
        self.seen = [pa.array([], pa.binary())]

    @cached_property
    def _table(self) -> tuple[pa.Array, Ragged]:
        distinct_chunks = pa.chunked_array(self.seen).unique()
        return distinct_chunks, _encode_chunks(
            Ragged.from_binary(distinct_chunks), self.model, self.id_type
        )

    def add(self, requests: list[bytes]) -> None:
        self.seen.append(_deserialize_rows(requests, np.uint8)[0].to_binary())
        if sum(map(len, self.seen[1:])) > _MAX_CHUNKS_PER_BATCH:
            self.seen = [pa.chunked_array(self.seen).unique()]

    def answers(self, requests: list[bytes]) -> Iterator[bytes]:
        (distinct_chunks, id_table), (requested_chunks, bounds) = (
            self._table,
            _deserialize_rows(requests, np.uint8),
        )
        ids = id_table.take_many(
            pc.index_in(requested_chunks.to_binary(), distinct_chunks).to_numpy()
        )
        return (
            _serialize_rows(ids.between(start, end)) for start, end in pairwise(bounds)
        )


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    block_bytes: int = BLOCK_BYTES,
    numbered_by: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the SentencePiece token ``ids`` of its full text, without BOS or EOS tokens.

    ``model`` is the content of a model file; models that do not support chunk-wise encoding are rejected. Null and
    empty texts produce no tokens, and duplicate rows are preserved. Each task holds about ``block_bytes`` of text, or
    a single longer text. Row order is not preserved, but the integer column ``numbered_by`` is passed through. Empty
    input returns no rows.
    """
    _check_chunkable(model)
    id_type = np.min_scalar_type(len(_load_processor(model)))

    def assemble_token_ids(block: TextBlock, responses: list[bytes]) -> list:
        (id_table, _), (_, chunk_indices) = _deserialize_rows(
            responses, id_type
        ), _split_into_chunks(block)
        ids_by_chunk = id_table.take_many(chunk_indices.values)
        ids_by_text = Ragged(
            ids_by_chunk.values.astype(np.int32),
            ids_by_chunk.bounds[chunk_indices.bounds],
        )
        return [
            block.rows["doc_id"],
            block.rows["copies"],
            ids_by_text.to_lists(),
            block.rows["_id"],
        ]

    schema = "doc_id long, copies long, ids array<int>, _id long"
    texts = build_keyed_texts(docs, numbered_by)
    shard_factory = partial(_ChunkShard, model, id_type)
    encoded = explode_copies(
        run_sharded_lookup(
            texts,
            lambda block: _split_into_chunks(block)[0],
            shard_factory,
            assemble_token_ids,
            schema,
            block_bytes,
        )
    )
    return (
        encoded.withColumnRenamed("_id", numbered_by)
        if numbered_by
        else encoded.drop("_id")
    )


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``. Null ``ids`` decode to an empty string."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        processor = _load_processor(model)
        rows = Ragged.from_lists(ids)
        texts = (
            processor.decode(rows[i], out_type=bytes) if length else b""
            for i, length in enumerate(rows.lengths)
        )
        return pa.array(texts, pa.string())

    limit_arrow_batch_size(encoded.sparkSession)
    return encoded.select("doc_id", "ids", decode("ids").alias("text"))


def ids_sha256(ids: Column | str) -> Column:
    """Return the hex SHA-256 digest of the comma-separated decimal token IDs, treating null as an empty list.

    As an Arrow UDF, it shares a pass over the IDs with ``decode_pieces``; the JVM would allocate an object per ID.
    """

    @F.arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        joined = pc.binary_join(id_lists.cast(pa.list_(pa.string())), ",").fill_null("")
        return pa.array(
            (sha256(text.as_buffer()).hexdigest() for text in joined), pa.string()
        )

    return digest(ids)
