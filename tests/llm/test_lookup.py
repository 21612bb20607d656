"""Tests that shards return corpus-wide results when lookup requests arrive in small batches."""

from collections import Counter
from functools import partial

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from islario.llm import lookup
from islario.llm.jaccard import shingle_sets
from islario.llm.jobs import read_sentencepiece_model
from islario.llm.pieces import encode_pieces
from islario.llm.ragged import Ragged
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import session_with_conf

ROWS = [
    (n, f"everywhere {generate_text(n % 40, 60)}") for n in range(120)
] + make_edge_case_rows()


@pytest.fixture
def streaming(spark, monkeypatch):
    """Return a session where a dozen shards share five tasks and receive requests in batches of three."""
    monkeypatch.setattr(lookup, "_MAX_TASKS", 5)
    return session_with_conf(spark, {"execution.arrow.maxRecordsPerBatch": 3})


def test_shard_memory_scales_with_distinct_keys_not_requests(monkeypatch):
    monkeypatch.setattr(lookup, "_TALLIES_AT_ONCE", 10)
    shard = lookup._CountShard()
    request = np.array([[7, 9], [1, 2**31]], np.uint32).tobytes()
    for _ in range(500):
        shard.add([request, request])
        assert shard.summed.size + sum(counts.size for counts in shard.waiting) < 30
    assert [
        np.frombuffer(response, np.uint32).tolist()
        for response in shard.answers([request])
    ] == [[1000, 2**32 - 1]]


def test_streamed_counts_match_corpus_counts(streaming):
    counts_df = lookup.with_corpus_counts(
        lookup.build_keyed_texts(documents(streaming, ROWS)),
        partial(shingle_sets, size=1),
        lambda block, shingles, counts: [
            *block.rows.columns,
            Ragged(counts, shingles.hashes.bounds).to_lists(),
        ],
        f"{lookup.TEXT_COLUMNS}, counts array<long>",
        block_bytes=30_000,
    )
    word_sets = [
        (doc_id, set((text or "").encode().lower().split())) for doc_id, text in ROWS
    ]
    doc_frequencies = Counter(word for _, words in word_sets for word in words)
    expected = Counter(
        (doc_id, *sorted(map(doc_frequencies.get, words)))
        for doc_id, words in word_sets
    )
    assert (
        Counter(
            (row.doc_id, *sorted(row.counts))
            for row in lookup.explode_copies(counts_df).collect()
        )
        == expected
    )


def test_streamed_token_ids_match_sentencepiece(streaming):
    model = read_sentencepiece_model()
    encode = SentencePieceProcessor(model_proto=model).encode
    encoded = encode_pieces(
        documents(streaming, ROWS), model, block_bytes=30_000
    ).collect()
    expected = Counter((doc_id, *encode(text or "")) for doc_id, text in ROWS)
    assert Counter((row.doc_id, *row.ids) for row in encoded) == expected
