"""Tests comparing token IDs with the tokenizers library, and packing with exhaustive search and naive best fit."""

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from islario.llm import jobs
from islario.llm.bin_plan import (
    BinPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from islario.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from islario.llm.token_ids import load_encoder
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows, session_with_conf


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(jobs.read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def encode():
    return load_encoder(jobs.read_tokenizer())


@cache
def fewest_bins(
    items: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    """Return the minimum bin count by trying each item in every open bin and in a new bin."""
    if not items:
        return len(rooms)
    next_states = [
        (*rooms[:i], free_space - items[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= items[0]
    ]
    next_states.append((*rooms, capacity - items[0]))
    return min(
        fewest_bins(items[1:], capacity, tuple(sorted(state))) for state in next_states
    )


def sorted_bin_loads(patterns):
    return sorted(
        sum(size * count for size, count in items)
        for items, n_bins in patterns
        for _ in range(n_bins)
    )


def count_packed_sizes(patterns):
    return sum(
        (
            Counter({size: count * n_bins})
            for items, n_bins in patterns
            for size, count in items
        ),
        Counter(),
    )


def split_into_chunks(ids, capacity):
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    return [
        (i, max(end - capacity, 0), ids[max(end - capacity, 0) : end])
        for i, end in enumerate(ends)
    ]


def assert_gapless(packed_rows, capacity) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_token_ids_match_library_for_arbitrary_characters(library, encode):
    rng = random.Random(0)
    fragments = [
        " ",
        "  ",
        *"\n\r\t\xa0\x1c",
        "'s",
        "'",
        "the",
        "É",
        "<|endoftext|>",
        ";",
        "語",
        "🙂",
        "7",
        "½",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        "",
        "a" * 100_000,
        "a" + " " * 1_200_000 + "b",
        "\n" * 70_001 + "x" + "\n " * 40_000,
    ]
    texts.append(
        "".join(
            f"{chr(code_point)}'s\n\n{chr(code_point)}1"
            for code_point in range(0x20000)
            if not 0xD800 <= code_point < 0xE000
        )
    )
    assert type(encode).__name__ == "_RankEncoder"
    assert [
        i for i, text in enumerate(texts) if encode(text).tolist() != library(text)
    ] == []


def test_unsupported_tokenizer_falls_back_to_library(library):
    lowercase_config = json.loads(jobs.read_tokenizer()) | {
        "normalizer": {"type": "Lowercase"}
    }
    assert load_encoder(json.dumps(lowercase_config))("Some WORDS").tolist() == library(
        "some words"
    )


@pytest.mark.parametrize(
    ("items", "first_bin"),
    [
        ([95, 10, 10], [95]),
        ([60, 40, 13, 13, 13], [60, 40]),
        ([60, 35, 30, 25], [60, 35]),
        ([60, 38, 18, 17], [60, 38]),
        ([60, 22, 17, 15, 14], [60, 22, 17]),
    ],
)
def test_reduction_finds_each_type_of_dominant_bin(items, first_bin):
    assert reduce_by_dominance(Counter(items), 100)[0][0] == BinPattern(
        tuple((size, 1) for size in first_bin), 1
    )


def test_reduction_preserves_optimal_bin_count():
    rng, n_partial_reductions = random.Random(1), 0
    for _ in range(1500):
        items = sorted(
            rng.choices(range(rng.randint(1, 8), rng.randint(10, 31)), k=9),
            reverse=True,
        )
        fixed_patterns, remaining_counts = reduce_by_dominance(Counter(items), 30)
        assert (
            count_packed_sizes(fixed_patterns) + remaining_counts == Counter(items)
            and max(sorted_bin_loads(fixed_patterns), default=0) <= 30
        )
        remaining_items = tuple(sorted(remaining_counts.elements(), reverse=True))
        assert len(sorted_bin_loads(fixed_patterns)) + fewest_bins(
            remaining_items, 30
        ) == fewest_bins(tuple(items), 30)
        n_partial_reductions += bool(fixed_patterns and remaining_counts)
    assert n_partial_reductions > 50


def test_reduction_can_beat_best_fit_alone():
    counts = Counter([9, 8, 7, 7, 5, 4])
    assert (
        len(sorted_bin_loads(plan_bins(counts, 20))),
        len(sorted_bin_loads(best_fit_decreasing(counts, 20))),
    ) == (2, 3)


def test_best_fit_on_counts_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(300):
        items, bin_loads = rng.choices(rng.sample(range(1, 51), 6), k=80), []
        for item in sorted(items, reverse=True):
            if candidate_loads := [load for load in bin_loads if load + item <= 50]:
                bin_loads[bin_loads.index(max(candidate_loads))] += item
            else:
                bin_loads.append(item)
        patterns = best_fit_decreasing(Counter(items), 50)
        assert sorted_bin_loads(patterns) == sorted(bin_loads) and count_packed_sizes(
            patterns
        ) == Counter(items)


def test_plan_stays_compact_for_trillions_of_items():
    rng = random.Random(3)
    counts = Counter(
        {size: rng.randrange(1, 10**12 // size) for size in range(1, 2049)}
    )
    patterns = plan_bins(counts, 2048)
    assert count_packed_sizes(patterns) == counts and len(patterns) <= 5 * 2048
    assert sum(n_bins for _, n_bins in patterns) * 2048 < 1.02 * sum(
        size * count for size, count in counts.items()
    )


def test_pieces_and_sequences_contain_every_token_once(spark, library, encode):
    rows = (
        [(i, generate_text(i, i)) for i in range(60)]
        + [(60 + i, " a" * (62 + i)) for i in range(3)]
        + make_edge_case_rows()
    )
    packed_df = pack_pieces(split_into_pieces(documents(spark, rows), encode, 64), 64)
    packed_rows = packed_df.collect()
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in split_into_chunks([*library(text), 0], 64)
    ]
    assert_same_rows(
        [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in packed_rows],
        expected,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert assert_gapless(packed_rows, 64) == len(sequences)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids)
            and len(sequence.ids) == 4 * sequence.length
        )
        assert (row.offset, row.length, row.doc_id, row.piece) in sequence.pieces


def test_empty_input_returns_no_sequences(spark, encode):
    assert (
        collect_rows(
            assemble_sequences(
                pack_pieces(split_into_pieces(documents(spark, []), encode))
            )
        )
        == []
    )


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(
            spark.range(2).selectExpr(
                "id AS doc_id", f"IF(id = 0, 5, {length}) AS length"
            ),
            10,
        )


def test_duplicate_rows_are_packed_without_partition_skew(spark):
    session = session_with_conf(spark, {"adaptive.enabled": "false"})
    packed_df = pack_pieces(
        session.range(6000).selectExpr(
            "1 AS doc_id", "3 AS length", "7 AS rank", "7 AS offset"
        ),
        10,
    )
    assert (
        assert_gapless(packed_df.collect(), 10) == 2000
        and packed_df.filter("rank = 7").count() == 6000
    )
    assert (
        max(
            row["count"]
            for row in packed_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_job_checksums_every_piece_and_packs_efficiently(spark, library, sample_dir):
    expected = [
        (
            doc_id,
            piece_index,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for doc_id, text in collect_rows(
            jobs.read_documents(spark, sample_dir).select("doc_id", "text")
        )
        for piece_index, start, ids in split_into_chunks([*library(text), 0], 2048)
    ]
    packed_rows = jobs.packed_pieces(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert assert_gapless(packed_rows, 2048) * 2048 < 1.01 * sum(
        row.length for row in packed_rows
    )


@pytest.mark.parametrize("count", [0, 1, 1501])
def test_seed_permutes_sequence_ids(spark, count):
    pieces = spark.range(count).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 10, 5) AS length"
    )
    packed_rows = pack_pieces(pieces, 10, seed=7).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(count))
    assert (
        assert_gapless(packed_rows, 10) == sum(row.length for row in packed_rows) // 10
    )
    assert {row.sequence_id for row in packed_rows} == set(range(-(-2 * count // 3)))
    # Without the permutation, full-length pieces would occupy all of the first 500 sequence IDs.
    bucket_counts = Counter(
        row.sequence_id // 100 for row in packed_rows if row.length == 10
    )
    assert all(30 < bucket_counts[bucket] < 70 for bucket in range(count // 150))
