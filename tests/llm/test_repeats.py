"""Tests comparing repeated passage detection with a brute-force count of all sliding windows."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from islario.llm import jobs
from islario.llm.anchors import anchored_segments
from islario.llm.ragged import Ragged
from islario.llm.repeats import remove_repeats, find_repeat_groups
from islario.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + min_length]
        for text in texts
        for offset in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - min_length + 1):
            if window_counts[text[offset : offset + min_length]] > 1:
                removal_mask[offset : offset + min_length] = b"\x01" * min_length
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        retained = bytes(
            byte
            for byte, removed in zip(text, removal_mask, strict=True)
            if not removed
        )
        yield doc_id, len(text), [(run[0], len(run)) for run in runs], retained


def run_repeat_removal(docs, **options):
    result = remove_repeats(docs, **options).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    ]


def places(strings, substring):
    return {
        (row, offset)
        for row, text in enumerate(strings)
        for offset in range(len(text))
        if text.startswith(substring, offset)
    }


@pytest.mark.parametrize("seed", range(25))
def test_interval_tree_finds_exactly_the_maximal_repeats(seed):
    rng = random.Random(seed)
    strings = sorted(
        {bytes(rng.choices(b"\x00\x00\xff", k=rng.randint(3, 14))) for _ in range(6)}
    )
    expected = {}
    for substring in {
        text[start:end]
        for text in strings
        for start in range(len(text))
        for end in range(start + 3, len(text) + 1)
    }:
        occurrences = places(strings, substring)
        left_contexts = {
            strings[row][offset - 1] if offset else (row,)
            for row, offset in occurrences
        }
        right_contexts = {
            strings[row][offset + len(substring) :][:1] or row
            for row, offset in occurrences
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected[substring] = occurrences

    ragged = Ragged.from_binary(pa.array(strings))
    suffixes = SuffixArray.build(ragged, ragged.lengths - 2)
    actual = {}
    for length, first, end in zip(
        *suffixes.maximal_repeats(3, np.zeros(len(strings), bool)), strict=True
    ):
        substring = strings[suffixes.string[first]][suffixes.offset[first] :][:length]
        actual[substring] = set(
            zip(
                suffixes.string[first:end].tolist(),
                suffixes.offset[first:end].tolist(),
                strict=True,
            )
        )
    assert actual == expected


@pytest.mark.parametrize(("window", "span"), [(200, 134), (20, 14), (9, 1), (1, 1)])
@pytest.mark.parametrize("merge_ties", [False, True])
def test_segments_cover_every_window_once_and_equal_windows_share_an_anchor(
    window, span, merge_ties
):
    texts = [
        text.encode()
        for text in (
            generate_text(1, 9000),
            "",
            "ab" * 400,
            "q",
            generate_text(1, 9000)[777:],
            "z" * 300,
        )
    ]
    ragged = Ragged.from_binary(pa.array(texts))
    segments = anchored_segments(ragged, window, span, merge_ties)
    data = b"".join(texts)
    anchors = {}
    starts = []
    for anchor, start, length in zip(
        segments.hashes.values, segments.starts, segments.lengths, strict=True
    ):
        for offset in range(start, start + length - window + 1):
            assert anchors.setdefault(data[offset : offset + window], anchor) == anchor
            starts.append(offset)
    assert starts == [
        offset
        for row in range(6)
        for offset in range(ragged.bounds[row], ragged.bounds[row + 1] - window + 1)
    ]


def test_removal_matches_brute_force_on_edge_cases(spark):
    passage = generate_text(1, 70)
    base_text = generate_text(2, 300)
    boundary_text = "".join(random.Random(3).choices("abcdefgh", k=400))
    texts = [
        f"{generate_text(10 + n, n)} {passage} {generate_text(50 + n, 20)}"
        for n in range(12)
    ]
    texts += [replace_random_words(base_text, n, 4) for n in range(8)] + [
        "a" * 200,
        "b" * 201,
        "é" * 150,
        "short",
        "short",
    ]
    texts += [
        f"<{boundary_text[:200]}>",
        f"[{boundary_text[:200]}]",
        f"<{boundary_text[200:399]}>",
        f"[{boundary_text[200:399]}]",
    ]
    texts += [
        generate_text(4, 60) + "|" + generate_text(4, 60),
        generate_text(5, 60)[:150],
        generate_text(5, 60)[150:300],
        generate_text(5, 60),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert_same_rows(
        run_repeat_removal(documents(spark, rows), block_bytes=30_000),
        brute_force_remove_repeats(rows, 200),
    )


@pytest.mark.parametrize(
    "period",
    [
        "-",
        "ab",
        "0123456",
        generate_text(1, 4),
        "-" * 150 + "|",
        "=" * 90 + generate_text(2, 9),
    ],
)
def test_total_segment_size_is_bounded_for_periodic_text(period):
    texts = Ragged.from_binary(pa.array([period * (1_000_000 // len(period))]))
    assert anchored_segments(texts, 200, 134, merge_ties=True).lengths.sum() < 5 * len(
        texts.values
    )


def test_removal_matches_brute_force_on_mixed_periodic_texts(spark):
    rng = random.Random(1)

    def make_periodic_text(period):
        return (period * 700)[
            : rng.choice([70, 150, 199, 200, 201, 200 + len(period), 334, 700])
        ]

    periodic_texts = [
        make_periodic_text("".join(rng.choices("abcdefghijklmnop", k=size)))
        for size in [*range(1, 40), 66, 67, 133, 134, 135]
    ]
    mixed_texts = [
        "".join(
            make_periodic_text(rng.choice(["-", "ab", "ba", "abc"]))
            + generate_text(n, n % 3)
            for _ in range(3)
        )
        for n in range(30)
    ]
    rows = list(
        enumerate([*periodic_texts, *mixed_texts, "+" * 100_000, "xy" * 50_000])
    )
    assert_same_rows(
        run_repeat_removal(documents(spark, rows)),
        brute_force_remove_repeats(rows, 200),
    )


def test_skewed_anchors_are_refined_without_data_loss(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            "".join(rng.choices("aab", k=30))
            + "one passage in all"
            + generate_text(n, 8),
        )
        for n in range(120)
    ]
    assert_same_rows(
        run_repeat_removal(documents(spark, rows), min_length=36, task_suffixes=20),
        brute_force_remove_repeats(rows, 36),
    )


def test_groups_list_all_occurrences_and_cover_removed_spans(spark):
    base_text = generate_text(1, 40)
    texts = [replace_random_words(base_text, n, 2) for n in range(15)] + [
        base_text,
        base_text,
        "ab" * 30,
    ]
    strings = [text.encode() for text in texts]
    groups = defaultdict(list)
    covered = set()
    for row in find_repeat_groups(
        documents(spark, enumerate(texts)), min_length=20, task_suffixes=40
    ).collect():
        groups[row.repeat_id].append(row)
        covered |= {
            (row.doc_id, offset) for offset in range(row.start, row.start + row.length)
        }
    for first, *others in groups.values():
        occurrences = places(
            strings, strings[first.doc_id][first.start :][: first.length]
        )
        assert sorted((row.doc_id, row.start) for row in (first, *others)) == sorted(
            occurrences
        )
        assert first.occurrences == len(occurrences) > 1
    expected = [
        (doc_id, *run)
        for doc_id, _, runs, _ in brute_force_remove_repeats(list(enumerate(texts)), 20)
        for run in runs
    ]
    assert covered == {
        (doc_id, offset)
        for doc_id, start, size in expected
        for offset in range(start, start + size)
    }


def test_passage_spanning_multiple_segments_forms_one_group(spark):
    passage = generate_text(1, 500)
    docs = documents(
        spark,
        enumerate([f"<{passage}>", f"[[{passage}]", passage, generate_text(2, 500)]),
    )
    repeats_df = find_repeat_groups(docs).select(
        "doc_id", "start", "length", "occurrences"
    )
    assert_same_rows(
        repeats_df,
        [
            (doc_id, start, len(passage.encode()), 3)
            for doc_id, start in enumerate([1, 2, 0])
        ],
    )


def test_groups_extend_across_more_frequent_nested_repeats(spark):
    head, common, tail, duplicate_text = (generate_text(seed, 300) for seed in range(4))
    wrapped = f"{head}+{common}-{tail}"
    prefixed = f"{generate_text(4, 5)}={common}"
    texts = [
        f"<{wrapped}>",
        f"[[{wrapped}]",
        common,
        f"({prefixed})",
        f"{prefixed}!",
        duplicate_text,
        None,
    ]
    repeats_df = find_repeat_groups(
        documents(spark, [*enumerate(texts), (5, duplicate_text)])
    ).drop("repeat_id")
    strings = [text.encode() for text in texts[:-1]]
    groups = [
        (wrapped.encode(), 2),
        (prefixed.encode(), 2),
        (common.encode(), 5),
        (duplicate_text.encode(), 2),
    ]
    assert_same_rows(
        repeats_df,
        [
            (*occurrence, len(substring), count)
            for substring, count in groups
            for occurrence in places(strings, substring)
        ],
    )


def test_empty_input_returns_no_repeats(spark):
    assert run_repeat_removal(documents(spark, [])) == []


def test_job_matches_brute_force(spark, tiny_dir):
    expected = brute_force_remove_repeats(
        collect_rows(jobs.read_documents(spark, tiny_dir).select("doc_id", "text")), 200
    )
    digests = [
        (doc_id, size, size - len(retained), len(runs), sha256(retained).hexdigest())
        for doc_id, size, runs, retained in expected
    ]
    assert_same_rows(jobs.repeated_passages(spark, tiny_dir), digests)
