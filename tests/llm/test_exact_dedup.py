"""Compare exact deduplication with a brute-force reference that groups by text, ignoring whitespace."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from islario.llm.exact_dedup import (
    split_content_defined_chunks,
    find_duplicate_groups,
    drop_exact_duplicates,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

LONG_TEXT = generate_text(1, 3000)
TEXTS = [
    LONG_TEXT,
    LONG_TEXT.replace(" ", "\n\t"),
    LONG_TEXT + "!",
    LONG_TEXT.upper(),
    "a b",
    "ab ",
    " a\x0bb",
    "a b",
    "x" * 9000,
]
ROWS = [*enumerate([*TEXTS, "x" * 9001]), *make_edge_case_rows()]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        for rank, (*_, doc_id) in enumerate(sorted(members)):
            yield doc_id, min(members)[2], len(members), rank == 0, sha256(
                normalized_text
            ).hexdigest()


@pytest.mark.parametrize("id_digits", [32, 1])
def test_duplicate_groups_match_brute_force_despite_id_collisions(spark, id_digits):
    rows = ROWS + [(100 + n, f"text {n}") for n in range(40)]
    assert_same_rows(
        find_duplicate_groups(documents(spark, rows), id_digits),
        brute_force_dedup(rows),
    )


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    docs_df = documents(
        spark, [(1, LONG_TEXT), (2, "something new " + LONG_TEXT)]
    ).orderBy("doc_id")
    (original_chunks,), (shifted_chunks,) = collect_rows(
        docs_df.select(split_content_defined_chunks(F.col("text")))
    )
    assert "".join(original_chunks).encode("latin-1") == LONG_TEXT.encode()
    assert all(512 <= len(chunk) <= 4096 for chunk in original_chunks[:-1])
    assert (
        len(set(original_chunks) & set(shifted_chunks)) > len(original_chunks) / 2 > 2
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(
        spark, [*ROWS, (77, "same", "fr", "b"), (77, "same", "de", "a")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, None, 7)
        for doc_id, _, _, is_canonical, _ in brute_force_dedup(ROWS)
        if is_canonical
    ] + [(77, "de", 7)]
    assert_same_rows(deduplicated_df.select("doc_id", "lang", "_hash"), expected)


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_duplicate_groups(documents(spark, []))) == []
