"""Tests comparing bitmap ranks with sort order and the Merkle manifest with a reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from islario.llm import jobs
from islario.llm.bitmap_rank import with_id_ranks
from islario.llm.merkle import (
    LEAF_FIELDS,
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_leaves,
)
from tests.builders import table
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.plain_merkle import digest, build_expected_manifest
from tests.support import assert_same_rows, collect_rows

BOUNDARY_IDS = [
    -(2**63),
    -4097,
    -4096,
    -65,
    -64,
    -1,
    0,
    1,
    62,
    63,
    64,
    4032,
    4095,
    4096,
    2**63 - 1,
]


def assert_manifest_matches(manifest, docs):
    verified_df = verify_leaves(manifest)
    actual = collect_rows(
        verified_df.select(
            "doc_id", "leaf", "subroot", "root", proof_digest("proof"), "verified"
        )
    )
    assert_same_rows(
        actual,
        [
            (*row, True)
            for row in build_expected_manifest(collect_rows(docs.select(*LEAF_FIELDS)))
        ],
    )


def test_ranks_dense_sparse_and_boundary_ids(spark, either_task_size):
    rng = random.Random(0)
    ids_by_group = {
        "dense": range(-3000, 6000),
        "wide": [rng.getrandbits(63) for _ in range(300)],
        None: BOUNDARY_IDS,
        "one": [5],
    }
    rows = [(group, key) for group, ids in ids_by_group.items() for key in ids]
    ranked_df = with_id_ranks(
        table(spark, rng.sample(rows, len(rows)), "g string, id long"),
        "g",
        "id",
        "rank",
    )
    assert_same_rows(
        ranked_df,
        [
            (group, key, rank)
            for group, ids in ids_by_group.items()
            for rank, key in enumerate(sorted(ids))
        ],
    )
    assert "Window" not in ranked_df._jdf.queryExecution().optimizedPlan().toString()


def test_duplicate_and_null_ids_are_ranked_by_tiebreaker(spark, either_task_size):
    ids = [None, None, -(2**63), 3, *[7] * 40, 8, 64, 5000, 5000, 9000]
    rows = [("g", key, i) for i, key in enumerate(ids)]
    ranked_df = with_id_ranks(
        table(spark, rows[::-1], "g string, id long, tie int"),
        "g",
        "id",
        "rank",
        ["tie"],
    )
    assert_same_rows(ranked_df, [(*row, row[2]) for row in rows])


def test_manifest_matches_hand_computed_example(spark):
    docs = documents(
        spark,
        [
            (10, "é", "es", None),
            (2, None, "es", "a"),
            (3, "", "es", ""),
            (1, "x", None, "a"),
        ],
    )
    leaf_2 = digest("1:21:a2:es--")
    leaf_3 = digest("1:30:2:es1:00:")
    leaf_10 = digest("2:10-2:es1:12:é")
    leaf_1 = digest("1:11:a-1:11:x")
    es_subroot = digest(digest(leaf_2, leaf_3), digest(leaf_10))
    manifest = {row.doc_id: row for row in build_manifest(docs).collect()}
    assert {row.root for row in manifest.values()} == {digest(leaf_1, es_subroot)}
    assert (manifest[1].subroot, manifest[1].proof) == (leaf_1, [("", es_subroot)])
    assert (manifest[10].position, manifest[10].proof) == (
        2,
        [("", ""), (digest(leaf_2, leaf_3), ""), (leaf_1, "")],
    )


@pytest.mark.parametrize("tier_levels", [2, 10])
def test_manifest_handles_boundary_group_sizes_and_edge_cases(spark, tier_levels):
    group_sizes = {"": 1, "Z": 2, "a": 3, "é": 4, "￿": 5, "🙂": 16, "en": 17, "fr": 70}
    rows = [
        (37 * i - 500, f"text {i}", lang, "web")
        for lang, size in group_sizes.items()
        for i in range(size)
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    assert_manifest_matches(build_manifest(docs, tier_levels=tier_levels), docs)


@pytest.mark.parametrize("rows", [[], [(1, "alone", "en", "web")]])
def test_manifest_handles_empty_and_single_row_input(spark, rows):
    assert_manifest_matches(
        build_manifest(documents(spark, rows)), documents(spark, rows)
    )


def test_audit_detects_altered_and_missing_documents(spark):
    rows = [(i, f"text {i}", "en" if i % 3 else "de", "web") for i in range(20)]
    altered_df = documents(spark, [(4, "text 4 ", "en", "web"), *rows[:4], *rows[6:]])
    manifest = build_manifest(documents(spark, rows), keep=["a.b"])
    audit_df = verify_leaves(
        manifest.join(
            altered_df.select("doc_id", leaf_digest().alias("seen")), "doc_id", "left"
        ),
        "seen",
    )
    assert_same_rows(
        audit_df.filter(~F.col("verified")).select("doc_id", "`a.b`"), [(4, 7), (5, 7)]
    )


def test_audit_trusts_only_the_root_hash(spark, tmp_path):
    rows = [(i, f"text {i}", "en" if i % 3 else None, "web") for i in range(6)] + [
        (None, None),
        (None, ""),
    ]
    # Simulate tampering by rewriting both document 3 and its leaf hash in the manifest.
    tampered_rows = [
        rows[0],
        (1, "other", "en", "web"),
        (3, "lie", None, "web"),
        rows[4],
        *rows[4:],
        (9, "new"),
    ]
    documents(spark, tampered_rows).write.parquet(str(tmp_path / "documents.parquet"))
    manifest = build_manifest(documents(spark, rows))
    forged_leaf = (
        documents(spark, tampered_rows)
        .filter("doc_id = 3")
        .select(leaf_digest())
        .first()[0]
    )
    manifest.withColumn(
        "leaf", F.expr(f"IF(doc_id = 3, '{forged_leaf}', leaf)")
    ).write.parquet(str(tmp_path / "listed"))

    audit_df = jobs.manifest_audit(
        spark, tmp_path, manifest=str(tmp_path / "listed"), root=manifest.first().root
    )
    statuses = ["intact", "altered", "missing", "forged", "altered", "intact"]
    assert_same_rows(audit_df, [*enumerate(statuses), (9, "added"), (None, "intact")])


def test_job_covers_every_document(spark, sample_dir):
    assert_manifest_matches(
        jobs.document_manifest(spark, sample_dir),
        jobs.read_documents(spark, sample_dir),
    )
