"""Tests that run the pipeline stages in sequence and compare jobs with their SQL equivalents."""

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from islario.llm import jobs, jobs_sql
from islario.llm.mixing import build_mixture_schedule, compute_temperature_weights
from islario.runtime.scratch import materialize
from tests.llm import test_exact_dedup, test_jaccard
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "name", ["exact_copies", "nearest_vectors", "near_duplicate_components"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(jobs, name)(spark, sample_dir),
        getattr(jobs_sql, name.upper()),
        sample_dir,
    )


def test_every_stage_takes_effect(spark, sample_dir, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs, data_dir):
            assert docs.dtypes == jobs.read_documents(spark, sample_dir).dtypes
            stage_inputs.append(dict(collect_rows(docs.select("doc_id", "text"))))
            return stage(session, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    raw, filtered, exact_deduped, near_deduped, mixed = stage_inputs

    labels = collect_rows(
        spark.read.parquet(str(sample_dir / "labels.parquet")).select(
            "doc_id", "quality"
        )
    )
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)
    assert exact_deduped.keys() == {
        keep_id
        for _, keep_id, *_ in test_exact_dedup.brute_force_dedup(filtered.items())
    }
    assert near_deduped.keys() == {
        component
        for *_, component in test_jaccard.brute_force_clusters(
            list(exact_deduped.items())
        )
    }
    assert near_deduped.items() < exact_deduped.items() < filtered.items() < raw.items()
    deduped_df = jobs.read_documents(spark, sample_dir).filter(
        F.col("doc_id").isin(*near_deduped)
    )
    schedule = (
        build_mixture_schedule(deduped_df, compute_temperature_weights(deduped_df))
        .filter("selected")
        .orderBy("position")
    )
    assert (
        list(mixed) == [row.doc_id for row in schedule.collect()] != list(near_deduped)
    )
    assert len(mixed) > 0.9 * len(near_deduped)
    tokenizer = SentencePieceProcessor(model_proto=jobs.read_sentencepiece_model())
    expected = [
        (doc_id, ids := tokenizer.encode(text), len(ids), position)
        for position, (doc_id, text) in enumerate(mixed.items())
    ]
    assert_same_rows(encoded_df, expected)


def test_failed_run_resumes_after_last_completed_stage(
    spark, tiny_dir, sample_dir, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(condition):
        def stage(session, docs, data_dir):
            calls.append(condition)
            return materialize(docs).frame.filter(condition)

        return stage

    even_filter = "doc_id % 2 = 0"
    failing_filter = "assert_true(doc_id < 50) IS NULL"
    small_filter = "doc_id < 50"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("even", make_filter_stage(even_filter)),
            ("small", make_filter_stage(failing_filter)),
        ],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_resumable(spark, tiny_dir, tmp_path)
    assert not (tmp_path / "small").exists()

    corpus_pipeline.STAGES[1] = ("small", make_filter_stage(small_filter))
    tables = corpus_pipeline.run_resumable(spark, tiny_dir, tmp_path)
    assert calls == [even_filter, failing_filter, small_filter]
    assert_same_rows(
        tables["small"],
        jobs.read_documents(spark, tiny_dir)
        .filter(f"{even_filter} AND {small_filter}")
        .collect(),
    )
    with pytest.raises(FileExistsError, match="earlier run"):
        corpus_pipeline.run_resumable(spark, sample_dir, tmp_path)


def test_target_weights_apply_to_mixture_and_must_match_on_resume(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:4])
    mixed_df = corpus_pipeline.run_resumable(
        spark, tiny_dir, tmp_path, {"src1": 1, "src2": 1}
    )["source_mixing"]
    assert {row.source for row in mixed_df.collect()} == {"src1", "src2"}
    with pytest.raises(FileExistsError, match="weights"):
        corpus_pipeline.run_resumable(spark, tiny_dir, tmp_path, {"src1": 2, "src2": 1})


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_quality_filter_handles_edge_cases_and_column_name_collisions(
    spark, tiny_dir, rows
):
    docs = documents(spark, rows)
    model = jobs.build_quality_model(jobs.read_documents(spark, tiny_dir), tiny_dir)
    filtered_df = corpus_pipeline.filter_quality(spark, docs, tiny_dir)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        row
        for row in rows
        if model.scores([(row[1] or "").encode()])[0] >= jobs.DECISION_THRESHOLD
    ]
    assert_same_rows(filtered_df.select("doc_id", "text"), expected)


def test_quality_filter_scores_unlabeled_documents_by_text(spark, tiny_dir):
    unlabeled_df = jobs.read_documents(spark, tiny_dir).withColumn(
        "doc_id", F.col("doc_id") + 10**9
    )
    accepted = jobs.quality_scores(spark, tiny_dir).filter("predicted = 1").collect()
    assert 0 < len(accepted) < unlabeled_df.count()
    filtered_df = corpus_pipeline.filter_quality(spark, unlabeled_df, tiny_dir)
    assert_same_rows(
        filtered_df.select("doc_id"), [(row.doc_id + 10**9,) for row in accepted]
    )


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [([], []), (make_edge_case_rows(), [-1, -1, *range(9003, 9009), 2**62])],
    ids=["empty", "odd"],
)
def test_downstream_stages_handle_edge_cases_and_column_name_collisions(
    spark, tiny_dir, rows, survivors
):
    docs = documents(spark, rows)
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, tiny_dir)).frame
    assert sorted(row.doc_id for row in docs.collect()) == survivors
    assert sorted(row.position for row in docs.collect()) == list(range(len(survivors)))
