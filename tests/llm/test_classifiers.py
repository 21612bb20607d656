"""Test the language, quality and toxicity classifiers on held-out data."""

import zlib

import pytest
from pyspark.sql import functions as F

from islario.llm import jobs
from islario.llm.language import identify_languages, train_language_model
from islario.llm.quality import filter_by_quality, score_quality, train_quality_model
from islario.llm.supervised import select_binary_labels, draw_training_sample
from islario.llm.toxicity import calibrate, score_toxicity, train_dictionaries
from islario.runtime.session import create_local_df
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows


def labels_table(spark, rows):
    return create_local_df(
        spark,
        [{"doc_id": n, "label": label} for n, label in rows],
        "doc_id long, label long",
    )


def is_held_out(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 20), "rare" if n < 10 else "common") for n in range(500)]
        + make_edge_case_rows(),
    )
    sample = draw_training_sample(docs_df, "lang", max_rows=60, max_bytes=10**6)
    assert len(sample.texts) == 60 and sample.labels.count("rare") == 10
    assert sample.population == {"rare": 10, "common": 490}
    assert draw_training_sample(docs_df.repartition(7), "lang", 60, 10**6) == sample
    assert (
        800
        < sum(map(len, draw_training_sample(docs_df, "lang", 60, max_bytes=1000).texts))
        <= 1000
    )


def test_select_binary_labels_drops_invalid_and_conflicting_labels(spark):
    labels_df = labels_table(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, None),
            (4, 7),
            (None, 1),
            (5, 0),
            (5, None),
        ],
    )
    assert_same_rows(select_binary_labels(labels_df, "label"), [(1, 1), (5, 0)])


@pytest.mark.parametrize(
    ("job", "table", "column", "folds", "fold", "accuracy"),
    [
        (jobs.document_languages, "documents", "lang", 4, 2, 0.97),
        (jobs.quality_scores, "labels", "quality", 5, 0, 0.97),
        (jobs.toxicity_scores, "labels", "toxic", 4, 2, 0.94),
    ],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, sample_dir, tmp_path, job, table, column, folds, fold, accuracy
):
    source_df = spark.read.parquet(str(sample_dir / f"{table}.parquet"))
    true_labels = dict(collect_rows(source_df.select("doc_id", column)))
    rows = job(spark, sample_dir).collect()
    assert len(rows) == jobs.read_documents(spark, sample_dir).count()
    assert all(
        row.held_out == is_held_out(row.doc_id, folds, fold) and 0 <= row.score <= 1
        for row in rows
    )
    prediction_col = "lang_pred" if column == "lang" else "predicted"
    is_correct = [
        row[prediction_col] == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)

    in_holdout = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    corrupted_label = F.when(
        in_holdout, F.lit(1).cast(source_df.schema[column].dataType)
    ).otherwise(F.col(column))
    source_df.withColumn(column, corrupted_label).write.parquet(
        str(tmp_path / f"{table}.parquet")
    )
    for other_table in {"documents", "labels"} - {table}:
        (tmp_path / f"{other_table}.parquet").symlink_to(
            sample_dir / f"{other_table}.parquet"
        )
    assert_same_rows(job(spark, tmp_path), rows)


def test_language_model_groups_by_family_and_distinguishes_related_languages(spark):
    # Synthetic languages: related ones differ by a single syllable.
    syllables_by_lang = {
        "es": "la ño que",
        "pt": "la ão que",
        "de": "sch ung ei",
        "nl": "sch ij ei",
        "xx": "пра вда",
    }
    rows = [
        (n, generate_text(n, 30, syllables_by_lang[lang].split()), lang)
        for n, lang in enumerate([*syllables_by_lang] * 30)
    ]
    model = train_language_model(
        documents(spark, [*rows[:100], *make_edge_case_rows(), (999, "123", "digits")])
    )
    assert {
        family: classifier.entrants for family, classifier in model.languages.items()
    } == {
        "romance": ["es", "pt"],
        "germanic": ["de", "nl"],
        "like xx": ["xx"],
    }
    mixed_lang_row = (
        500,
        generate_text(1, 300, syllables_by_lang["de"].split())
        + " "
        + generate_text(2, 30_000, syllables_by_lang["pt"].split()),
        "pt",
    )
    held_out_rows = [
        *rows[100:],
        mixed_lang_row,
        mixed_lang_row,
        (None, None, "und"),
        (501, "", "und"),
        (502, "1 + 2 🙂", "und"),
    ]
    predictions = identify_languages(
        documents(spark, [row[:2] for row in held_out_rows]), model
    ).collect()
    assert_same_rows(
        [row[:2] for row in predictions], [(n, lang) for n, _, lang in held_out_rows]
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )


def test_quality_score_uses_full_text(spark):
    def make_repetitive_text(seed, repeats=20):
        """Generate synthetic low-quality text by repeating a few words."""
        return " ".join(
            word for word in generate_text(seed, 4).split() for _ in range(repeats)
        )

    rows = [
        (n, generate_text(n, 80) if n % 2 else make_repetitive_text(n))
        for n in range(80)
    ] + make_edge_case_rows()
    model = train_quality_model(
        documents(spark, rows), labels_table(spark, [(n, n % 2) for n in range(80)])
    )
    held_out_rows = [
        (1, generate_text(500, 80)),
        (2, make_repetitive_text(501)),
        (3, generate_text(502, 500) + " " + make_repetitive_text(503, 5000)),
    ]
    docs_df = documents(spark, held_out_rows + make_edge_case_rows())
    scored_rows = collect_rows(score_quality(docs_df, model))
    scores = dict(scored_rows)
    assert (
        scores[1] > 0.9 > 0.1 > max(scores[2], scores[3])
        and scores[9000] == scores[9002]
    )
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, score in scored_rows if score >= 0.3],
    )


def test_detects_toxic_terms_at_any_position(spark):
    # Synthetic toxic terms.
    insults = " Blorgish grumpwit! "
    rows = [
        (n, generate_text(n, 60) + insults * (n % 5 == 0) + generate_text(-n, 60))
        for n in range(150)
    ]
    labels_df = labels_table(spark, [(n, int(n % 5 == 0)) for n in range(100)])
    rows += [
        (200, generate_text(1, 30_000) + insults),
        (205, insults.upper()),
        (201, generate_text(2, 30_000)),
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    scored_rows = score_toxicity(
        docs_df, train_dictionaries(docs_df, labels_df), labels_df
    ).collect()
    assert len(scored_rows) == docs_df.count()
    assert {row.doc_id for row in scored_rows if row.score >= 0.3} == {
        n for n, _ in rows if n % 5 == 0
    }


def test_calibrated_probabilities_increase_with_evidence(spark):
    cases = [(0, 0), (0, 0), (4, 1), (6, 0), (20, 1), (30, 1)]
    evidence_df = labels_table(
        spark, enumerate(evidence for evidence, _ in cases)
    ).toDF("doc_id", "evidence")
    labels_df = labels_table(spark, enumerate(label for _, label in cases))
    assert calibrate(evidence_df, labels_df) == [(0, 0), (2, 0.5), (13, 1)]


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_classifiers_return_neutral_scores_without_training_data(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = labels_table(spark, [])
    assert collect_rows(identify_languages(docs_df, train_language_model(docs_df))) == [
        (1, "und", 0)
    ] * len(rows)
    assert collect_rows(
        score_quality(docs_df, train_quality_model(docs_df, labels_df))
    ) == [(1, 0.5)] * len(rows)
    assert collect_rows(
        score_toxicity(docs_df, train_dictionaries(docs_df, labels_df), labels_df)
    ) == [(1, 0, 0)] * len(rows)
