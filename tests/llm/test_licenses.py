"""Tests for the license scan against a brute-force phrase search and on edited notices."""

import re

from islario.llm import jobs
from islario.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from islario.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows

LICENSE_PHRASES = {
    "cc-by": b"cc by",
    "gpl": b"general public license",
    "reserved": b"all rights reserved",
}
NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICE_TEMPLATES}


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_licenses(rows):
    for doc_id, text in rows:
        words = tokenize_words(text)
        matches = {
            offset: label
            for label, phrase in LICENSE_PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase.split())] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        yield doc_id, len(words), len(matches), min(matches, default=None), max(
            matches, default=None
        ), labels


def test_base_phrase_scan_matches_brute_force_on_edge_cases(spark):
    texts = [
        "CC BY",
        "cc_by cc-by\ncc cc by by",
        "All rights. Reserved! GNU General Public License",
        "ccby",
        "cc byé",
    ]
    texts += [
        "general public",
        "all rights are reserved",
        "ALL RİGHTS RESERVED",
        "cc by",
    ]
    rows = [
        *enumerate([*texts, generate_text(1, 60_000) + " cc by"]),
        *make_edge_case_rows(),
        *[(50, "cc by")] * 2,
        (50, "x cc by"),
    ]
    rows += [(None, "all rights reserved")]
    assert_same_rows(
        scan_licenses(documents(spark, rows)).drop("labels", "score"),
        brute_force_licenses(rows),
    )


def test_detects_edited_notices_and_ignores_passing_mentions(spark):
    edited_notice = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("free of charge, ", "")
        .replace("any person", "any natural or legal person")
    )
    texts = [
        f"{generate_text(1, 30)} {NOTICE_TEXT_BY_LABEL['mit']} {generate_text(2, 30)}",
        f"{generate_text(1, 30)} {edited_notice} {generate_text(2, 30)}",
        f"{NOTICE_TEXT_BY_LABEL['bsd']} {NOTICE_TEXT_BY_LABEL['bsd']}",
        "Permission is hereby granted to park here. " + generate_text(3, 80),
        " ".join(sorted(NOTICE_TEXT_BY_LABEL["mit"].split(", "))),
    ]
    spans = sorted(find_license_spans(documents(spark, enumerate(texts))).collect())
    mit_length, bsd_length = (
        len(tokenize_words(NOTICE_TEXT_BY_LABEL[label])) for label in ("mit", "bsd")
    )
    actual = [(span.doc_id, span.label, span.start, span.n_words) for span in spans]
    assert actual == [
        (0, "mit", 30, mit_length),
        (1, "mit", 30, mit_length),
        (2, "bsd", 0, bsd_length),
        (2, "bsd", bsd_length, bsd_length),
    ]
    assert spans[0].similarity == 1 > spans[1].similarity > 0.8


def test_additional_labels_are_merged_with_base_labels(spark):
    docs = documents(
        spark,
        enumerate(
            [
                NOTICE_TEXT_BY_LABEL["gpl"] + " MIT License",
                "CC BY-NC 4.0",
                "nothing",
                "Copyleft!",
            ]
        ),
    )
    expected = [
        ("gpl", "gpl,mit", 1.0),
        ("cc-by", "cc-by,cc-by-nc", 1.0),
        ("", "", 0.0),
        ("", "", 0.0),
    ]
    assert_same_rows(
        scan_licenses(docs).select("base_labels", "labels", "score"), expected
    )
    custom_templates = [
        LicenseTemplate("left", "copyleft"),
        LicenseTemplate("blank", "..."),
    ]
    assert_same_rows(
        find_license_spans(docs, custom_templates), [(3, "left", False, 0, 1, 1.0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_job_matches_brute_force_without_python_workers(spark, sample_dir):
    rows = collect_rows(jobs.read_documents(spark, sample_dir).select("doc_id", "text"))
    result = jobs.license_scan(spark, sample_dir)
    assert_same_rows(result.drop("labels", "score"), brute_force_licenses(rows))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        str(result._jdf.queryExecution().executedPlan()),
    )
