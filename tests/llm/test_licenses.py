"""Tests for license scanning, checked against brute-force containment of every template in every document."""

import random
import re

import pytest

from barwright.llm.license_templates import TEMPLATES, Template
from barwright.llm.licenses import (
    MISS_PROBABILITY,
    NOTICE_LSH_CONFIG,
    PASSAGE_LSH_CONFIG,
    scan_licenses,
)
from barwright.llm.queries import license_matches
from barwright.llm.tables import read_corpus_table
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "template", "containment")


def make_shingles(text: str | None) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def compute_expected_matches(rows: list[tuple[int, str | None]]) -> list[tuple]:
    result = []
    template_shingles = {
        template.name: make_shingles(template.text) for template in TEMPLATES
    }
    for doc_id, text in rows:
        doc_shingles = set(make_shingles(text))
        for name, shingles in template_shingles.items():
            containment = len(doc_shingles.intersection(shingles)) / len(set(shingles))
            if containment >= (1 if len(shingles) < 18 else 0.8):
                result.append((doc_id, name, containment))
    return sorted(result)


@pytest.mark.parametrize("max_index_bytes", [1 << 25, 200_000])
def test_detects_licenses_at_any_offset_and_with_edits(spark, max_index_bytes):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for template in TEMPLATES:
        normalized = " ".join(template.text.split())
        texts += [template.text, normalized.upper().replace(" ", "\n# ")]
        texts += [
            f"{generate_prose(rng, n)} {replace_random_words(rng, normalized, n % 3)} {generate_prose(rng, n % 2)}"
            for n in range(12)
        ]
    rows = list(
        enumerate([*texts, f"{generate_prose(rng, 5000)} {TEMPLATES[-1].text}"])
    )
    expected = compute_expected_matches(rows)
    assert {name for _, name, _ in expected} == {
        template.name for template in TEMPLATES
    }
    assert (
        values(
            scan_licenses(
                make_documents_df(spark, rows), max_index_bytes=max_index_bytes
            ),
            *COLUMNS,
        )
        == expected
    )


def test_notice_matches_only_the_exact_license_variant(spark):
    license_by_notice = {
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
        "Creative Commons Attribution-NonCommercial-NoDerivs 2.0": "CC-BY-NC-ND-2.0",
        "Creative Commons Attribution 4.0 International": "CC-BY-4.0",
        "see https://creativecommons.org/licenses/by-nc-sa/4.0/deed.en": "CC-BY-NC-SA-4.0",
    }
    matches_df = scan_licenses(make_documents_df(spark, enumerate(license_by_notice)))
    assert values(matches_df, "doc_id", "license") == list(
        enumerate(license_by_notice.values())
    )


def test_scattered_license_fragments_do_not_match(spark):
    rng = random.Random(2)
    tokens = TEMPLATES[-1].text.split()
    text = " ".join(
        f"{' '.join(tokens[start : start + 18])} {generate_prose(rng, 60)}"
        for start in range(0, len(tokens), 9)
    )
    assert (
        compute_expected_matches([(1, text)])
        and scan_licenses(make_documents_df(spark, [(1, text)])).collect() == []
    )


@pytest.mark.parametrize("banding", [NOTICE_LSH_CONFIG, PASSAGE_LSH_CONFIG])
def test_lsh_banding_meets_false_negative_bound(banding):
    assert (1 - banding.similarity**banding.rows) ** banding.bands(
        MISS_PROBABILITY
    ) <= MISS_PROBABILITY


def test_handles_edge_case_rows_and_templates(spark):
    rows = [
        (None, "Our own terms"),
        (1, "our own terms, twice: our own terms"),
        (1, "our own terms"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "words", "license")
    templates = [
        Template("a", "Own", "our own terms"),
        Template("b", "Short", "our own"),
        Template("c", "Null", None),
    ]
    assert values(scan_licenses(docs, templates), "doc_id", "license") == [
        (None, "Own"),
        (1, "Own"),
    ]
    assert (
        scan_licenses(docs, []).collect()
        == scan_licenses(make_documents_df(spark, [])).collect()
        == []
    )


def test_sample_documents_match_reference_without_python_udfs(spark, sample_dir):
    rows = values(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    matches_df = license_matches(spark, sample_dir)
    assert values(matches_df, *COLUMNS) == compute_expected_matches(rows)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(matches_df)
    )
