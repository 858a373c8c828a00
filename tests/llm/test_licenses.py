"""Test license scanning against brute-force shingle containment of each template in each text."""

import re

import pytest

from millrace.llm import licenses
from millrace.llm.license_notices import NOTICES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import make_df, collect_sorted

TEMPLATES = [(name, text) for name, texts in NOTICES.items() for text in texts]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_scan_matches_brute_force(spark):
    rows = list(EDGE_CASE_ROWS)
    for _, notice in TEMPLATES:
        edited = notice.split()
        edited[len(edited) // 2] = "changed"
        for offset in range(7):
            notice_variant = (
                " ".join(edited) if offset == 3 else notice.upper().replace(" ", " \n")
            )
            prefix = generate_text(offset, offset)
            suffix = generate_text(1, offset % 3)
            rows.append((len(rows) + 100, f"{prefix} {notice_variant} {suffix}"))
    rows += [rows[-1], (None, "All rights reserved.")]
    rows += [(99, generate_text(2, 20_000) + " CC0 1.0 Universal")]
    expected = {}
    for doc_id, doc_shingles in [(doc_id, shingles(text)) for doc_id, text in rows]:
        for name, notice in TEMPLATES:
            if (
                containment := len(doc_shingles & shingles(notice))
                / len(shingles(notice))
            ) >= 0.8:
                expected[doc_id, name] = max(
                    expected.get((doc_id, name), ()), (containment, notice)
                )
    actual = licenses.scan_licenses(
        make_documents_df(spark, rows), licenses.create_templates_df(spark)
    )
    assert sort_rows(actual.collect()) == sort_rows(
        key + best for key, best in expected.items()
    )
    assert {name for _, name in expected} == set(NOTICES) and min(expected.values())[
        0
    ] < 1
    assert not any(
        node in get_physical_plan(actual) for node in ("Python", "Arrow", "Cartesian")
    )


def test_distinguishes_related_licenses(spark):
    text_by_license = {
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-2.0": "It is under the GNU General Public License, version 2.",
        "LGPL-3.0": "It is under the GNU Lesser General Public License, version 3.",
    }
    docs = make_documents_df(spark, list(enumerate(text_by_license.values())))
    actual = licenses.scan_licenses(docs, licenses.create_templates_df(spark))
    assert collect_sorted(actual, "doc_id", "license") == list(
        enumerate(text_by_license)
    )


@pytest.mark.parametrize("similarity", [0.05, 0.125, 0.4, 0.8])
def test_lsh_banding_meets_target_recall_with_fewest_bands(similarity):
    banding = licenses.LshBanding.guaranteeing(similarity, 0.999)
    fewer_bands = licenses.LshBanding(banding.bands - 1, banding.rows)
    assert fewer_bands.collision_probability(similarity) < 0.999
    assert banding.collision_probability(similarity) >= 0.999
    assert (banding.rows > 1) == (similarity >= 0.4)


def test_empty_input_or_invalid_templates_return_no_rows(spark):
    assert licenses.scan_licenses(
        make_documents_df(spark, []), licenses.create_templates_df(spark)
    ).isEmpty()
    invalid_templates = make_df(
        spark, [("a", "Two words"), ("b", None)], "license string, template string"
    )
    assert licenses.scan_licenses(
        make_documents_df(spark, EDGE_CASE_ROWS), invalid_templates
    ).isEmpty()
