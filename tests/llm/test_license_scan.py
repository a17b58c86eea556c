import random
import re

import pytest

from podium.llm import jobs
from podium.llm.license_rules import parse_rules, standard_rules
from podium.llm.license_scan import scan_licenses
from tests.llm.corpus import documents, table, with_conflicting_columns, write_corpus
from tests.support.tables import assert_same_rows

BASE_LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
NOTICES = {
    "Released under the MIT License.": ("mit", 0.25),
    "Licensed under the Apache License, Version 2.0.": ("apache,apache-2.0", 0.5),
    "the GNU Lesser General Public License v2.1": ("gpl,lgpl-2.1", 0.5),
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version": ("gpl,gpl-2.0-or-later", 0.5),
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": (
        "all-rights-reserved,cc-by-nc-sa",
        0.5,
    ),
    "// SPDX-License-Identifier: GPL-3.0-or-later": ("gpl-3.0-or-later", 1.0),
    "Redistribution and use in source and binary forms,\n * with or without modification": (
        "bsd",
        0.75,
    ),
    "Tous droits réservés": ("all-rights-reserved", 0.25),
    "Er kam mit seiner Lizenz; submit license plates; émit license; MİT license; mit licenses": (
        "",
        0.0,
    ),
    "😀 mit_license\x00apache--LICENSE " * 4000: ("apache,mit", 0.25),
}
OVERLAPPING_RULES = "x <a> b\ny <b> c\ny a <b>\nz <a>(?: .){1,3}\n[variant]\nv <c> a\nv <c> . .\n[tag]\nt b <b> b"


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_detections(text, rules):
    """Apply every rule to the text and compare all pairs of detections to flag the suppressed ones."""
    normalised = f" {' '.join(words_of(text))} "
    detections = [
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()),
            rule_no,
            rule.priority,
        )
        for rule_no, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised)
    ]

    def suppresses(a, b):
        if a[3] != b[3]:
            return a[3] > b[3] and a[0] < b[1] and b[0] < a[1]
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    return sorted(
        (*detection[:3], any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def test_job_finds_all_base_phrases_and_most_specific_labels(spark, texts, tmp_path):
    corpus, expected = [*NOTICES, *texts], []
    for doc_id, words in enumerate(map(words_of, corpus)):
        phrases = (
            (offset, tuple(words[offset : offset + length]))
            for offset in range(len(words))
            for length in (2, 3)
        )
        labels_by_offset = {
            offset: BASE_LICENSE_PHRASES[phrase]
            for offset, phrase in phrases
            if phrase in BASE_LICENSE_PHRASES
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_offset),
                *offset_bounds,
                ",".join(sorted(set(labels_by_offset.values()))),
            )
        )

    actual = sorted(
        jobs.license_labels(
            spark, write_corpus(tmp_path, documents=documents(corpus))
        ).collect()
    )

    assert_same_rows([row[:6] for row in actual], expected)
    assert [row[6:] for row in actual[: len(NOTICES)]] == list(NOTICES.values())


@pytest.mark.parametrize(
    "rules, pieces",
    [
        (
            standard_rules(),
            [*words_of(" ".join(list(NOTICES)[:-1])), *list(NOTICES)[:-1]],
        ),
        (parse_rules(OVERLAPPING_RULES), "abcd"),
    ],
)
def test_keyword_prefilter_and_overlap_suppression_match_brute_force(
    spark, rules, pieces
):
    rng = random.Random(1)
    corpus = [" ".join(rng.choices(pieces, k=30)) for _ in range(40)]
    rows = [
        (None if i % 2 else 7, text)
        for i, text in enumerate([*corpus, *corpus[:4], None])
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "words", "start", "label", "row_no"
    )

    actual = scan_licenses(docs, rules).collect()

    detections = [
        [
            (match.start, match.end, match.rule_no, match.suppressed)
            for match in row.detections
        ]
        for row in actual
    ]
    assert sorted(detections) == sorted(
        reference_detections(text, rules) for _, text in rows
    )


def test_each_keyword_is_required_by_its_rule_pattern():
    rules = standard_rules()

    assert len(rules) > 200
    for rule in rules:
        required = rule.pattern
        while (
            stripped := re.sub(r"\(\?:[^()]*\)(?:\{[\d,]+\})?\??", " ", required)
        ) != required:
            required = stripped
        assert set(rule.keywords) <= set(required.split()) and "|" not in required, rule
    with pytest.raises(ValueError, match="no keyword"):
        parse_rules("mit mit license")
