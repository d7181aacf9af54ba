import random
import re
from itertools import combinations, pairwise

import pytest

from citydesk.llm import queries
from citydesk.llm.license_templates import Template, default_templates
from citydesk.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_documents,
    with_conflicting_columns,
)

LICENSE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def run_license_scan(spark, texts, **options):
    rows = scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_detects_each_template_embedded_in_other_text(spark):
    templates = default_templates()
    texts = [
        f"İ {generate_text(n, 30)}\n{template.text.upper()}\n{generate_text(-n, 30)}"
        for n, template in enumerate(templates)
    ]
    for template, row in zip(templates, run_license_scan(spark, texts)):
        [match] = row.license_matches
        assert (match.license, match.dice, row.license_terms) == (
            template.license,
            1,
            template.terms,
        )
        assert template.text.upper().startswith(row.text[match.start : match.end])


def test_matches_edited_grants_without_false_positives(spark):
    mit_text = default_templates()[0].text
    cases = {
        "All rights reserved. "
        + mit_text.replace("any person", "anybody"): "permissive",
        "// distributed under the mit licence": "permissive",
        "Released under the MIT License. Pictures licensed under CC BY-NC-SA 4.0": "non_commercial",
        "Licensed under the Apache License, Version 1.1": None,
        "It is compatible with the GNU General Public License, version 2.": None,
        "Licensed under the Example License": None,
        mit_text[: len(mit_text) // 2]: None,
        "She studied at MIT. License plates are reserved for all rights holders.": None,
    }
    assert [row.license_terms for row in run_license_scan(spark, cases)] == list(
        cases.values()
    )


def test_size_bounds_cause_no_false_negatives(spark):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(40)]
    templates = [
        Template(f"T{n}", "permissive", " ".join(rng.sample(vocabulary, n)))
        for n in (6, 12, 25)
    ]

    def make_bigrams(tokens):
        return set(zip(tokens, tokens[1:]))

    def compute_max_dice(text):
        tokens = text.split()
        spans = [
            tokens[a:b]
            for a in range(len(tokens))
            for b in range(a + 2, len(tokens) + 1)
        ]
        template_bigrams = [
            make_bigrams(template.text.split()) for template in templates
        ]
        return max(
            2 * len(a & b) / (len(a) + len(b))
            for a in map(make_bigrams, spans)
            for b in template_bigrams
        )

    texts = []
    for _ in range(150):
        body = rng.choice(templates).text.split()
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(body))
            body[index : index + rng.randrange(2)] = rng.sample(
                vocabulary, rng.randrange(3)
            )
        texts.append(
            " ".join(rng.sample(vocabulary, 5) + body + rng.sample(vocabulary, 5))
        )
    for text, row in zip(texts, run_license_scan(spark, texts, templates=templates)):
        assert bool(row.licenses) == (compute_max_dice(text) >= 0.8)


def test_matches_notices_without_exact_wording(spark):
    cc_licenses = {
        "Attribution": ("CC-BY-4.0", "permissive"),
        "Attribution-ShareAlike": ("CC-BY-SA-4.0", "copyleft"),
        "Attribution-NoDerivatives": ("CC-BY-ND-4.0", "no_derivatives"),
        "Attribution-NonCommercial": ("CC-BY-NC-4.0", "non_commercial"),
        "Attribution-NonCommercial-ShareAlike": ("CC-BY-NC-SA-4.0", "non_commercial"),
        "Attribution-NonCommercial-NoDerivatives": (
            "CC-BY-NC-ND-4.0",
            "non_commercial",
        ),
    }
    gpl_header = (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2, or (at your option) any later version."
    )
    cases = {
        f"This work is licensed under a Creative Commons {title} 4.0 International License": expected
        for title, expected in cc_licenses.items()
    } | {
        gpl_header: ("GPL-2.0", "copyleft"),
        "Licensed under the Apache License, Version 2": ("Apache-2.0", "permissive"),
        "Licensed under MIT": ("MIT", "permissive"),
    }
    assert [
        (*row.licenses, row.license_terms) for row in run_license_scan(spark, cases)
    ] == [*cases.values()]


def test_unknown_license_versions_and_variants_do_not_match(spark):
    texts = [
        "under the terms of the Creative Commons Attribution 3.0",
        "under the terms of the Creative Commons Attribution-Non-Commercial 4.0",
        "GNU Library General Public License Version 2, June 1991",
        "SPDX-License-Identifier: Zlib",
    ]
    assert [row.license_matches for row in run_license_scan(spark, texts)] == [
        []
    ] * len(texts)


def test_compatibility_statement_matches_without_granting_license(spark):
    [row] = run_license_scan(
        spark, ["Licensed under MIT, compatible with the Apache License, Version 2.0"]
    )
    actual = [(match.license, match.terms) for match in row.license_matches]
    assert (actual, row.licenses) == (
        [("MIT", "permissive"), ("Apache-2.0", None)],
        ["MIT"],
    )


def test_match_spans_repeated_words(spark):
    text = "a b c " + "d " * 500 + "e f g h"
    [row] = run_license_scan(
        spark, [text], templates=[Template("T", "permissive", "a b c d e f g h")]
    )
    assert [(match.start, match.end) for match in row.license_matches] == [
        (0, len(text))
    ]


def test_default_template_matches_agree_with_brute_force(spark):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def brute_force_matches(tokens):
        for template, target_bigrams in zip(templates, template_bigrams):
            required_groups = [
                set(group.split("|")) for group in template.required.split()
            ]
            required_words, excluded_words = (
                set().union(*required_groups),
                template.excluded.split(),
            )
            if not all(group.intersection(tokens) for group in required_groups):
                continue
            for a, b in combinations(range(len(tokens)), 2):
                span = tokens[a : b + 1]
                span_bigrams = set(pairwise(span))
                dice = (
                    2
                    * len(span_bigrams & target_bigrams)
                    / (len(span_bigrams) + len(target_bigrams))
                )
                if dice >= 0.8 and all(
                    group.intersection(span) for group in required_groups
                ):
                    if not any(
                        left in required_words and right in excluded_words
                        for left, right in span_bigrams
                    ):
                        yield template.license, a, b, dice

    rng = random.Random(2)
    templates = default_templates()
    template_bigrams = [
        set(pairwise(tokenize(template.text))) for template in templates
    ]
    # Build synthetic notices by inserting, replacing or deleting a few words in each template.
    fillers = (
        "a the under license version software lesser nc apache gnu 2 3 4 other".split()
    )
    texts = []
    for template in templates * 2:
        body = tokenize(template.text)
        for _ in range(rng.randrange(1, 3)):
            index = rng.randrange(len(body))
            body[index : index + rng.randrange(2)] = rng.sample(
                fillers, rng.randrange(2)
            )
        texts.append(" ".join(rng.sample(fillers, 2) + body + rng.sample(fillers, 2)))
    for text, row in zip(texts, run_license_scan(spark, texts)):
        expected = set(brute_force_matches(text.split()))
        actual = {
            (license, text[:start].count(" "), text[:end].count(" "), dice)
            for license, _, start, end, dice in row.license_matches
        }
        assert actual <= expected, text
        for _, a, b, _ in expected:
            assert any(a < end and start < b for _, start, end, _ in actual), text


def test_detects_notices_in_sample_documents(spark, tables_dir):
    licenses_by_doc = {
        row.doc_id: row.licenses
        for row in queries.license_report(spark, tables_dir).collect()
    }

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    for document in load_sample_documents(spark, tables_dir):
        expected = [
            name
            for notice, name in LICENSE_NOTICES.items()
            if normalize(notice) in normalize(document.text)
        ]
        assert licenses_by_doc[document.doc_id] == sorted(expected)
    assert any(licenses_by_doc.values())


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_edge_case_rows_have_no_license(spark, rows):
    result = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    actual = [(row.licenses, row.license_terms, row.key) for row in result]
    assert actual == [([], None, "mine")] * len(rows)


def test_detects_notices_at_end_of_long_text(spark):
    [row] = run_license_scan(
        spark, [generate_text(0, 50_000) + " All rights reserved." * 300]
    )
    assert len(row.license_matches) == 300
