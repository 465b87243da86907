"""Tests for the containment join against a brute-force check of all block-template pairs."""

from __future__ import annotations

import random

import pytest

from stockwarden.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.corpora import documents, edge_case_rows, plain_words, generate_text
from tests.support import assert_same_rows


def reference_license_scan(rows, threshold):
    templates = [(plain_words(text), label) for text, label in TEMPLATES.items()]
    stride = max(len(words) for words, _ in templates)
    templates = [(set(zip(words, words[1:])), label) for words, label in templates]
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    for row in rows:
        words, mentions, matches = plain_words(row[1]), [], set()
        for start in range(len(words)):
            mentions += [
                (start, label)
                for phrase, label in phrases
                if words[start : start + len(phrase)] == phrase
            ]
        bigrams = list(zip(words, words[1:]))
        for start in range(0, len(bigrams), stride):
            block = set(bigrams[start : start + 2 * stride])
            scores = (
                (len(template & block) / len(template), label)
                for template, label in templates
            )
            matches |= {
                (start, label, score) for score, label in scores if score >= threshold
            }
        yield row[0], len(words), mentions, sorted(matches)


def run_license_scan(spark, rows, **options):
    result = scan_licenses(documents(spark, rows), **options).collect()
    return [
        (*row[:2], *([tuple(entry) for entry in entries] for entries in row[2:]))
        for row in result
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_scan_matches_reference_on_corrupted_notices_and_edge_cases(spark, threshold):
    rng, rows = random.Random(13), edge_case_rows()
    for doc_id in range(300):
        # Deliberately corrupt the notices.
        words = " ".join(rng.sample([*TEMPLATES, *PHRASES], 2)).split()
        word_variants = ([word, word.upper(), "x", f"{word}\n"] for word in words)
        corrupted = " ".join(
            rng.choices(variants, [20, 3, 1, 3])[0] for variants in word_variants
        )
        rows.append((doc_id, f"{generate_text(rng, rng.randrange(70))} {corrupted}"))
    assert_same_rows(
        run_license_scan(spark, rows, threshold=threshold),
        reference_license_scan(rows, threshold),
    )


def test_notice_matches_without_license_name_and_mentions_do_not_span_documents(spark):
    rows = [
        (1, "(c) 2020. ALL\nrights reserved; see the MIT"),
        (2, "License, or CC-BY"),
    ]
    result = (
        scan_licenses(documents(spark, rows).coalesce(1)).orderBy("doc_id").collect()
    )
    assert [(row.mentions, row.matches) for row in result] == [
        ([], [(0, "all-rights-reserved", 1.0)]),
        ([(2, "cc-by")], []),
    ]


def test_empty_input_and_empty_or_invalid_templates(spark):
    assert run_license_scan(spark, []) == []
    assert run_license_scan(spark, [(1, "MIT license")], templates={}) == [
        (1, 2, [(0, "mit")], [])
    ]
    with pytest.raises(ValueError, match="two"):
        run_license_scan(spark, [], templates={"copyright": "short"})
