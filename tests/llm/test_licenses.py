"""Tests for detecting license notices embedded in synthetic documents."""

import random
from itertools import pairwise

import pytest

from shelfscope.llm.license_texts import TEMPLATES, Template
from shelfscope.llm.licenses import scan_licenses
from tests.llm.corpora import (
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    generate_words,
)


def test_each_template_matches_only_its_own_license_at_correct_offsets(spark):
    rng = random.Random(16)
    notices = [
        template.text.upper().rstrip(".").replace(" ", "\n * ")
        for template in TEMPLATES
    ]
    texts = [
        f"é😀 {generate_text(rng, rng.randrange(9))} “{notice}” {generate_text(rng, 5)}"
        for notice in notices
    ]

    results = collect_sorted_by_id(scan_licenses(create_documents_df(spark, texts)))

    actual = [
        [
            (match.license, text[match.start : match.end], match.containment)
            for match in row.matches
        ]
        for row, text in zip(results, texts, strict=True)
    ]
    assert actual == [
        [(t.license, notice, 1.0)] for t, notice in zip(TEMPLATES, notices, strict=True)
    ]


def test_edited_passages_match_iff_containment_meets_threshold(spark):
    rng = random.Random(17)
    originals = [
        generate_words(rng, count) for count in (2, 4, 6, 8, 9, 15, 22, 40, 120)
    ]
    texts, expected = [], []
    for _ in range(1500):
        template_id = rng.randrange(len(originals))
        passage = [
            word if rng.random() > 0.08 else "other" for word in originals[template_id]
        ]
        shared_bigrams = len(
            set(pairwise(passage)) & set(pairwise(originals[template_id]))
        )
        texts.append(" ".join(generate_words(rng, rng.randrange(7)) + passage))
        meets_threshold = 100 * shared_bigrams >= 85 * (len(passage) - 1)
        expected.append(
            [(str(template_id), shared_bigrams / (len(passage) - 1))]
            if meets_threshold
            else []
        )
    templates = [
        Template(str(template_id), " ".join(words))
        for template_id, words in enumerate(originals)
    ]

    results = collect_sorted_by_id(
        scan_licenses(create_documents_df(spark, texts), templates)
    )

    assert [
        [(m.license, m.containment) for m in row.matches] for row in results
    ] == expected


def test_handles_edge_case_texts(spark):
    long_text = generate_text(random.Random(18), 200_000)
    texts = [None, "", "All rights", "reserved", f"{long_text} CC BY 4.0"]
    texts += ["under the MIT license " * 3000]
    results = collect_sorted_by_id(
        scan_licenses(create_documents_df(spark, texts).coalesce(1))
    )
    assert [row.licenses for row in results] == [[], [], [], [], ["CC-BY-4.0"], ["MIT"]]
    assert len(results[-1].matches) == 3000


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="fewer than two words"):
        scan_licenses(create_documents_df(spark, []), [Template("MIT", "MIT")])
