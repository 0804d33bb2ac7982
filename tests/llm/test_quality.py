"""Tests for document quality metrics and for boilerplate removal on synthetic hosts."""

import random
import re
from collections import Counter

from shelfscope.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
    generate_words,
)
from tests.support import get_data_dir, create_df, read_table_rows


def _compute_expected_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    num_repeated_words = sum(
        any(counts[trigram] > 1 for trigram in trigrams[max(i - 2, 0) : i + 1])
        for i in range(len(words))
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 2 * num_repeated_words > len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "A",
        "é",
        "😀",
        "#",
        "<>",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    repeated_words = generate_words(rng, 25)
    texts += [
        " ".join(repeated_words + generate_words(rng, count) + repeated_words)
        for count in (49, 50)
    ]
    texts += [
        None,
        "",
        " \n ",
        generate_text(rng, 49),
        generate_text(rng, 50),
        generate_text(rng, 200_000),
    ]
    texts += [
        row["text"] for row in read_table_rows(get_data_dir("sf0.001"), "documents")
    ]

    results = collect_sorted_by_id(evaluate_quality(create_documents_df(spark, texts)))

    assert [tuple(row[1:7]) for row in results] == list(
        map(_compute_expected_metrics, texts)
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_strips_per_host_boilerplate_and_drops_boilerplate_heavy_documents(spark):
    rng = random.Random(3)
    menu = generate_text(rng, 60)
    quote = generate_text(rng, 8)
    duplicate_text = generate_text(rng, 80)
    bodies = [generate_text(rng, 70) for _ in range(12)] + [
        generate_text(rng, 64),
        generate_text(rng, 63),
    ]
    texts_by_host = {
        "big": [
            f"{menu}\n\n{text}\nPage {9 * i}  OF 500." for i, text in enumerate(bodies)
        ]
        + [f"{quote}\n{generate_text(rng, 60)}\n{quote}" for _ in range(10)]
        + [duplicate_text] * 30,
        "other": [f"{menu}\n{generate_text(rng, 5)}"],
        None: [f"{quote}\n{text}" for text in bodies[:3]],
    }
    documents = [
        (host, text) for host, texts in texts_by_host.items() for text in texts
    ]
    rows = [
        (doc_id, text, None, host, len(text))
        for doc_id, (host, text) in enumerate(documents)
    ]

    filtered_rows = collect_sorted_by_id(
        filter_by_quality(create_df(spark, DOCUMENT_SCHEMA, rows))
    )

    stripped = [f"\n{text}" for text in bodies[:-1]]
    assert [row.text for row in filtered_rows] == stripped + texts_by_host["big"][
        14:
    ] + texts_by_host["other"] + bodies[:3]
    assert all(row.n_chars == len(row.text) for row in filtered_rows)
