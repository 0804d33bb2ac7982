"""Tests for PII rules, bootstrapping and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest

from shelfscope.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from shelfscope.scaling import groups
from tests.llm.corpora import collect_sorted_by_id, create_documents_df
from tests.support import get_data_dir, create_df, read_table_rows


def _is_valid_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def _find_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_rules_match_reference_regexes(spark):
    rng = random.Random(9)
    fragments = [
        *"0129 ..-+(_é😀\n٣",
        "255.",
        "256.",
        "007.",
        "4111 1111",
        "a@b.c",
        "@",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(3000)]
    texts += [None, "a@b.c_d@e.f", "1.2.3.4@b.c", "1.2.3.4.5.6.7.8", "0" * 12, "0" * 20]
    texts += [
        row["text"] for row in read_table_rows(get_data_dir("sf0.001"), "documents")
    ]

    results = collect_sorted_by_id(
        find_personal_data(create_documents_df(spark, texts))
    )

    expected = list(map(_find_base_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(PII_RULES)
    assert [[span[:3] for span in row.base_spans] for row in results] == expected
    assert all(set(row.base_spans) <= set(row.spans) for row in results)
    assert all(len(set(row.spans)) == len(row.spans) for row in results)


def _collect_discovered_pii(spark, texts, **options) -> dict[str, str]:
    results = find_personal_data(create_documents_df(spark, texts), **options).collect()
    return {
        span.value: span.kind
        for row in results
        for span in set(row.spans) - set(row.base_spans)
    }


@pytest.mark.parametrize(
    ("steps", "broadcast_bytes"), [(1, groups.MAX_BROADCAST_BYTES), (3, -1)]
)
def test_bootstrapping_learns_patterns_from_discovered_values(
    spark, monkeypatch, steps, broadcast_bytes
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    local_numbers = [f"(555) 010-{number:04}" for number in range(20)]
    texts = [f"Call me on +1 555 020 {number:04}" for number in range(30)]
    texts += [
        f"{context} {number}"
        for context in ("call me on", "Mobile:")
        for number in local_numbers
    ]
    texts += ["mobile 0555 777 123", "Sold 1234567"]
    # Neither a single repeated seed nor a context with mixed PII types should produce a pattern.
    texts += ["order +1 555 020 0001"] * 50 + ["order 99887766", "see 5544332211"]
    texts += [
        f"see {prefix}{n}"
        for prefix in ("10.20.30.", "+1 555 030 12")
        for n in range(30)
    ]

    discovered = _collect_discovered_pii(
        spark, texts, settings=BootstrapConfig(steps=steps)
    )

    assert discovered == dict.fromkeys(
        local_numbers + ["0555 777 123"] * (steps > 1), "phone"
    )


def test_custom_seeds_bootstrap_new_pii_type(spark):
    codes = [f"KD{number:06}" for number in range(25)]
    seed_rows = [(code, "customer") for code in codes[:20]] + [
        (None, "customer"),
        ("KD999999", None),
    ]
    texts = [f"customer number {code}" for code in codes] + ["model KD999999"]
    seeds_df = create_df(spark, "value string, kind string", seed_rows)
    assert _collect_discovered_pii(spark, texts, seeds=seeds_df) == dict.fromkeys(
        codes, "customer"
    )


def test_labelled_identifiers_seed_context_patterns(spark):
    keys = [f"made{number:04}up" for number in range(21)]
    labelled_ids = {"000-12-3456": "national_id", "XX00123456789012": "account"}
    texts = [f'{{"AUTH_TOKEN": "{key}"}}' for key in keys[:20]]
    texts += [f"Authorization: Bearer {key}" for key in keys]
    texts += ["Social Security No.: 000-12-3456", "iban=XX00123456789012"]
    texts += [
        "password: 123456",
        "betoken: 987654321",
        "secret:\n192837465",
        "secret 564738291",
    ]
    texts += ["password: someone@mail.example"]

    assert (
        _collect_discovered_pii(spark, texts)
        == dict.fromkeys(keys, "secret") | labelled_ids
    )


def test_redaction_handles_overlapping_spans_and_long_inputs(spark):
    edge_case_texts = [
        None,
        "",
        "nothing",
        "1" * 200_000,
        "a" * 200_000 + "@",
        "1." * 9 + "x",
    ]
    cases = {text: text for text in edge_case_texts[:-1]} | {
        "😀 a@b.example, é 4111 1111 1111 1111": "😀 [EMAIL], é [CARD]",
        "1.2.3.4@b.example": "[EMAIL]",
        'api_key = "made0000up"': 'api_key = "[SECRET]"',
        edge_case_texts[-1]: "[IP].[IP].1.x",
        "x@b" + ".c" * 100_000: "[EMAIL]",
        "é a@b.example" * 20_000: "é [EMAIL]" * 20_000,
    }
    redacted = collect_sorted_by_id(
        redact_personal_data(create_documents_df(spark, cases))
    )
    assert [row.text for row in redacted] == list(cases.values())
    assert [row.n_chars for row in redacted] == [
        len(text or "") for text in cases.values()
    ]
