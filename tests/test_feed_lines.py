"""Tests for strict JSONL parsing, using synthetic valid and malformed lines."""

import json
import random

from shelfscope.operators import feeds
from shelfscope.plans.quarantine import parse_and_quarantine_lines
from tests.support import assert_rows_equal, create_df

FEED_LINE_SCHEMA = "line_id bigint, source_file string, json_text string"


def create_feed_lines_df(spark, lines):
    return create_df(
        spark,
        FEED_LINE_SCHEMA,
        [(7 * index, "a.jsonl", line) for index, line in enumerate(lines)],
    )


def collect_parsed_column(spark, lines, column):
    rows = feeds.parse_lines(create_feed_lines_df(spark, lines)).collect()
    return {row.json_text: row[column] for row in rows}


def test_parsing_preserves_original_value_text(spark):
    cases = {
        '{"new_money": "3.500"}': "3.500",
        '{"new_money": 3.500}': "3.500",
        '{"new_money":-2e3,"x":1}': "-2e3",
        '{"new\\u005fmoney": 3.500}': "3.500",
        '{"new_money"' + " " * 40 + ": 3.500}": "3.500",
        '{"name": "a\\\\", "x": {"y": ": 1,"}, "new_money": 3.500}': "3.500",
        '{"new_money": {"name":5}}': '{"name":5}',
        '{"url": 1, "new_money": [{"url":5}]}': '[{"url":5}]',
        '{"new_money": true}': "true",
        '{"new_money": [1,"a"]}': '[1,"a"]',
        '{"new_money": " \\u00e9\\n\\"} "}': ' é\n"} ',
        '{"new_money": "\\"url\\": 5,"}': '"url": 5,',
        '{"new_money": ""}': "",
        '{"new_money": "1", "new_money": "2"}': "2",
        '{"new_money": null}': None,
        '{"New_Money": "1", "extra": {"new_money": "2"}}': None,
    }
    assert collect_parsed_column(spark, cases, "new_money") == cases


def test_missing_name_falls_back_to_title(spark):
    cases = {
        '{"title": "t"}': "t",
        '{"name": null, "title": "t"}': "t",
        '{"name": "", "title": "t"}': "",
    }
    assert collect_parsed_column(spark, cases, "name") == cases


def _is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


def test_validation_matches_strict_parser_on_fuzzed_lines(spark):
    rng = random.Random(3)
    valid_lines = [
        '{"name": "a}", "x": {"y": [1, 2.5]}, "new_money": 10}',
        '{"name": "b"}',
        "{}",
    ]
    fragments = [
        *"{}[],:\"'\\ 0\t",
        "NaN",
        "null",
        "{}",
        '"name"',
        '"corrupt": "x",',
        "//",
        "",
    ]
    lines = {
        "[{}]",
        "[]",
        "null",
        "5",
        '"a"',
        "{},{}",
        "{} x",
        "{}]}",
        "<html>",
        *valid_lines,
    }
    lines |= {
        '{}],"items":[{},{}',
        '{"corrupt": "no"}',
        '{"seal": {}} ',
        '{"a": 1, "a": 2}',
    }
    for _ in range(3000):
        line = rng.choice(valid_lines)
        offset = rng.randrange(len(line) + 1)
        lines.add(
            line[:offset]
            + rng.choice(fragments)
            + line[offset + rng.choice([0, 0, 1, 99]) :]
        )
    lines = sorted(line for line in lines if line.strip())
    expected = {line: _is_json_object(line) for line in lines}

    assert collect_parsed_column(spark, lines, "is_valid") == expected
    single_line_files_df = create_df(
        spark,
        FEED_LINE_SCHEMA,
        [(index, line, line) for index, line in enumerate(lines)],
    )
    validation_results = feeds.validate_files(single_line_files_df).collect()
    assert {
        row.source_file: row.bad_lines == 0 for row in validation_results
    } == expected


def test_malformed_lines_are_quarantined_with_line_number_and_text(spark, tmp_path):
    lines_df = create_feed_lines_df(
        spark, ['{"name": "a"}', " ", '{"name": "cut', '{"name": "b"}']
    )

    cards_df = parse_and_quarantine_lines(lines_df, str(tmp_path))

    assert_rows_equal(
        cards_df.select("line_no", "is_valid", "name"),
        [(1, True, "a"), (3, False, None), (4, True, "b")],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/*/outcome=quarantined")
    assert_rows_equal(
        quarantine_df.select("source_file", "line_no", "json_text"),
        [("a.jsonl", 3, '{"name": "cut')],
    )
