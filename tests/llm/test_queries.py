"""Tests for the corpus queries and pipeline on sample, synthetic edge-case and empty tables."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import inline, lit
from tokenizers import Tokenizer

import corpus_pipeline
from shelfscope.llm import queries
from shelfscope.llm.__main__ import main
from shelfscope.llm.packing import resolve_tokenizer_path
from shelfscope.queries.index import get_reference_sql
from shelfscope.sources.snapshots import read_snapshot
from shelfscope.sources.tables import read_table
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_text
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    create_df,
    get_physical_plan,
    stop,
    read_table_rows,
)

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
PAGE_QUERIES = [queries.url_verdicts, queries.archived_pages]
DOCUMENT_QUERIES = [
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.document_languages,
    queries.personal_data_spans,
    queries.near_duplicate_groups,
    queries.license_notices,
    queries.benchmark_overlap,
    queries.toxicity_scores,
]
JVM_ONLY_QUERIES = [
    *PAGE_QUERIES,
    queries.personal_data_spans,
    queries.benchmark_overlap,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key document key host path kept spans words lines edited matches candidates size count "
    "n_words n_hit removed_lines contaminated payload address grade held_out node _salt"
).split()


def _write(spark, data_dir, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        df = create_df(spark, schema, tables.get(name, []))
        conflicting_df = df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
        pq.write_table(conflicting_df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(19)
    duplicate_doc = (1, generate_text(rng, 60), "en", "a", 5)
    duplicate_page = (1, "http://a.net/", "<p>")
    tables = {
        "documents": [
            duplicate_doc,
            duplicate_doc,
            (1, generate_text(rng, 60), None, None, None),
            (None, generate_text(rng, 60), "de", "a", 0),
            (None, None, None, None, None),
            (2, "", "", "", 0),
            (3, generate_text(rng, 100_000), "en", "a", 1),
        ],
        "pages": [duplicate_page, duplicate_page, (None, None, None), (2, "", "")],
        "benchmark": [(None, None), (1, ""), (1, "absent")],
        "labels": [
            (1, None, 1),
            (1, 1, 0),
            (2, 1, 0),
            (3, 1, None),
            (None, None, None),
        ],
    }
    return _write(spark, tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="module")
def nothing_dir(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("nothing"), {})


@pytest.mark.parametrize(
    "query",
    [query for query in PAGE_QUERIES + DOCUMENT_QUERIES if get_reference_sql(query)],
)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_data_dir("sf0.01")
    assert (
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
        > 0
    )


@pytest.mark.parametrize("query", PAGE_QUERIES + DOCUMENT_QUERIES)
def test_query_preserves_edge_case_rows_and_avoids_expensive_operators(
    spark, odd_dir, stored_plans, query
):
    table, key = (
        ("pages", "page_id") if query in PAGE_QUERIES else ("documents", "doc_id")
    )
    result_df = query(spark, odd_dir)

    key_counts = Counter(
        row[key] for row in result_df.collect() if not row.asDict().get("start")
    )

    assert key_counts == Counter(row[key] for row in read_table_rows(odd_dir, table))
    plans = get_physical_plan(result_df) + "".join(stored_plans)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plans)
    assert query not in JVM_ONLY_QUERIES or not re.search("Python|Pandas|Arrow", plans)


@pytest.mark.parametrize(
    "query", [*PAGE_QUERIES, *DOCUMENT_QUERIES, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, nothing_dir, query):
    assert query(spark, nothing_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("quality_rules", 5),
        ("near_duplicates", 6),
        ("decontamination", 7),
        ("personal_data", 7),
    ],
)
def test_stages_pass_through_edge_case_rows_and_conflicting_columns(
    spark, odd_dir, name, rows
):
    documents_df = read_table(spark, odd_dir, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, odd_dir)
    output_rows = result_df.collect()
    assert result_df.dtypes == documents_df.dtypes
    assert len(output_rows) == rows and set(output_rows) <= set(documents_df.collect())


def test_cli_writes_report(spark, odd_dir, tmp_path):
    main(["license_notices", odd_dir, f"{tmp_path}/report"])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert_rows_equal(report_df, queries.license_notices(spark, odd_dir).collect())


def test_chunk_checksums_match_tokenizer_output(spark):
    data_dir = get_data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    tokens_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for row in read_table_rows(data_dir, "documents")
    }
    chunks = queries.packed_pieces(spark, data_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        expected_ids = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
        )
        assert chunk.ids_crc32 == zlib.crc32(expected_ids)


def test_duplicates_with_doc_id_equal_to_component_id_are_all_marked_kept(
    spark, tmp_path
):
    texts = [(4, "a b"), (4, "A B"), (9, "a  b"), (None, "a b"), (None, "c")]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    clusters_df = queries.near_duplicate_groups(
        spark, _write(spark, tmp_path, {"documents": rows})
    )
    assert_rows_equal(
        clusters_df.select("doc_id", "component_id", "kept"),
        [
            (4, 4, True),
            (4, 4, True),
            (9, 4, False),
            (None, 4, False),
            (None, None, True),
        ],
    )


def test_language_accuracy_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.95
    )


def test_packed_sequences_reflect_all_pipeline_stages(spark, tmp_path):
    rng = random.Random(20)
    clean_texts = [generate_text(rng, 200) for _ in range(14)]
    question = generate_text(rng, 20)
    texts = [f"{text}\nHome | Contact" for text in clean_texts[:12]]
    texts += ["too short", clean_texts[0], f"{clean_texts[1]} edited"]
    texts += [
        f"{clean_texts[12]} {question}",
        f"{clean_texts[13]} someone@mail.example",
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    data_dir = _write(
        spark, tmp_path, {"documents": rows, "benchmark": [(1, question)]}
    )

    tokens_by_doc = defaultdict(list)
    for sequence in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        for chunk in sequence.boundaries:
            tokens_by_doc[chunk.doc_id] += sequence.input_ids[chunk.offset :][
                : chunk.length
            ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded_texts == dict(enumerate(clean_texts[:12])) | {
        16: f"{clean_texts[13]} [EMAIL]"
    }


def test_interrupted_job_resumes_after_last_completed_stage(
    spark, odd_dir, nothing_dir, tmp_path, monkeypatch
):
    first_stage, *_, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, ("packing", stop)])
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.publish(spark, odd_dir, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("quality_rules", stop), last_stage]
    )
    row_counts = corpus_pipeline.publish(spark, odd_dir, str(tmp_path))

    sequences_df = read_snapshot(spark, f"{tmp_path}/packing")
    assert row_counts == {"quality_rules": 5, "packing": sequences_df.count()}
    assert sequences_df.select(inline("boundaries")).filter("start = 0").count() == 5
    with pytest.raises(ValueError, match="another data folder"):
        corpus_pipeline.publish(spark, nothing_dir, str(tmp_path))
