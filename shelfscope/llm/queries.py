"""Predefined corpus queries, each running one operator over a full table in a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame with a flat schema. Where the result
can be expressed in SQL, a DuckDB reference query follows it, and the tests compare the two.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from shelfscope.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    toxicity,
    url_filter,
    warc,
)
from shelfscope.scaling.rows import with_columns_once
from shelfscope.sources.constants import create_literal_df
from shelfscope.sources.scratch import new_scratch_dir
from shelfscope.sources.tables import read_table

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# The pages table has no capture timestamp, so use a fixed one to keep results reproducible.
CAPTURE_TIME = datetime(2025, 6, 9, tzinfo=UTC)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``."""
    rules = create_literal_df(
        spark, "host string, path string, verdict string", URL_RULES
    )
    return url_filter.evaluate_urls(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, l.host, l.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located l
LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, then read the records back and return their metadata."""
    archive_dir = new_scratch_dir(spark, "archive")
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_dir, CAPTURE_TIME)
    records = with_columns_once(
        warc.read_archive(spark, archive_dir), {"sha1": sha1("payload")}
    )
    record = col("record")
    return records.select(
        warc.header_field(record, "Page-ID").cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32(col("sha1")).alias("payload_digest"),
        warc.header_field(record, "WARC-Type").alias("record_type"),
        warc.header_field(record, "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH owned AS (
    SELECT page_id, coalesce(html, '') AS payload,
           nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, n, 5))::INT + 1]
           FOR n IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM owned
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality of each document, using ``source`` as its host."""
    results = quality.evaluate_quality(_read_documents(spark, data_dir))
    n_lines = size("removed_lines").cast("long")
    return results.withColumn("n_removed_lines", n_lines).drop("removed_lines")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each chunk with a checksum of its token ids."""
    chunks = packing.split_into_chunks(
        _read_documents(spark, data_dir), packing.resolve_tokenizer_path()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _format_spans(spans_column: str, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    formatted = transform(
        spans_column,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents, then label all of them."""
    documents = _read_documents(spark, data_dir)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    held_out = fold.eqNullSafe(2).alias("held_out")
    model = language.train_language_model(documents.filter(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id",
        held_out,
        "lang_pred",
        "score",
        _format_spans("spans", "lang").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's well-formed PII identifiers and list them with the discovered ones."""
    kinds = col("base_spans.kind")
    return personal_data.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            (size(kinds) - size(array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in personal_data.PII_KINDS
        ),
        sha2(_format_spans("base_spans", "kind"), 256).alias("base_sha256"),
        _format_spans("spans", "kind").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 75%.

    Documents are identified by id alone, so every row whose id equals its component id is ``kept``.
    """
    grouped = near_duplicates.group_near_duplicates(_read_documents(spark, data_dir))
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[n:n + 4], ' ') FOR n IN range(1, greatest(len(w) - 3, 2))])
               AS s
    FROM split WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
overlapping AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
),
links AS (
    SELECT a, b FROM overlapping JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their spans."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("matches").cast("long").alias("n_matches"),
        array_join("licenses", ",").alias("licenses"),
        array_max("matches.containment").alias("best_containment"),
        _format_spans("matches", "license").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS w FROM benchmark),
phrases AS (
    SELECT item, least(len(w), 13) AS width,
           unnest([array_to_string(w[n:n + 12], ' ') FOR n IN range(1, greatest(len(w) - 11, 2))])
               AS phrase
    FROM items WHERE len(w) > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(w) - width + 2)) AS place,
           unnest([array_to_string(w[n:n + width - 1], ' ') FOR n IN range(1, len(w) - width + 2)])
               AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM phrases) ON width <= len(w)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM passages JOIN phrases USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a severity model on the grades in ``labels.toxic`` and score every document."""
    documents = _read_documents(spark, data_dir)
    model = toxicity.train_severity_model(
        documents, read_table(spark, data_dir, "labels")
    )
    return toxicity.score_severity(documents, model).drop("probabilities")
