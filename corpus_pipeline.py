"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
)
from shelfscope.session import build_session
from shelfscope.sources import folders, snapshots
from shelfscope.sources.scratch import work_tables
from shelfscope.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with placeholders."""
    return personal_data.redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, recording the document boundaries in each."""
    return packing.assemble_sequences(
        packing.split_into_chunks(docs, packing.resolve_tokenizer_path())
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences.

    Each stage's output is materialized as Parquet in the shared scratch directory, so losing an
    executor only requires recomputing part of one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, pack) = STAGES
    with work_tables(spark) as materialize:
        for _, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        # Packing materializes its own tokens, so the result does not depend on these work tables.
        return pack(spark, docs, sf_dir)


def publish(spark: SparkSession, data_dir: str, output: str) -> dict[str, int]:
    """Write one table per stage under ``output`` and return the row counts by stage name.

    Completed stages are skipped, so rerunning an interrupted job resumes it. An output directory
    is therefore tied to one immutable data directory, and any other is rejected.
    """
    origin = {"data_dir": folders.qualify_path(spark, data_dir)}
    metadata_path = f"{output}/origin.json"
    docs = read_table(spark, data_dir, "documents")
    row_counts = {}
    if not folders.exists(spark, metadata_path):
        folders.write_json_metadata(spark, metadata_path, origin)
    elif folders.read_json_metadata(spark, metadata_path) != origin:
        raise ValueError(f"{output} holds the results of another data folder")
    for name, transform in STAGES:
        table_path = f"{output}/{name}"
        if snapshots.get_current_version(spark, table_path) is None:
            snapshots.replace_table(transform(spark, docs, data_dir), table_path)
        docs = snapshots.read_snapshot(spark, table_path)
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    """Publish all stages for a data directory and print each one's row count and Parquet path."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences"
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables; give it again to resume"
    )
    args = parser.parse_args()
    spark = build_session()
    for name, row_count in publish(spark, args.data_dir, args.output).items():
        print(
            name,
            row_count,
            snapshots.get_current_version(spark, f"{args.output}/{name}"),
            sep="\t",
        )


if __name__ == "__main__":
    main()
