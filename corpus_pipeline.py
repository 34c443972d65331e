"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>

Each stage consumes the full output of the previous one, and all but the last preserve the input columns regardless
of their names. Null text is treated as empty, ids and sources are nullable, and empty input produces empty output.
See each stage's operator for how it handles ties, duplicate rows and long texts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm import exact_dedup, mixing, near_dedup, quality, queries
from channelscope.session import build_session
from channelscope.sources.store import StoredTable
from channelscope.sources.workspace import resolve_output_folder, staging_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Keep all documents if there are no training labels."""
    return quality.drop_poor_quality(
        docs, queries.fit_quality_rules(docs, sf_dir), queries.MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest document, breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to meet each source's word budget. Repeated documents keep their id."""
    mixed_df = mixing.apply_mix(docs, mixing.plan_mix(docs, queries.SOURCE_WEIGHTS))
    return (
        mixed_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates. Return one row per document chunk, with its token ids."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under the output directory and read by the next. Reusing the directory
    of an interrupted run resumes after its last completed stage, so use a new directory for new input.
    """
    output_path = resolve_output_folder(spark, output_dir)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        stage_table = StoredTable(spark, f"{output_path}/{name}")
        if not stage_table.exists():
            with staging_scope(spark):
                stage_table.replace(apply_stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to store the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
