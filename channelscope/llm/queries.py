"""Queries that apply the corpus operators to the tables in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelscope.llm import (
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    packing,
    quality,
    sharding,
    top_k,
    warc,
)
from channelscope.llm.columns import utf8_bytes
from channelscope.llm.token_counts import load_unigram_vocabulary, with_token_counts
from channelscope.llm.tokenizing import (
    Encoding,
    resolve_vocabulary_path,
    with_token_ids,
)
from channelscope.operators.sizing import ensure_min_parallelism
from channelscope.sources.tables import conform_to_schema, table_path
from channelscope.sources.workspace import resolve_output_folder, stage

# The columns that the queries rely on.
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality long",
    "embeddings": "vec_id long",
    "pages": "page_id long, url string, html string",
}

HOLDOUT_FOLDS = 5
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = mixing.repeating_weights(1, 2, 3)
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=4_096, segments=128, max_padding=16)
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)),
        StructType.fromDDL(TABLE_SCHEMAS[name]),
        name,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _text_bytes() -> Column:
    return F.octet_length(utf8_bytes("text")).cast("long")


def is_held_out() -> Column:
    """Flag the 20% of documents held out from classifier training. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_FOLDS
    ).eqNullSafe(0)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document to a shard, balancing shards by bytes and co-locating identical texts."""
    size = _text_bytes() + 16
    sharded = sharding.assign_shards(
        _read_documents(spark, data_dir), shards, F.xxhash64(utf8_bytes("text")), size
    )
    return sharded.select(
        "doc_id",
        size.alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a classifier fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    classifier = language_id.fit_language_classifier(docs.filter(~is_held_out()))
    predictions = language_id.with_language(
        ensure_min_parallelism(docs, "doc_id"), classifier
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top k other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", top_k.quantize(F.col("embedding"), 64))
    neighbors = top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )
    return neighbors.withColumnRenamed("candidate_id", "vec_id")


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert a 160-bit hex digest to RFC 4648 Base32, 40 bits at a time."""
    groups = F.regexp_extract_all(hex_digest, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files under ``archives``, read them back, and return each page's payload metadata."""
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/archives"
    index = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": _hex_to_base32(F.sha1("payload")),
    }
    records = stage(
        warc.read_records(index, archive_dir)
        .withColumns(payload_cols)
        .drop("payload", "url")
    )
    return warc.with_response(records, "page_id", *payload_cols).selectExpr(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, NULL) AS refers_to",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes, pre-tokens and unigram tokens of every document."""
    vocabulary = load_unigram_vocabulary(
        resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    token_counts = with_token_counts(
        ensure_min_parallelism(_read_documents(spark, data_dir), "doc_id"), vocabulary
    )
    return token_counts.select(
        "doc_id", _text_bytes().alias("n_bytes"), "n_pretokens", "n_tokens"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the one to keep: the longest, then the first."""
    duplicates = exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir))
    return duplicates.selectExpr(
        "id AS doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    clusters = near_dedup.find_near_duplicates(
        ensure_min_parallelism(_read_documents(spark, data_dir), "doc_id")
    )
    return clusters.selectExpr("id AS doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document adds to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    plan = mixing.plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source"
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``token_ids`` and their checksum."""
    encoding = Encoding(
        resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT,
        word_level=True,
    )
    return packing.pack_examples(
        with_token_ids(docs, encoding), SEQUENCE_LIMITS
    ).selectExpr(
        "id AS doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    return pack_documents(
        ensure_min_parallelism(_read_documents(spark, data_dir), "doc_id"),
        tokenizer_dir,
    ).drop("token_ids")


def fit_quality_rules(docs: DataFrame, data_dir: str) -> quality.RuleEnsemble:
    """Fit the quality classifier on the training split of ``docs``, using the labels in ``data_dir``."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_rule_ensemble(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with rules fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    scored = quality.with_quality_score(
        ensure_min_parallelism(docs, "doc_id"), fit_quality_rules(docs, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
