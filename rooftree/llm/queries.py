"""Queries that run each operator on a full table in a source directory with production settings."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.numbers import flag
from rooftree.llm.columns import text_or_empty
from rooftree.llm.decontamination import find_benchmark_items
from rooftree.llm.language_model import score_documents
from rooftree.llm.packing import pack_pieces
from rooftree.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from rooftree.llm.quality import evaluate_quality
from rooftree.llm.sharding import assign_shards
from rooftree.llm.similarity import Similarity, cluster_near_duplicates
from rooftree.llm.tables import select_texts
from rooftree.llm.tokens import tokenize_into_pieces
from rooftree.llm.toxicity import score_toxicity, train_toxicity_model
from rooftree.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from rooftree.llm.web_archives import read_packages, resolve_revisits, write_packages
from rooftree.operators.joins import Lookup
from rooftree.session import new_scratch_path, repartition_small_scan
from rooftree.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096
TOXICITY_THRESHOLD = 0.7
NEAR_DUPLICATE_SIMILARITY = Similarity(width=4, percent=85)
N_SHARDS = 24

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document's quality metrics against its language and source group."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    outliers = F.array_join("outliers", ",").alias("outliers")
    evaluated = evaluate_quality(_read_documents(spark, source))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", outliers)


def benchmark_matches(spark: SparkSession, source: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of an item."""
    return find_benchmark_items(
        _read_documents(spark, source), read_table(spark, source, "benchmark")
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack the pieces into training sequences."""
    return pack_documents(_read_documents(spark, source), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return packed pieces with token id checksums. ``tokenizers`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_ID, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a language model trained on six of seven folds."""
    return score_documents(_read_documents(spark, source), held_out=_in_fold(2, of=7))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    return apply_url_rules(
        read_table(spark, source, "pages"), create_rule_table(spark, URL_RULES)
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive all pages in ZIP packages, then read them back and summarise each record."""
    pages = repartition_small_scan(read_table(spark, source, "pages"), "page_id")
    packages = write_packages(
        pages, target or new_scratch_path(spark), datetime.now(UTC)
    )
    n_bytes = F.length("payload").cast("bigint")
    payload_cols = {"payload_bytes": n_bytes, "payload_digest": F.sha1("payload")}
    records = read_packages(packages).withColumns(payload_cols).drop("payload", "url")
    return resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        *(
            F.coalesce(F.col("original")[name], name).alias(name)
            for name in payload_cols
        ),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents for toxicity, training on the positive labels in two of three folds."""
    held_out = _in_fold(1, of=3)
    is_toxic = F.col("toxic") == 1
    docs = select_texts(_read_documents(spark, source))
    labels = read_table(spark, source, "labels").where(~held_out)
    (prior,) = labels.agg(F.avg(is_toxic.cast("int"))).first()
    positives = Lookup(
        labels.where(is_toxic).select("doc_id").dropna(), ["doc_id"]
    ).matching(docs)
    model = train_toxicity_model(positives, docs.where(~held_out), prior or 0.0)
    predicted = flag(F.col("score") >= TOXICITY_THRESHOLD).alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Count and list the PII spans in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    high_confidence_kinds = [
        recognizer.name for recognizer in HIGH_CONFIDENCE_RECOGNIZERS
    ]
    return find_personal_data(_read_documents(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def jaccard_classes(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return cluster_near_duplicates(
        _read_documents(spark, source), NEAR_DUPLICATE_SIMILARITY
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to shards of similar byte size, keeping identical texts together."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    return assign_shards(
        read_table(spark, source, "documents"), N_SHARDS, [checksum]
    ).select(
        "doc_id",
        "size",
        "carried.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, source, "documents"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
