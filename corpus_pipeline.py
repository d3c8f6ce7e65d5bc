"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written to the shared
directory as Parquet and read back, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.llm.decontamination import drop_contaminated
from rooftree.llm.personal_data import mask_personal_data
from rooftree.llm.quality import drop_low_quality_documents
from rooftree.llm.queries import pack_documents
from rooftree.llm.similarity import drop_near_duplicates
from rooftree.session import repartition_small_scan, written
from rooftree.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return drop_low_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text yields only an EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Extra columns of any name are preserved until packing. Empty input produces empty output.
    """
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"), "doc_id")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
