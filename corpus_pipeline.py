"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage
consumes the full output of the previous one. Its result is materialized in the shared checkpoint
directory, so losing an executor never forces an earlier stage to be recomputed.

All stages accept null ids and texts, texts of any length, duplicate rows and empty tables. Every
stage except the last preserves its input columns, including any extra ones.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from voltledger.llm.decontamination import drop_contaminated
from voltledger.llm.pii import mask_personal_data
from voltledger.llm.quality import CLEAN, QualityClassifier, grades_from_flags
from voltledger.llm.queries import pack_documents
from voltledger.llm.simhash import drop_near_duplicates
from voltledger.llm.tables import BENCHMARK, LABELS, read_documents
from voltledger.session import get_spark_session
from voltledger.sources.scratch import materialize, temporary_scratch


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or offensive, and those with null or blank text."""
    ratings = grades_from_flags(LABELS.read(spark, sf_dir))
    return QualityClassifier.train(docs, ratings).select(docs, CLEAN)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicate or empty texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null texts stay null."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed segment, with its token ids. Null text yields only the EOS id."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_clean),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed segments of the documents that pass them."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and pack a corpus.")
    parser.add_argument("tables", help="folder of input tables")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    args = parser.parse_args()
    spark = get_spark_session()
    with temporary_scratch(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
