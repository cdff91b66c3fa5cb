"""Queries that run each operator, with its production settings, on a full table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from voltledger.functions.columns import aliased_exprs
from voltledger.llm import chat, embeddings, language_model, packing, pii, simhash, warc
from voltledger.llm.decontamination import PositionalIndex, find_contamination
from voltledger.llm.licenses import LicenseClassifier, build_training_paragraphs
from voltledger.llm.quality import CLEAN, QualityClassifier, grades_from_flags
from voltledger.llm.tables import (
    BENCHMARK,
    CONVERSATIONS,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    read_documents,
)
from voltledger.llm.tokens import read_tokenizer_definition
from voltledger.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
# Every token of a plain document counts toward the loss, and documents may be split to fill gaps.
DOCUMENT_LIMITS = packing.SequenceLimits(
    tokens=1024, segments=32, loss_tokens=1024, max_gap=16
)


def archived_pages(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    output_folder = output_folder or new_scratch_path(spark, "archives")
    warc.write_archives(PAGES.read(spark, folder), output_folder)
    records = warc.read_archives(spark, output_folder).selectExpr(
        "record_id",
        "record_type",
        "map_filter(fields, (name, value) -> name = 'warc-refers-to') AS fields",
        f"bigint(fields['{warc.PAGE_ID_FIELD}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "segments",
        "problem",
    )
    resolved = warc.resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    )
    payload_exprs = {
        column: f"if(record_type = 'revisit', original.{column}, {column})"
        for column in ("payload_bytes", "payload_digest")
    }
    return resolved.select(
        "page_id",
        *aliased_exprs(**payload_exprs),
        "record_type",
        *aliased_exprs(refers_to="original.page_id"),
        "segments",
        "problem",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on a 90% split."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return language_model.score_texts(read_documents(spark, folder), held_out)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license families declared in each document's paragraphs."""
    docs = read_documents(spark, folder)
    return LicenseClassifier.train(build_training_paragraphs(docs)).scan(docs)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and count additional near matches."""
    index = PositionalIndex.build(read_documents(spark, folder))
    return find_contamination(index, BENCHMARK.read(spark, folder), slop=1).select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_exprs(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(sort_array(item_ids::ARRAY<STRING>), ','), 256)",
            contaminated="n_hit > 0",
            n_near_items="bigint(size(near_item_ids))",
        ),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(DOCUMENTS.read(spark, folder)).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Pack plain documents and return each segment with its token ids and their checksum."""
    tokenizer = read_tokenizer_definition(TOKENIZER_FILE, tokenizer_folder)
    return packing.pack_examples(docs, tokenizer, END_ID, DOCUMENT_LIMITS).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's neighbors at cosine similarity >= 0.9, and its connected component."""
    return embeddings.find_similar_vectors(EMBEDDINGS.read(spark, folder))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return simhash.find_near_duplicates(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping any that is a prefix of another."""
    return chat.format_conversations(CONVERSATIONS.read(spark, folder))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected quality grade and whether it is likely to be clean."""
    docs = read_documents(spark, folder)
    ratings = grades_from_flags(LABELS.read(spark, folder))
    return QualityClassifier.train(docs, ratings).grade(docs, CLEAN)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the core PII kinds."""
    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(texts, ",")

    return pii.find_personal_data(DOCUMENTS.read(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
