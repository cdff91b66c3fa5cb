"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from voltledger.operators.sizing import repartition_if_small
from voltledger.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "BIGINT",
        "text": "STRING",
        "lang": "STRING",
        "source": "STRING",
        "n_chars": "BIGINT",
    },
)
LABELS = InputTable("labels", {"doc_id": "BIGINT", "quality": "INT", "toxic": "INT"})
BENCHMARK = InputTable("benchmark", {"item_id": "BIGINT", "text": "STRING"})
PAGES = InputTable("pages", {"page_id": "BIGINT", "url": "STRING", "html": "STRING"})
EMBEDDINGS = InputTable(
    "embeddings", {"vec_id": "BIGINT", "embedding": "ARRAY<FLOAT>", "label": "INT"}
)
CONVERSATIONS = InputTable(
    "conversations",
    {"conv_id": "BIGINT", "turn": "BIGINT", "role": "STRING", "text": "STRING"},
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table with at least one partition per core."""
    return repartition_if_small(DOCUMENTS.read(spark, folder), "doc_id")
