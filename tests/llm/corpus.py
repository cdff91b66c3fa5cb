"""Helpers for building small test corpora. All texts, chats and PII in these tests are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key text_hash fingerprint component_id score grade features spans row doc term position "
    "start length ids content original payload prompt held_out judged kept count listed _lane"
).split()

_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def create_df(spark, schema: str, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns to expose name collisions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in struct_type.names
    }
    return (
        spark.createDataFrame(table, struct_type)
        .coalesce(partitions)
        .withColumns(extra_columns)
    )


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    return create_df(spark, "doc_id BIGINT, text STRING", rows, partitions)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(
    seed: int, n_words: int, vocabulary: int = 5000, stem: str = "w"
) -> str:
    return " ".join(
        f"{stem}{n}" for n in random.Random(seed).choices(range(vocabulary), k=n_words)
    )
