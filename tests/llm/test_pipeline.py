"""Test the five pipeline stages on a synthetic corpus with one injected case per stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_df, generate_text
from voltledger.llm.queries import TOKENIZER_FILE
from voltledger.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from voltledger.llm.tokens import read_tokenizer_definition
from voltledger.sources.scratch import materialize

QUESTION = generate_text(900, 12)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(40)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 150).upper().replace(" ", "!! ") for n in range(40, 60)
}
INJECTED_DOCS = {
    100: CLEAN_DOCS[3],
    101: f"{generate_text(101, 150)} {QUESTION}",
    102: f"{generate_text(102, 150)} someone@example.org",
    103: None,
    104: "",
    105: generate_text(105, 30_000),
    None: generate_text(106, 150),
}
ROWS = [
    (doc_id, text, "en", None, len(text) if text else None)
    for doc_id, text in [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (7, CLEAN_DOCS[7]),
    ]
]


def write_corpus(spark, folder, rows):
    labels = [(n, int(n in CLEAN_DOCS), 0) for n in range(0, 60, 2)]
    for table, table_rows in (
        (DOCUMENTS, rows),
        (LABELS, labels),
        (BENCHMARK, [(1, QUESTION)]),
    ):
        create_df(spark, table.schema, table_rows).write.parquet(
            str(folder / f"{table.name}.parquet")
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, ROWS)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids = [row[0] for row in ROWS]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        cleaning_stages, ([*LOW_QUALITY_DOCS, 103, 104], [100, 7], [101], [])
    ):
        docs_df = materialize(stage(spark, docs_df, folder), name)
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            expected_ids, key=str
        )

    expected_texts = {
        doc_id: (CLEAN_DOCS | INJECTED_DOCS)[doc_id] for doc_id in expected_ids
    }
    expected_texts[102] = expected_texts[102].replace("someone@example.org", "<EMAIL>")
    assert all(
        row.n_chars == len(expected_texts[row.doc_id]) for row in docs_df.collect()
    )
    packed_tokens = dict.fromkeys(expected_ids, b"")
    for chunk in pack(spark, docs_df, folder).orderBy("start").collect():
        packed_tokens[chunk.doc_id] += chunk.ids
    decode = Tokenizer.from_str(read_tokenizer_definition(TOKENIZER_FILE)).decode
    assert {
        key: decode(np.frombuffer(token_bytes, "<u4")[:-1])
        for key, token_bytes in packed_tokens.items()
    } == expected_texts


@pytest.mark.parametrize("rows, documents", [(ROWS, 43), ([], 0)], ids=["odd", "empty"])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows, documents):
    chunks_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert chunks_df.filter("start = 0").count() == documents
