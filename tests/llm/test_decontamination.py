"""Test the positional index against a brute-force sliding-window search, on synthetic texts."""

import hashlib
import re

from tests.llm.corpus import (
    ascii_lower,
    documents,
    create_df,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import LARGE_SCALE_CONF, recorded_plans, spark_settings
from voltledger.llm import queries, rows
from voltledger.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    find_contamination,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def expected_contamination(docs, items, ngram_size=10):
    item_ids_by_ngram = {}
    for item_id, text in items:
        for start in range(max(len(words(text)) - ngram_size + 1, bool(words(text)))):
            item_ids_by_ngram.setdefault(
                words(text)[start : start + ngram_size], set()
            ).add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        doc_words = words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if (ngram := doc_words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            matched_ids - {None}
        )


def search(spark, docs, items, **options):
    index = PositionalIndex.build(documents(spark, docs))
    return find_contamination(index, create_df(spark, ITEMS_SCHEMA, items), **options)


def test_finds_exact_matches_with_frequent_words_and_edge_case_rows(spark, monkeypatch):
    docs = [(n, generate_text(n, 60, vocabulary=4)) for n in range(40)]
    docs += [
        docs[0],
        (0, "Élan, ÉLAN_x"),
        (None, "w1 w1 w1 w1 w1 w1"),
        (50, None),
        (51, ""),
    ]
    docs += [(52, generate_text(52, 50_000, stem="v") + " Solo!"), (53, "élan")]
    items = [(n, generate_text(100 + n, 7, vocabulary=4)) for n in range(12)]
    items += [
        items[0],
        (20, items[1][1]),
        (21, "solo"),
        (22, None),
        (23, "?!"),
        (None, "Élan x"),
    ]
    items += [(24, "w1 w1 w1 w1 w1")]
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    with spark_settings(spark, LARGE_SCALE_CONF):
        actual = search(spark, docs, items, window_words=5, slop=1)
        actual = sort_rows(actual.select("doc_id", "n_words", "n_hit", "item_ids"))
    assert actual == sort_rows(expected_contamination(docs, items, 5))


def test_proximity_matches_allow_word_offsets_within_slop(spark):
    texts = ["a b c d", "a b x c d", "a b x x c d", "a b c", "d c b a"]
    actual = search(spark, enumerate(texts), [(9, "a b c d")], slop=1)
    assert sort_rows(actual.select("doc_id", "n_hit", "item_ids", "near_item_ids")) == [
        (0, 4, [9], []),
        (1, 0, [], [9]),
        (2, 0, [], []),
        (3, 0, [], []),
        (4, 0, [], []),
    ]


def test_saved_index_can_be_reopened(spark, tmp_path):
    PositionalIndex.build(
        documents(spark, [(4, "To be, or not to be")]), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    assert sort_rows(index.postings.filter("term = 'to'").select("position")) == [
        (0,),
        (4,),
    ]
    assert sort_rows(index.documents.select("doc_id", "n_words")) == [(4, 6)]


def test_drop_contaminated_distinguishes_rows_with_same_id(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, "also fine"), (2, None)]
    docs = documents(
        spark, [*clean_rows, (1, "the Secret answer"), (None, "secret answer")]
    )
    actual = drop_contaminated(
        docs, create_df(spark, ITEMS_SCHEMA, [(1, "secret answer")])
    )
    assert actual.columns == docs.columns
    assert sort_rows(actual.select("doc_id", "text")) == sort_rows(clean_rows)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a b")]).collect() == []
    assert sort_rows(search(spark, [(1, "a b")], []).drop("text_hash")) == [
        (1, 2, 0, [], [])
    ]


def test_query_matches_brute_force_without_python_udfs(spark, sample_tables):
    with recorded_plans(spark) as plans:
        actual = (
            queries.benchmark_contamination(spark, sample_tables)
            .drop("n_near_items")
            .collect()
        )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", "".join(plans))
    expected = []
    for doc_id, n_words, n_hit, item_ids in expected_contamination(
        read_table_rows(sample_tables, "documents", "doc_id", "text"),
        read_table_rows(sample_tables, "benchmark", "item_id", "text"),
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert sort_rows(actual) == sort_rows(expected)
    assert any(row.contaminated for row in actual)
