"""Test PII detection against a Python regex reference. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import documents, sort_rows, read_table_rows
from tests.support import recorded_plans
from voltledger.llm import pii, queries

FAKE_CARD = "4111 1111 1111 1111"
FAKE_PHONE = "+1 555 010 9999"
FAKE_IBAN = "DE89 3704 0044 0532 0130 00"


def digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match):
    doubled = (
        sum(divmod(d * 2, 10)) if i % 2 else d
        for i, d in enumerate(digits(match)[::-1])
    )
    return sum(doubled) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def expected_core_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def collect_pii_spans(spark, texts, **options):
    spans_by_id = dict(
        pii.find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_core_spans_match_regex_reference_on_fuzzed_text(spark):
    fragments = [
        *"a_.@-+() 019é😀\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0007",
        FAKE_CARD,
        FAKE_PHONE,
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(1500)
    ]
    texts += [None, "", "a@b.c_d@e.f", "9" * 30 + ".1.1.1", "1.2.3.4.5.6.7.8"]
    actual = collect_pii_spans(spark, texts, recognizers=pii.CORE_RECOGNIZERS)
    assert [[(s.kind, s.start, s.end) for s in spans] for spans in actual] == [
        expected_core_spans(text) for text in texts
    ]
    assert {span.kind for spans in actual for span in spans} == set(RULES)


def test_checksums_and_context_determine_matches_and_scores(spark):
    cases = {
        f"x {FAKE_CARD}": [("card", 70)],
        f"Visa {FAKE_CARD}": [("card", 95)],
        f"{FAKE_CARD} is the order": [("card", 50)],
        f"visa {'x' * 40} {FAKE_CARD}": [("card", 70)],
        "visa 4111 1111 1111 1112": [],
        f"{FAKE_IBAN} BIC": [("iban", 75)],
        "IBAN GB82WEST12345698765432": [("iban", 100)],
        "IBAN GB83WEST12345698765432": [],
        "SSN: 123-45-6789": [("ssn", 65)],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "routing 123456780": [("routing", 55)],
        "routing 123456781": [],
        "call (212) 555-0100": [("local_phone", 60)],
        "call +1 (212) 555-0100": [("phone", 95)],
        "lot 212-555-0100": [],
    }
    actual = collect_pii_spans(spark, list(cases))
    assert (
        dict(zip(cases, ([(s.kind, s.score) for s in spans] for spans in actual)))
        == cases
    )


def test_scans_entire_text_with_long_runs_or_many_spans(spark):
    runs = ["7" * 300_000, "a" * 300_000, "x@" + "b." * 100_000, "1-" * 100_000]
    *spans_per_run, repeated_spans = collect_pii_spans(
        spark, [f"{run}; z@y.io" for run in runs] + ["é a@b.c" * 20_000]
    )
    assert [spans[-1].start for spans in spans_per_run] == [
        len(run) + 2 for run in runs
    ]
    assert [span.start for span in repeated_spans] == list(range(2, 140_000, 7))


def test_masking_preserves_rows_and_columns_and_merges_overlapping_spans(spark):
    cases = [
        (1, "😀 a@b.co, 10.0.0.1\ufeff é", "😀 <EMAIL>, <IP>\ufeff é"),
        (1, "😀 a@b.co, 10.0.0.1\ufeff é", "😀 <EMAIL>, <IP>\ufeff é"),
        (2, "me@10.0.0.1.example.org!", "<EMAIL>!"),
        (None, FAKE_IBAN, "<IBAN>"),
        (3, "nothing in 2024", "nothing in 2024"),
        (4, None, None),
        (5, "", ""),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    masked_df = pii.mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert sort_rows(masked_df.select("doc_id", "text")) == sort_rows(
        case[::2] for case in cases
    )


@pytest.mark.parametrize("operator", [pii.find_personal_data, pii.mask_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_query_summarizes_core_spans_without_python_udfs_or_shuffle(
    spark, sample_tables
):
    with recorded_plans(spark) as plans:
        rows_by_id = {
            row.doc_id: row
            for row in queries.personal_data(spark, sample_tables).collect()
        }
    assert not re.search("Python|Arrow|Exchange", "".join(plans))
    for doc_id, text in read_table_rows(sample_tables, "documents", "doc_id", "text"):
        spans = expected_core_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(kind == span[0] for span in spans) for kind in RULES]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert rows_by_id[doc_id] == (doc_id, *counts, digest, serialized_spans)
