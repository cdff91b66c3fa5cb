"""Detect and mask personal data (PII) using only Spark SQL.

A regular expression finds candidate spans, a validator (a checksum where the format has one)
confirms them, and nearby context words raise or lower their scores. Each row is processed
independently: there is no shuffle, and the work is linear in the length of the text.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    get,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from voltledger.llm.expressions import let, running_totals, total

# Scores are points out of 100.
MIN_SCORE = 50
CONTEXT_BOOST = 25
CONTEXT_PENALTY = 20
CONTEXT_CHARS = 40

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``pattern`` is a Java regex with no zero-length matches.

    A validated match has a base ``score``, which is raised if a ``support`` word occurs within
    ``CONTEXT_CHARS`` of it and lowered if a ``doubt`` word does. The context window ends at the
    next match of the same pattern.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: int
    support: Sequence[str] = ()
    doubt: Sequence[str] = ()


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _weighted_digit_sum(
    digits: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    return total(
        transform(split(digits, ""), lambda digit, i: weight_fn(digit.cast("int"), i))
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        doubled = when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return when(index_from_right % 2 == 1, doubled).otherwise(digit)

    return let(
        reverse(_extract_digits(match)),
        lambda digits: F.length(digits).between(12, 19)
        & (_weighted_digit_sum(digits, apply_luhn_weight) % 10 == 0),
    )


def is_iban(match: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end and expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def is_routing_number(match: Column) -> Column:
    """Validate the 3-7-1 checksum of a US bank routing number."""
    return (
        _weighted_digit_sum(match, lambda digit, i: digit * lit([3, 7, 1])[i % 3]) % 10
        == 0
    )


def is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that the match is outside the SSN ranges that are never issued."""
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
_PHONE_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")
_SERIAL_WORDS = ("invoice", "isbn", "order", "serial", "sku", "tracking")

# These reach MIN_SCORE in any context. Repeated groups are possessive, since Java would recurse
# once per repetition, and the look-behinds keep a long run from being tried at every character.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        75,
        support=("contact", "email", "mail", "mailto", "write"),
        doubt=("git", "scp", "ssh"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_ip_address,
        70,
        support=("address", "client", "host", "ip", "server"),
        doubt=("build", "release", "section", "version"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        70,
        support=("amex", "card", "credit", "cvv", "debit", "mastercard", "visa"),
        doubt=_SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        70,
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
)
# Except for IBAN, the added patterns are prone to false positives and need a supporting word.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z][A-Z][0-9])\b(?:{_IBAN_PATTERN})\b",
        is_iban,
        75,
        support=("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        40,
        support=("social security", "ssn", "taxpayer"),
        doubt=_SERIAL_WORDS,
    ),
    Recognizer(
        "routing",
        r"[0-9](?<![\w-][0-9])[0-9]{8}(?![\w-])",
        is_routing_number,
        30,
        support=("aba", "routing", "transit"),
        doubt=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(2-9])(?<![\w+-]|\+1 )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        None,
        35,
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each (``doc_id``, ``text``) row, including duplicates.

    A null or empty text has no spans, and long texts are not truncated.
    Empty input gives empty output, and extra columns are ignored.
    """
    return docs.select(
        "doc_id", find_pii_spans(col("text"), recognizers, min_score).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like <EMAIL>, keeping all rows and columns.

    Overlapping spans are merged and use the tag of the first. A null text stays null.
    """
    text = col("text")
    return docs.withColumn(
        "text",
        let(
            find_pii_spans(text, recognizers, min_score),
            lambda spans: when(size(spans) > 0, _mask_spans(text, spans)).otherwise(
                text
            ),
        ),
    )


def find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: int
) -> Column:
    """Return an array of (``start``, ``end``, ``kind``, ``score``), sorted by start and recognizer.

    Offsets are zero-based code points, with an exclusive end. Each recognizer takes its leftmost
    non-overlapping matches, and rejected matches are not rescanned. Different kinds may overlap.
    """
    text = coalesce(text, lit(""))
    candidates = concat(
        *(
            _find_match_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    return transform(accepted, lambda span: span.dropFields("rank"))


def _find_match_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one span per match, with null for matches that fail validation.

    Spark does not expose match offsets, so they are computed from cumulative gap and match lengths.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            return when(
                recognizer.confirm(match) if recognizer.confirm else lit(True),
                struct(
                    (ends[i] - F.length(match)).alias("start"),
                    lit(rank).alias("rank"),
                    ends[i].alias("end"),
                    lit(recognizer.kind).alias("kind"),
                    _score(recognizer, gaps[i], gaps[i + 1]).alias("score"),
                ),
            )

        return transform(matches, build_span)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            running_totals(lengths), lambda ends: build_spans(matches, gaps, ends)
        )

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0),
        lambda matches: when(
            size(matches) > 0,
            let(
                split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        ).otherwise(array()),
    )


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = lit(CONTEXT_CHARS)
    context = concat_ws(" ", right(before, window_size), left(after, window_size))
    score = lit(recognizer.score)
    for words, points in (
        (recognizer.support, CONTEXT_BOOST),
        (recognizer.doubt, -CONTEXT_PENALTY),
    ):
        if words:
            has_context_word = context.rlike(
                rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b"
            )
            score += when(has_context_word, points).otherwise(0)
    return score


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, merging overlaps.

    With starts and ends sorted independently, text from an end to the next start is in no span.
    """

    def build_masked_text(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing needs no scan. The decoder drops one byte order mark.
            part = substring(utf32, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def mask_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(ends, i - 1), lit(0))
            tag = format_string("<%S>", span["kind"])
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(element_at(ends, -1), F.length(text))
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            sort_array(spans["end"]), lambda ends: build_masked_text(utf32, ends)
        ),
    )
