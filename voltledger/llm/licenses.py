"""Detect licence notices with a trained paragraph classifier, without Python on the executors.

A multinomial logistic regression on binary unigram and bigram features assigns each paragraph to a
licence family or an unknown class. Its probabilities are calibrated on held-out paragraphs.
A prediction is confirmed only if the paragraph also contains most of a template of that family.

The model is small and sparse, so it is inlined into a single SQL expression. Every paragraph is
scored within its row, so the scan needs no shuffle.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from voltledger.errors import VoltledgerError
from voltledger.functions.columns import aliased_exprs
from voltledger.llm import license_texts
from voltledger.llm.expressions import let
from voltledger.llm.rows import bounded_sample
from voltledger.sources.scratch import materialize

UNKNOWN = "unknown"
# Matches every line break except after a wrapped line (50 to 120 characters, not ending a sentence).
PARAGRAPH_BREAK = r"\n(?<!(?:^|\n)[^\n]{49,119}[^\r\n.!?]\r?\n)"
MIN_SIMILARITY = 0.8

# Size limits for the training sample. They do not apply to scanning.
BACKGROUND_ROWS = 1500
BACKGROUND_CHARS = 2000
MAX_NGRAMS = 4096
# N-grams in more than this fraction of background paragraphs are too common to indicate a licence.
MAX_BACKGROUND_SHARE = 0.05
_MAX_STEPS = 1000
_LABELLED_TEXT_TYPE = "STRUCT<family: STRING, text: STRING>"
_TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_LOGIT_OFFSETS = tuple(step / 2 for step in range(-6, 7))

TEMPLATES = [
    (family, text)
    for texts in (license_texts.NAMES, license_texts.PASSAGES)
    for family in texts
    for text in texts[family]
]


def ngrams(text: Column) -> Column:
    """Return the lower-case word unigrams and bigrams of a text."""
    return let(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0),
        lambda words: concat(
            words,
            transform(
                F.slice(words, 2, size(words)),
                lambda word, i: concat(words[i], lit(" "), word),
            ),
        ),
    )


def build_training_paragraphs(
    docs: DataFrame, background_rows: int = BACKGROUND_ROWS
) -> DataFrame:
    """Build synthetic training rows (``text``, ``family``) for an unlabelled corpus.

    Notices are generated from public licence wording, both standalone and embedded in corpus text.
    The unknown class contains hard negatives and one paragraph from each of up to ``background_rows``
    documents, excluding paragraphs that match a template or are longer than ``BACKGROUND_CHARS``.
    """
    notices = [
        (family, form.format(name))
        for family, names in (
            license_texts.NAMES | {UNKNOWN: license_texts.OTHER_NAMES}
        ).items()
        for name, form in itertools.product(names, license_texts.NOTICE_FORMS)
    ]
    sentences = license_texts.PASSAGES | {UNKNOWN: license_texts.OTHER_SENTENCES}
    notices += [
        (family, form.format(text))
        for family, texts in sentences.items()
        for text, form in itertools.product(texts, license_texts.PASSAGE_FORMS)
    ]
    background = _sample_background_paragraphs(docs, background_rows)
    contexts = itertools.cycle(background or [""])
    embedded = [
        (family, f"{next(contexts)} {text} {next(contexts)}")
        for family, text in notices
    ]
    rows = [*notices, *embedded, *((UNKNOWN, text) for text in ["", *background])]
    # A literal keeps the rows in the JVM; a list would be sent through Python workers.
    rows_array = _nested_literal(
        [{"family": f, "text": t} for f, t in rows], f"ARRAY<{_LABELLED_TEXT_TYPE}>"
    )
    return docs.sparkSession.range(0, 1, 1, 1).select(inline(rows_array))


@dataclass(frozen=True)
class LicenseClassifier:
    """Paragraph classifier with per-family ``weights`` and ``intercepts``; index 0 is unknown."""

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]

    @classmethod
    def train(
        cls, paragraphs: DataFrame, max_ngrams: int = MAX_NGRAMS
    ) -> LicenseClassifier:
        """Fit on 80% of the (``text``, ``family``) rows and calibrate on the held-out 20%.

        A null family is treated as unknown and a null text as empty. The vocabulary size is capped
        at ``max_ngrams``.
        """
        text = coalesce("text", lit(""))
        examples = materialize(
            paragraphs.select(
                coalesce("family", lit(UNKNOWN)).alias("family"),
                array_distinct(ngrams(text)).alias("ngrams"),
                (xxhash64(text) % 5 == 0).alias("held_out"),
            ),
            "licence-examples",
        )
        seen_families = {
            family for (family,) in examples.select("family").distinct().collect()
        }
        families = [UNKNOWN, *sorted(seen_families - {UNKNOWN})]
        if not (vocabulary := _select_discriminative_ngrams(examples, max_ngrams)):
            return cls([UNKNOWN], {}, [0.0])
        label = array_position(lit(families), col("family")) - 1
        examples = examples.withColumn("label", label.cast("int"))
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "ngrams", "features"
        )
        lr_model = LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            tol=1e-4,
            maxIter=_MAX_STEPS,
        ).fit(
            vectorizer.transform(examples.filter("NOT held_out")).withMetadata(
                "label", {"ml_attr": {"type": "nominal", "num_vals": len(families)}}
            )
        )
        if lr_model.summary.totalIterations >= _MAX_STEPS:
            raise VoltledgerError(
                f"the regression has not converged after {_MAX_STEPS} steps"
            )
        weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
        model = cls(families, weights, lr_model.interceptVector.toArray().tolist())
        return model._calibrated(examples.filter("held_out"))

    def scan(
        self,
        docs: DataFrame,
        templates: list[tuple[str, str]] = TEMPLATES,
        min_similarity: float = MIN_SIMILARITY,
        paragraph_break: str = PARAGRAPH_BREAK,
    ) -> DataFrame:
        """Classify every paragraph of each (``doc_id``, ``text``) row, including duplicate rows.

        Wrapped lines form one paragraph, so detection does not depend on where a notice wraps.
        ``findings`` lists the paragraphs predicted as a licence family: ``paragraph`` (zero-based),
        ``family``, ``probability``, ``unknown_probability``, ``similarity`` (the highest n-gram
        containment of any of the family's ``templates`` in the paragraph) and ``confirmed``. Each
        row also has ``doc_id``, ``n_paragraphs``, the confirmed ``families``, and ``license``: the
        most probable confirmed family (ties go to the later paragraph), or "unknown". A null or
        empty text is one empty paragraph, and long texts are not truncated. Empty input gives empty
        output, and extra columns are ignored.
        """
        paragraphs = split(coalesce("text", lit("")), paragraph_break)

        def classify_paragraph(paragraph: Column, index: Column) -> Column:
            return let(
                ngrams(paragraph),
                lambda terms: self._if_licensed(
                    terms,
                    lambda family, probs: let(
                        template_similarity(terms, templates, family),
                        lambda similarity: struct(
                            index.alias("paragraph"),
                            family.alias("family"),
                            array_max(probs).alias("probability"),
                            probs[0].alias("unknown_probability"),
                            similarity.alias("similarity"),
                            (similarity >= min_similarity).alias("confirmed"),
                        ),
                    ),
                ),
            )

        # The explode keeps Spark from inlining the expression into each column that uses it.
        scanned = docs.select(
            "doc_id",
            explode(array(transform(paragraphs, classify_paragraph))).alias("judged"),
        )
        confirmed = "filter(judged, one -> one.confirmed)"
        candidates = f"transform({confirmed}, one -> (one.probability, one.paragraph, one.family))"
        return scanned.select(
            "doc_id",
            *aliased_exprs(
                n_paragraphs="bigint(size(judged))",
                license=f"coalesce(array_max({candidates}).family, '{UNKNOWN}')",
                families=f"sort_array(array_distinct({confirmed}.family))",
                findings="array_compact(judged)",
            ),
        )

    def logits(self, terms: Column) -> Column:
        """Compute the logit of each family for an array of n-grams."""
        weights = _nested_literal(self.weights, "MAP<STRING, ARRAY<DOUBLE>>")
        return aggregate(
            array_distinct(F.filter(terms, lambda ngram: ngram.isin(*self.weights))),
            _nested_literal(self.intercepts, "ARRAY<DOUBLE>"),
            lambda acc, ngram: zip_with(acc, weights[ngram], lambda x, y: x + y),
        )

    def _if_licensed(
        self, terms: Column, on_match: Callable[[Column, Column], Column]
    ) -> Column:
        """Return ``on_match(family, probabilities)``, or null if the predicted class is unknown."""

        def predict(logits: Column) -> Column:
            argmax = array_position(logits, array_max(logits)).cast("int")
            family = element_at(lit(self.families), argmax)
            return when(
                argmax > 1, let(_softmax(logits), lambda probs: on_match(family, probs))
            )

        return let(self.logits(terms), predict)

    def _calibrated(self, held_out: DataFrame) -> LicenseClassifier:
        """Return a copy using the temperature and unknown-class shift that minimize log loss."""
        trials = (
            held_out.select(
                "label", explode(array(self.logits(col("ngrams")))).alias("raw")
            )
            .withColumn("temperature", explode(lit(list(_TEMPERATURES))))
            .withColumn("shift", explode(lit(list(_UNKNOWN_LOGIT_OFFSETS))))
        )
        adjusted = expr(
            "transform(raw, (logit, i) -> logit / temperature + if(i = 0, shift, 0))"
        )
        loss = -log(let(adjusted, _softmax)[col("label")] + 1e-12)
        losses = trials.groupBy("temperature", "shift").agg(F.sum(loss).alias("loss"))
        temperature, shift, _ = losses.orderBy(
            "loss", "temperature", "shift"
        ).first() or (1, 0, 0)
        intercepts = np.divide(self.intercepts, temperature)
        intercepts[0] += shift
        weights = {
            key: np.divide(row, temperature).tolist()
            for key, row in self.weights.items()
        }
        return replace(self, weights=weights, intercepts=intercepts.tolist())


def template_similarity(
    terms: Column, templates: list[tuple[str, str]], family: Column | None = None
) -> Column:
    """Return the highest fraction of any template's n-grams that appear in ``terms``.

    If ``family`` is given, only that family's templates are compared.
    """
    candidates = _nested_literal(
        [{"family": f, "text": t} for f, t in templates],
        f"ARRAY<{_LABELLED_TEXT_TYPE}>",
    )
    if family is not None:
        candidates = F.filter(candidates, lambda template: template["family"] == family)
    similarities = transform(
        candidates,
        lambda template: let(
            array_distinct(ngrams(template["text"])),
            lambda expected: try_divide(
                size(array_intersect(terms, expected)), size(expected)
            ),
        ),
    )
    return coalesce(array_max(similarities), lit(0.0))


def _sample_background_paragraphs(docs: DataFrame, max_rows: int) -> list[str]:
    """Pick one paragraph per sampled document, dropping template matches and long paragraphs."""
    sampled = bounded_sample(
        docs.select("text").dropna(), max_rows, "text", docs.count()
    )
    paragraph = let(
        split("text", PARAGRAPH_BREAK),
        lambda parts: parts[pmod(F.hash("text"), size(parts))],
    )
    candidates = sampled.select(explode(array(paragraph)).alias("text"))
    similarity = let(
        ngrams(col("text")), lambda terms: template_similarity(terms, TEMPLATES)
    )
    is_usable = (length("text") <= BACKGROUND_CHARS) & (similarity < MIN_SIMILARITY)
    return [text for (text,) in candidates.filter(is_usable).collect()]


def _select_discriminative_ngrams(examples: DataFrame, limit: int) -> list[str]:
    """Select n-grams that are frequent in licence paragraphs but rare in background ones."""
    is_background = f"family = '{UNKNOWN}'"
    n_background = examples.filter(is_background).count()
    counts = (
        examples.selectExpr("family", "explode(ngrams) AS ngram")
        .groupBy("ngram", "family")
        .count()
        .groupBy("ngram")
        .agg(
            *aliased_exprs(
                within=f"max(if({is_background}, 0, count))",
                outside=f"sum(if({is_background}, count, 0))",
            )
        )
    )
    candidates = counts.filter(
        f"within >= 4 AND outside <= {MAX_BACKGROUND_SHARE * n_background}"
    )
    top_ngrams = candidates.orderBy(
        expr("within / (outside + 1)").desc(), "ngram"
    ).limit(limit)
    return [row.ngram for row in top_ngrams.collect()]


def _softmax(logits: Column) -> Column:
    return let(
        transform(logits, lambda logit: exp(logit - array_max(logits))),
        lambda exp_logits: let(
            aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x),
            lambda total: transform(exp_logits, lambda x: x / total),
        ),
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal, sent to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(value)), schema)
