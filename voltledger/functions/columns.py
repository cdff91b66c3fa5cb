"""Helpers for building named columns from SQL expression strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def text_literal(value: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def evaluate_once(rows: DataFrame, *passthrough: str, **expressions: str) -> DataFrame:
    """Select ``passthrough`` columns and costly ``expressions`` that filters must not re-evaluate.

    Predicate pushdown copies projected expressions into the filter, which would parse the same
    JSON once per condition. Filters on a generator's output are not pushed down, so the expressions
    are wrapped in a one-row ``inline``. Filters on ``passthrough`` are still pushed to the scan.
    """
    projected = rows.select(*passthrough, *aliased_exprs(**expressions))
    return projected.selectExpr(
        *passthrough, f"inline(array(struct({', '.join(expressions)})))"
    )


def break_codegen_stage(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, forcing downstream code to be generated as a separate method.

    Whole-stage codegen fuses a chain of broadcast joins and projections into one Java method. The
    JVM does not JIT-compile methods larger than 8 kB, so they run many times slower.
    """
    return rows.selectExpr("inline(array(struct(*)))")
