"""Numeric parsing, division and rounding expressions."""

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_NON_FINITE_PATTERN = r'(?i)^\s*"?(nan|[+-]?inf(inity)?)"?\s*\z'
_TIE_TOLERANCE = 1e-13


def double(value: float) -> str:
    """Build a DOUBLE literal. A bare ``0.5`` would be a DECIMAL and change the result type."""
    return f"double('{float(value)!r}')"


def floor_div(value: str, divisor: int) -> str:
    """Divide and round towards negative infinity, so times before 1970 are bucketed correctly."""
    return f"floor(({value}) / {divisor})"


def round_half_up(value: str, digits: int) -> str:
    """Round ``value`` to ``digits`` decimal places, with ties away from zero.

    A floating-point sum that is mathematically a tie can fall just above or below it, depending on
    the summation order across tasks. A small relative tolerance rounds both cases the same way.
    """
    scale = 10**digits
    return (
        f"(rint(({value}) * {double(scale * (1 + _TIE_TOLERANCE))}) / {double(scale)})"
    )


def parse_number(text: str) -> str:
    """Parse a numeric string, ``NaN`` or ``Infinity`` to a double; null for anything else.

    A plain cast would also accept Java literals such as ``12d``. Non-finite values may be quoted,
    which is how Spark returns a bare ``NaN`` token that is read as a string.
    """
    return (
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({text} AS DOUBLE) "
        f"WHEN {text} RLIKE r'{_NON_FINITE_PATTERN}' THEN try_cast(replace({text}, '\"') AS DOUBLE) END"
    )
