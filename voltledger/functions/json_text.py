"""Strict parsing of a single JSON object, and lossless handling of its numeric literals.

``from_json`` stops after the first value and ignores the rest, so two concatenated records would
parse as one. The input is therefore parsed as the first element of an array whose second element
is a sentinel. The sentinel is in that position only if the input is one complete value: input that
closes or extends the array displaces it. The array and the sentinel use a random field name, so
the input cannot spoof them.
"""

import uuid

from voltledger.functions.columns import text_literal

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_OPTIONS = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'damage')"

# A double preserves any number with up to 15 digits and no exponent; this matches all others.
_LOSSY_NUMBER_PATTERN = r"(?<![^\s:,\[])-?(?=[0-9.]{17}|[0-9.]++[eE])[0-9.eE+-]++"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Each match is anchored to the end of the previous one, so numbers inside strings never match.
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|(?!{_LOSSY_NUMBER_PATTERN})[^"])*+)({_LOSSY_NUMBER_PATTERN})'


def parse_enveloped(text: str, fields: str) -> str:
    """Parse ``text`` with the DDL ``fields`` into an envelope for ``extract_single_object``."""
    schema = f"{_SENTINEL} ARRAY<STRUCT<{fields}, {_SENTINEL}: BOOLEAN>>, damage STRING"
    envelope = f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":true}}]}}')"""
    return f"from_json({envelope}, '{schema}', {_OPTIONS})"


def extract_single_object(envelope: str) -> str:
    """Extract the parsed object; null unless the input was one JSON object matching the schema."""
    elements = f"{envelope}.{_SENTINEL}"
    is_valid = f"{envelope}.damage IS NULL AND get({elements}, 1).{_SENTINEL}"
    return f"CASE WHEN {is_valid} THEN get({elements}, 0) END"


def escape_numbers(text: str) -> str:
    """Replace numbers that parsing could alter in valid JSON with sentinel-prefixed strings.

    Spark copies nested values through doubles, which rounds long numbers and makes 1e400 infinite.
    """
    replacement = text_literal(f'$1"{_SENTINEL}$2"')
    escaped = f"regexp_replace({text}, {text_literal(_NEXT_LOSSY_NUMBER_PATTERN)}, {replacement})"
    return f"if({text} RLIKE {text_literal(_LOSSY_NUMBER_PATTERN)}, {escaped}, {text})"


def unescape_numbers(text: str) -> str:
    """Restore the original numeric literals in a fragment of ``escape_numbers`` output."""
    pattern = text_literal(f'"{_SENTINEL}([^"]++)"')
    return f"if(contains({text}, '{_SENTINEL}'), regexp_replace({text}, {pattern}, '$1'), {text})"
