"""Parse raw JSON lines into flat, typed sessions.

Each line holds one nested session record. Leaf fields are read as strings and cast afterwards,
because the source sometimes sends numbers as strings and ids as numbers. Malformed lines never fail
the job: they stay in the result with the error in ``detail``. Parsing requires no shuffle.
"""

from pyspark.sql import DataFrame

from voltledger.functions.clock import parse_source_time
from voltledger.functions.columns import evaluate_once, aliased_exprs
from voltledger.functions.json_text import parse_enveloped, extract_single_object
from voltledger.functions.numbers import parse_number
from voltledger.sources.tables import SESSIONS

LINE_KEY = ("site", "file_name", "line_no")
IS_FINISHED_FILE = "endswith(file_name, '.jsonl')"
SOURCE_LINE = "concat(file_name, ':', line_no)"
# Used for requests without a modification time, so that they sort as the oldest.
MISSING_TIME_SENTINEL = -(2**62)

# Field names in the source session record. The mappings are keyed by output column.
REQUIRED_FIELDS = (
    "sessionID",
    "stationID",
    "connectionTime",
    "disconnectTime",
    "kWhDelivered",
    "timezone",
)
_TEXT_FIELDS = {
    "session_id": "sessionID",
    "site_id": "siteID",
    "cluster_id": "clusterID",
    "station_id": "stationID",
    "space_id": "spaceID",
    "timezone": "timezone",
}
_TIME_FIELDS = {
    "connection_time": "connectionTime",
    "disconnect_time": "disconnectTime",
    "done_charging_time": "doneChargingTime",
}
_REQUEST_NUMBER_FIELDS = {
    "kwh_requested": "kWhRequested",
    "miles_requested": "milesRequested",
    "wh_per_mile": "WhPerMile",
    "minutes_available": "minutesAvailable",
}

# The raw string behind each typed column, in either the record or its latest request.
_RAW_TIME_EXPRS = {
    column: f"record.{name}" for column, name in _TIME_FIELDS.items()
} | {"requested_departure": "request.requestedDeparture"}
_RAW_NUMBER_EXPRS = {"kwh_delivered": "record.kWhDelivered"} | {
    column: f"request.{name}" for column, name in _REQUEST_NUMBER_FIELDS.items()
}
_NOT_BLANK = r"(startswith(line, '{') OR line RLIKE r'(?U)[^\s\x1c-\x1f]')"
_FALSY_STRINGS = "('false', '', '0', '0.0', '[]', '{}')"


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name}: STRING" for name in names)


_REQUEST_FIELDS = (
    *_REQUEST_NUMBER_FIELDS.values(),
    "modifiedAt",
    "requestedDeparture",
    "paymentRequired",
)
RECORD_SCHEMA = (
    _string_fields_ddl(
        *_TEXT_FIELDS.values(), "userID", *_TIME_FIELDS.values(), "kWhDelivered"
    )
    + f", userInputs: ARRAY<STRUCT<{_string_fields_ddl(*_REQUEST_FIELDS)}>>"
)

_PARSED_COLUMNS = [column for column in SESSIONS.columns if column != "site"]


def parse_lines(lines: DataFrame, with_requests: bool = False) -> DataFrame:
    """Return the key, session columns and parse errors of each non-blank line in finished files.

    ``detail`` is null if the line parsed. Otherwise it holds the error, ``missing_fields`` lists
    any missing required fields, and the session columns are undefined. ``with_requests`` adds the
    arrays ``requests`` (raw strings) and ``edited_at`` (epoch seconds or ``MISSING_TIME_SENTINEL``).
    """
    typed = _convert_latest_request(_convert_record(_read_records(lines)))
    columns = [*_PARSED_COLUMNS, "missing_fields"]
    if with_requests:
        columns += ["requests", "edited_at"]
    return evaluate_once(
        typed, *LINE_KEY, **dict(zip(columns, columns)), detail=_parse_error_expr()
    )


def flatten_sessions(lines: DataFrame) -> DataFrame:
    """Return all parseable sessions with their source, including duplicates and invalid ones."""
    parseable = parse_lines(lines).filter("detail IS NULL")
    return parseable.select("file_name", "line_no", *SESSIONS.columns)


def _read_records(lines: DataFrame) -> DataFrame:
    """Parse each line into ``record``, or ``misfit`` if its requests don't match the schema.

    Once parsed, an empty request is indistinguishable from one whose fields are all null. When a
    request may have been empty, ``request_texts`` holds all of the line's requests as raw JSON.
    """
    filtered = lines.filter(f"{IS_FINISHED_FILE} AND {_NOT_BLANK}")
    parsed = filtered.select(
        "*", *aliased_exprs(envelope=parse_enveloped("line", RECORD_SCHEMA))
    )
    unwrapped = parsed.select(
        *LINE_KEY, "line", *aliased_exprs(record=extract_single_object("envelope"))
    )
    # Reparse only the few failed lines, to distinguish malformed JSON from a schema mismatch.
    reparse_expr = f"if(record IS NULL, {parse_enveloped('line', _string_fields_ddl(*REQUIRED_FIELDS))}, NULL)"
    raw_requests = (
        f"CASE WHEN exists(record.userInputs, entry -> {_all_fields_null('entry')}) "
        "THEN from_json(line, 'userInputs ARRAY<STRING>').userInputs END"
    )
    reparsed = unwrapped.select(
        *LINE_KEY,
        "record",
        *aliased_exprs(envelope=reparse_expr, request_texts=raw_requests),
    )
    return reparsed.select(
        *LINE_KEY,
        "record",
        "request_texts",
        *aliased_exprs(
            misfit=extract_single_object("envelope"), requests="record.userInputs"
        ),
    )


def _all_fields_null(request: str) -> str:
    return " AND ".join(f"{request}.{name} IS NULL" for name in _REQUEST_FIELDS)


def _convert_record(records: DataFrame) -> DataFrame:
    """Add the typed top-level columns and ``edited_at``, which has nulls for unparseable entries.

    Converting the request in the same step would generate a method too long for the JVM to compile.
    """
    missing_field_exprs = ", ".join(
        f"if(coalesce(record.{name}, misfit.{name}, '') = '', '{name}', NULL)"
        for name in REQUIRED_FIELDS
    )
    edited_at_expr = f"""CASE
        WHEN entry.modifiedAt != '' THEN unix_seconds({parse_source_time("entry.modifiedAt")})
        WHEN entry IS NOT NULL THEN {MISSING_TIME_SENTINEL}L
    END"""
    return records.select(
        "*",
        *aliased_exprs(
            **{column: f"record.{name}" for column, name in _TEXT_FIELDS.items()},
            **{
                column: parse_source_time(_RAW_TIME_EXPRS[column])
                for column in _TIME_FIELDS
            },
            kwh_delivered=parse_number(_RAW_NUMBER_EXPRS["kwh_delivered"]),
            user_id="nullif(record.userID, '')",
            user_input_count="coalesce(array_size(requests), 0L)",
            edited_at=f"transform(requests, entry -> {edited_at_expr})",
            missing_fields="CASE WHEN record IS NOT NULL OR misfit IS NOT NULL "
            f"THEN nullif(concat_ws(', ', {missing_field_exprs}), '') END",
        ),
    )


def _convert_latest_request(records: DataFrame) -> DataFrame:
    """Add the typed columns of the most recently modified ``request``, taking the first on ties.

    If that request is an empty object, ``request`` is null.
    """
    latest_index = "int(array_position(edited_at, array_max(edited_at))) - 1"
    latest_request = f"if(get(request_texts, {latest_index}) = '{{}}', NULL, get(requests, {latest_index}))"
    return records.select("*", *aliased_exprs(request=latest_request)).select(
        "*",
        *aliased_exprs(
            **{
                column: parse_number(_RAW_NUMBER_EXPRS[column])
                for column in _REQUEST_NUMBER_FIELDS
            },
            requested_departure=parse_source_time(
                _RAW_TIME_EXPRS["requested_departure"]
            ),
            payment_required="CASE WHEN request IS NOT NULL "
            f"THEN coalesce(request.paymentRequired NOT IN {_FALSY_STRINGS}, false) END",
        ),
    )


def _parse_error_expr() -> str:
    """Build SQL for a line's parse error. Empty times count as missing, empty numbers as errors."""
    is_present = {
        column: f"{raw_expr} != ''" for column, raw_expr in _RAW_TIME_EXPRS.items()
    }
    is_present |= {
        column: f"{raw_expr} IS NOT NULL"
        for column, raw_expr in _RAW_NUMBER_EXPRS.items()
    }
    cast_error_cases = " ".join(
        f"WHEN {column} IS NULL AND {is_present[column]} "
        f"THEN concat('unreadable {raw_expr.partition('.')[2]}: ', {raw_expr})"
        for column, raw_expr in (_RAW_TIME_EXPRS | _RAW_NUMBER_EXPRS).items()
    )
    return f"""CASE
        WHEN missing_fields IS NOT NULL THEN concat('missing ', missing_fields)
        WHEN misfit IS NOT NULL THEN 'userInputs is not a list of objects'
        WHEN record IS NULL THEN 'not one JSON object'
        WHEN array_size(edited_at) > 0 AND get(sort_array(edited_at), 0) IS NULL
            THEN 'userInputs has a null entry or an unreadable modifiedAt'
        {cast_error_cases}
    END"""
