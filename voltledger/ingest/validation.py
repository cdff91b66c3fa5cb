"""Validation rules, quarantine and deduplication.

Every line has exactly one outcome: loaded, dropped as a duplicate, or quarantined. Validation runs
before deduplication, so an invalid copy of a session never displaces a valid one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltledger.functions.clock import HOUR_SECONDS, seconds_between
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import double
from voltledger.ingest.records import (
    IS_FINISHED_FILE,
    LINE_KEY,
    SOURCE_LINE,
    parse_lines,
)
from voltledger.operators.picking import first_per_key
from voltledger.settings import Limits
from voltledger.sources.tables import SESSIONS

UNPARSEABLE = "unparseable"
SOURCED_SESSION_COLUMNS = (*SESSIONS.columns, "file_name", "line_no")


def validation_rules(limits: Limits) -> dict[str, str]:
    """Map each rule name to the SQL predicate that detects a violation, in reporting order."""
    stay_seconds = seconds_between("connection_time", "disconnect_time")
    max_kwh = f"{double(limits.max_power_kw)} * {stay_seconds} / {HOUR_SECONDS}"
    return {
        "disconnect_before_connect": f"{stay_seconds} <= 0",
        "negative_energy": "kwh_delivered < 0",
        "done_charging_outside_session": (
            "done_charging_time NOT BETWEEN connection_time AND disconnect_time"
        ),
        "implausible_average_power": (
            f"{stay_seconds} > 0 AND (isnan(kwh_delivered) OR kwh_delivered > {max_kwh})"
        ),
        "session_longer_than_72h": f"{stay_seconds} / {HOUR_SECONDS} > {double(limits.max_stay_hours)}",
    }


def violated_rules(limits: Limits) -> str:
    """Build SQL listing the rules a session violates, joined by ``;``, or null if it is valid."""
    rule_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)"
        for name, predicate in validation_rules(limits).items()
    )
    return f"nullif(concat_ws(';', {rule_exprs}), '')"


def classify_lines(
    lines: DataFrame, limits: Limits = Limits(), with_requests: bool = False
) -> DataFrame:
    """Parse and validate lines, adding a rejection ``reason`` that is null for valid ones.

    ``session_id`` is null for unparseable lines, since none of their fields can be trusted.
    """
    return parse_lines(lines, with_requests).selectExpr(
        "if(detail IS NULL, session_id, NULL) AS session_id",
        "* EXCEPT (session_id)",
        f"if(detail IS NULL, {violated_rules(limits)}, '{UNPARSEABLE}') AS reason",
    )


def deduplicate_sessions(
    classified: DataFrame, columns: Sequence[str] = SOURCED_SESSION_COLUMNS
) -> DataFrame:
    """Keep the first valid row per session across all sites, by site, file name and line number."""
    valid = classified.filter("reason IS NULL").select(*columns)
    return first_per_key(valid, ["session_id"], LINE_KEY)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their source, rejection reasons and parse errors."""
    return classified.filter("reason IS NOT NULL").select(
        "site",
        *aliased_exprs(source=SOURCE_LINE),
        "session_id",
        "reason",
        "missing_fields",
        "detail",
    )


def quarantine_table(rejected: DataFrame) -> DataFrame:
    """Convert rejected lines to the quarantine schema, appending ``detail`` to ``reason``."""
    reason = aliased_exprs(reason="concat_ws(': ', reason, detail)")
    return rejected.select("site", "source", "session_id", *reason)


def ingest_stats(files: DataFrame, classified: DataFrame) -> DataFrame:
    """Compute ingest counts. Files are counted from the listing, as empty files have no lines."""
    file_count = files.filter(IS_FINISHED_FILE).agg(*aliased_exprs(files="count(*)"))
    counts = classified.agg(
        *aliased_exprs(
            lines_read="count(*)",
            loaded="count(DISTINCT if(reason IS NULL, session_id, NULL))",
            quarantined="count(reason)",
        )
    )
    return counts.select(
        file_count.scalar().alias("files"),
        "lines_read",
        "loaded",
        *aliased_exprs(duplicates="lines_read - quarantined - loaded"),
        "quarantined",
    )
