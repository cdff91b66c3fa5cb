"""Audits of the records that ingestion rejects, drops and overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from voltledger.functions.columns import aliased_exprs
from voltledger.functions.numbers import parse_number
from voltledger.ingest.records import LINE_KEY, MISSING_TIME_SENTINEL, flatten_sessions
from voltledger.ingest.validation import (
    SOURCED_SESSION_COLUMNS,
    violated_rules,
    classify_lines,
    deduplicate_sessions,
)
from voltledger.operators.joins import join_lookup
from voltledger.settings import Limits
from voltledger.sources.scratch import materialize
from voltledger.sources.tables import SESSIONS

_DUPLICATE_STRUCT = "struct(site, file_name, line_no, kwh_delivered)"


def quarantine_by_rule(lines: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Count rejected lines per site and rule, and how many were recovered from a valid duplicate."""
    classified = materialize(
        classify_lines(lines, limits).select(*LINE_KEY, "session_id", "reason"),
        "verdicts",
    )
    recovered = (
        classified.groupBy("session_id")
        .agg(
            *aliased_exprs(
                recovered="bool_or(reason IS NULL) AND bool_or(reason IS NOT NULL)"
            )
        )
        .filter("recovered")
    )
    rejected = classified.filter("reason IS NOT NULL")
    rule_counts = (
        join_lookup(
            rejected, recovered, ["session_id"], "file_name, line_no", "left", lanes=4
        )
        .selectExpr("*", "explode(split(reason, ';')) AS rule_name")
        .groupBy("site", "rule_name")
        .agg(
            *aliased_exprs(
                bad_lines="count(*)",
                files="count(DISTINCT file_name)",
                recovered_lines="count(recovered)",
                earliest="min(struct(file_name, line_no))",
            )
        )
    )
    site_counts = classified.groupBy("site").agg(*aliased_exprs(site_lines="count(*)"))
    return rule_counts.join(site_counts, "site").selectExpr(
        "site",
        "rule_name",
        "bad_lines",
        "files",
        "bad_lines / site_lines AS share_of_lines",
        "recovered_lines",
        "concat(earliest.file_name, ':', earliest.line_no) AS first_source",
    )


def duplicate_conflicts(lines: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Report sessions with multiple valid records: how they differ and which one is retained.

    Distinct aggregations expand their input rows, so they run only on duplicated sessions.
    """
    valid = classify_lines(lines, limits).filter("reason IS NULL")
    records = materialize(valid.select(*SOURCED_SESSION_COLUMNS), "copies")
    duplicates = (
        records.groupBy("session_id")
        .agg(*aliased_exprs(copies="count(*)"))
        .filter("copies > 1")
    )
    value_columns = ", ".join(
        name for name in SESSIONS.columns if name not in ("session_id", "site")
    )
    duplicate_stats = (
        join_lookup(records, duplicates, ["session_id"], "file_name, line_no", lanes=4)
        .groupBy("session_id", "copies")
        .agg(
            *aliased_exprs(
                sites="count(DISTINCT site)",
                files="count(DISTINCT site, file_name)",
                versions=f"count(DISTINCT struct({value_columns}))",
                kept=f"min({_DUPLICATE_STRUCT})",
                min_kwh="min(kwh_delivered)",
                max_kwh="max(kwh_delivered)",
            )
        )
    )
    return duplicate_stats.selectExpr(
        "session_id",
        "copies",
        "sites",
        "files",
        "versions",
        "kept.site AS kept_site",
        "concat(kept.file_name, ':', kept.line_no) AS kept_source",
        "kept.kwh_delivered AS kept_kwh",
        "min_kwh",
        "max_kwh",
    )


def rule_change_impact(lines: DataFrame, old: Limits, new: Limits) -> DataFrame:
    """Return the sessions that the ``new`` limits would add, drop or load from a different line.

    Both sets of limits are evaluated with a single parse and a single aggregation.
    """
    limits = {"old": old, "new": new}
    first_valid = {
        label: f"min({_DUPLICATE_STRUCT}) FILTER (WHERE {label}_is_valid)"
        for label in limits
    }
    validated = flatten_sessions(lines).select(
        "*",
        *aliased_exprs(
            **{
                f"{label}_is_valid": f"{violated_rules(limits[label])} IS NULL"
                for label in limits
            }
        ),
    )
    changed = (
        validated.groupBy("session_id")
        .agg(*aliased_exprs(**first_valid))
        .filter("NOT old <=> new")
    )
    return changed.select(
        "session_id",
        *aliased_exprs(
            effect="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' "
            "ELSE 'replaced' END",
            old_source="concat(old.site, '/', old.file_name, ':', old.line_no)",
            new_source="concat(new.site, '/', new.file_name, ':', new.line_no)",
            old_kwh="old.kwh_delivered",
            new_kwh="new.kwh_delivered",
        ),
    )


def request_revisions(lines: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return all revisions of edited driver requests, oldest first; ingestion keeps the latest.

    A session's revisions are stored in one record, so they are sorted as an array within the row.
    """
    entry_struct = (
        "struct(edited_at[place] AS edited_at, -place AS precedence, "
        f"{parse_number('entry.kWhRequested')} AS kwh_requested, "
        f"{parse_number('entry.minutesAvailable')} AS minutes_available)"
    )
    history_expr = f"sort_array(transform(requests, (entry, place) -> {entry_struct}))"
    classified = classify_lines(lines, limits, with_requests=True).withColumn(
        "history", expr(f"if(user_input_count > 1, {history_expr}, NULL)")
    )
    sessions = deduplicate_sessions(
        classified, ["session_id", *LINE_KEY, "connection_time", "history"]
    )
    revision_struct = (
        f"struct(place + 1L AS revision, nullif(entry.edited_at, {MISSING_TIME_SENTINEL}L) AS edited_at, "
        "entry.kwh_requested AS kwh_requested, "
        "get(history, place - 1).kwh_requested AS previous_kwh_requested, "
        "entry.minutes_available AS minutes_available, place + 1 = size(history) AS is_kept)"
    )
    revisions = sessions.selectExpr(
        "session_id",
        "site",
        "connection_time",
        f"inline(transform(history, (entry, place) -> {revision_struct}))",
    )
    return revisions.selectExpr(
        "session_id",
        "revision",
        "site",
        "timestamp_seconds(edited_at) AS modified_at",
        "edited_at - unix_seconds(connection_time) AS seconds_after_connection",
        "kwh_requested",
        "previous_kwh_requested",
        "minutes_available",
        "is_kept",
    )
