"""Preflight checks that locate valid lines which would still fail the mart build.

Row-level validation checks one line at a time. It does not detect an unknown time zone, which fails
the build, or a line filed under the wrong site, which fails the station uniqueness check.
"""

from pyspark.sql import DataFrame

from voltledger.functions.columns import aliased_exprs
from voltledger.ingest.records import LINE_KEY, SOURCE_LINE
from voltledger.ingest.validation import classify_lines, deduplicate_sessions
from voltledger.operators.joins import join_lookup
from voltledger.settings import Limits
from voltledger.sources.scratch import materialize


def zone_audit(lines: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """List loaded sessions' time zones per site, flagging valid ones and the one the site uses."""
    sessions = deduplicate_sessions(
        classify_lines(lines, limits), ["session_id", *LINE_KEY, "timezone"]
    )
    timezones = sessions.groupBy("site", "timezone").agg(
        *aliased_exprs(sessions="count(*)", earliest="min(struct(file_name, line_no))")
    )
    return timezones.select(
        "site",
        "timezone",
        "sessions",
        *aliased_exprs(
            is_known="try_make_timestamp_ltz(2000, 1, 1, 0, 0, 0, timezone) IS NOT NULL",
            is_site_zone="timezone = min(timezone) OVER (PARTITION BY site)",
            first_source="concat(earliest.file_name, ':', earliest.line_no)",
        ),
    )


def misfiled_lines(lines: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return valid lines whose site differs from the one with most of their station's sessions.

    If ``is_loaded`` is true, the line survives deduplication and maps the station to a second site.
    """
    valid = classify_lines(lines, limits).filter("reason IS NULL")
    records = materialize(valid.select(*LINE_KEY, "session_id", "station_id"), "copies")
    line_key_struct = f"struct({', '.join(LINE_KEY)})"
    home_sites = (
        records.groupBy("station_id", "site")
        .agg(*aliased_exprs(sessions="count(DISTINCT session_id)"))
        .groupBy("station_id")
        .agg(
            *aliased_exprs(
                home_site="min(struct(-sessions, site)).site", sites="count(*)"
            )
        )
        .filter("sites > 1")
    )
    misfiled = join_lookup(
        records, home_sites, ["station_id"], "file_name, line_no"
    ).filter("site != home_site")
    misfiled_ids = misfiled.select("session_id").distinct()
    first_lines = (
        join_lookup(
            records,
            misfiled_ids,
            ["session_id"],
            "file_name, line_no",
            "left_semi",
            lanes=4,
        )
        .groupBy("session_id")
        .agg(*aliased_exprs(first_copy=f"min({line_key_struct})"))
    )
    return join_lookup(
        misfiled, first_lines, ["session_id"], "file_name, line_no", lanes=4
    ).select(
        "site",
        *aliased_exprs(source=SOURCE_LINE),
        "session_id",
        "station_id",
        "home_site",
        *aliased_exprs(is_loaded=f"{line_key_struct} = first_copy"),
    )
