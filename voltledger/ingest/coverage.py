"""Date coverage of the raw files, based on the date ranges in their names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from voltledger.functions.clock import format_source_time, parse_iso_date, utc_midnight
from voltledger.functions.columns import aliased_exprs
from voltledger.ingest.records import IS_FINISHED_FILE


def source_filter(start: str, end: str) -> str:
    """Build the source API filter for the UTC days in [start, end)."""
    since, until = (format_source_time(utc_midnight(date)) for date in (start, end))
    return f"""concat('connectionTime>="', {since}, '" and connectionTime<"', {until}, '"')"""


def download_gaps(files: DataFrame) -> DataFrame:
    """Return each site's date ranges that no finished file covers, with a filter to backfill them.

    Coverage is expected from the site's earliest start date to the latest end date of any site.
    Ranges are never exploded into days, and identical ones are merged first, so a site's row count
    depends on the number of distinct dates rather than files.
    """
    ranges = _file_ranges(files)
    partial_files = (
        ranges.filter("endswith(file_name, '.jsonl.part')")
        .groupBy(
            *aliased_exprs(
                part_site="site", part_start="range_start", part_end="range_end"
            )
        )
        .agg(*aliased_exprs(files="count(*)"))
    )
    overlaps_gap = expr(
        "site = part_site AND part_start < gap_end AND part_end > gap_start"
    )
    return (
        _find_gaps(ranges)
        .join(partial_files, overlaps_gap, "left")
        .groupBy("site", "gap_start", "gap_end")
        .agg(
            *aliased_exprs(
                gap_days="bigint(datediff(gap_end, gap_start))",
                unfinished_files="coalesce(sum(files), 0)",
                source_filter=source_filter("gap_start", "gap_end"),
            )
        )
    )


def _file_ranges(files: DataFrame) -> DataFrame:
    ranges = files.filter("substr(file_name, 11, 1) = '_'").select(
        "site",
        "file_name",
        *aliased_exprs(
            range_start=parse_iso_date("substr(file_name, 1, 10)"),
            range_end=parse_iso_date("substr(file_name, 12, 10)"),
        ),
    )
    return ranges.filter("range_start < range_end")


def _find_gaps(ranges: DataFrame) -> DataFrame:
    """Find gaps where a covered range starts after the maximum end of all preceding ranges.

    Empty ranges at both ends of the expected period expose leading and trailing gaps.
    """
    covered = (
        ranges.filter(IS_FINISHED_FILE)
        .groupBy("site", "range_start")
        .agg(*aliased_exprs(range_end="max(range_end)"))
    )
    global_max_end = ranges.agg(*aliased_exprs(horizon="max(range_end)")).scalar()
    boundaries = (
        ranges.groupBy("site")
        .agg(*aliased_exprs(origin="min(range_start)"))
        .withColumn("horizon", global_max_end)
        .selectExpr("site", "explode(array(origin, horizon)) AS range_start")
        .selectExpr("*", "range_start AS range_end")
    )
    previous_max_end = (
        "max(range_end) OVER (PARTITION BY site ORDER BY range_start, range_end "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    candidate_gaps = covered.unionByName(boundaries).select(
        "site", *aliased_exprs(gap_start=previous_max_end, gap_end="range_start")
    )
    return candidate_gaps.filter("gap_start < gap_end")
