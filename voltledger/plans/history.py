"""Generate a synthetic history for sizing and tuning, and paginate it by offset or cursor."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from voltledger.concurrency import run_concurrently
from voltledger.errors import JobFailed
from voltledger.functions.clock import DAY_SECONDS, seconds_between, utc_midnight
from voltledger.functions.columns import aliased_exprs, text_literal
from voltledger.marts.facts import session_facts
from voltledger.operators.sizing import repartition_if_small
from voltledger.serving.session_log import (
    DEFAULT_PAGE_SIZE,
    NEWEST_FIRST,
    build_cursor_predicate,
    sort_newest_first,
)
from voltledger.sources.scratch import materialize
from voltledger.sources.versions import Layout, VersionedTableSet, Version

HISTORY = "history"
PAGINATION_LAYOUT = Layout(
    ["site", "-connected_at_utc", "-session_id"],
    across_files=True,
    folder_column="site",
)

_COPIED_COLUMNS = (
    "connected_hours",
    "charging_hours",
    "kwh_delivered",
    "kwh_requested",
    "request_met",
)


@dataclass(frozen=True)
class History:
    """Lazily replicated session facts, with metadata available without computing the replicas."""

    facts: DataFrame
    sites: int
    periods: int
    period_days: int
    base_sessions: int
    first_date: date | None
    last_date: date | None

    @property
    def row_count(self) -> int:
        return self.base_sessions * self.sites * self.periods

    @property
    def rows(self) -> DataFrame:
        site_facts = self.facts.selectExpr(
            "*", f"explode(sequence(1, {self.sites})) AS site_no"
        )
        return self._copies(site_facts, "0", str(self.periods - 1))

    def recent_year(self, site_no: int) -> SiteLog:
        """Return a site's recent-year log, materializing only the replicas in its date range."""
        site_log = SiteLog.recent_year(
            self.facts, f"site_{site_no:03d}", self.last_date
        )
        periods_to_start, periods_to_end = (
            f"datediff(DATE '{day}', local_date) / {self.period_days}"
            for day in (site_log.start, site_log.end)
        )
        first_period = f"int(greatest(ceil({periods_to_start}), 0))"
        last_period = f"int(least(floor({periods_to_end}), {self.periods - 1}))"
        site_facts = self.facts.filter(f"{first_period} <= {last_period}").selectExpr(
            "*", f"{site_no} AS site_no"
        )
        return replace(
            site_log,
            history=materialize(
                self._copies(site_facts, first_period, last_period), "site-log"
            ),
        )

    def _copies(
        self, site_facts: DataFrame, first_period: str, last_period: str
    ) -> DataFrame:
        shift_days = f"period * {self.period_days}"
        period_expr = f"explode(sequence({first_period}, {last_period})) AS period"
        return site_facts.selectExpr("*", period_expr).selectExpr(
            "concat(session_id, '-', site_no, '-', period) AS session_id",
            "concat('site_', if(site_no < 1000, lpad(site_no, 3, '0'), string(site_no))) AS site",
            "concat(station_id, '-', site_no) AS station_id",
            "user_id",
            f"timestamp_micros(unix_micros(connected_at_utc) + {shift_days} * {DAY_SECONDS * 10**6}L) "
            "AS connected_at_utc",
            f"timestampadd(DAY, {shift_days}, connected_at_local) AS connected_at_local",
            *_COPIED_COLUMNS,
        )

    def write(
        self, target: VersionedTableSet, layout: Layout = PAGINATION_LAYOUT
    ) -> Version:
        """Overwrite the history table, recording counts and date range in the version's notes."""
        draft = target.replacement()
        draft.write(HISTORY, self.rows, layout)
        return draft.commit(
            base_sessions=self.base_sessions,
            rows=self.row_count,
            first_date=self.first_date and self.first_date.isoformat(),
            last_date=self.last_date and self.last_date.isoformat(),
        )


def replicate(facts: DataFrame, sites: int = 20, years: int = 10) -> History:
    """Replicate every session across ``sites`` numbered sites and ``years`` years.

    Each period is shifted by the number of whole days the facts span. Local timestamps are shifted
    by the same number of days rather than converted from UTC again.
    """
    if sites < 1 or years < 0:
        raise ValueError("a history needs at least one site and no negative years")
    span_seconds = seconds_between("min(connected_at_utc)", "max(connected_at_utc)")
    stats = facts.agg(
        *aliased_exprs(
            sessions="count(*)",
            span_days=f"coalesce({span_seconds} DIV {DAY_SECONDS}, 0) + 1",
            first_date="min(local_date)",
            last_date="max(local_date)",
        )
    ).first()
    last_period = years * 365 // stats.span_days
    last_date = stats.last_date and stats.last_date + timedelta(
        last_period * stats.span_days
    )
    return History(
        facts,
        sites,
        last_period + 1,
        stats.span_days,
        stats.sessions,
        stats.first_date,
        last_date,
    )


def replicate_sessions(
    sessions: DataFrame, sites: int = 20, years: int = 10
) -> History:
    """Apply ``replicate`` to a session table, repartitioning small inputs to use all cores."""
    return replicate(
        session_facts(repartition_if_small(sessions, "connection_time")), sites, years
    )


@dataclass(frozen=True)
class SiteLog:
    """A paginated view of one site's sessions in an inclusive local date range, newest first."""

    history: DataFrame
    site: str
    start: date
    end: date
    page_size: int = DEFAULT_PAGE_SIZE

    @staticmethod
    def recent_year(history: DataFrame, site: str, last_date: date | None) -> SiteLog:
        """Return the log for the 365 days ending 30 days before the history's ``last_date``."""
        end = (last_date or date.max) - timedelta(30)
        return SiteLog(history, site, end - timedelta(364), end)

    def matches(self, bounded: bool = True) -> DataFrame:
        """Filter the history by site and local date range.

        The local date predicate cannot prune row groups, so ``bounded`` adds a wider UTC timestamp
        range that can be pushed down.
        """
        start_date = f"DATE '{self.start}'"
        end_date = f"DATE '{self.end}'"
        sessions = self.history.filter(f"site = {text_literal(self.site)}")
        if bounded:
            sessions = sessions.filter(
                f"connected_at_utc >= {utc_midnight(f'date_sub({start_date}, 1)')} "
                f"AND connected_at_utc < {utc_midnight(f'date_add({end_date}, 2)')}"
            )
        return sessions.filter(
            f"date(connected_at_local) BETWEEN {start_date} AND {end_date}"
        )

    def by_offset(self, page_no: int, bounded: bool = True) -> DataFrame:
        """Return a page using offset pagination. Each task must keep up to offset + limit rows."""
        sorted_sessions = sort_newest_first(self.matches(bounded))
        return sorted_sessions.offset((page_no - 1) * self.page_size).limit(
            self.page_size
        )

    def cursor_before(self, page_no: int) -> str:
        """Return the cursor predicate that selects the rows after the previous page."""
        if page_no == 1:
            return "true"
        cursor_df = (
            sort_newest_first(self.matches())
            .offset((page_no - 1) * self.page_size - 1)
            .limit(1)
        )
        cursor_rows = cursor_df.selectExpr(
            "unix_micros(connected_at_utc)", "session_id"
        ).collect()
        if not cursor_rows:
            return "false"
        micros, session_id = cursor_rows[0]
        return build_cursor_predicate(
            f"timestamp_micros({micros}L)", text_literal(session_id)
        )

    def by_cursor(self, cursor: str) -> DataFrame:
        """Return a page using cursor (keyset) pagination. Cost does not grow with page depth."""
        return sort_newest_first(self.matches().filter(cursor)).limit(self.page_size)

    def verified_page(self, page_no: int) -> DataFrame:
        """Return a page with row numbers, after checking that offset and cursor results match."""
        spark = self.history.sparkSession
        offset_page, cursor_page, match_count = run_concurrently(
            spark,
            lambda: self.by_offset(page_no).toArrow(),
            lambda: self.by_cursor(self.cursor_before(page_no)).toArrow(),
            self.matches().count,
        )
        if offset_page["session_id"] != cursor_page["session_id"]:
            raise JobFailed(f"offset and cursor paging disagree on page {page_no}")
        row_number = (
            f"row_number() OVER (PARTITION BY site ORDER BY {', '.join(NEWEST_FIRST)})"
        )
        return spark.createDataFrame(cursor_page, self.history.schema).selectExpr(
            f"{row_number} + {(page_no - 1) * self.page_size}L AS place",
            f"{match_count}L AS matching_sessions",
            "* EXCEPT (site)",
        )
