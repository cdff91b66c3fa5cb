"""The session log: keyset pagination over a site's sessions, newest first.

Rows are ordered by connection time, then session id, both descending. A cursor identifies the last
row of a page, and the next page starts strictly after it, so new sessions do not shift the pages.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from voltledger.functions.clock import DAY_SECONDS, local_midnight
from voltledger.functions.columns import aliased_exprs
from voltledger.functions.cursors import encode_cursor
from voltledger.functions.numbers import floor_div
from voltledger.operators.ordered import count_before, with_window_measures, total
from voltledger.operators.sizing import estimate_partitions

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 500

LOG_COLUMNS = (
    "session_id",
    "station_id",
    "user_id",
    "connected_at_utc",
    "connected_at_local",
    "disconnected_at_utc",
    "connected_hours",
    "charging_hours",
    "idle_hours",
    "kwh_delivered",
    "kwh_requested",
    "request_met",
    "overstayed",
)
NEWEST_FIRST = ("connected_at_utc DESC", "session_id DESC")

_ROW_CURSOR_EXPR = encode_cursor("connected_at_utc", "session_id")
_ARRIVAL_EXPR = "unix_micros(connected_at_utc) AS arrival"
# Each session appears in two logs: the site log (empty station filter) and its station's log.
_LOG_KEY = ("site", "station_filter")
_STATION_FILTERS_EXPR = "if(station_id = '', array(''), array('', station_id))"
_DAY_EXPR = f"{floor_div('unix_seconds(connected_at_utc)', DAY_SECONDS)} AS day"


def sort_newest_first(sessions: DataFrame) -> DataFrame:
    """Sort newest first. With a limit, Spark takes a per-partition top-N and avoids a full sort."""
    return sessions.orderBy(desc("connected_at_utc"), desc("session_id"))


def build_cursor_predicate(timestamp: str, session_id: str) -> str:
    """Build a predicate for rows after a cursor. Unlike a struct comparison, it is pushed down."""
    return (
        f"connected_at_utc <= {timestamp} "
        f"AND (connected_at_utc < {timestamp} OR session_id < {session_id})"
    )


def finalize_pages(df: DataFrame, page_key: str, limit: str) -> DataFrame:
    """Trim each page to ``limit`` rows and set ``next_cursor`` on all its rows if more follow.

    Input rows must be numbered in ``place``, with one lookahead row if there is a next page.
    """
    page_window = f"OVER (PARTITION BY {page_key})"
    cursor_expr = (
        f"CASE WHEN max(place) {page_window} > {limit} "
        f"THEN max(if(place = {limit}, {_ROW_CURSOR_EXPR}, NULL)) {page_window} END"
    )
    trimmed = df.select("*", *aliased_exprs(next_cursor=cursor_expr)).filter(
        f"place <= {limit}"
    )
    return trimmed.select(page_key, "place", *LOG_COLUMNS, "next_cursor")


def paginate_sessions(
    facts: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Paginate each site's full log. The last row of a page holds the cursor to the next page."""
    with_counts = with_window_measures(
        facts.selectExpr("site", *LOG_COLUMNS, _ARRIVAL_EXPR),
        ["site"],
        ["arrival", "session_id"],
        older=count_before(),
        sessions=total(),
    ).selectExpr("*", "sessions - older - 1 AS newer")
    has_next_cursor = f"newer % {page_size} = {page_size - 1} AND older > 0"
    return with_counts.selectExpr(
        "site",
        f"newer DIV {page_size} + 1 AS page_no",
        f"newer % {page_size} + 1 AS place",
        *LOG_COLUMNS,
        f"if({has_next_cursor}, {_ROW_CURSOR_EXPR}, NULL) AS next_cursor",
    )


def get_requested_pages(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the page for each accepted request. Cost scales with sessions plus returned rows.

    Joining requests to all matching sessions would multiply a busy site's requests by its
    sessions. Instead, each request adds a marker row to every day of its log that its page can
    span. One sort gives the positions of the requested rows, and a second sort looks them up. Both
    run within a (site, day) partition, so the sessions are shuffled only once.
    """
    entries = facts.selectExpr("site", _DAY_EXPR, *LOG_COLUMNS, "1 AS is_session")
    logs = (
        entries.unionByName(
            _get_daily_page_bounds(requests, facts), allowMissingColumns=True
        )
        .repartition(estimate_partitions(facts), "site", "day")
        .withColumn(
            "station_filter",
            expr(
                f"explode(if(is_session = 1, {_STATION_FILTERS_EXPR}, array(station_filter)))"
            ),
        )
    )
    sort_order = ", ".join(NEWEST_FIRST)

    def running_window(order_by: str) -> str:
        return (
            f"OVER (PARTITION BY day, {', '.join(_LOG_KEY)} "
            f"ORDER BY {order_by}, is_session DESC ROWS UNBOUNDED PRECEDING)"
        )

    positions = (
        logs.selectExpr("*", f"sum(is_session) {running_window(sort_order)} AS passed")
        .selectExpr("*", f"max(passed + wanted) {running_window(sort_order)} AS reach")
        .filter("passed <= reach")
        .selectExpr(
            *_LOG_KEY,
            "day",
            "is_session",
            "request_id",
            "page_size",
            "since",
            f"if(is_session = 1, struct({', '.join(LOG_COLUMNS)}), NULL) AS entry",
            "explode(sequence(passed + 1 - is_session, passed + coalesce(wanted, 0))) AS position",
        )
    )
    matched = (
        positions.selectExpr(
            "*",
            f"last(entry, true) {running_window('position')} AS held",
            f"max(position * is_session) {running_window('position')} AS held_at",
        )
        .filter(
            "is_session = 0 AND position = held_at AND held.connected_at_utc >= since"
        )
        .select("request_id", "page_size", "held.*")
    )
    rank_expr = (
        f"bigint(row_number() OVER (PARTITION BY request_id ORDER BY {sort_order}))"
    )
    return finalize_pages(
        matched.select("*", *aliased_exprs(place=rank_expr)), "request_id", "page_size"
    )


def compute_request_shortfall(facts: DataFrame) -> DataFrame:
    """Classify each session's energy request as met, short or absent, with any kWh shortfall."""
    return facts.select(
        "session_id",
        "site",
        "kwh_requested",
        "kwh_delivered",
        *aliased_exprs(
            outcome="CASE request_met WHEN true THEN 'Met' WHEN false THEN 'Short' "
            "ELSE 'No request' END",
            shortfall_kwh="CASE WHEN NOT request_met THEN kwh_requested - kwh_delivered END",
        ),
    )


def _get_page_bounds(requests: DataFrame) -> DataFrame:
    """Return page bounds. The exclusive upper bound is the earlier of the cursor and range end."""
    end_time_expr = local_midnight("date_add(range_end, 1)", "timezone")
    return requests.select(
        *_LOG_KEY,
        "request_id",
        "page_size",
        *aliased_exprs(
            since=local_midnight("range_start", "timezone"),
            connected_at_utc=f"least(cursor_time, {end_time_expr})",
            session_id=f"if(cursor_time < {end_time_expr}, cursor_session_id, '')",
            is_session="0",
        ),
    )


def _get_daily_page_bounds(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return a marker row for each UTC ``day`` a page can span, with its row limit in ``wanted``.

    The marker's own day may have no older sessions, so earlier days must cover a full page plus
    the lookahead row. The array collected per log is bounded by the number of calendar days.
    """
    running_count_expr = (
        f"sum(count) OVER (PARTITION BY {', '.join(_LOG_KEY)} ORDER BY day)"
    )
    cumulative_counts = (
        facts.selectExpr(
            "site", _DAY_EXPR, f"explode({_STATION_FILTERS_EXPR}) AS station_filter"
        )
        .groupBy(*_LOG_KEY, "day")
        .count()
        .select("*", *aliased_exprs(through=running_count_expr))
        .groupBy(*_LOG_KEY)
        .agg(*aliased_exprs(days="collect_list(struct(day, through))"))
    )
    page_bounds = _get_page_bounds(requests)
    first_day, last_day = (
        floor_div(f"unix_seconds({column})", DAY_SECONDS)
        for column in ("since", "connected_at_utc")
    )
    prior_count_expr = (
        "coalesce(array_max(filter(days, one -> one.day < own_day).through), 0)"
    )
    return (
        page_bounds.select("*", *aliased_exprs(own_day=last_day))
        .join(cumulative_counts.hint("merge"), list(_LOG_KEY))
        .select("*", *aliased_exprs(earlier=prior_count_expr))
        .selectExpr("* EXCEPT (days)", "inline(days)")
        .selectExpr("*", "page_size + 1 - greatest(earlier - through, 0) AS wanted")
        .filter(f"wanted > 0 AND day BETWEEN {first_day} AND own_day")
        .select(*page_bounds.columns, "day", "wanted")
    )
