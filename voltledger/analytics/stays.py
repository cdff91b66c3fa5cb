"""Sessions represented as intervals in epoch seconds."""

from pyspark.sql import DataFrame


def stays(facts: DataFrame) -> DataFrame:
    """Add ``arrival``, ``charged`` and ``departure`` columns in epoch seconds."""
    return facts.selectExpr(
        "*",
        "unix_seconds(connected_at_utc) AS arrival",
        "unix_seconds(charging_done_at_utc) AS charged",
        "unix_seconds(disconnected_at_utc) AS departure",
    )
