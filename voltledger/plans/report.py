"""Write the network report."""

from voltledger.concurrency import run_concurrently
from voltledger.marts.catalog import UTILIZATION, Marts
from voltledger.reporting.charts import (
    pooled_load_profile,
    request_outcomes,
    station_time_use,
)
from voltledger.reporting.headline import render_markdown, compute_headline_metrics
from voltledger.sources.versions import VersionedTableSet, Version

HEADLINE = "headline"
SUMMARY_FILE = "summary.md"


def write_report(marts: Marts, target: VersionedTableSet, label: str = "") -> Version:
    """Write the headline metrics, the three chart tables and ``summary.md`` as a new version."""
    draft = target.replacement()
    run_concurrently(
        target.root.spark,
        lambda: draft.write(HEADLINE, compute_headline_metrics(marts)),
        lambda: draft.write(
            "pooled_load_profile", pooled_load_profile(marts.local_load())
        ),
        lambda: draft.write("station_time_use", station_time_use(marts[UTILIZATION])),
        lambda: draft.write("request_outcomes", request_outcomes(marts.facts)),
    )
    draft.write_text(SUMMARY_FILE, render_markdown(draft.read(HEADLINE).first(), label))
    return draft.commit(label=label)
