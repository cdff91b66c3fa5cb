"""The warehouse folder layout and the pipeline stages that populate it.

raw/<site>/*.jsonl   raw files            marts/       the five marts
downloads/           landing outcomes     published/   consumer-facing tables
sessions/            ingested sessions    report/      default report location
refresh/             progress and lock of the scheduled refresh
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from voltledger.ingest.pages import AssembledDownloads
from voltledger.plans import build, ingestion, landing, publish, report
from voltledger.plans.ingestion import RawInput
from voltledger.settings import Limits, Thresholds
from voltledger.sources.raw_folder import RawFolder
from voltledger.sources.versions import VersionedTableSet, Version


@dataclass(frozen=True)
class Warehouse:
    """Pipeline stages that can run independently, each reading the previous stage's last commit.

    A stage raises ``JobFailed`` if downstream stages must not run. ``archive`` holds raw lines
    stored as tables; they are ingested together with the raw folder, whose files take precedence.
    """

    spark: SparkSession
    folder: str | os.PathLike
    report_folder: str | os.PathLike | None = None
    archive: RawInput | None = None
    limits: Limits = Limits()
    thresholds: Thresholds = Thresholds()

    def tables(self, name: str) -> VersionedTableSet:
        return VersionedTableSet(self.spark, f"{self.folder}/{name}")

    @property
    def raw(self) -> RawFolder:
        return RawFolder(self.spark, f"{self.folder}/raw")

    @property
    def downloads(self) -> VersionedTableSet:
        return self.tables("downloads")

    @cached_property
    def sessions(self) -> VersionedTableSet:
        return self.tables("sessions")

    @cached_property
    def marts(self) -> VersionedTableSet:
        return self.tables("marts")

    @property
    def published(self) -> VersionedTableSet:
        return self.tables("published")

    @property
    def reports(self) -> VersionedTableSet:
        return VersionedTableSet(
            self.spark, self.report_folder or f"{self.folder}/report"
        )

    def land(self, downloads: DataFrame, attempts: DataFrame) -> AssembledDownloads:
        return landing.land(downloads, attempts, self.raw, self.downloads)

    def ingest(self) -> Version:
        version = ingestion.ingest(self._raw_input(), self.sessions, self.limits)
        ingestion.require_sessions(version)
        return version

    def build(self) -> Version:
        sessions = ingestion.read_loaded_sessions(self.sessions.latest())
        marts_version = build.build_marts(
            sessions, self.marts, self.thresholds, self.limits
        )
        return build.require_validated_marts(marts_version).version

    def report(self, label: str = "") -> Version:
        return report.write_report(
            build.require_validated_marts(self.marts.latest()), self.reports, label
        )

    def publish(self) -> Version:
        sessions = ingestion.read_loaded_sessions(self.sessions.latest())
        marts = build.require_validated_marts(self.marts.latest())
        return publish.publish(sessions, marts, self.published, self.limits)

    def rebuild(self, label: str = "") -> Version:
        """Run the ingest, build and report stages, stopping at the first failure."""
        self.ingest()
        self.build()
        return self.report(label)

    def _raw_input(self) -> RawInput:
        if self.archive is None:
            return RawInput.from_folder(self.raw)
        if not self.raw.root.exists():
            return self.archive
        return self.archive.overlaid_by(RawInput.from_folder(self.raw))
