"""A streaming sink that applies each micro-batch to a versioned table set exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltledger.functions.columns import aliased_exprs
from voltledger.sources.scratch import materialize, temporary_scratch
from voltledger.sources.versions import DraftVersion, VersionedTableSet


def start_versioned_sink(
    stream: DataFrame,
    target: VersionedTableSet,
    apply_batch: Callable[[DataFrame, DraftVersion], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that commits one version of ``target`` per batch.

    The batch ID is committed with the tables, so a batch replayed after a restart is detected and
    skipped. The checkpoint is stored in the target's folder, as neither is valid without the other.
    With a trigger interval ``every`` (such as ``"1 minute"``) the stream keeps running; otherwise
    it stops after processing all available data. Spark does not prune columns through this sink,
    so ``stream`` should contain only the columns that a batch needs.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = target.revision()
        if batch_id <= draft.notes.get("batch_no", -1):
            # A replayed batch must still be computed for the state store to advance.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_scratch(target.root.spark):
            apply_batch(batch, draft)
        draft.commit(batch_no=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target.root.path}/checkpoint")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def upsert_totals(
    draft: DraftVersion,
    name: str,
    increments: DataFrame,
    key_columns: Sequence[str],
    layout: Layout,
    derive_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add the non-key columns of ``increments`` to the stored totals, matching on ``key_columns``.

    Only the affected partitions are read and rewritten. ``derive_columns`` computes the table's
    remaining columns from the sums.
    """
    if name not in draft.tables:
        draft.write(name, derive_columns(increments), layout)
        return
    increments = materialize(increments, "additions")
    affected_partitions = layout.partitions_of(increments)
    combined = (
        draft.read(name, affected_partitions)
        .select(*increments.columns)
        .unionByName(increments)
    )
    sum_exprs = {
        column: f"sum({column})"
        for column in increments.columns
        if column not in key_columns
    }
    draft.swap(
        name,
        affected_partitions,
        derive_columns(combined.groupBy(*key_columns).agg(*aliased_exprs(**sum_exprs))),
    )
