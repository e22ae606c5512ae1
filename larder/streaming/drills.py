"""Fault injection: fail a job at a chosen point to verify that a restart causes no data loss or duplicates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from larder.sources.layer import Load, Snapshot, Table
from larder.streaming.runner import StreamJob


class DrillFailure(Exception):
    """Raised deliberately to simulate a job failure."""


def fail_between_writes(job: StreamJob, table: Table) -> bool:
    """Run the job's next micro-batch and fail it just before it writes `table`. Its other tables are written.

    Returns whether the write was reached and the failure injected.
    """

    def apply_with_failure(load: Load, batch_df: DataFrame) -> None:
        original_append = load.append

        def append_or_fail(target: Table, df: DataFrame) -> None:
            if target is table:
                raise DrillFailure(f"stopped before writing {table.name}")
            original_append(target, df)

        load.append = append_or_fail
        job.apply(load, batch_df)

    return _run_until_injected_failure(replace(job, apply=apply_with_failure))


def fail_before_commit(job: StreamJob) -> bool:
    """Run the job's next micro-batch and fail it after its table writes but before the commit.

    Returns whether there was a micro-batch to fail.
    """

    def apply_with_failure(load: Load, batch_df: DataFrame) -> None:
        job.apply(load, batch_df)
        raise DrillFailure("stopped before the commit")

    return _run_until_injected_failure(replace(job, apply=apply_with_failure))


def fail_before_progress(job: StreamJob) -> bool:
    """Run the job until it has published a micro-batch and fail it before Spark checkpoints its progress.

    Returns whether there was anything to publish.
    """

    def publish_with_failure(committed: Snapshot) -> None:
        if job.publish:
            job.publish(committed)
        raise DrillFailure("stopped before recording progress")

    return _run_until_injected_failure(replace(job, publish=publish_with_failure))


def _run_until_injected_failure(job: StreamJob) -> bool:
    try:
        job.catch_up()
    except StreamingQueryException as error:
        # The Python exception comes back from the JVM as text.
        if f"{DrillFailure.__name__}: stopped" not in str(error):
            raise
        return True
    return False
