"""Test helpers for inspecting Spark stage metrics and physical plans."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read``, ``shuffled`` and ``written`` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # Skipped stages process no rows and are evicted from the status store first in a long session.
        if (
            not (stage_info := tracker.getStageInfo(stage_id))
            or not stage_info.numCompletedTasks
        ):
            continue
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )


def operators_above_bucketed_scans(df: DataFrame) -> list[list[str]]:
    """Return the operator names above each bucketed scan, up to and including the nearest join."""
    operator_paths = []

    def walk(node, ancestors: list[str]) -> None:
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet") and node.bucketedScan():
            operator_paths.append(ancestors[::-1])
        for index in range(children.size()):
            walk(
                children.apply(index), [name] if "Join" in name else [*ancestors, name]
            )

    walk(df._jdf.queryExecution().executedPlan().initialPlan(), [])
    return operator_paths
