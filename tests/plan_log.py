"""Read the physical plans executed during a test, including checkpoints and writes, from the Spark event log."""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

UNUSED_EVENTS = [
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_ROW_WISE_OPERATORS = (
    "Exchange",
    "Project",
    "Filter",
    "WholeStageCodegen",
    "InputAdapter",
)


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)


class PlanLog:
    def __init__(self, spark: SparkSession, log_dir: Path):
        self._spark = spark
        (self._file,) = log_dir.glob(f"{spark.sparkContext.applicationId}*")
        self._offset = self._file.stat().st_size
        self._new_events()

    def plans(self) -> list[str]:
        """Return the physical plans executed since the test started or the log was last read."""
        return [event["physicalPlanDescription"] for event in self._executions()]

    def assert_scalable(self) -> None:
        """Assert there are no cross joins, row-at-a-time Python UDFs, or single-partition shuffles of unreduced rows."""
        nodes = [
            node
            for event in self._executions()
            for node in _walk_plan(event["sparkPlanInfo"])
        ]
        assert nodes
        assert not [
            node["simpleString"]
            for node in nodes
            if node["nodeName"] in _UNSCALABLE_OPERATORS
        ]
        for exchange in (
            node
            for node in nodes
            if node["simpleString"].startswith("Exchange SinglePartition")
        ):
            source = next(
                node
                for node in _walk_plan(exchange)
                if not node["nodeName"].startswith(_ROW_WISE_OPERATORS)
            )
            assert source["nodeName"].endswith(("Aggregate", "Limit")), source[
                "simpleString"
            ]
            assert "partial_collect_list" not in source["simpleString"]

    def shuffles(self) -> list[set[str]]:
        """Return the input columns of each shuffle since the test started or the log was last read."""
        inputs = re.findall(r"\) Exchange\nInput.*", "".join(self.plans()))
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]

    def _executions(self) -> list[dict]:
        return [
            json.loads(line)
            for line in self._new_events()[1:-1]
            if "SQLExecutionStart" in line[:100]
        ]

    def _new_events(self) -> list[str]:
        """Return the unread event log lines.

        Events are logged in order but asynchronously, so run a marker query and read up to its marker.
        """
        marker = f"mark_{uuid.uuid4().hex}"
        self._spark.range(0, 1, 1, 1).toDF(marker).collect()
        for _ in range(3000):
            with self._file.open("rb") as log:
                log.seek(self._offset)
                text, marker_found, _ = log.read().partition(marker.encode())
            if marker_found:
                self._offset += len(text)
                return text.decode(errors="replace").split("\n")
            time.sleep(0.01)
        raise TimeoutError("the event log stopped growing")
