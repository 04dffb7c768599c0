"""Helpers for inspecting executed plans and task metrics in the Spark event log."""

import contextlib
import json
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionEvents:
    """Spark listener events captured during an ``executed`` block."""

    events: list[dict] = field(default_factory=list)

    def of_kind(self, suffix: str) -> list[dict]:
        """Return the events whose name ends with ``suffix``."""
        return [event for event in self.events if event["Event"].endswith(suffix)]

    def nodes(self) -> Iterator[dict]:
        """Yield all nodes from every version of each plan, including the plans for checkpoints and writes."""
        stack = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        while stack:
            yield (node := stack.pop())
            stack += node["children"]

    def rows_scanned(self, path: str) -> list[int]:
        """Return per-task row counts for file scans whose location contains ``path``."""
        scans = (
            node
            for node in self.nodes()
            if path in node.get("metadata", {}).get("Location", "")
        )
        return self._per_task(scans, "number of output rows")

    def rows_gathered(self) -> list[int]:
        """Return per-task counts of rows read from single-partition exchanges, e.g. for an unpartitioned window."""
        exchanges = (
            node
            for node in self.nodes()
            if node["simpleString"].startswith("Exchange SinglePartition")
        )
        return self._per_task(exchanges, "records read")

    def _per_task(self, nodes: Iterable[dict], metric_name: str) -> list[int]:
        accumulator_ids = {
            metric["accumulatorId"]
            for node in nodes
            for metric in node["metrics"]
            if metric["name"] == metric_name
        }
        updates = (
            update
            for event in self.of_kind("TaskEnd")
            for update in event["Task Info"]["Accumulables"]
        )
        return [
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        ]


@contextlib.contextmanager
def executed(spark: SparkSession) -> Iterator[ExecutionEvents]:
    """Capture the Spark events emitted in a ``with`` block. They are available only after the block exits."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    result = ExecutionEvents()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.addSparkListener(listener)
        try:
            yield result
            sc.listenerBus().waitUntilEmpty(120_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        result.events += map(json.loads, Path(log_dir, "log").read_bytes().splitlines())
