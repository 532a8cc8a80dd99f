"""Measure the shuffle, output and result bytes of Spark jobs from the event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from tillstar.session import session_settings


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics for the jobs run inside the block.

    On exit, the yielded counter holds the bytes ``shuffled``, ``written`` and ``collected``, and the number of
    ``shuffling_tasks``. Automatic broadcast joins are disabled inside the block.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty(120_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as events:
            for task in filter(
                None, (json.loads(event).get("Task Metrics") for event in events)
            ):
                shuffle_bytes = task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                metrics.update(
                    shuffled=shuffle_bytes, shuffling_tasks=int(shuffle_bytes > 0)
                )
                metrics.update(
                    written=task["Output Metrics"]["Bytes Written"],
                    collected=task["Result Size"],
                )
