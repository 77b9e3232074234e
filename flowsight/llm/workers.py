"""Preparing a session for operators that read whole texts in Arrow tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession

from flowsight.session import ship_package

#: Rows of one Arrow batch; texts are long, and a batch is held in memory whole.
BATCH_ROWS = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers, and lower the session's rows per Arrow batch to ``BATCH_ROWS``."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))
