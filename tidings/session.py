"""Spark session settings and the shared folder that jobs write state into."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every tidings application wants: UTC session time, adaptive query
# execution (partition coalescing and skew-join splitting at run time) and
# Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tidings",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the tidings defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs that keep state (streams, lineage cuts, written intermediate tables)
    put it here so that it survives the loss of any executor. The folder must
    be set by whoever launches the application, either as
    ``spark.checkpoint.dir`` or with ``SparkContext.setCheckpointDir``.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running stateful jobs"
        )
    return root.rstrip("/")


# For every open ``released_work`` block, the folders made since it began.
_made_in_blocks: list[list[str]] = []


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    folder = f"{checkpoint_root(spark)}/tidings-{purpose}-{uuid.uuid4().hex[:12]}"
    for made in _made_in_blocks:
        made.append(folder)
    return folder


@contextmanager
def released_work(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the work folders that jobs made inside it.

    A job's result may read its work folders, so use or write it inside the block:

        with released_work(spark):
            top_terms_by_category(spark, tables_dir).write.parquet(path)

    Only folders made by this process inside the block are removed.
    """
    made: list[str] = []
    _made_in_blocks.append(made)
    try:
        yield
    finally:
        _made_in_blocks[:] = [other for other in _made_in_blocks if other is not made]
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
