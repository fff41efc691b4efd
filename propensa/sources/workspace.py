"""The shared folder where jobs write their tables, models and stream progress.

Jobs that must persist results (current contacts, quarantined feed lines,
exported CSV, fitted models, stream checkpoints) write below the folder that the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a lost executor never takes written results with it.  Each Spark
application gets its own sub-folder, so concurrent applications do not collide,
and every write goes to a new folder, so nothing written is ever replaced.
"""

from __future__ import annotations

import os
import re
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            root = os.path.dirname(sc_dir.rstrip("/"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder. "
            "Set it on the session (for example --conf spark.checkpoint.dir=<shared path>)."
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below this application's work folder in the shared root."""
    app = re.sub(r"[^A-Za-z0-9_.-]", "_", spark.sparkContext.applicationId)
    return "/".join([shared_root(spark), "propensa", app, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path below ``work_path(*parts)``, one per write.

    Each run writes its own folder, so DataFrames still reading an earlier
    run's output are never disturbed and nothing needs to be deleted.
    """
    run = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    return work_path(spark, *parts, run)
