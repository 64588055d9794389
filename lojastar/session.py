"""Where jobs write their intermediate and published tables.

Jobs that persist state take an explicit folder.  When none is given they
use a fresh folder under the shared folder that the cluster names in
``spark.checkpoint.dir`` -- never a machine-local temporary folder, which an
executor on another host could not read.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: How stored tables are compressed: most of their bytes are keys in hex, which this halves.
COMPRESSION = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session has none."""
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # a Spark Connect session has no SparkContext
            folder = None
    if not folder and _is_local(spark):
        # In local mode the driver is the only machine, so its disk is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lojastar-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder that every executor can reach"
        )
    return folder.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of job ``label`` in the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/lojastar/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df, folder: str):
    """Write ``df`` as Parquet to ``folder`` and read it back.

    Cuts the lineage so later readers scan the written columns instead of
    recomputing the plan, and lets them prune columns at the scan.
    """
    df.write.mode("overwrite").parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.parquet(folder)


def write_all(writes, max_parallel: int = 4) -> list:
    """Run independent writes as concurrent Spark jobs; returns their results.

    ``writes`` is a list of no-argument callables, each running one job.
    Spark schedules jobs submitted from several threads side by side, so
    small tables do not leave the cluster idle while one of them finishes.
    The first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        futures = [pool.submit(w) for w in writes]
        return [f.result() for f in futures]
