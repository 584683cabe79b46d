"""Session settings and shared-storage helpers.

The jobs only rely on standard Spark settings. ``recommended_conf`` lists the
ones that matter for them: adaptive execution (runtime coalescing, skew-join
splitting and broadcast conversion behind a size check), UTC as the session
zone for rendered times, and Arrow for the few pandas steps.

Intermediate results that must not be recomputed (because later steps must
see exactly the same rows) are written once as Parquet tables in the shared
folder the cluster names in ``spark.checkpoint.dir`` and read back.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Settings a running session may change; the profile's wide aggregates keep
# about ten buffer fields per column pair, past the default whole-stage codegen
# limit of 100 fields, so the limit is raised (Spark falls back to interpreted
# code by itself if a generated method grows too large).
SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.maxFields": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are tuned for; size shuffle partitions to the data."""
    return {"spark.sql.shuffle.partitions": str(shuffle_partitions), **SQL_CONF, "spark.ui.enabled": "false"}


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_CONF`` to a running session."""
    for k, v in SQL_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", app_name: str = "tableprism",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ``recommended_conf`` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = recommended_conf(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext, or from ``spark.checkpoint.dir`` when the context has not picked it
    up yet. Where neither is set, a local session gets a temporary folder; a cluster must name a
    folder that all its machines share.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        d = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
        if not d and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(d or tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str = "fixed") -> DataFrame:
    """Compute ``df`` once, store it as Parquet under the shared checkpoint folder, and read it back.

    This cuts the lineage: later steps see exactly these rows even if
    executors are lost and tasks re-run, and the input is not recomputed.
    Facts about the physical layout that later steps need (partition ids,
    positions) must be columns of ``df``, since the stored table is read back
    in whatever splits its files give.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique per call."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tableprism-{label}-{uuid.uuid4().hex[:12]}"
