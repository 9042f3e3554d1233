"""Spark session settings the jobs rely on.

All times are UTC, adaptive execution re-plans joins and partition counts at
run time, and ANSI casts make bad values fail instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM never compiles longer methods.  Code generated for the rows of wide tables is longer,
    # and would be interpreted; above this limit Spark generates shorter methods instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None,
    app_name: str = "matchcast",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    On a cluster leave ``master`` unset so the launcher decides; tests pass
    ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set what a session made elsewhere may lack: zone and ANSI casts, which change results, and the limit for wide rows."""
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.codegen.hugeMethodLimit"):
        spark.conf.set(key, REQUIRED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, models and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Only a local-mode session without that setting
    gets a fresh folder of its own, which is then set on the session; on a
    cluster a missing setting is an error, never a machine-local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        root = tempfile.mkdtemp(prefix="matchcast-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run's outputs."""
    import uuid

    return f"{checkpoint_root(spark).rstrip('/')}/{kind}/{uuid.uuid4().hex}"
