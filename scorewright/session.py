"""SparkSession defaults for running the pipelines."""

import tempfile

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    On a cluster `spark.checkpoint.dir` must name a shared folder and is used
    as is; without it a cluster run stops here rather than checkpoint to a
    folder that only one machine sees. Only a local session (a test or a
    single-machine run) with nothing configured takes `fallback` or a new
    temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if fallback is None and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(fallback or tempfile.mkdtemp(prefix="scorewright-ckpt-"))
    return sc.getCheckpointDir()


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "scorewright") -> SparkSession:
    """A local session with the settings the pipelines are tuned for."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark
