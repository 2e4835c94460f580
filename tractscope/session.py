"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("tractscope")

# Settings the jobs are tuned for. Adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams remember every line they loaded; this store keeps that on disk, not in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tractscope", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings, plus any overrides."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and stored tables of the jobs live below it, so every executor
    can reach them. The setting must be made by whoever starts the cluster; only
    a local-mode session without it gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        # Spark places RDD checkpoints in a per-application child of the folder.
        return existing.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        # In local mode every executor shares this machine, so a local folder is shared.
        root = tempfile.mkdtemp(prefix="tractscope-local-")
        spark.conf.set("spark.checkpoint.dir", root)
        sc.setCheckpointDir(root)
        log.info("spark.checkpoint.dir was unset; using %s for this local session", root)
        return root
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def warehouse_for(spark: SparkSession, folder: str, name: str = "warehouse", lasting: bool = False) -> str:
    """A folder below the checkpoint root for the tables built from ``folder``.

    Each call gives a new one, so a job starts from its inputs alone and results
    returned earlier stay readable. A ``lasting`` place is the same for the same
    inputs; a job that resumes after a stop finds its finished steps there.
    """
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12] if lasting else uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/tractscope/{name}-{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes the rows below the checkpoint folder and returns a DataFrame reading them.

    This cuts the lineage: later jobs that scan the rows several times (ranking,
    iterative joins) neither recompute the upstream plan nor depend on lost
    executors to rebuild it. Writing Parquet computes the rows once, where an
    unpersisted RDD checkpoint would compute them twice.
    """
    root = checkpoint_root(df.sparkSession)
    path = f"{root}/tractscope-cuts/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within it, a setting of the session has another value."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def partitions_unsorted(spark: SparkSession, most: int = 32) -> Iterator[None]:
    """Within it, a task writes up to ``most`` partitions side by side, and needn't hold and sort its rows first.

    This suits tables of few partitions. Rows of any further ones are sorted.
    """
    with _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most)):
        yield


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark generates no method that is too large for the JVM to compile.

    For rows of many computed columns Spark would put a whole stage into one method. The JVM
    only interprets methods of more than 8000 bytes, which takes far longer.
    """
    with _setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000"):
        yield
