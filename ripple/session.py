"""Session helpers shared by every job.

Jobs never build their own session when one is handed to them; they only pin the
settings their results depend on (UTC rendering of times) and find the shared
folder for checkpoints and intermediate tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, as every time label in this library is UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(app_name: str = "ripple", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Session for the standalone jobs: AQE on, UTC, no web UI.

    On a cluster the master and the checkpoint folder come from spark-submit; locally
    they default to all cores and a fresh folder.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        # keyed streaming state (seen tick ids, per-hour users, partial matches) can outgrow memory
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    shared_folder(spark)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, read from ``spark.checkpoint.dir``.

    Only when the setting is absent (a local run or a test) is a fresh local folder
    chosen; it is registered as the context's checkpoint folder, so every later
    caller sees the same one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="ripple-ckpt-")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one intermediate table or checkpoint."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code can open a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Functions handed to ``mapInPandas``, ``applyInPandas``, UDTFs and data sources are
    pickled by reference to their module; on a cluster the workers need the package.
    It is zipped into the shared folder and added with ``addPyFile``. When the package
    is already importable on the workers (installed), nothing is shipped.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    shared = shared_folder(spark)
    if "://" in shared and not shared.startswith("file:"):
        # the archive is built by this process and then shipped by Spark from here
        target = tempfile.mkdtemp(prefix="ripple-pyfiles-")
    else:
        target = local_path(scratch_path(spark, "pyfiles"))
        os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "ripple"), "zip", os.path.dirname(pkg_dir), "ripple")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there. Other read errors raise."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where several branches of one plan consume an expensive derived input (a
    JSON decode, say): they then scan compact columns instead of each redoing the
    work. The table lives in the cluster's checkpoint folder, so it survives the
    loss of any executor, and it cuts the lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

