"""Session helpers: a local session for tests and a shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with AQE on and the web UI off, as used by tests and benchmarks."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sondeo")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a
    local session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="sondeo-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for tables one run writes.

    The path keeps the root's scheme, so every writer resolves it to the same shared
    storage; Spark creates the folder when it writes there.
    """
    return f"{checkpoint_root(spark)}/sondeo/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` as a reliable checkpoint in the shared folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """The rows of ``df`` from a Parquet table written once to a new work folder.

    For tables of many short rows that are read several times: each read decodes only the
    columns it needs, where a checkpoint decodes every row whole.
    """
    path = f"{work_folder(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that run Arrow batch functions.

    A zip of the package is staged next to the driver once per application and handed to
    ``addPyFile``; Spark's own file server sends it to every executor, so the location of
    the checkpoint folder does not matter.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="sondeo-package-"), "sondeo.zip")
    with zipfile.ZipFile(target, "w") as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
