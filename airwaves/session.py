"""Session helpers: shipping the package to Python workers, checkpoints, work folders."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED_FLAG = "airwaves.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``airwaves`` importable in Python workers (for the Arrow-batched UDFs).

    On a cluster where the package is installed on every node this is harmless.
    The zip is written once per application and handed to ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED_FLAG) == "1" or getattr(sc, "_airwaves_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("airwaves", os.path.relpath(full, pkg_dir))
                    zf.write(full, arc)
    out_dir = tempfile.mkdtemp(prefix="airwaves-pyfiles-")
    path = os.path.join(out_dir, "airwaves.zip")
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())
    sc.addPyFile(path)
    sc._airwaves_shipped = True


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the application.

    Uses the directory already set on the context, else ``spark.checkpoint.dir``
    from the configuration. On a cluster it raises when neither is set: a
    machine-local default would not survive the loss of an executor. In local
    mode a fresh folder under /tmp is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        try:
            conf_dir = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_dir = None
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
            )
        # Local mode runs on one machine, so a local folder is shared by every task.
        conf_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back.

    Like a checkpoint this cuts the lineage. Spark also learns the table's real size, by which it
    chooses joins; after a checkpoint it goes on with estimates, which self-joins in a loop blow up.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables, inside the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/airwaves-work/{name}-{uuid.uuid4().hex[:12]}"
