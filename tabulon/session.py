"""Session-level helpers: where jobs may write, and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Sends the package's modules to the executors, once for each application.

    Functions that run in Python workers are looked up by module name there.
    """
    context = spark.sparkContext
    root = os.path.dirname(os.path.abspath(__file__))
    if context.applicationId in _sent or not os.path.isdir(root):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="tabulon-modules-"), "tabulon_modules.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, files in os.walk(root):
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _sent.add(context.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their side outputs, model files and stream state under it, so
    every executor sees the same files.  The setting is read from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Where
    neither is set, a session on one machine uses a ``_checkpoints`` folder under
    its warehouse directory; on a cluster that is an error, as the executors
    might not see that folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse or not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
            )
        path = f"{warehouse.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tabulon/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and continue from the copy.

    Used where an iterative or multi-branch plan must see one fixed version of
    the data, and so that a lost executor recomputes from the saved copy.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
