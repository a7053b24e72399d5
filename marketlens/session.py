"""Where jobs keep their durable intermediate state.

Streaming checkpoints, incremental tables and lineage cuts must live on storage that
every executor shares and that survives the loss of any one machine.  The cluster
names that folder in ``spark.checkpoint.dir``; jobs read it from the session.  Only
when it is unset (a local session, as in tests) is a private folder created and
registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up locally if unset."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; a cluster needs a shared folder for checkpoints and job state"
        )
    # ``spark.checkpoint.dir`` cannot change in a running session; registering the
    # folder with the context makes later calls find it.
    root = tempfile.mkdtemp(prefix="marketlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def session_for(app: str, ui: bool = False) -> SparkSession:
    """The session of a command-line job; the web UI is off unless asked for."""
    return SparkSession.builder.appName(app).config("spark.ui.enabled", str(ui).lower()).getOrCreate()
