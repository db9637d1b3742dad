"""Session helpers: where jobs keep checkpoints and intermediate tables.

On a cluster the shared folder comes from ``spark.checkpoint.dir``; jobs
read it from the session and never fall back to a machine-local folder.
``local_session`` is for tests and examples on one machine and sets a
scratch checkpoint folder only when none is configured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/keyflow/{name}/{uuid.uuid4().hex}"


def local_session(app: str = "keyflow", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests: few shuffle partitions, no UI, a checkpoint folder."""
    import tempfile

    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    if not spark.conf.get("spark.checkpoint.dir", None):
        folder = checkpoint_dir or tempfile.mkdtemp(prefix="keyflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark
