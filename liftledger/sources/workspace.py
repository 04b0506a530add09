"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

_setup_lock = Lock()
_shipped_app_ids: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode, which runs on one machine, can fall back to a temporary one."""
    sc = spark.sparkContext
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="liftledger-")
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it is computed once and can be reused. The checkpoint survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it even if it is not installed on the executors."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _setup_lock:
        # If the package is not a directory, it was loaded from a --py-files archive that executors already have.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_path = Path(
            SparkFiles.getRootDirectory(),
            uuid4().hex,
            f"{package_dir.name}-modules.zip",
        )
        zip_path.parent.mkdir(parents=True)
        with ZipFile(zip_path, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        sc.addPyFile(str(zip_path))
        _shipped_app_ids.add(sc.applicationId)
