"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    # Day and month windows are UTC; every date derived from a timestamp
    # relies on the session zone.
    "spark.sql.session.timeZone": "UTC",
    # INT96 timestamps carry no min/max statistics; micros keep file skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Item documents may repeat a name; the last value counts, as in other JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

#: Kept as they are where the session sets them.
TASK_LIMITS = {
    # Compressed; item documents take ten times that in a sort, so tasks stay at a few
    # hundred megabytes however large the tables are.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Rows of whole texts or documents that pass between Spark and Python at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

#: For jobs on item documents, where the session sets none; other jobs do without it.
DOCUMENT_LIMITS = {
    # Spark joins small partitions up to the size above but doesn't divide large ones, so
    # there are enough of them for 16 GB of shuffled documents, whatever number the session
    # has for its shuffles.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}

_SHIPPED: set[str] = set()


def prepare(spark: SparkSession, documents: bool = False) -> SparkSession:
    """Apply the settings every job needs, and those for item ``documents``, and make the
    package importable on the executors; safe to call repeatedly."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in (TASK_LIMITS | DOCUMENT_LIMITS if documents else TASK_LIMITS).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in DOCUMENT_LIMITS.items():
        if not documents and spark.conf.get(key, None) == value:
            spark.conf.unset(key)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers once per Spark
    context, as ``--py-files`` would: Arrow UDFs and per-partition writers
    refer to its functions by module. The archive goes to the shared folder
    so that every executor can fetch it."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import zipfile
    from pathlib import Path

    package = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package.rglob("*")):
            if path.is_file() and path.suffix in (".py", ".sql"):
                archive.write(path, f"{package.name}/{path.relative_to(package)}")
    target = f"{shared_dir(spark).rstrip('/')}/{package.name}-{uuid.uuid4().hex[:12]}.zip"
    if "://" in target and not target.startswith("file:"):
        from pyarrow import fs

        filesystem, plain = fs.FileSystem.from_uri(target)
        with filesystem.open_output_stream(plain) as out:
            out.write(buffer.getvalue())
    else:
        local = target.removeprefix("file:")
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as out:
            out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` when it is set. A local session
    without one gets a private temporary folder, recorded in the session so that
    later calls share it. On a cluster, other machines could not read such a
    folder, so the setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="granary-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under :func:`shared_dir` for one run."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def free_finished(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and broadcasts of finished steps now.

    It deletes them once nothing refers to their results, but only notices when the driver
    collects garbage. A job of many short steps fills the disks long before that happens.
    """
    gc.collect()  # the references that Python objects hold
    spark.sparkContext._jvm.java.lang.System.gc()
