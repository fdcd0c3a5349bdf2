"""Session settings and shared folders.

The warehouse writes its tables, and cuts long lineages, in the shared folder
that the cluster names in ``spark.checkpoint.dir``. That setting is read from
the session; only a local session without it gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def recommended_conf(shuffle_partitions: int = 200) -> dict:
    """Settings the warehouse's plans are designed for.

    Adaptive execution re-plans joins from run-time sizes (broadcasting a side
    only when it is measured small), coalesces small shuffle partitions and
    splits skewed ones; the UI is off for batch runs.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.parquet.aggregatePushdown": "true",
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and warehouse tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh temporary folder; on a cluster the
    setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="cardwatch-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/cardwatch-{purpose}-{uuid.uuid4().hex[:12]}"


def small_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A few rows held here, such as a file list, as a DataFrame; each row is a tuple in the order of ``schema``.

    The rows are handed over as Arrow data, so executors start no Python workers to read them.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))
    columns = zip(*rows) if rows else [()] * len(fields)
    table = pa.Table.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, fields)], schema=fields)
    return spark.createDataFrame(table, StructType.fromDDL(schema))


_SHIPPED = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable by the executors' Python workers.

    Zips the package and hands it to ``SparkContext.addPyFile``, which copies
    it to every executor. Only code that runs Python on executors needs it;
    a package already installed on the cluster makes it a no-op in effect.
    """
    import os
    import zipfile

    name = package.__name__
    key = (id(spark.sparkContext), name)
    with _SHIP_LOCK:
        if key in _SHIPPED:
            return
        _ship(spark, package, name)
        _SHIPPED.add(key)


def _ship(spark: SparkSession, package, name: str) -> None:
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(package.__file__))
    base = os.path.dirname(root)
    out = os.path.join(tempfile.mkdtemp(prefix="code-"), f"{name.replace('.', '_')}.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(out)
