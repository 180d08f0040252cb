"""Session helpers: shared work folders and checkpoints.

Iterative operators (connected components, grid refinement) cut their lineage
by writing tables to the folder the cluster names in ``spark.checkpoint.dir``;
these go when the process ends.  Output folders of the file jobs default to a
sub-folder of the same shared location.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session
    without that setting gets a fresh temporary folder; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="planar-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared checkpoint folder, e.g. for job outputs."""
    root = checkpoint_root(spark).rstrip("/")
    # The context appends a random sub-folder to the configured directory;
    # outputs live next to it so that reruns find the same path.
    base = root.rsplit("/", 1)[0] if "/" in root else root
    return "/".join([base, "planar", *parts])


#: Parent of this process's scratch tables in each shared folder, none of which a later process reads.
_RUN = uuid.uuid4().hex
_SCRATCH: set[str] = set()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one scratch table.

    It lasts as long as this process, since any DataFrame of the session may still read it.
    """
    run = shared_folder(spark, "scratch", _RUN)
    if run not in _SCRATCH:
        _SCRATCH.add(run)
        atexit.register(_remove, spark._jvm, spark._jsc.hadoopConfiguration(), run)
    return f"{run}/{name}-{uuid.uuid4().hex}"


def _remove(jvm, configuration, folder: str) -> None:
    """Delete a scratch folder, unless Spark's process has gone before this one."""
    with contextlib.suppress(Py4JError, OSError):
        place = jvm.org.apache.hadoop.fs.Path(folder)
        place.getFileSystem(configuration).delete(place, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def cut_lineage(df: DataFrame, name: str = "step") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Loops (connected components, pointer doubling, grid tuning) call this
    once per round, so every round starts from a short plan, and a lost
    executor never forces recomputation of earlier rounds: the table lives
    in the shared checkpoint location, not on the executor.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``planar`` importable in Python workers (once per Spark context).

    Operators that run Python inside tasks (Arrow-batched hull kernels, text
    formatting) call this; it zips the package and adds it with ``addPyFile``,
    which Spark distributes to every executor.  Nothing happens when the
    workers can already import the package from an installed distribution.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in package_dir:
        _SHIPPED.add(app)
        return
    target = os.path.join(tempfile.mkdtemp(prefix="planar-pyfiles-"), "planar.zip")
    root = os.path.dirname(package_dir)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)
