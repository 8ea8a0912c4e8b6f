"""Session settings and the shared work folder.

Jobs that write files (landed images, manifests, gold tables, models, stream
checkpoints) put them under one shared root: the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is on shared storage, so
every executor and a restarted driver see the same files.  Only when the
setting is absent (a laptop, a unit test) do we create a private folder and set
it on the session.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "pagesift", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    AQE re-plans joins and coalesces small shuffle partitions at run time; skew
    join splitting is on for the hot-class keys.  The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.executor.extraJavaOptions": "-Dfile.encoding=UTF-8",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


_PRIVATE_ROOTS: dict[str, str] = {}
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers run parts of it.

    ``build_session`` does so; a session made elsewhere needs this call, the
    package on the executors' Python path, or ``--py-files``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="pagesift-code-"), "pagesift"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, creating a private one if unset.

    A private folder is seen by one machine only, so on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        app = spark.sparkContext.applicationId
        root = _PRIVATE_ROOTS.get(app)
        if root is None:
            root = _PRIVATE_ROOTS[app] = tempfile.mkdtemp(prefix="pagesift-")
            try:
                spark.conf.set(CHECKPOINT_CONF, root)
            except Exception:
                pass  # a core setting may be read-only at run time; the private root is remembered here
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    path = f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
