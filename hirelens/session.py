"""A SparkSession configured for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "hirelens", **conf: str) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time.

    Extra settings, such as ``spark.checkpoint.dir`` or shuffle partitions
    sized to the data, are passed as ``**{"spark.key": "value"}``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Jobs that run Python on executors (``mapInArrow``) call this; it zips the
    package on the driver and hands it to ``addPyFile``, as ``--py-files``
    would.  Clusters that install the package on every node can skip it.
    """
    import os
    import shutil
    import tempfile
    from pathlib import Path

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg = Path(__file__).resolve().parent
    out = tempfile.mkdtemp(prefix="hirelens-pkg-")
    archive = shutil.make_archive(os.path.join(out, "hirelens"), "zip", pkg.parent, pkg.name)
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
