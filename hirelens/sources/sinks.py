"""Writing result tables and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> bool:
    """Replace the table at ``path`` with ``df``; an empty result writes nothing.

    Returns whether anything was written.  CSV is written headed, in plain
    UTF-8, with values left untrimmed.
    """
    # Persist so the emptiness check and the write compute each partition once; counting fills all of them in parallel.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not df.count():
            return False
        _save(df, path, fmt, partition_by)
        return True
    finally:
        df.unpersist()


def _save(df: DataFrame, path: str, fmt: str, partition_by: list[str] | None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        (w.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("escape", '"').option("quoteAll", True).csv(path))
    else:
        w.format(fmt).save(path)


def read_written(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """The table that ``write_table`` wrote, with the types it had.  CSV has no empty text: it comes back as null."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    return reader.format(fmt).load(path)


def table_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job keeps table ``name``: below ``out_dir``, else below the shared folder; each run replaces it there."""
    return f"{(out_dir or shared_dir(spark) + '/hirelens/tables').rstrip('/')}/{name}"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as ``spark.checkpoint.dir`` names it.

    Jobs that store results or keep stream state write below it, so the data
    survives the loss of any executor.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/hirelens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage like a checkpoint, computes the stage a single time, and
    lets later steps read only the columns they need.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Remove a table that ``stored`` wrote in this run, once nothing reads it any more."""
    spark = df.sparkSession
    for file in df.inputFiles()[:1]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(file).getParent()
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
