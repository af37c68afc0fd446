"""Parquet tables whose partitions are replaced while others read them.

Every write puts its partitions into a new folder, ``<table>/write=<id>``, and
then adds a small file to ``<table>/_lists`` that names the folders which make
up the table from then on.  Readers take the newest complete list, so they see
the table as it was before a write or after it, and a stopped write changes
nothing.  One job writes to a table at a time; a second one that finishes first
makes the other fail instead of losing rows.

Folders that no longer belong to a table stay, as readers may still use them;
:func:`unused_folders` names them for clean-up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LISTS = "_lists"
END = "end of list"


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def _current(spark: SparkSession, path: str) -> tuple[int, list[str] | None]:
    """The number of the newest list, and the partition folders of the newest complete one."""
    names = [n for n in _names(spark, f"{path}/{LISTS}") if n.isdigit()]
    for name in reversed(names):
        fs, at = _file_system(spark, f"{path}/{LISTS}/{name}")
        stream = fs.open(at)
        try:
            lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        finally:
            stream.close()
        if lines[-1] == END:
            return int(names[-1]), lines[:-1]
    return int(names[-1]) if names else 0, None


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a write to the table at ``path`` has been completed."""
    return _current(spark, path)[1] is not None


def read_partitions(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the table at ``path`` as they are now; later writes do not touch them."""
    folders = _current(spark, path)[1]
    if folders is None:
        raise FileNotFoundError(f"no table at {path}")
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", path)
            .parquet(*[f"{path}/{f}" for f in folders]).drop("write"))


def replace_partitions(rows: DataFrame, path: str, by: str, whole: bool = False, gather: bool = True) -> None:
    """Replace the partitions of the table at ``path`` that occur in ``rows``.

    Others stay, unless ``rows`` are the ``whole`` table.  ``rows`` may read
    from the table itself.  Large partitions are written by several tasks,
    except in sessions without adaptive execution, such as those of streams.

    Without ``gather`` the rows are written where they lie, one file per task
    and partition.  That saves a shuffle where a table has few partitions.
    """
    spark = rows.sparkSession
    number, folders = _current(spark, path)
    write = f"write=w{uuid.uuid4().hex}"
    if gather:
        adaptive = spark.conf.get("spark.sql.adaptive.enabled") == "true"
        rows = rows.hint("rebalance", by) if adaptive else rows.repartition(by)
    rows.write.partitionBy(by).parquet(f"{path}/{write}")
    new = [n for n in _names(spark, f"{path}/{write}") if n.startswith(f"{by}=")]
    kept = [] if whole else [f for f in folders or [] if f.split("/")[1] not in new]
    fs, at = _file_system(spark, f"{path}/{LISTS}/{number + 1:012d}")
    stream = fs.create(at, False)
    try:
        stream.write(bytearray("\n".join([*kept, *[f"{write}/{n}" for n in new], END]), "utf-8"))
    finally:
        stream.close()


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Partition folders at ``path`` that the table no longer uses, for deletion once no reader needs them.

    Call it while no job writes to the table.
    """
    used = set(_current(spark, path)[1] or [])
    found = [f"{w}/{n}" for w in _names(spark, path) if w.startswith("write=")
             for n in _names(spark, f"{path}/{w}") if "=" in n]
    return [f"{path}/{f}" for f in found if f not in used]
