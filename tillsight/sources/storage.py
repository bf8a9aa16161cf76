"""Table storage over Hadoop's FileSystem API, so the same code works on local
disks, HDFS and object stores.

Every write goes to a new version folder under the table's path. A small marker
naming the version is written last, and readers take the newest version that has
one. A run that stops halfway leaves a folder without a marker, which no reader
looks at, and nothing depends on renaming folders, which object stores do by
copying. Versions of earlier runs are left for the operator to expire; files
written with ``replace`` drop the versions that this process wrote before.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_committed"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    hpath = _jvm(spark).org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _create_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0].value if rows else ""


def new_version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions of the table at path, oldest first."""
    return [n for n in list_names(spark, f"{path}/{COMMITTED}") if n.startswith("v")]


def committed_as(spark: SparkSession, path: str, label: str) -> str | None:
    """The complete version written under a label, such as a batch number."""
    return next((n for n in committed(spark, path) if n.startswith(f"{label}-")), None)


def commit_version(spark: SparkSession, path: str, version: str) -> None:
    _create_file(spark, f"{path}/{COMMITTED}/{version}", version)


def latest_version(spark: SparkSession, path: str) -> str | None:
    names = committed(spark, path)
    return f"{path}/{names[-1]}" if names else None


#: Versions written by this process, by table path.
_written: dict[str, list[str]] = {}


def _commit(spark: SparkSession, path: str, version: str, replace: bool) -> None:
    commit_version(spark, path, version)
    earlier = _written.get(path, [])
    if replace:
        for old in earlier:
            for part in (f"{path}/{COMMITTED}/{old}", f"{path}/{old}"):
                fs, p = _fs_and_path(spark, part)
                fs.delete(p, True)
        earlier = []
    _written[path] = [*earlier, version]


def publish(df: DataFrame, path: str, fmt: str = "parquet", label: str | None = None,
            replace: bool = False, partition_by: tuple[str, ...] = (), **options) -> str:
    """Add df as the newest version of the table at path; returns its folder.

    A version already complete under the same label is kept and returned.
    """
    spark = df.sparkSession
    done = committed_as(spark, path, label) if label else None
    if done:
        return f"{path}/{done}"
    version = f"{label}-{uuid.uuid4().hex[:8]}" if label else new_version_name()
    df.write.format(fmt).options(**options).partitionBy(*partition_by).save(f"{path}/{version}")
    _commit(spark, path, version, replace)
    return f"{path}/{version}"


def publish_text(spark: SparkSession, path: str, file_name: str, text: str,
                 replace: bool = False) -> str:
    """Add a one-file version (for example a JSON record) to the table at path."""
    version = new_version_name()
    _create_file(spark, f"{path}/{version}/{file_name}", text)
    _commit(spark, path, version, replace)
    return f"{path}/{version}/{file_name}"


def write_stage(spark: SparkSession, path: str, tables: dict[str, DataFrame],
                texts: dict[str, str] | None = None, version: str | None = None,
                csv: dict[str, DataFrame] | None = None, csv_options: dict | None = None) -> str:
    """Write all outputs of a pipeline stage as one new version of it.

    ``version`` names a folder that already holds some of the outputs, for
    example a table that the others were computed from.
    """
    version = version or new_version_name()

    def save(item) -> None:
        name, df = item
        df.write.parquet(f"{path}/{version}/{name}")

    # The outputs are independent jobs; submitting them together lets the
    # scheduler overlap them instead of leaving executors idle between them.
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(tables)))) as pool:
        list(pool.map(save, tables.items()))
    for name, df in (csv or {}).items():
        df.write.options(**(csv_options or {})).csv(f"{path}/{version}/{name}")
    for name, text in (texts or {}).items():
        _create_file(spark, f"{path}/{version}/{name}", text)
    commit_version(spark, path, version)
    return f"{path}/{version}"


def file_marks(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and modification time of every file under path, by file path."""
    fs, p = _fs_and_path(spark, path)
    marks = {}
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            marks[str(f.getPath())] = f"{f.getLen()}:{f.getModificationTime()}"
    return marks


def fingerprint(spark: SparkSession, paths: list[str], *settings) -> str:
    """A short tag of the inputs' files and of the settings a result depends on."""
    parts = [sorted(file_marks(spark, path).items()) for path in paths]
    return hashlib.sha1(repr((parts, settings)).encode("utf-8")).hexdigest()[:16]
