"""Tables that are published version by version.

A version is written to a folder of its own and named only when it is complete;
then a small file is switched to it.  So readers always find a complete table, a
write that stops half way leaves the version before in use, and an earlier
version can be made current again.  Below the table's path lie

* ``data/``      a Parquet dataset per version, and what stopped writes left;
* ``versions/``  a file per complete version that names its dataset;
* ``current``    the number of the version in use.

Nothing is removed: old versions stay readable until their folders are deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class _Files:
    """Small text files in any store that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()
        self.root = path.rstrip("/")
        self._fs = self._path("").getFileSystem(self._conf)

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def read(self, name: str) -> str | None:
        if not self._fs.exists(self._path(name)):
            return None
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Write a new file; False if there is one already."""
        if self._fs.exists(self._path(name)):
            return False
        stream = self._fs.create(self._path(name), False)
        stream.write(bytearray(text.encode()))
        stream.close()
        return True

    def replace(self, name: str, text: str) -> None:
        """Switch a file to new contents in one step."""
        draft = f"{name}.{uuid.uuid4().hex}"
        self.create(draft, text)
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._jvm.java.lang.reflect.Array.newInstance(rename.OVERWRITE.getClass(), 1)
        options[0] = rename.OVERWRITE
        source = self._fs.makeQualified(self._path(draft))
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), self._conf)
        context.rename(source, self._fs.makeQualified(self._path(name)), options)

    def names(self, folder: str) -> list[str]:
        if not self._fs.exists(self._path(folder)):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._path(folder))]


def table_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all complete versions, in order."""
    return sorted(int(name) for name in _Files(spark, path).names("versions") if name.isdigit())


def current_version(spark: SparkSession, path: str) -> int | None:
    """The number of the version in use; None where no table was published."""
    found = _Files(spark, path).read("current")
    return int(found) if found else None


def publish_version(df: DataFrame, path: str, compression: str = "snappy") -> int:
    """Write ``df`` as the next version of the table at ``path`` and put it in
    use.  ``df`` may read the version before."""
    spark, files = df.sparkSession, _Files(df.sparkSession, path)
    folder = f"data/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(f"{files.root}/{folder}")
    number = max(table_versions(spark, path), default=0) + 1
    while not files.create(f"versions/{number}", folder):
        number += 1  # another writer was faster
    files.replace("current", str(number))
    return number


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The version in use, or a given one."""
    files = _Files(spark, path)
    number = current_version(spark, path) if version is None else version
    folder = files.read(f"versions/{number}")
    if folder is None:
        raise ValueError(f"{path} has no version {number}; it has {table_versions(spark, path)}")
    return spark.read.parquet(f"{files.root}/{folder}")


def use_version(spark: SparkSession, path: str, version: int) -> None:
    """Make an earlier (or later) version current again."""
    if version not in table_versions(spark, path):
        raise ValueError(f"{path} has no version {version}; it has {table_versions(spark, path)}")
    _Files(spark, path).replace("current", str(version))
