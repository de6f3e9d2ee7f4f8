"""Tables that are replaced by writing a new version beside the old one.

Spark cannot overwrite a Parquet folder it is reading from, and a crash in
the middle of an overwrite would leave a half-written table.  A versioned
table is a folder of ``v000001``, ``v000002``, ... sub-folders; a version
counts only once Spark's job commit has written its ``_SUCCESS`` marker, so
readers always see a whole table, and a stopped writer leaves nothing that
a reader would pick up.  Paths go through Hadoop's FileSystem, so the same
code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        if not self._exists(self.root):
            return []
        found = []
        for status in self._fs.listStatus(self._path(self.root)):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit() and self._exists(f"{self.root}/{name}/_SUCCESS"):
                found.append(int(name[1:]))
        return sorted(found)

    def path_of(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, schema=None, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path_of(v))

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next version (or a given one) and return it read back.

        Writing a given version again replaces any uncommitted attempt at it,
        which is how a restarted writer finishes a stopped one.
        """
        latest = self.latest()
        v = (0 if latest is None else latest) + 1 if version is None else version
        df.write.mode("overwrite").parquet(self.path_of(v))
        return self.spark.read.schema(df.schema).parquet(self.path_of(v))
