"""Tables that a stream keeps current while others read them.

A :class:`VersionedTable` deals its rows into buckets by a hash of its key.  A
new version writes only the buckets that changed, into a folder of its own, and
then names the folder of every bucket in one small index file.  The index is put
in place by a rename, so readers see either the old table or the new one, whole.

Versions are numbered by the stream's batches.  A batch that is repeated after a
restart reads the version before it again and replaces what it had written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders of so many versions stay for readers that opened an older one.
KEPT_VERSIONS = 3


class VersionedTable:
    """A table under ``root`` with columns ``schema``, bucketed by ``key``.

    The number of buckets is ``spark.sql.shuffle.partitions`` when the table is
    begun, and stays.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], schema: str):
        self.spark, self.root, self.key, self.schema = spark, root, list(key), schema
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: list[int] = []

    def _path(self, name: str):
        return self._hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def versions(self) -> list[int]:
        """The numbers of all published versions, oldest first."""
        found = self._fs.globStatus(self._path("index/version-*")) or []
        return sorted(int(status.getPath().getName().split("-")[1]) for status in found)

    def _index(self, before: int | None = None) -> dict:
        """The bucket count and the version that holds each bucket's rows."""
        numbers = [number for number in self.versions() if before is None or number < before]
        if not numbers:
            return {"buckets": int(self.spark.conf.get("spark.sql.shuffle.partitions")), "held": {}}
        stream = self._fs.open(self._path(f"index/version-{numbers[-1]}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def bucket(self, before: int | None = None) -> Column:
        """The bucket of a row that has the key's columns."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self._index(before)["buckets"])).cast("int")

    def buckets_of(self, rows: DataFrame, before: int | None = None) -> set[int]:
        """The buckets that rows with the key's columns belong to."""
        return {row[0] for row in rows.select(self.bucket(before)).distinct().collect()}

    def read(self, before: int | None = None, buckets: set[int] | None = None) -> DataFrame:
        """The latest version, or the latest one numbered below ``before``; all of
        it or some ``buckets``.  Empty before the first version."""
        held = self._index(before)["held"].items()
        folders = [f"{self.root}/rows/{version}/bucket={bucket}" for bucket, version in held if buckets is None or int(bucket) in buckets]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def publish(self, version: int, rows: DataFrame, changed: set[int]) -> None:
        """Make ``version`` of the one before it, with ``rows`` as the whole new
        content of the ``changed`` buckets."""
        index = self._index(version)
        held = {bucket: at for bucket, at in index["held"].items() if int(bucket) not in changed}
        if changed:
            dealt = rows.withColumn("bucket", self.bucket(version)).repartition(len(changed), "bucket")
            dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/rows/{version}")
            for status in self._fs.globStatus(self._path(f"rows/{version}/bucket=*")) or []:
                held[status.getPath().getName().split("=")[1]] = version
            self._made.append(version)
        self._put(f"index/version-{version}", json.dumps({"buckets": index["buckets"], "held": held}))
        self._drop_unused()

    def _put(self, name: str, content: str) -> None:
        draft = self._path(f"drafts/{uuid.uuid4().hex}")
        stream = self._fs.create(draft)
        stream.write(bytearray(content.encode()))
        stream.close()
        self._fs.mkdirs(self._path(name).getParent())
        rename = getattr(self._hadoop.fs, "Options$Rename")
        overwrite = self.spark.sparkContext._gateway.new_array(rename, 1)
        overwrite[0] = rename.OVERWRITE
        context = self._hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        context.rename(draft, self._path(name), overwrite)

    def _drop_unused(self) -> None:
        """Delete folders made by this object that no recent version reads."""
        recent = self.versions()[-KEPT_VERSIONS:]
        used = {version for number in recent for version in self._index(number + 1)["held"].values()}
        for version in [made for made in self._made if made < recent[0] and made not in used]:
            self._fs.delete(self._path(f"rows/{version}"), True)
            self._made.remove(version)
