"""Small files in the shared file system, written and read by the driver through Hadoop."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class SharedFiles:
    """Text files and folders under any path that Spark can write."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _at(self, path: str):
        found = self._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self._conf)

    def names(self, folder: str) -> list[str]:
        """Names in ``folder``, sorted; none if it doesn't exist."""
        path, fs = self._at(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def read(self, path: str) -> str:
        found, fs = self._at(path)
        stream = fs.open(found)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Write a new file in one atomic step; false, and no change, if the path is taken."""
        target, fs = self._at(path)
        draft, _ = self._at(f"{target.getParent()}/.{target.getName()}-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
        try:
            if fs.getScheme() == "file":  # where a rename replaces what is there
                os.link(draft.toUri().getPath(), target.toUri().getPath())
                return True
            return not fs.exists(target) and fs.rename(draft, target)
        except FileExistsError:
            return False
        finally:
            if fs.exists(draft):
                fs.delete(draft, False)

    def delete(self, folder: str) -> None:
        path, fs = self._at(folder)
        fs.delete(path, True)
