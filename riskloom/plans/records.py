"""Small records that say what is finished.

A large write is visible file by file while it is put in place, so its folder alone doesn't tell whether it is whole.
Jobs write a record after it, and readers only follow records.  A record appears with one rename, whole or not at all.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Records:
    """Records in one folder, each with a number; the newest has the largest."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark._jvm
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._folder, name)

    def numbers(self) -> list[int]:
        """The numbers of all records, in order."""
        if not self._files.exists(self._folder):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._folder)]
        return sorted(int(n) for n in names if n.isdigit())

    def read(self, number: int) -> dict:
        stream = self._files.open(self._path(str(number)))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def newest(self) -> dict | None:
        """The content of the newest record, or None before the first."""
        numbers = self.numbers()
        return self.read(numbers[-1]) if numbers else None

    def add(self, content: dict, number: int | None = None) -> int:
        """Write a record and return its number: by default the next one.  A number that exists keeps its record."""
        number = (self.numbers() or [-1])[-1] + 1 if number is None else number
        draft = self._path(f".{uuid.uuid4().hex}")
        self._files.mkdirs(self._folder)
        stream = self._files.create(draft, True)
        stream.write(bytearray(json.dumps(content, sort_keys=True).encode()))
        stream.close()
        if not self._files.exists(self._path(str(number))) and self._files.rename(draft, self._path(str(number))):
            return number
        self._files.delete(draft, False)
        if not self._files.exists(self._path(str(number))):
            raise OSError(f"record {number} could not be written to {self._folder}")
        return number
