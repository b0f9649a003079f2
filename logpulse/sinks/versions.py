"""Folder tables that are replaced in one step.

Rows are written to new folders; a small version file then names the folders that make
up the table, and the highest version counts. Readers therefore see either the old or the
new rows, also when a job dies at any point, and writers that meet try again on top of
each other's version. A version can replace the whole table or some of its parts, such
as days or batches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSIONS = "_versions"


class FolderTable:
    """One versioned table below ``path``. Columns may not be called ``write``."""

    def __init__(self, spark: SparkSession, path: str, keep: int = 10):
        """``keep``: latest versions whose folders stay; :meth:`tidy` removes what this object wrote for older ones."""
        self.spark, self.path, self.keep = spark, path.rstrip("/"), keep
        self._made: set[str] = set()
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _names(self, folder: str) -> list[str]:
        path = self._at(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def _numbers(self) -> list[int]:
        return sorted(int(n.removesuffix(".json")) for n in self._names(VERSIONS) if n.endswith(".json") and n[0] not in "._")

    def _load(self, number: int) -> dict:
        stream = self._fs.open(self._at(f"{VERSIONS}/{number}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def state(self) -> dict:
        """The current version: ``number``, ``parts`` (folder of each part), ``notes`` and ``schema``."""
        numbers = self._numbers()
        return self._load(numbers[-1]) | {"number": numbers[-1]} if numbers else {"number": 0, "parts": {}, "notes": {}, "schema": None}

    def write(self, rows: DataFrame, by: str | None = None) -> dict[str, str]:
        """Store ``rows`` in a new folder that no version names yet; returns its parts, one for each value of ``by``."""
        folder = f"write={uuid.uuid4().hex}"
        self._made.add(folder)
        if by is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return {"": folder}
        rows.hint("rebalance", F.col(by)).write.partitionBy(by).parquet(f"{self.path}/{folder}")
        return {unquote(n.split("=", 1)[1]): f"{folder}/{n}" for n in self._names(folder) if n.startswith(f"{by}=")}

    def commit(self, schema: StructType, change: Callable[[dict, dict], tuple[dict, dict] | None]) -> bool:
        """Make a new version of what ``change`` returns for the current parts and notes; if None, leave all as it is."""
        while True:
            now = self.state()
            changed = change(dict(now["parts"]), dict(now["notes"]))
            if changed is None:
                return False
            text = json.dumps({"parts": changed[0], "notes": changed[1], "schema": schema.json()})
            if self._publish(now["number"] + 1, text):
                self.tidy()
                return True

    def _publish(self, number: int, text: str) -> bool:
        """Write a version file under its final name, unless another writer was faster."""
        draft, final = self._at(f"{VERSIONS}/.{uuid.uuid4().hex}"), self._at(f"{VERSIONS}/{number}.json")
        out = self._fs.create(draft, False)
        try:
            out.write(text.encode())
        finally:
            out.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        options = self.spark.sparkContext._gateway.new_array(getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(self._fs.makeQualified(draft), self._fs.makeQualified(final), options)
            return True
        except Py4JJavaError:
            self._fs.delete(draft, False)
            if not self._fs.exists(final):
                raise
            return False

    def replace(self, rows: DataFrame, by: str | None = None, values: Iterable[str] | None = None) -> None:
        """Replace the table by ``rows``, or only its parts where ``by`` is one of ``values``.

        Rows of other parts are then ignored, and a value without rows is cleared.
        """
        parts = self.write(rows, by)
        if values is None:
            self.commit(rows.schema, lambda _parts, notes: (parts, notes))
            return
        chosen = set(values)
        new = {value: folder for value, folder in parts.items() if value in chosen}
        self.commit(rows.schema, lambda old, notes: ({v: f for v, f in old.items() if v not in chosen} | new, notes))

    def read(self, parts: Iterable[str] | None = None, state: dict | None = None) -> DataFrame:
        """The current rows, or those of some parts only; other folders are not opened."""
        state = state or self.state()
        if state["schema"] is None:
            raise ValueError(f"nothing was ever written to {self.path}")
        schema = StructType.fromJson(json.loads(state["schema"]))
        wanted = state["parts"] if parts is None else {p: state["parts"][p] for p in parts if p in state["parts"]}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        paths = sorted({f"{self.path}/{folder}" for folder in wanted.values()})
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.fieldNames())

    def tidy(self) -> None:
        """Remove folders that this object wrote and that none of the ``keep`` latest versions names."""
        if not self._made:
            return
        named = {folder.split("/")[0] for n in self._numbers()[-self.keep :] for folder in self._load(n)["parts"].values()}
        for folder in sorted(self._made - named):
            self._fs.delete(self._at(folder), True)
        self._made &= named
