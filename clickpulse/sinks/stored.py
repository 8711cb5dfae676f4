"""Stored tables whose current files are listed in a manifest.

A table is a folder with ``data`` and ``manifests``.  A write puts its rows into new files
and then commits a manifest, named for the table's new version, that lists every file folder the
version consists of.  The manifest appears under its name in one rename, so

* readers see all of a write or none of it, and a failed write leaves the table as it was;
* a write touches only the partitions that it names, and shares all other files with the version before;
* a reader keeps its files, whatever is written meanwhile.

Micro-batch ``b`` of a stream reads the newest version below ``b + 1`` and commits
``b + 1``.  Committing a version that exists does nothing, so a replayed batch changes nothing.
Versions may be left out.  A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

# Manifests go to folders of this many, so the newest is found without listing all of them.
MANIFESTS_IN_FOLDER = 1000

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def schema_of(ddl: str | StructType) -> StructType:
    return StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl


@dataclass(frozen=True)
class Part:
    """A folder of files below ``data``, and its partition values as text."""

    folder: str
    values: tuple[str | None, ...]

    def lies_in(self, partitions: set[tuple]) -> bool:
        """Whether one of ``partitions`` holds it; they may name the first partition columns only."""
        return any(self.values[: k + 1] in partitions for k in range(len(self.values)))


def _keys(partitions: Iterable) -> set[tuple]:
    """Partition values as text, each partition as a tuple."""
    as_tuple = lambda p: tuple(p) if isinstance(p, (tuple, list)) else (p,)
    return {tuple(None if v is None else str(v) for v in as_tuple(p)) for p in partitions}


class StoredTable:
    """A table with replaceable partitions under ``path``.

    ``partition_by`` maps the partition columns to their expressions, or to None for a
    column of the table itself.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, partition_by: Mapping[str, Column | None] | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema_of(schema)
        self.partition_by = dict(partition_by or {})

    # Files and manifests, through Hadoop's file systems.

    def _hadoop(self, path: str):
        name = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return name.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), name

    def _listed(self, path: str) -> list[str]:
        fs, name = self._hadoop(path)
        return [s.getPath().getName() for s in fs.listStatus(name)] if fs.exists(name) else []

    def _manifest(self, version: int) -> str:
        return f"{self.path}/manifests/{version // MANIFESTS_IN_FOLDER}/{version}.json"

    def _versions_in(self, folder: int) -> list[int]:
        names = self._listed(f"{self.path}/manifests/{folder}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def _folders(self) -> list[int]:
        return sorted(int(n) for n in self._listed(f"{self.path}/manifests") if n.isdigit())

    def versions(self) -> list[int]:
        return [v for folder in self._folders() for v in self._versions_in(folder)]

    def latest(self, before: int | None = None) -> int | None:
        """Newest committed version, or the newest below ``before``."""
        for folder in reversed(self._folders()):
            found = [v for v in self._versions_in(folder) if before is None or v < before]
            if found:
                return found[-1]
        return None

    def has(self, version: int) -> bool:
        fs, name = self._hadoop(self._manifest(version))
        return fs.exists(name)

    def parts(self, before: int | None = None) -> list[Part]:
        """The file folders of the newest version (below ``before``)."""
        version = self.latest(before)
        if version is None:
            return []
        fs, name = self._hadoop(self._manifest(version))
        stream = fs.open(name)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return [Part(p["folder"], tuple(p["values"])) for p in json.loads(text)]

    def _commit(self, version: int, parts: Sequence[Part]) -> None:
        target = self._manifest(version)
        fs, draft = self._hadoop(f"{target.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps([{"folder": p.folder, "values": p.values} for p in parts]).encode()))
        finally:
            stream.close()
        if not fs.rename(draft, self._hadoop(target)[1]) and not self.has(version):
            raise OSError(f"could not commit {target}")

    def _write(self, rows: DataFrame, version: int) -> list[Part]:
        """Write ``rows`` to new files and return their folders."""
        folder = f"v={version}/run={uuid.uuid4().hex}"
        own = {name: value for name, value in self.partition_by.items() if value is not None}
        rows = rows.select(*self.schema.fieldNames()).withColumns(own)
        if self.partition_by:
            # Each partition's rows meet in one task (in several if it is large and execution is adaptive).
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/data/{folder}")
        if not self.partition_by:
            return [Part(folder, ())]
        fs, pattern = self._hadoop(f"{self.path}/data/{folder}" + "".join(f"/{name}=*" for name in self.partition_by))
        found = []
        for status in fs.globStatus(pattern) or []:
            names = status.getPath().toUri().getPath().split("/")[-len(self.partition_by) :]
            values = [n.split("=", 1)[1] for n in names]
            found.append(Part("/".join([folder, *names]), tuple(None if v == NULL_PARTITION else unquote(v) for v in values)))
        return found

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        schema = StructType([*self.schema.fields]).add("v", IntegerType()).add("run", StringType())
        for name, value in self.partition_by.items():
            if value is not None:
                schema = schema.add(name, StringType())
        paths = [f"{self.path}/data/{p.folder}" for p in parts]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    # What callers use.

    def read(self, before: int | None = None, within: Iterable | None = None) -> DataFrame:
        """The table as of the newest version (below ``before``), or only the partitions ``within``.

        Files of other partitions are not even listed.
        """
        parts = self.parts(before)
        if within is not None:
            keys = _keys(within)
            parts = [p for p in parts if p.lies_in(keys)]
        return self._rows(parts)

    def next_version(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Add ``rows`` as ``version`` (by default the next one); only they are written."""
        version = self.next_version() if version is None else version
        if not self.has(version):
            old = self.parts(before=version)
            self._commit(version, old + self._write(rows, version))

    def replace(self, rows: DataFrame, version: int | None = None, within: Iterable | None = None) -> None:
        """Put ``rows`` in place of the partitions ``within``, or of the whole table."""
        version = self.next_version() if version is None else version
        if not self.has(version):
            keys = None if within is None else _keys(within)
            kept = [] if keys is None else [p for p in self.parts(before=version) if not p.lies_in(keys)]
            self._commit(version, kept + self._write(rows, version))

    def touched(self, rows: DataFrame) -> list[tuple]:
        """The partitions that ``rows`` fall into: a handful for each batch, collected as metadata."""
        columns = [(F.col(name) if value is None else value).alias(name) for name, value in self.partition_by.items()]
        return [tuple(r) for r in rows.select(*columns).distinct().collect()]


class CountTable(StoredTable):
    """Running counts by ``keys``: a batch adds only its own counts, and reading sums them.

    Once a partition consists of ``most_parts`` folders, the next batch that touches it merges them into one.
    """

    def __init__(self, spark, path, schema, keys: Sequence[str], partition_by=None, value: str = "click_count", most_parts: int = 20):
        super().__init__(spark, path, schema, partition_by)
        self.keys, self.value, self.most_parts = tuple(keys), value, most_parts

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum(self.value).cast("bigint").alias(self.value)).select(*self.schema.fieldNames())

    def read(self, before: int | None = None, within: Iterable | None = None) -> DataFrame:
        return self._summed(super().read(before, within))

    def add(self, delta: DataFrame, version: int | None = None) -> None:
        """Add the counts of ``delta``; a version that exists is not added again."""
        version = self.next_version() if version is None else version
        if self.has(version):
            return
        parts = self.parts(before=version)
        new = self._write(delta, version)
        folders: dict[tuple, list[Part]] = {}
        for part in parts + new:
            folders.setdefault(part.values, []).append(part)
        crowded = [p for values in {p.values for p in new} if len(folders[values]) > self.most_parts for p in folders[values]]
        if crowded:
            merged = self._write(self._summed(self._rows(crowded)), version)
            gone = set(crowded)
            self._commit(version, [p for p in parts + new if p not in gone] + merged)
        else:
            self._commit(version, parts + new)
