"""Publishing new versions of several tables together, or not at all.

A release is one small JSON file, the manifest, that names the stored parts of every table. New
parts go into folders of their own, so earlier releases stay whole. Readers look up the newest
manifest and read only what it names: until it is there, they see the old tables, and from then on
all new ones. A run that fails before that leaves parts that no manifest names.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.tables import new_output_path, scan_path, table_path


class ReleaseConflict(RuntimeError):
    """Another run has published since this one read its tables."""


def _manifests(spark: SparkSession, root: str):
    """The folder of manifests and the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_releases")
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_release(spark: SparkSession, root: str) -> int:
    """The number of the newest release under ``root``; 0 before the first."""
    folder, fs = _manifests(spark, root)
    if not fs.exists(folder):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return max((int(name[:-5]) for name in names if name[0].isdigit()), default=0)


class TableSet:
    """The tables of one release as a run reads and changes them, each a list of stored parts."""

    def __init__(self, spark: SparkSession, parts: dict[str, list[str]], release: int = 0) -> None:
        self.spark, self.parts, self.release = spark, parts, release

    @classmethod
    def at(cls, spark: SparkSession, tables_dir: str, names: list[str]) -> TableSet:
        """The tables of a folder that holds one file or folder for each."""
        return cls(spark, {name: [table_path(tables_dir, name)] for name in names})

    @classmethod
    def released(cls, spark: SparkSession, root: str) -> TableSet:
        """The tables that the newest release under ``root`` names."""
        number = latest_release(spark, root)
        if not number:
            raise FileNotFoundError(f"nothing is published under {root}")
        lines = spark.read.text(f"{root}/_releases/{number:012d}.json", wholetext=True)
        return cls(spark, json.loads(lines.first()[0]), number)

    def __getitem__(self, table: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [scan_path(self.spark, path, table)
                                              for path in self.parts[table]])

    def change(self, changes: dict[str, DataFrame]) -> None:
        """Store changes as new parts: ``<table>`` replaces a table, ``<table>_appended`` adds rows
        to it. Readers see none of them before :meth:`publish`."""
        paths = {name: new_output_path(self.spark, f"versions/{name}") for name in changes}
        with ThreadPoolExecutor(max_workers=max(1, len(changes))) as pool:
            for written in [pool.submit(df.write.mode("errorifexists").parquet, paths[name])
                            for name, df in changes.items()]:
                written.result()
        for name, path in paths.items():
            table = name.removesuffix("_appended")
            self.parts[table] = [*(self.parts.get(table, []) if name != table else []), path]

    def publish(self, root: str) -> int:
        """Make all tables visible under ``root`` in one step, as the release after the one that
        this set was read from."""
        if latest_release(self.spark, root) != self.release:
            raise ReleaseConflict(f"a newer release than {self.release} is published under {root}")
        folder, fs = _manifests(self.spark, root)
        path_of = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        draft = path_of(folder, f"draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(self.parts, indent=1).encode()))
        out.close()
        number = self.release + 1
        if not fs.rename(draft, path_of(folder, f"{number:012d}.json")):
            raise ReleaseConflict(f"release {number} under {root} is taken")
        self.release = number
        return number
