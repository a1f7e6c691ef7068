"""Tables that are replaced as a whole, or not at all.

A new version of a table is a new folder; nothing that readers use is ever overwritten. Once all tables of an update are
complete, a one-line manifest names the folders that are current from then on. Writing it is the switch: a
job that fails before it leaves every old table readable, and readers never see a mix of old and new tables.

Old versions stay on disk for readers that still use them; removing them is up to the owner of the folder.
One job at a time may update a store.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    """The current versions of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def of_job(cls, spark: SparkSession, job: str, data_dir: str) -> TableStore:
        """A job's own store for one data folder, below the session's warehouse folder."""
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return cls(spark, f"{warehouse}/txwatch/{job}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}")

    def _latest(self) -> tuple[int, dict[str, str]]:
        try:
            manifests = self.spark.read.option("recursiveFileLookup", True).text(f"{self.root}/manifests")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        parsed = manifests.select(F.from_json("value", "number long, tables map<string, string>").alias("m"))
        row = parsed.orderBy(F.col("m.number").desc_nulls_last()).first()
        return (row["m"]["number"], row["m"]["tables"]) if row else (0, {})

    def path(self, name: str) -> str | None:
        """Where the current version of table ``name`` lies; None if there is none."""
        folder = self._latest()[1].get(name)
        return folder and f"{self.root}/{folder}"

    def read(self, name: str) -> DataFrame | None:
        """The current version of table ``name``; None if there is none."""
        path = self.path(name)
        return self.spark.read.parquet(path) if path else None

    def update(self) -> Update:
        """``with store.update() as new: new.write(name, rows)`` replaces all written tables at its end."""
        return Update(self)

    def replace(self, **tables: DataFrame) -> None:
        """Replaces several tables at once."""
        with self.update() as new:
            for name, rows in tables.items():
                new.write(name, rows)


class Update:
    """New versions that become current together when the ``with`` block ends without an error."""

    def __init__(self, store: TableStore):
        self.spark, self._store, self._tables = store.spark, store, {}

    def __enter__(self) -> Update:
        return self

    def folder(self, name: str) -> str:
        """A new folder for ``name``, for content that isn't a table."""
        self._tables[name] = f"{name}/{uuid.uuid4().hex}"
        return f"{self._store.root}/{self._tables[name]}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Writes a new version of table ``name`` and returns it as read from there."""
        path = self.folder(name)
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def __exit__(self, failed, *_) -> None:
        if failed is None and self._tables:
            number, tables = self._store._latest()
            manifest = json.dumps({"number": number + 1, "tables": tables | self._tables})
            line = self.spark.createDataFrame([(manifest,)], "value string").coalesce(1)
            line.write.text(f"{self._store.root}/manifests/{uuid.uuid4().hex}")
