"""Warehouse tables on Parquet with atomic publication.

* The raw table is append-only and partitioned by ``load_id`` (the load
  instant in microseconds).  A load run writes its rows to a staging folder
  whose name starts with ``_`` (invisible to readers) and publishes them with
  one folder rename, so a stopped run leaves no visible row.
* Modelled tables (dimension, fact, reports) are versioned: each run writes a
  complete new version into a hidden folder and publishes it by renaming it to
  ``v<NNNNNNNNNN>``.  Readers take the highest published version, so the
  previous version stays readable until the new one is in place.
* A keyed table (the fact) keeps its rows in hash buckets.  A version is only a
  manifest of the folders that hold its buckets, with their row counts and newest
  load times.  An update reads and writes the buckets that its keys fall into; all
  other buckets keep their files.

This assumes one writer per table and a file system with atomic folder
rename (HDFS, local or NFS).  On object stores, use a table format with
transactional commits instead.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.schemas import RAW_MESSAGES
from chanlake.sources import fs

RAW_TABLE = "raw_messages"
RAW_WITH_LOAD = T.StructType(RAW_MESSAGES.fields + [T.StructField("load_id", T.LongType())])
_VERSION = re.compile(r"^v(\d{10})$")
_LOAD = re.compile(r"^load_id=(-?\d+)$")
FILE_STATUSES = "file_path string, status string, n_elements long, n_inserted long, loaded_at timestamp, run string"
MANIFEST = "bucket int, folder string, rows long, newest long, about string"
ROWS_PER_BUCKET = 500_000
LEAST_BUCKETS = 8


def load_id_of(loaded_at) -> int:
    """Partition value of a load instant: microseconds since the epoch (UTC)."""
    import datetime as _dt

    if loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=_dt.timezone.utc)
    delta = loaded_at - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


class Warehouse:
    """Tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, base_raw: DataFrame | None = None):
        """``base_raw`` attaches an existing raw table (read-only) that the
        warehouse's own load partitions extend."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_raw = base_raw

    # ----------------------------------------------------------- raw table
    @property
    def raw_dir(self) -> str:
        return f"{self.root}/{RAW_TABLE}"

    def ensure_raw(self) -> None:
        """Create the raw table if absent."""
        fs.mkdirs(self.spark, self.raw_dir)

    def load_ids(self) -> list[int]:
        return sorted(int(m.group(1)) for n in fs.list_names(self.spark, self.raw_dir)
                      if (m := _LOAD.match(n)))

    def own_raw(self) -> DataFrame:
        """Rows this warehouse loaded, with their ``load_id`` partition column."""
        if not self.load_ids():
            return self.spark.createDataFrame([], RAW_WITH_LOAD)
        return self.spark.read.schema(RAW_WITH_LOAD).parquet(self.raw_dir)

    def raw(self) -> DataFrame:
        """The whole raw table: the attached base (if any) plus own loads."""
        own = self.own_raw().select(*RAW_MESSAGES.fieldNames())
        if self.base_raw is None:
            return own
        return self.base_raw.select(*RAW_MESSAGES.fieldNames()).unionByName(own)

    def stage_raw(self, rows: DataFrame | None, statuses: DataFrame | None = None, run: str = "batch") -> str:
        """Write one run's rows, and the statuses of its files, to a hidden staging folder;
        returns its path.  The statuses lie in a folder that readers of the rows don't see."""
        staged = f"{self.raw_dir}/_staging-{uuid.uuid4().hex}"
        if rows is not None:
            rows.select(*RAW_MESSAGES.fieldNames()).write.parquet(staged)
        if statuses is not None:
            statuses.write.parquet(f"{staged}/_files/run={run}")
        return staged

    def publish_raw(self, staged: str, load_id: int) -> None:
        """Make a staged run visible as partition ``load_id`` with one rename."""
        target = f"{self.raw_dir}/load_id={load_id}"
        if fs.exists(self.spark, target):
            raise FileExistsError(f"a load of this instant is stored already: {target}")
        fs.rename(self.spark, staged, target)

    def file_statuses(self) -> DataFrame:
        """The status of every file that a load looked at, rejected ones included."""
        folders = fs.glob(self.spark, f"{self.raw_dir}/load_id=*/_files/run=*")
        if not folders:
            return self.spark.createDataFrame([], FILE_STATUSES)
        return self.spark.read.schema(FILE_STATUSES).parquet(*folders)

    def run_is_published(self, run: str) -> bool:
        return bool(fs.glob(self.spark, f"{self.raw_dir}/load_id=*/_files/run={run}"))

    def import_raw(self, raw: DataFrame, chunks: int = 1) -> None:
        """Adopt an existing raw table: one partition per distinct ``loaded_at``.

        With ``chunks`` > 1 the loads are written in that many sequential
        groups in load order, so stream readers of the table see them in the
        order they were loaded.
        """
        self.ensure_raw()
        rows = raw.select(*RAW_MESSAGES.fieldNames()).withColumn(
            "load_id", F.unix_micros("loaded_at"))
        cuts = rows.approxQuantile("load_id", [i / chunks for i in range(1, chunks)], 0.001) \
            if chunks > 1 else []
        bounds = [None] + sorted(set(cuts)) + [None]
        for lo, hi in zip(bounds, bounds[1:]):
            part = rows
            if lo is not None:
                part = part.where(F.col("load_id") > F.lit(int(lo)))
            if hi is not None:
                part = part.where(F.col("load_id") <= F.lit(int(hi)))
            staged = f"{self.raw_dir}/_import-{uuid.uuid4().hex}"
            # A large load is written by several tasks.
            part.hint("rebalance", "load_id").write.partitionBy("load_id").parquet(staged)
            for name in sorted(fs.list_names(self.spark, staged)):
                if _LOAD.match(name):
                    fs.rename(self.spark, f"{staged}/{name}", f"{self.raw_dir}/{name}")

    # ------------------------------------------------------ versioned tables
    def _versions(self, name: str) -> list[int]:
        return sorted(int(m.group(1)) for n in fs.list_names(self.spark, f"{self.root}/{name}")
                      if (m := _VERSION.match(n)))

    def current_path(self, name: str):
        versions = self._versions(name)
        return f"{self.root}/{name}/v{versions[-1]:010d}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str):
        """The latest published version of a table, or None if it was never written."""
        path = self.current_path(name)
        if path is None:
            return None
        manifest = self.manifest(name)
        if manifest is None:
            return self.spark.read.parquet(path)
        about, buckets = manifest
        return self._bucket_rows(about, buckets)

    def stage(self, name: str, df: DataFrame, by: tuple = ()) -> str:
        """Write a complete new version, partitioned by the columns ``by``, to a
        hidden folder; returns its path."""
        staged = f"{self.root}/{name}/_staging-{uuid.uuid4().hex}"
        df.write.partitionBy(*by).parquet(staged)
        return staged

    def publish(self, name: str, staged: str) -> str:
        versions = self._versions(name)
        target = f"{self.root}/{name}/v{(versions[-1] + 1 if versions else 1):010d}"
        fs.rename(self.spark, staged, target)
        return target

    def write(self, name: str, df: DataFrame, by: tuple = ()) -> DataFrame:
        """Overwrite a table in full (stage, then publish) and return the new version."""
        self.publish(name, self.stage(name, df, by))
        return self.read(name)

    # --------------------------------------------------------- keyed tables
    def manifest(self, name: str) -> tuple[dict, dict] | None:
        """What a keyed table's current version consists of, or None for other tables.

        Returns its schema, key and number of buckets, and per bucket that has rows
        (folder, rows, newest load in microseconds).
        """
        path = self.current_path(name)
        if path is None or not fs.exists(self.spark, f"{path}/manifest"):
            return None
        rows = self.spark.read.schema(MANIFEST).parquet(f"{path}/manifest").collect()  # one small row per bucket
        about = next(json.loads(r["about"]) for r in rows if r["about"])
        return about, {r["bucket"]: (r["folder"], r["rows"], r["newest"]) for r in rows if not r["about"]}

    def _bucket_rows(self, about: dict, buckets: dict) -> DataFrame:
        schema = T.StructType.fromJson(about["schema"])
        if not buckets:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[folder for folder, *_ in buckets.values()])

    def newest(self, name: str) -> int | None:
        """The latest ``loaded_at`` of a table in microseconds since 1970 UTC; of a keyed
        table it is known without reading rows."""
        manifest = self.manifest(name)
        if manifest is None:
            return self.read(name).agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        return max((newest for *_, newest in manifest[1].values() if newest is not None), default=None)

    def stage_keyed(self, name: str, rows: DataFrame, key: Sequence[str], size: int) -> str:
        """Write a keyed table in full to hidden folders; ``size`` is about how many rows it has."""
        about = {"schema": json.loads(rows.schema.json()), "key": list(key), "buckets": max(LEAST_BUCKETS, -(-size // ROWS_PER_BUCKET))}
        return self._stage_buckets(name, about, rows, {})

    def stage_changes(self, name: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame], key: Sequence[str]) -> str:
        """Write the next version of a keyed table: ``change`` applied to the buckets with one of ``keys``.

        ``change`` gets the present rows of these buckets and returns their new rows, which must not
        leave them.  A table without buckets, or with others, is written in full once.
        """
        manifest = self.manifest(name)
        if manifest is None or manifest[0]["key"] != list(key):
            old = self.read(name)
            return self.stage_keyed(name, change(old), key, old.count())
        about, buckets = manifest
        touched = {r[0] for r in keys.select(_bucket(key, about["buckets"])).distinct().collect()}  # bucket numbers
        old = self._bucket_rows(about, {b: v for b, v in buckets.items() if b in touched})
        return self._stage_buckets(name, about, change(old), {b: v for b, v in buckets.items() if b not in touched})

    def _stage_buckets(self, name: str, about: dict, rows: DataFrame, kept: dict) -> str:
        data = f"{self.root}/{name}/data-{uuid.uuid4().hex}"
        schema = T.StructType.fromJson(about["schema"])
        (rows.select(*schema.fieldNames(), _bucket(about["key"], about["buckets"]))
             .repartition("bucket").write.partitionBy("bucket").parquet(data))
        written = self.spark.read.schema(schema.add("bucket", T.IntegerType())).parquet(data)
        newest = F.max(F.unix_micros("loaded_at")) if "loaded_at" in schema.fieldNames() else F.lit(None).cast("long")
        new = [(b, f"{data}/bucket={b}", n, at, None) for b, n, at in written.groupBy("bucket").agg(F.count("*"), newest).collect()]
        entries = new + [(b, *v, None) for b, v in kept.items()] + [(None, None, None, None, json.dumps(about))]
        staged = f"{self.root}/{name}/_staging-{uuid.uuid4().hex}"
        self.spark.createDataFrame(entries, MANIFEST).coalesce(1).write.parquet(f"{staged}/manifest")
        return staged


def _bucket(key: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias("bucket")
