"""Parquet tables under one root folder: append, atomic replace, compaction.

Bronze and Silver are append-only, partitioned Parquet folders. Gold tables
are replaced whole. Each table lives in numbered version folders
(``v00000001`` ...); a version is visible once Spark's job commit has written
its ``_SUCCESS`` marker, and readers take the newest such version. Replacing a
table or compacting it writes a new version, so readers see either the old
files or the new ones, never a mix, and a crashed rewrite leaves the previous
version current. The table's declared schema is kept beside the versions, so
reads never merge Parquet footers and added columns read as NULL in old files.

A keyed table takes upserts. Each is stored as a version of its own that names the
earlier ones still needed, and reading merges them. Now and then several are merged into
one, so that a row is rewritten a few times only, however many upserts follow.

Single partitions can be rewritten in place. Their new rows are stored beside the
versions first, so a rewrite that was stopped can be finished.

Concurrent writers to one table are not coordinated; run one writer per table.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"
SCHEMA_FILE = "_schema.json"
MERGED_AT_ONCE = 16  # upserts of similar size that are merged into one folder


class _FileSystem:
    """The Hadoop file system of a path, as seen by the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._p(path)))

    def write_text(self, path: str, text: str) -> None:
        tmp = path + ".tmp"
        out = self._fs.create(self._p(tmp), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        self._fs.delete(self._p(path), False)
        self._fs.rename(self._p(tmp), self._p(path))

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs.open(self._p(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def file_sizes(self, path: str, suffix: str = ".parquet") -> dict[str, list[int]]:
        """Bytes of each data file per leaf folder below ``path`` (by relative folder)."""
        sizes: dict[str, list[int]] = {}
        it = self._fs.listFiles(self._p(path), True)
        root = str(self._fs.makeQualified(self._p(path)).toString())
        while it.hasNext():
            st = it.next()
            name = str(st.getPath().getName())
            if name.endswith(suffix) and not name.startswith((".", "_")):
                parent = str(st.getPath().getParent().toString())
                rel = parent[len(root):].lstrip("/")
                sizes.setdefault(rel, []).append(int(st.getLen()))
        return sizes


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders below ``path`` whose write has been committed, in order."""
    fs = _FileSystem(spark, path)
    return [name for name in fs.children(path) if fs.exists(f"{path}/{name}/{SUCCESS}")]


def _nullable(kind: T.DataType) -> T.DataType:
    """The type as files give it back, where lists may hold nulls."""
    return T.ArrayType(_nullable(kind.elementType)) if isinstance(kind, T.ArrayType) else kind


def merge_rows(rows: DataFrame, keys: list[str], latest: list[str], sums: list[str]) -> DataFrame:
    """One row per key: the greatest by the columns ``latest``, nulls lowest, with ``sums`` added up."""
    rest = [c for c in rows.columns if c not in (*keys, *latest, *sums)]
    best = F.max(F.struct(*latest, *rest)).alias("_best")
    merged = rows.groupBy(*keys).agg(best, *[F.sum(c).alias(c) for c in sums])
    return merged.select(*[c if c in (*keys, *sums) else F.col(f"_best.{c}") for c in rows.columns])


class Table:
    """One table: a folder of committed version folders and a declared schema."""

    def __init__(self, spark: SparkSession, path: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by or [])
        self.fs = _FileSystem(spark, self.path)

    # --- versions -----------------------------------------------------------------
    def versions(self) -> list[str]:
        """Committed versions, oldest first."""
        return [v for v in self._version_names() if self.fs.exists(f"{self.path}/{v}/{SUCCESS}")]

    def _version_names(self) -> list[str]:
        return [n for n in self.fs.children(self.path) if n.startswith("v") and n[1:].isdigit()]

    def current_version(self) -> str | None:
        """The newest committed version (checked from the newest down)."""
        for v in reversed(self._version_names()):
            if self.fs.exists(f"{self.path}/{v}/{SUCCESS}"):
                return v
        return None

    def next_version(self) -> str:
        """The name that the next replacement will get."""
        last = max((int(n[1:]) for n in self._version_names()), default=0)
        return f"v{last + 1:08d}"

    def exists(self) -> bool:
        return self.current_version() is not None

    # --- schema -------------------------------------------------------------------
    def schema(self) -> T.StructType | None:
        text = self.fs.read_text(f"{self.path}/{SCHEMA_FILE}")
        return T.StructType.fromJson(json.loads(text)) if text else None

    def _save_schema(self, schema: T.StructType) -> None:
        self.fs.write_text(f"{self.path}/{SCHEMA_FILE}", json.dumps(schema.jsonValue()))

    def add_columns(self, fields: list[T.StructField]) -> T.StructType:
        """Add nullable columns to the declared schema; old files read them as NULL."""
        schema = self.schema() or T.StructType([])
        known = set(schema.fieldNames())
        for f in fields:
            if f.name not in known:
                schema = schema.add(T.StructField(f.name, f.dataType, True))
        self._save_schema(schema)
        return schema

    # --- reads --------------------------------------------------------------------
    def read(self, version: str | None = None) -> DataFrame:
        """The rows of a committed version (default: the current one)."""
        version = version or self.current_version()
        schema = self.schema()
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"table {self.path} has no committed version")
            return self.spark.createDataFrame([], schema)
        upserts = self._upserts(version)
        rows = self._read_folders([name for name, _ in upserts["folders"]] if upserts else [version])
        return merge_rows(rows, **upserts["rule"]) if upserts and len(upserts["folders"]) > 1 else rows

    def _read_folders(self, folders: list[str]) -> DataFrame:
        schema = self.schema()
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return df.select(*schema.fieldNames()) if schema is not None else df

    def _upserts(self, version: str | None) -> dict | None:
        """The folders that make up a version, oldest first with the number of merges behind them, and how to merge them."""
        text = self.fs.read_text(f"{self.path}/_upserts_{version}.json")
        return json.loads(text) if text else None

    # --- writes -------------------------------------------------------------------
    def _writer(self, df: DataFrame, mode: str):
        w = df.write.mode(mode)
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        return w

    def _ensure_schema(self, df: DataFrame) -> None:
        declared = self.schema()
        if declared is None:
            self._save_schema(T.StructType([T.StructField(f.name, _nullable(f.dataType)) for f in df.schema.fields]))
            return
        missing = [f for f in df.schema.fields if f.name not in declared.fieldNames()]
        if missing:
            raise ValueError(f"columns {[f.name for f in missing]} are not in the table schema; "
                             "add them with add_columns first")

    def _aligned(self, df: DataFrame) -> DataFrame:
        schema = self.schema()
        cols = [F.col(f.name).cast(f.dataType) if f.name in df.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        return df.select(*cols)

    def append(self, df: DataFrame) -> None:
        """Append rows to the current version (creating the first one)."""
        self._ensure_schema(df)
        version = self.current_version() or self.next_version()
        self._writer(self._aligned(df), "append").parquet(f"{self.path}/{version}")

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as a new version; it becomes current when fully committed."""
        version = self.next_version()
        if self._upserts(version):  # left by an upsert that stopped before its rows were written
            self.fs.write_text(f"{self.path}/_upserts_{version}.json", "")
        return self._write_version(df)

    def _write_version(self, df: DataFrame) -> str:
        self._ensure_schema(df)
        version = self.next_version()
        self._writer(self._aligned(df), "errorifexists").parquet(f"{self.path}/{version}")
        return version

    def upsert(self, rows: DataFrame, keys: list[str], latest: list[str], sums: list[str]) -> str:
        """Merge ``rows``, one per key, into a table without partitions, by the rule of ``merge_rows``.

        Only ``rows`` are written, and every so often the folders of earlier upserts with them.
        """
        rule = {"keys": keys, "latest": latest, "sums": sums}
        current = self.current_version()
        folders = (self._upserts(current) or {"folders": [[current, 0]]})["folders"] if current else []
        merges, taken = 0, []
        while [m for _, m in folders].count(merges) >= MERGED_AT_ONCE - 1:
            taken += [name for name, m in folders if m == merges]
            folders = [f for f in folders if f[1] != merges]
            merges += 1
        if taken:
            rows = merge_rows(self._read_folders(taken).unionByName(rows), **rule)
        version = self.next_version()
        self.fs.write_text(f"{self.path}/_upserts_{version}.json",
                           json.dumps({"folders": [*folders, [version, merges]], "rule": rule}))
        return self._write_version(rows)

    # --- rewrites of single partitions ----------------------------------------------
    def partitions_with(self, rows: DataFrame) -> list[str]:
        """Folders of the partitions whose values occur in ``rows``."""
        version, names = self.current_version(), self.partition_by
        values = rows.select(*[F.col(c).alias(f"_{c}") for c in names]).distinct()
        stored = self.spark.read.schema(self.schema()).parquet(f"{self.path}/{version}").select(
            *names, F.regexp_extract("_metadata.file_path", f"/{version}/(.*)/[^/]*$", 1).alias("_folder")).distinct()
        same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names])
        return sorted(unquote(r[0]) for r in stored.join(values, same, "left_semi").select("_folder").collect())

    def read_partitions(self, folders: list[str]) -> DataFrame:
        """The current rows of some partitions; no other file is opened."""
        if not folders:
            return self.spark.createDataFrame([], self.schema())
        base = f"{self.path}/{self.current_version()}"
        rows = self.spark.read.schema(self.schema()).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])
        return rows.select(*self.schema().fieldNames())

    def rewrite(self, folders: list[str], rows: DataFrame) -> None:
        """Put ``rows`` in place of the partitions ``folders``; all others keep their files.

        ``rows`` hold everything that is to remain there, and may fill new partitions.
        They are stored on their own first, because a partition can't be overwritten while
        it is read, and so that ``finish_rewrites`` can repeat the rest after a stop.
        """
        self.finish_rewrites()
        staged = f"{self.path}/_rewrite_{uuid.uuid4().hex}"
        self._writer(self._aligned(rows).hint("rebalance", *self.partition_by), "errorifexists").parquet(f"{staged}/rows")
        self.fs.write_text(f"{staged}/folders", "\n".join(folders))
        self._put_in_place(staged)

    def finish_rewrites(self) -> None:
        """Complete rewrites whose run stopped after their rows were stored."""
        for name in self.fs.children(self.path):
            staged = f"{self.path}/{name}"
            if name.startswith("_rewrite_") and self.fs.exists(f"{staged}/folders") and not self.fs.exists(f"{staged}/done"):
                self._put_in_place(staged)

    def _put_in_place(self, staged: str) -> None:
        target = f"{self.path}/{self.current_version()}"
        rows = self.spark.read.schema(self.schema()).parquet(f"{staged}/rows")
        # The stored files already hold one partition each, so they are copied without another shuffle.
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by).parquet(target))
        emptied = set((self.fs.read_text(f"{staged}/folders") or "").split("\n")) - set(self.fs.file_sizes(f"{staged}/rows")) - {""}
        nothing = self.spark.createDataFrame([], self.schema()).drop(*self.partition_by)
        for folder in sorted(emptied):  # a partition without rows is overwritten by an empty file
            nothing.write.mode("overwrite").parquet(f"{target}/{folder}")
        nothing.write.mode("overwrite").parquet(f"{staged}/rows")
        self.fs.write_text(f"{staged}/done", "")

    def erase_old_versions(self) -> None:
        """Overwrite all but the current version by empty ones, so that no file keeps their rows."""
        if self._upserts(self.current_version()):
            self.replace(self.read())
        nothing = self.spark.createDataFrame([], self.schema())
        for version in self.versions()[:-1]:
            nothing.write.mode("overwrite").parquet(f"{self.path}/{version}")

    def compact(self, small_file: int = 64 << 20) -> list[str]:
        """Merge the small files of each partition that has several; returns these partitions.

        A survey of file sizes finds them, so partitions in good shape are neither read
        nor written. Adaptive execution splits a large partition over several tasks.
        """
        if not self.exists():
            return []
        worth = [folder for folder, sizes in self.fs.file_sizes(f"{self.path}/{self.current_version()}").items()
                 if sum(size < small_file for size in sizes) > 1]
        if not self.partition_by and worth:
            self.replace(self.read().hint("rebalance"))
        elif worth:
            self.rewrite(worth, self.read_partitions(worth))
        return worth

    def file_counts(self, version: str | None = None) -> dict[str, int]:
        version = version or self.current_version()
        return {k: len(v) for k, v in self.fs.file_sizes(f"{self.path}/{version}").items()} if version else {}


class Deliveries:
    """A Parquet table that grows by whole deliveries, each in a folder ``delivery=NAME.ATTEMPT``."""

    def __init__(self, spark: SparkSession, path: str, partition_by: list[str]):
        self.spark, self.path, self.partition_by = spark, path, partition_by

    def folders(self) -> dict[str, str]:
        """The committed folder of each delivery."""
        return {f.removeprefix("delivery=").split(".")[0]: f for f in complete_folders(self.spark, self.path)}

    def add(self, name: str, rows: DataFrame) -> int:
        """Store ``rows`` as a new delivery and return their number."""
        written = Observation()
        (rows.observe(written, F.count(F.lit(1)).alias("rows")).hint("rebalance", *self.partition_by)
         .write.partitionBy(*self.partition_by).parquet(f"{self.path}/delivery={name}.{uuid.uuid4().hex}"))
        return int(written.get["rows"])

    def read(self, schema: T.StructType, names: list[str] | None = None) -> DataFrame:
        """Rows of the named deliveries, by default of all."""
        known = self.folders()
        paths = [f"{self.path}/{known[n]}" for n in (known if names is None else names)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("delivery", T.StringType())])
        return (self.spark.read.schema(stored).option("basePath", self.path).parquet(*paths)
                .select(*schema.fieldNames()))
