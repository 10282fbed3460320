"""Stored tables as versioned Parquet directories.

Plain Parquet cannot be updated in place, and a table cannot be overwritten
from a plan that reads it.  Every write therefore goes to a fresh directory
``<root>/<table>/v=<n>`` and a table reads as its newest version whose
``_SUCCESS`` marker exists.  A write that stops midway leaves an uncommitted
version that readers ignore, so a job can simply be rerun from the start.

A load that changes only some days writes only those: ``v=<n>_<first>_<last>``
replaces the rows of these days, and the files of all other days stay as they
are.  Readers take each row from the newest version that covers its day.

A table with a key takes changes row by row.  ``v=<n>_key+<columns>`` holds the
new state of some keys, and readers put the newest state of each key in place of
the stored one.  ``v=<n>_buckets+<count>+<columns>`` holds whole hash buckets of the
key: merging changes rewrites the buckets they fall into and no others.

``merge`` folds the parts that loads have left.  It deletes the folders it
replaces if this store wrote them; older ones are only ignored.  One writer per
table is assumed, and reads that began before a merge should end before it.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..operators.latest import top_n_per_key
from ..operators.upsert import upsert_by_key

LAST_DAY = dt.date(9999, 12, 31)
# Parts that loads may leave before the next one merges them.
MAX_CHANGES = 16
# Hash buckets of a table with a key; one bucket has to fit a task.
BUCKETS = 64


def _bucket(keys: Sequence[str], count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")


class TableStore:
    """Named tables under one root folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._written: set[str] = set()
        # Streams of one driver update tables from several callback threads;
        # a read-modify-write of a table holds this lock.
        self.lock = threading.RLock()
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- layout ---------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name.lower()}"

    def _versions(self, name: str) -> list[tuple[str, bool]]:
        """Folder names of all versions, oldest first, and whether each is complete."""
        p = self._Path(self._table_dir(name))
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("v="):
                committed = self._fs.exists(self._Path(st.getPath(), "_SUCCESS"))
                out.append((n, committed))
        return sorted(out)

    def _current(self, name: str) -> list[str]:
        """The newest full version and the changes since, oldest first; only changes if there is no full one."""
        committed = [v for v, ok in self._versions(name) if ok]
        full = [i for i, v in enumerate(committed) if "_" not in v]
        return committed[full[-1] :] if full else committed

    def current_path(self, name: str) -> str | None:
        """Folder of the newest full version."""
        current = self._current(name)
        return f"{self._table_dir(name)}/{current[0]}" if current else None

    def _next(self, name: str) -> str:
        versions = self._versions(name)
        number = int(versions[-1][0][2:].split("_")[0]) + 1 if versions else 1
        return f"{self._table_dir(name)}/v={number:08d}"

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def tables(self) -> list[str]:
        p = self._Path(self.root)
        if not self._fs.exists(p):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(p) if st.isDirectory()]
        return sorted(n for n in names if self.exists(n))

    # -- read / write -----------------------------------------------------
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Current version of ``name``; an absent table reads as empty with the given or declared schema."""
        current = self._current(name)
        if not current:
            schema = schema or schemas.STORED.get(name.lower())
            if schema is None:
                raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        if any("+" in version for version in current):
            stored, changes, keys = self._keyed(name, current, schema)
            return upsert_by_key(stored, changes, keys) if changes is not None else stored
        parts: list[DataFrame] = []
        for version in current:
            if "_" in version:
                first, last = map(dt.date.fromisoformat, version.split("_")[1:])
                other = F.col("dt").isNull() | (F.col("dt") < F.lit(first)) | (F.col("dt") > F.lit(last))
                parts = [part.where(other) for part in parts]
            parts.append(self._load(schema, f"{self._table_dir(name)}/{version}"))
        return reduce(DataFrame.unionByName, parts)

    def _load(self, schema: StructType | None, *paths: str) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def _buckets_of(self, path: str) -> dict[str, str]:
        folders = [st.getPath().getName() for st in self._fs.listStatus(self._Path(path)) if st.isDirectory()]
        return {f: f"{path}/{f}" for f in folders if f.startswith("_bucket=")}

    def _keyed(self, name: str, current: list[str], schema: StructType | None, only: list[int] | None = None):
        """Stored rows of a table with a key, the newest state of its changed keys (None without any), and the key.

        With ``only``, stored rows come from these buckets."""
        merged = [i for i, v in enumerate(current) if "_buckets+" in v]
        changed = [v for v in current[merged[-1] + 1 if merged else 0 :] if "_key+" in v]
        keys = current[-1].split("+")[1:] if changed else current[-1].split("+")[2:]
        changes = None
        if changed:
            parts = [self._load(schema, f"{self._table_dir(name)}/{v}").withColumn("_version", F.lit(i)) for i, v in enumerate(changed)]
            columns = [c for c in parts[-1].columns if c != "_version"]
            changes = parts[0] if len(parts) == 1 else top_n_per_key(reduce(DataFrame.unionByName, parts), keys, [F.desc("_version")], 1)
            changes = changes.select(*columns)
            schema = schema or changes.schema
        paths: dict[str, str] = {}
        for i in merged:
            paths |= self._buckets_of(f"{self._table_dir(name)}/{current[i]}")
        if merged:
            found = [path for bucket, path in paths.items() if only is None or int(bucket.split("=")[1]) in only]
        else:
            found = [f"{self._table_dir(name)}/{current[0]}"] if "_" not in current[0] else []
        if found:
            stored = self._load(schema, *found)
        else:
            stored = changes.limit(0) if changes is not None else self.spark.createDataFrame([], schema)
        return stored, changes, keys

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and return its path."""
        return self._save(name, self._next(name), df, partition_by)

    def _save(self, name: str, path: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        schema = schemas.STORED.get(name.lower())
        if schema is not None and set(df.columns) == set(schema.fieldNames()):
            # the declared column order and types of a known table
            df = schemas.conform(df, schema)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.add(path)
        return path

    def replace_days(self, name: str, df: DataFrame, first: dt.date, last: dt.date = LAST_DAY) -> str:
        """Replace the rows of ``name`` with ``dt`` from ``first`` to ``last`` by those of ``df``; return the new path.

        Days in the range that ``df`` lacks become empty.  Rows of ``df`` outside the range, or without
        a day, are left out.  The range is part of the folder's name, so a stopped write leaves no trace of it.
        ``MAX_CHANGES`` earlier parts are merged first."""
        current = self._current(name)
        if not current or any("+" in version for version in current):
            self.write(name, self.read(name))
        elif len(current) > MAX_CHANGES:
            self.merge(name)
        path = f"{self._next(name)}_{first.isoformat()}_{last.isoformat()}"
        rows = df.where(F.col("dt").between(F.lit(first), F.lit(last)))
        stored = self._load(None, self.current_path(name))
        return self._save(name, path, schemas.conform(rows, stored.schema))

    def upsert(self, name: str, batch: DataFrame, keys: Sequence[str]) -> str:
        """Add the rows of ``batch``, or put them in place of those with the same ``keys``; return the new path.

        Only the batch is written.  It has one row per key; a NULL key part is a value like any other.  A batch
        that is written again after a stop changes nothing.  ``MAX_CHANGES`` earlier batches are merged first."""
        if sum("_key+" in version for version in self._current(name)) >= MAX_CHANGES:
            self.merge(name)
        current = self._current(name)
        if any("_" in version and "+" not in version for version in current):
            self.write(name, self.read(name))
        return self._save(name, f"{self._next(name)}_key+{'+'.join(keys)}", batch)

    # -- upkeep -----------------------------------------------------------
    def merge(self, name: str) -> None:
        """Fold what loads have left in parts; the rows stay the same.

        Of a table with a key only the buckets with changed keys are written.  A table by day is written
        anew, in files that follow its days.  A stopped merge leaves the table as it was."""
        current = self._current(name)
        if not any("+" in version for version in current):
            if len(current) > 1:
                self.write(name, self.read(name).repartitionByRange("dt"))
        elif "_key+" in current[-1]:
            schema = schemas.STORED.get(name.lower())
            _, changes, keys = self._keyed(name, current, schema)
            count = next((int(v.split("+")[1]) for v in current if "_buckets+" in v), self.buckets)
            bucket = _bucket(keys, count)
            touched = [row[0] for row in changes.select(bucket).distinct().collect()]
            if not touched:
                return
            stored, _, _ = self._keyed(name, current, schema, only=touched)
            rows = upsert_by_key(stored, changes, keys).withColumn("_bucket", bucket)
            self._save(name, f"{self._next(name)}_buckets+{count}+{'+'.join(keys)}", rows.repartition("_bucket"), ["_bucket"])
        self._delete_replaced(name)

    def _delete_replaced(self, name: str) -> None:
        """Delete the folders of ``name`` that no reader needs any more, as far as this store wrote them."""
        current, live = self._current(name), set()
        merged = [i for i, v in enumerate(current) if "_buckets+" in v]
        needed = set(current[merged[-1] + 1 :] if merged else current)
        for i in reversed(merged):
            path = f"{self._table_dir(name)}/{current[i]}"
            for bucket, folder in self._buckets_of(path).items():
                if bucket not in live:
                    live.add(bucket)
                    needed.add(current[i])
                elif path in self._written:
                    self._fs.delete(self._Path(folder), True)
        for version, _ in self._versions(name):
            path = f"{self._table_dir(name)}/{version}"
            if version not in needed and path in self._written:
                self._fs.delete(self._Path(path), True)
                self._written.discard(path)
