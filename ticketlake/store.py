"""A versioned table store on plain Parquet with one atomic commit per load.

Parquet has no transactions and Spark cannot overwrite a table it is reading, so every load writes
its tables (fact, dimension, totals, staging, reports) into a fresh attempt folder and then appends
one record to the commit log, a JSON dataset written by Spark's own commit protocol. Readers take
the highest committed version; folders of attempts that never committed are never referenced, so
an interrupted load publishes nothing and a restarted one starts a new attempt. One writer at a time
is assumed.

A version may leave out single files of a folder that an earlier one wrote. So a load that changes few
requests replaces the files that hold them and refers to all others as they are.

Layout under the store root::

    _commits/                 one JSON record per committed version
    versions/v<N>-<attempt>/  the tables written by one attempt at version N
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("replaced", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)


@dataclass(frozen=True)
class Snapshot:
    """One committed version: table name -> its Parquet parts, plus the counts recorded with it.

    A table may consist of several parts (folders or files written by different loads); its rows
    are the union of its parts, without the files that ``replaced`` names for it.
    """

    version: int
    tables: dict[str, list[str]]
    counts: dict[str, int] = field(default_factory=dict)
    replaced: dict[str, list[str]] = field(default_factory=dict)

    def folder(self) -> str:
        """The attempt folder this version's own tables were written to."""
        return self.tables["totals"][0].rsplit("/", 1)[0]


@dataclass(frozen=True)
class Attempt:
    """An uncommitted attempt at writing ``version`` into ``folder``."""

    version: int
    attempt: str
    folder: str


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's store under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` so that every executor sees it; there is no
    fallback to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/ticketlake/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for results that several steps read."""
    folder = workspace(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_together(tables: dict[str, DataFrame]) -> None:
    """Write each table to its folder, all at once: small ones alone would leave most of the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(rows.write.mode("errorifexists").parquet, folder) for folder, rows in tables.items()]:
            done.result()


class SnapshotStore:
    """Versioned fact, dimension and totals tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Appending nothing creates the log folder if it is missing and leaves an existing log as is.
        spark.createDataFrame([], COMMIT_SCHEMA).write.mode("append").json(self._log_path)
        self._current: Snapshot | None = None

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def log(self) -> DataFrame | None:
        """The commit log, or None when nothing was ever committed."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self._log_path)
        except AnalysisException:
            return None

    def current(self, refresh: bool = False) -> Snapshot | None:
        """The highest committed version, or None for an empty store.

        The answer is remembered after the first read and after each commit through this object
        (one writer per store); ``refresh`` reads the log again.
        """
        if self._current is not None and not refresh:
            return self._current
        self._current = self._read_current()
        return self._current

    def _read_current(self) -> Snapshot | None:
        log = self.log()
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            return None
        r = rows[0]
        tables = {k: list(v) for k, v in (r["tables"] or {}).items()}
        replaced = {k: list(v) for k, v in (r["replaced"] or {}).items()}
        return Snapshot(int(r["version"]), tables, dict(r["counts"] or {}), replaced)

    def read(self, table: str, snapshot: Snapshot | None = None) -> DataFrame:
        """A table of ``snapshot`` (default: the current version)."""
        snap = snapshot or self.current()
        if snap is None or table not in snap.tables:
            raise KeyError(f"no committed table {table!r} in {self.root}")
        return self._rows(snap.tables[table], snap.replaced.get(table))

    def _rows(self, parts: list[str], replaced: list[str] | None) -> DataFrame:
        """The rows of ``parts`` outside the replaced files, which Spark leaves out when it plans the scan."""
        rows = self.spark.read.parquet(*parts)
        return rows.where(~F.col("_metadata.file_path").isin(replaced)) if replaced else rows

    def begin(self) -> Attempt:
        """Start an attempt at the next version in a folder no other attempt uses."""
        snap = self.current()
        version = snap.version + 1 if snap else 0
        attempt = uuid.uuid4().hex[:12]
        return Attempt(version, attempt, f"{self.root}/versions/v{version:08d}-{attempt}")

    def write(self, attempt: Attempt, table: str, df: DataFrame) -> str:
        """Write ``df`` as ``table`` of the attempt; the attempt folder is new, so nothing is replaced."""
        path = f"{attempt.folder}/{table}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(
        self,
        attempt: Attempt,
        tables: dict[str, str | list[str]],
        counts: dict[str, int] | None = None,
        replaced: dict[str, list[str]] | None = None,
    ) -> Snapshot:
        """Publish the attempt's tables (a path or a list of parts each) as its version with one log record.

        ``replaced`` names, for each table, the files of its parts that no longer belong to it.
        """
        parts = {k: ([v] if isinstance(v, str) else list(v)) for k, v in tables.items()}
        record = (
            attempt.version,
            attempt.attempt,
            parts,
            {k: int(v) for k, v in (counts or {}).items()},
            dt.datetime.now(),
            {k: v for k, v in (replaced or {}).items() if v},
        )
        self.spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self._log_path)
        self._current = Snapshot(attempt.version, parts, dict(record[3]), dict(record[5]))
        return self._current

    def adopt(self, tables: dict[str, str | list[str]], counts: dict[str, int] | None = None) -> Snapshot:
        """Commit existing Parquet tables (by path, without copying) as the first version."""
        if self.current(refresh=True) is not None:
            raise RuntimeError(f"store {self.root} already has a committed version")
        return self.commit(self.begin(), tables, counts)

    def compact(self, table: str, max_parts: int, derived: tuple[str, ...] = ("file_marks",)) -> Snapshot | None:
        """Merge the smallest parts of ``table`` so that at most ``max_parts`` remain.

        The merged rows are written once as a new part and published with the other tables of
        the current version unchanged, except the ``derived`` per-file tables, which are left out
        so that the next load rebuilds them. Replaced files of merged parts are forgotten. Nothing
        happens (and None is returned) when the table already has few enough parts.
        """
        snap = self.current(refresh=True)
        if snap is None or len(snap.tables.get(table, [])) <= max_parts:
            return None
        parts, replaced = snap.tables[table], snap.replaced.get(table, [])
        sizes = sorted((self._rows([p], replaced).count(), p) for p in parts)
        merge = [p for _, p in sizes[: len(parts) - max_parts + 1]]
        attempt = self.begin()
        merged = self.write(attempt, table, self._rows(merge, replaced))
        tables = {k: v for k, v in snap.tables.items() if k not in derived}
        tables[table] = [p for p in parts if p not in merge] + [merged]
        gone = {r[0] for r in files_of(self.spark.read.parquet(*merge)).collect()}
        still = {**snap.replaced, table: [f for f in replaced if f not in gone]}
        return self.commit(attempt, tables, {"compacted_parts": len(merge)}, still)


def files_of(rows: DataFrame) -> DataFrame:
    """The files that hold ``rows``, which come straight from a scan, as ``file``."""
    return rows.select(F.col("_metadata.file_path").alias("file")).distinct()
