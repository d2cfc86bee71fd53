"""File-based tables that support replace, append and upsert.

Each write goes to a new numbered directory and becomes visible only once its commit marker exists::

    dim_facility/000000001-full/      superseded
    dim_facility/000000002-full/
    dim_facility/000000003-upsert/    only the changed keys
    dim_facility/_committed/          one empty marker per committed write
    _groups/                          one empty marker per committed write group

As a result, a job that fails midway leaves the table unchanged, a merge can read its own target table,
and no files are ever deleted. Writes in a group also require the group's marker, so they become visible
atomically. A table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeledger.functions.quoting import identifier
from plumeledger.operators.lookup import lookup_join
from plumeledger.sources.filesystem import Location
from plumeledger.sources.scratch import create_scratch_dir

# Reads merge all writes since the last full write. A table is compacted once it has this many upserts and they
# account for at least half of the stored rows, which keeps total bytes written proportional to the changes.
WRITES_BEFORE_COMPACTION = 32

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class TableSpec:
    """A table definition: path relative to the store root, DDL schema, producing stage and storage layout."""

    name: str
    schema: str
    written_by: str
    format: str = "parquet"
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


class MissingTableError(FileNotFoundError):
    """Raised when a table is read before the stage that writes it has run."""


class StaleGroupError(RuntimeError):
    """Raised when another job has written to a table while a group's write to it was still uncommitted."""


class _CommittedWrite(NamedTuple):
    """Metadata for a committed write, encoded in the file name of its commit marker."""

    folder: str
    rows: str = "0"
    group: str = ""

    @property
    def kind(self) -> str:
        return self.folder.rpartition("-")[2]


class StoredTable:
    """A table in a :class:`Store`. Write methods cast rows to the declared schema and return the row count."""

    def __init__(self, store: "Store", spec: TableSpec):
        self.spark = store.spark
        self.spec = spec
        self._store = store
        self._folder = Location(store.spark, f"{store.root}/{spec.name}")
        self._markers = self._folder / "_committed"
        self._types = {
            identifier(f.name): f.dataType.simpleString()
            for f in StructType.fromDDL(spec.schema)
        }

    def exists(self) -> bool:
        return bool(self._visible_writes())

    def require(self) -> None:
        """Raise :class:`MissingTableError` unless the table exists."""
        self._current_writes()

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. ``where`` is pushed down to the file scan."""
        writes = self._current_writes()
        df = self._scan(
            [write.folder for write in writes if write.kind in ("full", "append")]
        )
        if upsert_folders := [
            write.folder for write in writes if write.kind == "upsert"
        ]:
            changes = self._scan(upsert_folders, "_deleted boolean")
            key = F.struct(*self.spec.key).alias("_key")
            latest_upserts = changes.groupBy(key).agg(
                F.max("_write").alias("_last_upsert")
            )
            df = (
                df.unionByName(changes.filter("NOT _deleted").drop("_deleted"))
                .filter(where)
                .select("*", key)
            )
            df = lookup_join(df, latest_upserts, "_key").filter(
                "_last_upsert IS NULL OR _write >= _last_upsert"
            )
        return df.filter(where).selectExpr(*self._types)

    def recreate(self) -> None:
        """Create an empty table, or truncate the existing one."""
        self._commit(self._next_write("empty"), 0)

    def create_if_absent(self) -> "StoredTable":
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.recreate()
        return self

    def replace(
        self,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
        batch_id: int | None = None,
    ) -> int:
        """Overwrite the table. ``validate`` runs on the written data; if it raises, nothing is committed.

        Passing a streaming ``batch_id`` makes the write idempotent across replays.
        """
        folder, row_count = self._write("full", df, batch_id)
        if self._has_batch(batch_id):
            return 0
        if validate:
            validate(self._scan([folder]).selectExpr(*self._types))
        self._commit(
            folder if row_count else folder.replace("-full", "-empty"), row_count
        )
        return row_count

    def append(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Append rows without triggering compaction. Passing a streaming ``batch_id`` makes the write idempotent."""
        # A replayed batch must still be computed so that the stream's state advances.
        folder, row_count = self.create_if_absent()._write("append", df, batch_id)
        if not row_count or self._has_batch(batch_id):
            return 0
        self._commit(folder, row_count)
        return row_count

    def upsert(self, df: DataFrame, deleted: Column | None = None) -> int:
        """Replace all stored rows whose key appears in ``df``, writing only ``df`` as a delta.

        Keys need not be unique. A row matching ``deleted`` is a tombstone: it only deletes its key's stored rows.
        """
        deleted = F.lit(False) if deleted is None else deleted
        if not (self.exists() and self.folders()):
            return self.replace(df.filter(~deleted))
        folder, row_count = self._write(
            "upsert", df.withColumn("_deleted", deleted), None, "_deleted"
        )
        if row_count:
            self._commit(folder, row_count)
        writes = self._current_writes()
        upsert_sizes = [int(write.rows) for write in writes if write.kind == "upsert"]
        if len(upsert_sizes) >= WRITES_BEFORE_COMPACTION and 2 * sum(
            upsert_sizes
        ) >= sum(int(write.rows) for write in writes):
            self.replace(self.read())
        return row_count

    def folders(self) -> list[str]:
        """Return the directories that contain the table's current data files."""
        return [
            f"{self._folder.uri}/{write.folder}"
            for write in self._current_writes()
            if write.kind != "empty"
        ]

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded or abandoned writes, for cleanup by a retention policy."""
        oldest_version = self._current_writes()[0].folder.split("-")[0]
        return [
            f"{self._folder.uri}/{name}"
            for name in self._folder.names()
            if name[0].isdigit() and name < oldest_version
        ]

    def as_sql(self) -> str:
        """Return SQL that reads the current snapshot from any session. Requires a Parquet table without upserts."""
        folders = self.folders()
        if self.spec.format != "parquet" or any(
            folder.endswith("-upsert") for folder in folders
        ):
            raise ValueError(
                f"{self.spec.name} can only be read through its StoredTable."
            )
        scans = [
            f"SELECT {', '.join(self._casts())} FROM parquet.{identifier(folder)}"
            for folder in folders
        ]
        return (
            " UNION ALL ".join(scans)
            or f"SELECT {', '.join(self._casts('NULL'))} WHERE false"
        )

    def _casts(self, value: str | None = None) -> list[str]:
        return [
            f"CAST({value or name} AS {sql_type}) AS {name}"
            for name, sql_type in self._types.items()
        ]

    def _write(
        self, kind: str, df: DataFrame, batch_id: int | None, *extra_cols: str
    ) -> tuple[str, int]:
        folder = self._next_write(
            kind if batch_id is None else f"batch{batch_id}-{kind}"
        )
        observation = Observation()
        df.selectExpr(*self._casts(), *extra_cols).observe(
            observation, F.count("*").alias("rows")
        ).write.save(
            f"{self._folder.uri}/{folder}",
            format=self.spec.format,
            partitionBy=list(self.spec.partition_by),
            **_WRITE_OPTIONS[self.spec.format],
        )
        return folder, observation.get["rows"]

    def _scan(self, folders: list[str], *extra_fields: str) -> DataFrame:
        """Read ``folders``, adding each row's write version as ``_write``. Unpartitioned tables use a single scan."""
        if not folders:
            return self.spark.range(0).selectExpr(*self._casts("NULL"), "'' AS _write")
        reader = self.spark.read.format(self.spec.format).options(
            **_READ_OPTIONS[self.spec.format]
        )
        reader.schema(", ".join([self.spec.schema, *extra_fields]))
        paths = [f"{self._folder.uri}/{folder}" for folder in folders]
        version_expr = f"left(split_part(_metadata.file_path, '/', {-2 - len(self.spec.partition_by)}), 9) AS _write"
        scans = map(reader.load, paths if self.spec.partition_by else [paths])
        return reduce(
            DataFrame.unionByName,
            [scan.selectExpr("*", version_expr) for scan in scans],
        )

    def _next_write(self, kind: str) -> str:
        existing_names = [*self._folder.names(), *self._markers.names()]
        latest_version = max(
            (int(name.split("-")[0]) for name in existing_names if name[0].isdigit()),
            default=0,
        )
        return f"{latest_version + 1:09d}-{kind}"

    def _commit(self, folder: str, row_count: int) -> None:
        (
            self._markers
            / ".".join(
                filter(None, _CommittedWrite(folder, str(row_count), self._store.group))
            )
        ).create_file()

    def _has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and any(
            f"-batch{batch_id}-" in write.folder for write in self._visible_writes()
        )

    def _visible_writes(self) -> list[_CommittedWrite]:
        writes, group = [
            _CommittedWrite(*name.split(".")) for name in self._markers.names()
        ], self._store.group
        if any(write.group for write in writes):
            committed_groups = self._store.finished_groups()
            writes = [
                write
                for write in writes
                if write.group in ("", group) or write.group in committed_groups
            ]
            if (
                group
                and group not in committed_groups
                and any(write.group == group for write in writes)
                and writes[-1].group != group
            ):
                raise StaleGroupError(
                    f"{self._folder.uri} has changed since {group} wrote it; start afresh."
                )
        return writes

    def _current_writes(self) -> list[_CommittedWrite]:
        writes = self._visible_writes()
        if not writes:
            raise MissingTableError(
                f"{self._folder.uri} has not been written; run {self.spec.written_by} first."
            )
        overwrite_indices = [
            index
            for index, write in enumerate(writes)
            if write.kind in ("full", "empty")
        ]
        return writes[max(overwrite_indices, default=0) :]


@dataclass(frozen=True)
class Store:
    """A collection of tables under one output root. Use ``store[spec]`` to access a table."""

    spark: SparkSession
    root: str
    group: str = ""

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in shared scratch storage. It is deleted when the Spark application exits."""
        return cls(spark, create_scratch_dir(spark))

    def __getitem__(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self, spec)

    def staging(self, group: str) -> "Store":
        """Return a staging view of this store, whose writes are hidden from other readers until :meth:`finish`.

        A later job can resume by reusing the same ``group`` name, which must not contain a dot.
        """
        return Store(self.spark, self.root, group)

    def finish(self) -> None:
        """Atomically commit all writes made through this staging store."""
        marker = Location(self.spark, f"{self.root}/_groups/{self.group}")
        if not marker.exists():
            marker.create_file()

    def finished_groups(self) -> set[str]:
        return set(Location(self.spark, f"{self.root}/_groups").names())

    @contextmanager
    def together(self) -> Iterator["Store"]:
        """Yield a store for a multi-table transaction: all writes commit on exit, or none if the block raises."""
        if self.group:
            yield self
        else:
            yield (staging_store := self.staging(uuid.uuid4().hex))
            staging_store.finish()
