"""Atomic commits across multiple Parquet tables.

A job writes new directories under ``data/``, then a manifest under ``versions/`` that lists the
directories of every table. Readers use the latest manifest, so a job that stops early has no visible effect,
and only one of two jobs that start from the same version can commit.
"""

import copy
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from leadloom.runtime import run_concurrently, create_local_relation, temporary_staging
from leadloom.sources.files import Location

# A table is compacted once its number of patch or part directories exceeds these limits.
MAX_PATCHES = 16
MAX_PARTS = 256

# Metadata columns stored with each patch: its sequence number and a tombstone flag.
_PATCH_FIELDS = (
    StructField("_patch", IntegerType()),
    StructField("_removed", BooleanType()),
)


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job committed first. No changes were applied, so the job is safe to retry."""


@dataclass
class _TableManifest:
    """The data directories of one table: ``parts`` hold base rows, and ``patches`` override rows by ``key``."""

    schema: dict
    parts: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


@dataclass
class Version:
    """A snapshot of all tables as of one commit. Version 0 is the empty state before the first commit."""

    root: Location
    number: int = 0
    tables: dict[str, _TableManifest] = field(default_factory=dict)
    # Maps each run id to its last committed step and the version number of that commit.
    runs: dict[str, list[int]] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, if_missing: StructType | None = None) -> DataFrame:
        """Read a table. A missing table reads as empty if ``if_missing`` gives its schema, and raises otherwise."""
        if name not in self and if_missing is not None:
            return create_local_relation(self.root.spark, [], if_missing)
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        base_df = self._scan(table.parts, schema)
        if not table.patches:
            return base_df
        patches_df = latest_df = self._scan(
            table.patches, StructType([*schema, *_PATCH_FIELDS])
        )
        if len(table.patches) > 1:
            rank_expr = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _patch DESC)"
            latest_df = patches_df.selectExpr("*", f"{rank_expr} AS _age").filter(
                "_age = 1"
            )
        unchanged_df = base_df.join(patches_df, table.key, "left_anti").selectExpr(
            *schema.names
        )
        return unchanged_df.union(
            latest_df.filter("NOT _removed").selectExpr(*schema.names)
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_local_relation(self.root.spark, [], schema)
        paths = [
            folder if "/" in folder else (self.root / "data" / folder).uri
            for folder in folders
        ]
        return self.root.spark.read.schema(schema).parquet(*paths)


class PendingVersion(Version):
    """An uncommitted version. It reads its own writes, which are not yet visible to other readers."""

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored table."""
        self.replace_all(**{name: rows})
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> None:
        """Replace several independent tables, writing them concurrently."""
        folders = run_concurrently(
            self.root.spark,
            *(partial(self._write, name, rows) for name, rows in tables.items()),
        )
        for (name, rows), folder in zip(tables.items(), folders):
            self.tables[name] = _TableManifest(rows.schema.jsonValue(), parts=[folder])

    def adopt(self, name: str, schema: StructType, paths: Sequence[str] = ()) -> None:
        """Register existing Parquet data as the table without copying it. The data must not change afterwards."""
        self.tables[name] = _TableManifest(
            schema.jsonValue(), [Location(self.root.spark, p).absolute() for p in paths]
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows with new keys, and return only those rows, read back from storage."""
        table = self.tables.setdefault(name, _TableManifest(rows.schema.jsonValue()))
        folder = self._write(name, rows)
        table.parts.append(folder)
        self._compact_if_due(name)
        return self._scan([folder], rows.schema)

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], remove_if: str = "false"
    ) -> None:
        """Insert, update or delete rows by ``key``, writing only those rows as a patch."""
        table = self.tables.setdefault(name, _TableManifest(rows.schema.jsonValue()))
        patch_df = rows.selectExpr(
            "*", f"{len(table.patches)} AS _patch", f"{remove_if} AS _removed"
        )
        table.patches.append(self._write(name, patch_df))
        table.key = list(key)
        self._compact_if_due(name)

    def _compact_if_due(self, name: str) -> None:
        table = self.tables[name]
        if len(table.patches) > MAX_PATCHES or len(table.parts) > MAX_PARTS:
            self.replace(name, self.read(name).hint("rebalance"))

    def _write(self, name: str, rows: DataFrame) -> str:
        folder = f"{name}-{self.number:010d}-{uuid.uuid4().hex}"
        rows.write.parquet((self.root / "data" / folder).uri)
        return folder


class TableStore:
    """A directory of named tables with a version history."""

    def __init__(self, spark: SparkSession, location: str):
        self.root = Location(spark, location)

    def latest(self) -> Version:
        """Return the latest version, using binary search to avoid listing a long version history."""
        low, high = 0, 1
        while self._manifest(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._manifest(mid).exists() else (low, mid)
        return self.version(low)

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        if number == 0:
            return Version(self.root)
        manifest = json.loads(self._manifest(number).read_bytes())
        tables = {
            name: _TableManifest(**table) for name, table in manifest["tables"].items()
        }
        return Version(self.root, number, tables, manifest["runs"])

    def update(
        self,
        update_fn: Callable[[PendingVersion], object],
        run_id: str | None = None,
        step: int = 0,
        retries: int = 0,
    ) -> Version:
        """Call ``update_fn`` to build the next version, then commit it.

        With a ``run_id``, each increasing ``step`` commits at most once: a restarted job or a
        replayed micro-batch gets back the run's last committed version. If another job commits
        first, ``update_fn`` is retried against the new version up to ``retries`` times.
        """
        base = self.latest()
        if run_id in base.runs and base.runs[run_id][0] >= step:
            return self.version(base.runs[run_id][1])
        pending = self._begin(base)
        with temporary_staging():
            update_fn(pending)
        if run_id is not None:
            pending.runs[run_id] = [step, pending.number]
        manifest = {
            "tables": {name: asdict(t) for name, t in pending.tables.items()},
            "runs": pending.runs,
        }
        try:
            self._manifest(pending.number).write_bytes(json.dumps(manifest).encode())
        except FileExistsError as error:
            if retries:
                return self.update(update_fn, run_id, step, retries - 1)
            raise ConcurrentUpdateError(
                f"Version {pending.number} of {self.root.uri} already exists."
            ) from error
        return Version(self.root, pending.number, pending.tables, pending.runs)

    def _begin(self, base: Version) -> PendingVersion:
        return PendingVersion(
            self.root, base.number + 1, copy.deepcopy(base.tables), dict(base.runs)
        )

    def _manifest(self, number: int) -> Location:
        return self.root / "versions" / f"{number:010d}.json"
