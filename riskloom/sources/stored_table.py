"""A keyed Parquet table supporting upserts and deletes, for clusters without a table format that supports MERGE."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from riskloom.operators.frames import latest_per_key, union_all
from riskloom.operators.joins import filter_by_keys
from riskloom.sources.location import Location

INITIAL_LOAD = "initial"

_DELETED = "_deleted"


@dataclass(frozen=True)
class _Load:
    """A committed load. Its folder holds a full snapshot if ``whole`` is true, otherwise only the changed rows."""

    number: int
    whole: bool
    load_id: str

    @property
    def name(self) -> str:
        return (
            f"{self.number:08d}.{'whole' if self.whole else 'changes'}.{self.load_id}"
        )

    @classmethod
    def parse(cls, name: str) -> _Load:
        number, load_type, load_id = name.split(".")
        return cls(int(number), load_type == "whole", load_id)


class StoredTable:
    """A single-writer table with one row per non-null key, updated through incremental loads.

    Each load writes only its own rows to a new folder, then adds a commit marker. Write cost therefore
    scales with the change size, partial loads are invisible to readers, and retries are idempotent.
    Every ``compact_every``-th load compacts the table into a full snapshot to keep reads fast. Files are sorted
    by key so that :meth:`lookup` can skip most Parquet pages.

    Old folders are retained because readers may still be using them; see :meth:`superseded_folders`. With
    ``drop_superseded``, a long-running writer deletes the superseded folders that it wrote itself.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str],
        compact_every: int = 16,
        drop_superseded: bool = False,
    ) -> None:
        self.key = list(key)
        self._folder = folder
        self._compact_every = compact_every
        self._file_schema: StructType | None = None
        self._seen: list[_Load] = []
        self._drop_superseded = drop_superseded
        self._written: set[Location] = set()

    def exists(self, before: str | None = None) -> bool:
        """Return whether any load is committed, considering only loads preceding ``before`` if it is given."""
        return any(load.load_id != before for load in self._loads()[:1])

    def has_load(self, load_id: str) -> bool:
        return any(load.load_id == load_id for load in self._loads())

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state immediately before the given load."""
        loads = list(takewhile(lambda load: load.load_id != before, self._loads()))
        if not loads:
            raise FileNotFoundError(f"{self._folder.path} holds no committed load")
        snapshot_index = max(index for index, load in enumerate(loads) if load.whole)
        snapshot_df = self._files(loads[snapshot_index]).drop(_DELETED)
        incremental_loads = loads[snapshot_index + 1 :]
        if not incremental_loads:
            return snapshot_df
        changes = union_all(
            self._files(load).withColumn("_load", lit(load.number))
            for load in incremental_loads
        )
        if len(incremental_loads) > 1:
            changes = latest_per_key(changes, self.key, ["_load"])
        return self._applied(snapshot_df, changes.drop("_load"))

    def lookup(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows from :meth:`read` whose key is in ``keys``, which must be cheap to evaluate repeatedly."""
        return filter_by_keys(
            self.read(before), keys.select(*self.key).distinct(), self.key[0]
        )

    def upsert(
        self, load_id: str, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Insert or replace ``rows``, which must have unique keys. An already committed ``load_id`` is skipped.

        ``replacing`` lists the distinct keys in scope for this load. Those with no match in ``rows`` are deleted.
        """
        if not re.fullmatch(r"[\w-]+", load_id):
            raise ValueError(
                f"a load id may hold only letters, digits, '_' and '-', not {load_id!r}"
            )
        if self.has_load(load_id):
            return
        loads = self._loads()
        changes = rows.withColumn(_DELETED, lit(False))
        if loads and (
            schema_diff := set(changes.dtypes) ^ set(self._files(loads[-1]).dtypes)
        ):
            raise ValueError(
                f"load {load_id} differs from the stored table in the column(s) {sorted(schema_diff)}"
            )
        if replacing is not None:
            changes = replacing.join(changes, self.key, "left").withColumn(
                _DELETED, col(_DELETED).isNull()
            )

        load = _Load(len(loads), len(loads) % self._compact_every == 0, load_id)
        if load.whole and loads:
            changes = self._applied(self.read(), changes).withColumn(
                _DELETED, lit(False)
            )
        elif load.whole:
            changes = changes.filter(~col(_DELETED))
        self._file_schema = (
            (self._folder / load.name)
            .write_table(changes.sortWithinPartitions(*self.key))
            .schema
        )
        (self._folder / "_loads" / load.name).write_json({})
        if self._drop_superseded:
            self._written.add(self._folder / load.name)
            for folder in self._written.intersection(self.superseded_folders()):
                file_system, path = folder.resolve()
                file_system.delete(path, True)
                self._written.remove(folder)

    def merge_newest(
        self, load_id: str, rows: DataFrame, version_columns: Sequence[str]
    ) -> None:
        """Upsert the latest row per key by ``version_columns``, unless the stored version is the same or newer.

        The result is independent of how rows are batched into loads and of the load order.
        A stored row with a null version is replaced by any incoming row.
        """
        if not self.has_load(load_id):
            self.upsert(
                load_id,
                select_newer_rows(
                    rows,
                    self.read() if self.exists() else rows.limit(0),
                    self.key,
                    version_columns,
                ),
            )

    def superseded_folders(self) -> list[Location]:
        """List folders eligible for cleanup: those not needed to read the current table or retry the last load."""
        previous_loads = self._loads()[:-1]
        snapshot_index = max(
            (load.number for load in previous_loads if load.whole), default=0
        )
        return [self._folder / load.name for load in previous_loads[:snapshot_index]]

    def _applied(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = rows.join(changes.select(*self.key), self.key, "left_anti")
        return unchanged_df.unionByName(changes.filter(~col(_DELETED)).drop(_DELETED))

    def _files(self, load: _Load) -> DataFrame:
        df = (self._folder / load.name).read_table(self._file_schema)
        self._file_schema = df.schema
        return df

    def _loads(self) -> list[_Load]:
        """Return the committed loads in order. Results are cached, so later calls fetch only new commit markers."""
        marker_folder = self._folder / "_loads"
        loads = list(self._seen) or [
            _Load.parse(name) for name in marker_folder.names()
        ]
        while next_markers := marker_folder.names(f"{len(loads):08d}.*"):
            loads.append(_Load.parse(next_markers[0]))
        self._seen = loads
        return loads


def select_newer_rows(
    rows: DataFrame,
    stored_df: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the latest row per key by ``version_columns``, unless ``stored_df`` has the same or a newer version."""
    stored_versions = stored_df.dropna(subset=list(version_columns)).select(
        *key, struct(*version_columns).alias("_stored")
    )
    is_newer = col("_stored").isNull() | (struct(*version_columns) > col("_stored"))
    return (
        latest_per_key(rows, key, version_columns)
        .join(stored_versions, list(key), "left")
        .filter(is_newer)
        .drop("_stored")
    )


def apply_loads(
    apply_load: Callable[[str, DataFrame], None], loads: Mapping[str, DataFrame]
) -> None:
    """Apply loads in order, then replay the first to simulate a retry. The replay must be a no-op."""
    for load_id in [*loads, *list(loads)[:1]]:
        apply_load(load_id, loads[load_id])
