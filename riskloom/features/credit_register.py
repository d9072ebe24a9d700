"""A stored table of credits upserted from bureau reports, with incremental refresh of derived per-applicant tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.columns import require_columns
from riskloom.operators.frames import union_all, nan_to_null
from riskloom.operators.joins import filter_by_keys
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT, COLUMN_TYPES, CREDIT
from riskloom.sources.stored_table import INITIAL_LOAD, StoredTable, select_newer_rows
from riskloom.sources.workspace import scratch_folder

_VERSION_COLUMNS = ("reported_at", "update_id")


class CreditRegister:
    """The latest known state of each credit held at another lender.

    Each report is a full snapshot of a credit, and the latest version is kept regardless of arrival order. A
    withdrawn credit is retained as a tombstone, so a late-arriving older report cannot restore it.
    """

    def __init__(self, folder: Location, drop_superseded: bool = False) -> None:
        self._table = StoredTable(folder, [CREDIT], drop_superseded=drop_superseded)

    def start(self, credits: DataFrame) -> None:
        """Run the initial load of credits, unless it has already been applied."""
        null_versions = {
            name: lit(None).cast(COLUMN_TYPES["bureau_updates"][name])
            for name in _VERSION_COLUMNS
        }
        self._table.upsert(
            INITIAL_LOAD,
            nan_to_null(credits).withColumns(
                {**null_versions, "withdrawn": lit(False)}
            ),
        )

    def merge(self, load_id: str, reports: DataFrame) -> None:
        """Merge a batch of reports, which may be late, duplicated or out of order."""
        require_columns(
            reports, [CREDIT, *_VERSION_COLUMNS, "withdrawn"], "bureau_updates"
        )
        self._table.merge_newest(load_id, nan_to_null(reports), _VERSION_COLUMNS)

    def credits(self) -> DataFrame:
        """Return the credits that are not withdrawn, each with the ``update_id`` of its latest report."""
        return (
            self._table.read()
            .filter(~col("withdrawn"))
            .drop("withdrawn", "reported_at")
        )

    def merge_and_refresh(
        self,
        load_id: str,
        reports: DataFrame,
        derived_table: StoredTable,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge reports and refresh ``derived_table``, which ``transform`` computes from each applicant's credits.

        Only applicants who hold a reported credit before or after the load are recomputed, and those
        left without credits are deleted. The credits table is read twice: once for the reported credits and once for
        the affected applicants' credits. If interrupted between the two table writes, retry the call.
        """
        if not derived_table.has_load(load_id):
            with self.merging(load_id, reports) as (affected_ids, current_credits):
                derived_table.upsert(
                    load_id, transform(current_credits), replacing=affected_ids
                )

    @contextmanager
    def merging(
        self, load_id: str, reports: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Merge reports and yield the affected applicant ids and their current credits, valid only in this context."""
        require_columns(
            reports, [CREDIT, *_VERSION_COLUMNS, "withdrawn"], "bureau_updates"
        )
        with scratch_folder(reports.sparkSession, "affected") as folder:
            previous_credits = (folder / "before").write_table(
                self._table.lookup(reports, before=load_id)
            )
            updates = select_newer_rows(
                nan_to_null(reports), previous_credits, [CREDIT], _VERSION_COLUMNS
            )
            self._table.upsert(load_id, updates)

            applicant_ids = union_all(
                df.filter(~col("withdrawn")).select(APPLICANT)
                for df in (previous_credits, updates)
            )
            affected_ids = (folder / "applicants").write_table(
                applicant_ids.dropna().distinct()
            )
            yield affected_ids, (folder / "credits").write_table(
                filter_by_keys(self.credits(), affected_ids, CREDIT)
            )
