"""Jobs that ingest the CSV files of new and corrected applications delivered by the sales desks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.functions.columns import require_columns
from riskloom.operators.frames import union_all, nan_to_null
from riskloom.operators.ordering import split_by_range
from riskloom.sources.csv_lines import (
    first_records,
    infer_file_schemas,
    write_accepted_and_quarantined,
)
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT, COLUMN_TYPES, DELIVERED_FIELDS
from riskloom.sources.stored_table import INITIAL_LOAD, StoredTable, apply_loads
from riskloom.sources.tables import read_table, read_tables, table_versions
from riskloom.sources.workspace import resolve_output_folder, record_or_verify_inputs

_LINES_TABLE = "application_lines"

# Deduplication keeps each applicant's latest line by send time, breaking ties by latest arrival.
_VERSION_COLUMNS = ("sent_at", "line_id")


class ApplicantRegister:
    """A stored table of the applicants to score, maintained by upserting delivered CSV lines."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._table = StoredTable(folder / "applicants", [APPLICANT])

    def start(self, applicants: DataFrame) -> None:
        """Run the initial load with the existing applicants' ``DELIVERED_FIELDS``, unless already applied."""
        require_columns(applicants, DELIVERED_FIELDS, "application_test")
        null_versions = [
            lit(None).cast(COLUMN_TYPES[_LINES_TABLE][name]).alias(name)
            for name in _VERSION_COLUMNS
        ]
        self._table.upsert(
            INITIAL_LOAD,
            nan_to_null(applicants).select(*DELIVERED_FIELDS, *null_versions),
        )

    def merge(self, load_id: str, lines: DataFrame) -> None:
        """Upsert a load's valid lines as full-row replacements and quarantine the rest."""
        if self._table.has_load(load_id):
            return
        partition = f"load={load_id}"
        accepted_df, _ = write_accepted_and_quarantined(
            lines,
            self._folder / "accepted" / partition,
            self._folder / "quarantine" / partition,
        )
        self._table.merge_newest(
            load_id,
            accepted_df.select(*DELIVERED_FIELDS, *_VERSION_COLUMNS),
            _VERSION_COLUMNS,
        )

    def applicants(self) -> DataFrame:
        """Return the current applicants, each with the ``sent_at`` and ``line_id`` of their source line, if any."""
        return self._table.read()


def csv_typed_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines as typed applications and quarantine the rest. Return each line's ``verdict`` and values."""
    output = resolve_output_folder(spark, output_dir, "csv_typed_scan")
    written_dfs = write_accepted_and_quarantined(
        read_table(spark, data_dir, _LINES_TABLE),
        output / "accepted",
        output / "quarantine",
    )
    return union_all(written_dfs).select("line_id", "verdict", *DELIVERED_FIELDS)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file, to detect schema drift between files."""
    return infer_file_schemas(read_table(spark, data_dir, _LINES_TABLE))


def capped_scan(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` records of each delivered file, for trial runs."""
    return first_records(read_table(spark, data_dir, _LINES_TABLE), limit)


def application_delivery_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the delivered lines into a stored copy of the applicants to score, batched in arrival order.

    Returns the stored applicants with their source ``line_id`` and an outcome of 'kept', 'updated' or 'inserted'.
    Use :meth:`ApplicantRegister.merge` to upsert later deliveries into the same table.
    """
    table_names = ["application_test", _LINES_TABLE]
    existing_applicants, lines = read_tables(spark, data_dir, table_names).values()
    output = resolve_output_folder(spark, output_dir, "delivery_upsert")
    record_or_verify_inputs(output, table_versions(spark, data_dir, table_names))
    register = ApplicantRegister(output)
    register.start(existing_applicants)
    apply_loads(register.merge, split_by_range(lines, "line_id", loads))

    outcome = (
        when(col("line_id").isNull(), "kept")
        .when(col("was_known"), "updated")
        .otherwise("inserted")
    )
    return (
        register.applicants()
        .join(
            existing_applicants.select(APPLICANT, lit(True).alias("was_known")),
            APPLICANT,
            "left",
        )
        .select(*DELIVERED_FIELDS, outcome.alias("outcome"), "line_id")
    )
