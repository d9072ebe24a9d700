"""Labelled applicant data, materialised for repeated scans during training."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    transform,
    unwrap_udt,
    xxhash64,
)

from riskloom.features.applications import is_default
from riskloom.features.matrix import CatalogEntry, build_feature_catalog
from riskloom.functions.columns import require_columns
from riskloom.models.inputs import build_tree_input
from riskloom.models.scans import Scan
from riskloom.models.settings import FoldSettings
from riskloom.operators.folds import FOLD, with_folds
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT, TARGET
from riskloom.sources.workspace import scratch_folder

_MAX_ROWS_PER_TASK = 500_000
_ROWS_IN_FLIGHT_PER_CORE = 150_000
_MAX_CONCURRENT_FITS = 12
# Cap the file size because tasks read whole files.
_MOST_VALUES_PER_FILE = 1 << 24


def assign_folds(applicants: DataFrame, folds: FoldSettings) -> DataFrame:
    """Assign each labelled applicant to a fold and return ``sk_id_curr, target, fold``."""
    require_columns(applicants, [APPLICANT, TARGET], "the training table")
    labelled_df = applicants.filter(col(TARGET).isNotNull()).select(APPLICANT, TARGET)
    return with_folds(
        labelled_df,
        APPLICANT,
        folds.count,
        folds.seed,
        TARGET if folds.stratified else None,
    )


@dataclass(frozen=True)
class TrainingSet:
    """Cross-validation training data. ``rows`` holds the id, target, fold and ``features`` vector.

    ``sizes`` maps each fold to its row and default counts. ``checksum`` covers all ids, labels and feature values.
    ``stored`` holds the most recently written rows and a DataFrame of their files.
    """

    rows: DataFrame
    features: Sequence[CatalogEntry]
    folds: FoldSettings
    sizes: Mapping[int, tuple[int, int]]
    checksum: int
    fewest_rows_per_task: int = 8_000
    stored: tuple[DataFrame, DataFrame] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def columns(self) -> list[str]:
        return [feature.column for feature in self.features]

    @property
    def fits_at_once(self) -> int:
        """The number of fits to run concurrently. Small fits leave cores idle, but large fits each cache their rows."""
        row_budget = (
            self.spark.sparkContext.defaultParallelism * _ROWS_IN_FLIGHT_PER_CORE
        )
        return min(
            _MAX_CONCURRENT_FITS,
            max(
                2, math.ceil(row_budget / sum(rows for rows, _ in self.sizes.values()))
            ),
        )

    def held_out(self, fold: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.rows.filter(col(FOLD) == fold)

    def without(self, fold: int) -> DataFrame:
        """Return the rows in all other folds, coalesced to about one partition per core.

        Every partition shuffles a full set of histograms per tree level, so extra partitions only add overhead.
        """
        row_count, _ = self.size_without(fold)
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            row_count / self.fewest_rows_per_task,
        )
        return self.rows.filter(col(FOLD) != fold).coalesce(
            math.ceil(max(num_tasks, row_count / _MAX_ROWS_PER_TASK))
        )

    def scan(
        self,
        fold: int,
        columns: Sequence[str],
        start: str | float,
        held_out: bool = False,
    ) -> Scan:
        """Create a scan over the rows outside ``fold``, or over the fold itself if ``held_out`` is set."""
        select_rows = TrainingSet.held_out if held_out else TrainingSet.without
        stored_df, files_df = self.stored or (None, None)
        if stored_df is not self.rows:
            return Scan.of_table(
                select_rows(self, fold), self.values(columns), len(columns), start
            )
        index_by_column = {column: index for index, column in enumerate(self.columns)}
        files_df = select_rows(replace(self, rows=files_df), fold)
        return Scan.of_files(
            files_df,
            len(index_by_column),
            [index_by_column[column] for column in columns],
            start,
        )

    def stored_in(self, folder: Location) -> TrainingSet:
        """Write the rows to ``folder``, partitioned by fold, and return a copy backed by those files."""
        max_rows_per_file = _MOST_VALUES_PER_FILE // max(1, len(self.features))
        stored_df = folder.write_table(
            self.rows, partition_by=[FOLD], maxRecordsPerFile=max_rows_per_file
        )
        return replace(
            self,
            rows=stored_df,
            stored=(stored_df, self.spark.read.format("binaryFile").load(folder.path)),
        )

    def size_without(self, fold: int) -> tuple[int, int]:
        """Return the total row and default counts across all other folds."""
        other_sizes = [size for number, size in self.sizes.items() if number != fold]
        return sum(rows for rows, _ in other_sizes), sum(
            defaults for _, defaults in other_sizes
        )

    def values(self, columns: Sequence[str]) -> Column:
        """Return the selected features as an array column."""
        if list(columns) == self.columns:
            return unwrap_udt("features")["values"]
        index_by_column = {column: index for index, column in enumerate(self.columns)}
        indices = expr(
            f"CAST(array({', '.join(str(index_by_column[column]) for column in columns)}) AS array<int>)"
        )
        return transform(indices, lambda index: unwrap_udt("features")["values"][index])


@contextmanager
def open_training_set(
    matrix: DataFrame, folds: FoldSettings = FoldSettings(), exclude: Sequence[str] = ()
) -> Iterator[TrainingSet]:
    """Assign folds to the labelled rows, assemble feature vectors and keep the result in shared storage while in use.

    The data is written rather than cached, so losing an executor only requires a reread, not recomputing the matrix.
    """
    folds_df = assign_folds(matrix, folds)
    features = build_feature_catalog(matrix, exclude)
    labelled_df = matrix.filter(col(TARGET).isNotNull())
    vector = array_to_vector(
        build_tree_input([feature.column for feature in features])
    ).alias("features")
    assembled_df = (
        labelled_df.select(APPLICANT, vector)
        .join(folds_df, APPLICANT, "left")
        .sortWithinPartitions(FOLD, APPLICANT)
    )

    with scratch_folder(matrix.sparkSession, "training-set") as folder:
        training = TrainingSet(
            assembled_df, features, folds, sizes={}, checksum=0
        ).stored_in(folder)
        row_hash = xxhash64(APPLICANT, TARGET, unwrap_udt("features")["values"])
        fold_stats = (
            training.rows.groupBy(FOLD)
            .agg(count("*"), count_if(is_default()), bit_xor(row_hash))
            .collect()
        )
        if len(fold_stats) < 2:
            raise ValueError("training needs at least two labelled applicants")
        sizes = {fold: (size, defaults) for fold, size, defaults, _ in fold_stats}
        yield replace(
            training, sizes=sizes, checksum=sum(row[-1] for row in fold_stats)
        )
