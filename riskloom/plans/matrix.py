"""Jobs that build the feature matrix or describe its shape."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.features.applications import ORIGIN
from riskloom.features.build import FeatureFolder, MatrixBuild
from riskloom.features.matrix import (
    APPLICATION,
    HISTORY_BLOCKS,
    Encodings,
    get_all_applicants,
    assemble_matrix,
    build_feature_catalog,
    build_history_blocks,
    compute_stage_shapes,
)
from riskloom.functions.arrays import double_array
from riskloom.operators.frames import create_small_df
from riskloom.operators.ordering import first_rows
from riskloom.sources.schemas import APPLICANT, TARGET
from riskloom.sources.tables import Tables, read_feature_inputs, table_versions
from riskloom.sources.workspace import resolve_output_folder, scratch_folder


def build_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    missing_level: bool = True,
    row_limit: int | None = None,
) -> MatrixBuild:
    """Build and write the full feature matrix from the tables in ``data_dir``.

    With ``resume``, blocks completed by an earlier run are reused if their inputs are unchanged. A trial run
    with ``row_limit`` takes the first rows of each input independently, so referential integrity is not
    guaranteed. Blocks from a trial run are never reused.
    """
    tables = read_feature_inputs(spark, data_dir)
    folder = FeatureFolder(resolve_output_folder(spark, output_dir, "features"))
    if row_limit is None:
        return folder.build(
            tables, table_versions(spark, data_dir), resume, missing_level
        )

    with scratch_folder(spark, "trial-inputs") as scratch:

        def write_limited_table(table_name: str) -> DataFrame:
            return (scratch / table_name).write_table(
                first_rows(tables[table_name], row_limit)
            )

        return folder.build(
            dict(zip(tables, map_concurrently(spark, write_limited_table, tables))),
            missing_level=missing_level,
        )


@contextmanager
def temporary_matrix(
    spark: SparkSession, data_dir: str, categories: bool = True
) -> Iterator[DataFrame]:
    """Yield a feature matrix for analysis, backed by temporary blocks that are deleted on exit.

    If ``categories`` is false, no category levels are fitted and their columns are omitted.
    """
    tables = read_feature_inputs(spark, data_dir)
    encodings = (
        Encodings.fit(tables) if categories else Encodings.fit_codes_only(tables)
    )
    with scratch_folder(spark, "blocks") as folder:
        blocks = FeatureFolder(folder).store_blocks(tables, encodings)
        yield assemble_matrix(get_all_applicants(tables), blocks.tables, encodings)


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the full matrix. Return it without category columns, and with one array per history prefix."""
    matrix = build_features(spark, data_dir, output_dir).matrix
    features = [entry for entry in build_feature_catalog(matrix) if entry.level is None]
    application_columns = [
        entry.column for entry in features if entry.block == APPLICATION
    ]
    history_columns = [entry.column for entry in features if entry.block != APPLICATION]
    column_groups = {
        f"{prefix}_values": [
            column for column in history_columns if column.startswith(f"{prefix}_")
        ]
        for block in HISTORY_BLOCKS
        for prefix in block.prefixes
    }
    array_columns = [
        double_array(columns).alias(name) for name, columns in column_groups.items()
    ]
    return matrix.select(
        ORIGIN, APPLICANT, TARGET, *application_columns, *array_columns
    )


def feature_catalog(
    spark: SparkSession, data_dir: str, exclude: Collection[str] = ()
) -> DataFrame:
    """List every model feature with its block and category level. Only the levels are computed, not the matrix."""
    _, matrix = _plan_matrix(read_feature_inputs(spark, data_dir))
    rows = [
        (entry.name, entry.block, entry.level)
        for entry in build_feature_catalog(matrix, exclude)
    ]
    return create_small_df(
        spark, rows, "feature string, block_name string, level_name string"
    )


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column count of each build stage. Column pruning means Spark computes only the keys."""
    tables = read_feature_inputs(spark, data_dir)
    return compute_stage_shapes(tables, *_plan_matrix(tables))


def _plan_matrix(tables: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    encodings = Encodings.fit(tables)
    blocks = build_history_blocks(tables, encodings)
    return blocks, assemble_matrix(get_all_applicants(tables), blocks, encodings)
