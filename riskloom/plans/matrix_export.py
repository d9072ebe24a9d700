"""Jobs that export the feature matrix for model training outside Spark."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, substring_index, when, zeroifnull

from riskloom.concurrency import map_concurrently
from riskloom.features.applications import ORIGIN
from riskloom.features.matrix import APPLICATION, HISTORY_BLOCKS, build_feature_catalog
from riskloom.functions.arrays import double_array
from riskloom.operators.encoding import MISSING_LEVEL
from riskloom.operators.frames import create_small_df, union_all
from riskloom.plans.matrix import temporary_matrix
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT, TARGET
from riskloom.sources.sparse_files import read_sparse, write_sparse
from riskloom.sources.workspace import resolve_output_folder


def sparse_matrix_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_level_blocks: Collection[str] = (APPLICATION,),
) -> DataFrame:
    """Export the full matrix as sparse text files with a feature dictionary, then read back and return the rows."""
    with temporary_matrix(spark, data_dir) as matrix:
        return export_matrix(
            matrix,
            resolve_output_folder(spark, output_dir, "sparse_matrix"),
            missing_level_blocks,
        )


def export_matrix(
    matrix: DataFrame, output: Location, missing_level_blocks: Collection[str]
) -> DataFrame:
    """Write ``labelled``, ``unlabelled`` (with label 0) and a ``dictionary`` that indexes the features in name order.

    Missing-level features are kept only for blocks in ``missing_level_blocks``. Each line's comment holds its
    origin and applicant id. Returns ``origin, sk_id_curr, target, feature_values`` read back from the files.
    """
    if unknown_blocks := set(missing_level_blocks) - {
        APPLICATION,
        *(block.name for block in HISTORY_BLOCKS),
    }:
        raise ValueError(f"there is no block {', '.join(sorted(unknown_blocks))}")
    features = [
        entry
        for entry in build_feature_catalog(matrix)
        if entry.level != MISSING_LEVEL or entry.block in missing_level_blocks
    ]
    features.sort(key=lambda entry: entry.name)
    dictionary_rows = [
        (index, entry.name, entry.block)
        for index, entry in enumerate(features, start=1)
    ]
    dictionary_df = create_small_df(
        output.spark,
        dictionary_rows,
        "feature_no int, feature string, block_name string",
    )
    dictionary_df.coalesce(1).write.json((output / "dictionary").path, mode="overwrite")

    def export_split(is_labelled: bool) -> DataFrame:
        split_folder = output / ("labelled" if is_labelled else "unlabelled")
        split_df = matrix.filter(col(TARGET).isNotNull() == is_labelled).select(
            zeroifnull(TARGET).alias("label"),
            double_array([entry.column for entry in features]).alias("values"),
            concat_ws(" ", ORIGIN, APPLICANT).alias("comment"),
        )
        write_sparse(split_df, split_folder)
        return read_sparse(split_folder, len(features)).select(
            substring_index("comment", " ", 1).alias(ORIGIN),
            substring_index("comment", " ", -1).cast("bigint").alias(APPLICANT),
            when(lit(is_labelled), col("label")).alias(TARGET),
            col("values").alias("feature_values"),
        )

    return union_all(map_concurrently(output.spark, export_split, [True, False]))
