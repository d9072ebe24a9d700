"""Feature matrix builds that persist each block, so an interrupted build can be resumed."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from riskloom.concurrency import map_concurrently, run_concurrently
from riskloom.features.matrix import (
    HISTORY_BLOCKS,
    Encodings,
    HistoryBlock,
    get_all_applicants,
    assemble_matrix,
    compute_stage_shapes,
)
from riskloom.sources.location import Location
from riskloom.sources.tables import Tables

logger = logging.getLogger(__name__)

Versions = Mapping[str, Any]


@dataclass(frozen=True)
class StoredBlocks:
    """History blocks keyed by name, and the names of those reused from a previous run."""

    tables: dict[str, DataFrame]
    reused: list[str]


@dataclass(frozen=True)
class MatrixBuild:
    """The result of a completed feature matrix build."""

    matrix: DataFrame
    encodings: Encodings
    blocks: StoredBlocks


@dataclass(frozen=True)
class FeatureFolder:
    """A build's output directory: ``blocks/<name>``, ``encodings.json``, ``matrix`` and ``stage_shapes``."""

    root: Location

    def block_location(self, name: str) -> Location:
        return self.root / "blocks" / name

    def build(
        self,
        tables: Tables,
        versions: Versions | None = None,
        resume: bool = False,
        missing_level: bool = True,
    ) -> MatrixBuild:
        """Fit the encodings, write every block, then publish the matrix and log the shape of each stage.

        ``versions`` identifies the state of each input table. With ``resume``, blocks that a previous
        run completed from the same input versions are reused.
        """
        encodings = Encodings.fit(tables, missing_level)
        blocks = self.store_blocks(tables, encodings, versions, resume)
        assembled = assemble_matrix(
            get_all_applicants(tables), blocks.tables, encodings
        )
        matrix, stage_shapes = run_concurrently(
            self.root.spark,
            lambda: (self.root / "matrix").write_table(assembled),
            lambda: (self.root / "stage_shapes")
            .write_table(compute_stage_shapes(tables, blocks.tables, assembled))
            .collect(),
        )
        (self.root / "encodings.json").write_json(encodings.to_dict())
        (self.root / "matrix").write_receipt({"reused_blocks": blocks.reused})
        for shape in stage_shapes:
            logger.info("stage %s: %d rows, %d columns", *shape)
        return MatrixBuild(matrix, encodings, blocks)

    def store_blocks(
        self,
        tables: Tables,
        encodings: Encodings,
        versions: Versions | None = None,
        resume: bool = False,
        blocks: Sequence[HistoryBlock] = HISTORY_BLOCKS,
    ) -> StoredBlocks:
        """Write the blocks concurrently, each followed by a completion marker. Blocks without one are rebuilt."""
        # Build all query plans first, so a missing column fails fast before any block is computed.
        spark = self.root.spark
        names = [block.name for block in blocks]
        block_dfs = dict(
            zip(
                names,
                map_concurrently(
                    spark, lambda block: block.build(tables, encodings), blocks
                ),
            )
        )

        def write_or_reuse_block(block: HistoryBlock) -> tuple[DataFrame, bool]:
            location = self.block_location(block.name)
            df = block_dfs[block.name]
            marker = {
                "inputs": versions and {name: versions[name] for name in block.tables},
                "columns": df.columns,
            }
            if resume and versions and location.read_receipt() == marker:
                logger.info("reusing the finished %s block", block.name)
                return location.read_table(df.schema), True
            stored = location.write_table(df)
            location.write_receipt(marker)
            return stored, False

        results = dict(
            zip(names, map_concurrently(spark, write_or_reuse_block, blocks))
        )
        return StoredBlocks(
            tables={name: table for name, (table, _) in results.items()},
            reused=[name for name, (_, reused) in results.items() if reused],
        )

    def read_blocks(self) -> dict[str, DataFrame]:
        """Read the stored history blocks, keyed by name."""
        return {
            block.name: _read_completed_table(self.block_location(block.name))
            for block in HISTORY_BLOCKS
        }

    def read_matrix(self) -> DataFrame:
        """Read the published feature matrix."""
        return _read_completed_table(self.root / "matrix")

    def read_encodings(self) -> Encodings:
        """Read the encodings used to build the published matrix."""
        return Encodings.from_dict((self.root / "encodings.json").read_json())


def _read_completed_table(location: Location) -> DataFrame:
    if location.read_receipt() is None:
        raise FileNotFoundError(
            f"{location.path} is missing or was not written to the end"
        )
    return location.read_table()
