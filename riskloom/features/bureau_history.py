"""The bureau feature block as a stored table, updated incrementally from bureau reports."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    transform,
    try_element_at,
)
from pyspark.sql.types import MapType

from riskloom.concurrency import run_concurrently
from riskloom.features.bureau import build_balance_block, aggregate_credits
from riskloom.features.credit_register import CreditRegister
from riskloom.functions.arrays import string_array
from riskloom.functions.columns import quoted
from riskloom.operators.encoding import Vocabulary, fit_vocabularies, fit_vocabulary
from riskloom.operators.feature import Feature
from riskloom.operators.rollup import level_rows
from riskloom.sources.location import Location
from riskloom.sources.schemas import APPLICANT
from riskloom.sources.stored_table import INITIAL_LOAD, StoredTable


class BureauHistory:
    """Per-applicant bureau features, stored with their source credits and monthly balance aggregates.

    Each categorical credit column is stored as a level-to-share map, so reports can introduce new levels.
    """

    def __init__(self, folder: Location) -> None:
        self._months = folder / "credit_months"
        self._register = CreditRegister(folder / "credits")
        self._block = StoredTable(folder / "bureau_features", [APPLICANT])

    def start(self, credits: DataFrame, balances: DataFrame) -> None:
        """Run the initial load of the block, skipping any steps that have already completed."""
        if self._months.read_receipt() is None:
            vocabulary = fit_vocabulary(balances)
            self._months.write_table(build_balance_block(balances, vocabulary))
            self._months.write_receipt({"vocabulary": asdict(vocabulary)})

        def initialize_block() -> None:
            if not self._block.exists():
                self._block.upsert(INITIAL_LOAD, self._features(credits, INITIAL_LOAD))

        run_concurrently(
            self._months.spark, lambda: self._register.start(credits), initialize_block
        )

    def refresh(self, load_id: str, reports: DataFrame) -> None:
        """Merge a batch of reports and recompute features for the affected applicants only."""
        self._register.merge_and_refresh(
            load_id,
            reports,
            self._block,
            lambda credits: self._features(credits, load_id),
        )

    def stored(self) -> DataFrame:
        """Read the current rows, with shares as maps. ``load_id`` identifies the load that last computed each row."""
        return self._block.read()

    def block(self) -> DataFrame:
        """Return :meth:`stored` with the maps expanded to one column per current level, matching a full rebuild."""
        stored = self.stored()
        categorical_columns = [
            field.name for field in stored.schema if isinstance(field.dataType, MapType)
        ]
        observed_levels = {
            column: stored.select(explode(map_keys(quoted(column))).alias(column))
            for column in categorical_columns
        }
        vocabularies = fit_vocabularies(observed_levels)

        def build_share_array(column: str) -> Column:
            level_values = string_array(vocabularies[column].texts[column])
            return transform(
                level_values,
                lambda key: coalesce(try_element_at(quoted(column), key), lit(0.0)),
            )

        def expand_column(column: str) -> list[Column | str]:
            if column not in vocabularies:
                return [quoted(column)]
            levels = vocabularies[column].levels
            return [
                level.feature(
                    f"{quoted(column)}[{level.index}]", "buro_", "_mean"
                ).to_column()
                for level in levels
            ]

        indexed = stored.withColumns(
            {column: build_share_array(column) for column in categorical_columns}
        )
        return indexed.select(
            *[expr for column in stored.columns for expr in expand_column(column)]
        )

    def _features(self, credits: DataFrame, load_id: str) -> DataFrame:
        credit_vocabulary = fit_vocabulary(credits)
        balance_vocabulary = Vocabulary(**self._months.read_receipt()["vocabulary"])
        share_features, share_maps = [], {}
        for column, level_values in credit_vocabulary.texts.items():
            share_exprs = [
                f"{level_rows(level)} / count(*)"
                for level in credit_vocabulary.levels
                if level.column == column
            ]
            share_features.append(Feature(column, f"array({', '.join(share_exprs)})"))
            shares_by_level = map_from_arrays(
                string_array(level_values), quoted(column)
            )
            share_maps[column] = map_filter(shares_by_level, lambda _, share: share > 0)
        block = aggregate_credits(
            credits,
            self._months.read_table(),
            credit_vocabulary,
            balance_vocabulary,
            share_features,
        )
        return block.withColumns({**share_maps, "load_id": lit(load_id)})
