"""Build the feature matrix: one wide row per application, joined with the five history feature blocks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import StructField, StructType

from riskloom.concurrency import run_concurrently
from riskloom.features import bureau, previous
from riskloom.features.applications import (
    ORIGIN,
    build_applicant_block,
    fit_label_encoding,
    select_one_hot_inputs,
    union_applicants,
)
from riskloom.features.cards import card_block
from riskloom.features.installments import installment_block
from riskloom.features.pos_cash import pos_cash_block
from riskloom.operators.encoding import Vocabulary, fit_vocabularies
from riskloom.operators.feature import feature_level, feature_name
from riskloom.operators.frames import ensure_min_partitions, union_all
from riskloom.operators.joins import MAX_BROADCAST_KEYS, join_wide_tables
from riskloom.sources.schemas import APPLICANT, CREDIT, HISTORY_TABLES, KEYS, TARGET
from riskloom.sources.tables import Tables

APPLICATION = "application"


@dataclass(frozen=True)
class Encodings:
    """Categorical encodings fitted on the input tables. They determine the feature matrix schema."""

    codes: Vocabulary
    vocabularies: Mapping[str, Vocabulary]

    @classmethod
    def fit(cls, tables: Tables, missing_level: bool = True) -> Encodings:
        """Fit the label and one-hot encodings. Nulls get their own column only if ``missing_level`` is set."""
        applicants = get_all_applicants(tables)
        codes, vocabularies = run_concurrently(
            applicants.sparkSession,
            lambda: fit_label_encoding(applicants),
            lambda: fit_vocabularies(get_categorical_tables(tables), missing_level),
        )
        return cls(codes, vocabularies)

    @classmethod
    def fit_codes_only(cls, tables: Tables) -> Encodings:
        """Fit only the label encoding, which avoids scanning the history when no one-hot columns are needed."""
        return cls(
            fit_label_encoding(get_all_applicants(tables)),
            dict.fromkeys([APPLICATION, *HISTORY_TABLES], Vocabulary({})),
        )

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Encodings:
        vocabularies = {
            table: Vocabulary(**fields)
            for table, fields in data["vocabularies"].items()
        }
        return cls(Vocabulary(**data["codes"]), vocabularies)


@dataclass(frozen=True)
class HistoryBlock:
    """The feature block for one history source. ``roll_up`` takes the block's tables, then their vocabularies."""

    name: str
    tables: tuple[str, ...]
    prefixes: tuple[str, ...]
    roll_up: Callable[..., DataFrame]

    def build(self, tables: Tables, encodings: Encodings) -> DataFrame:
        """Return one row of features for each applicant present in the source."""
        inputs = [tables[name] for name in self.tables]
        return self.roll_up(
            *inputs, *[encodings.vocabularies[name] for name in self.tables]
        )


HISTORY_BLOCKS = (
    HistoryBlock(
        "bureau", ("bureau", "bureau_balance"), bureau.SEGMENTS, bureau.bureau_block
    ),
    HistoryBlock(
        "previous",
        ("previous_application",),
        previous.SEGMENTS,
        previous.previous_block,
    ),
    HistoryBlock("pos", ("pos_cash_bal",), ("pos",), pos_cash_block),
    HistoryBlock(
        "installments", ("installments_payments",), ("ins",), installment_block
    ),
    HistoryBlock("card", ("credit_card_bal",), ("cc",), card_block),
)


@dataclass(frozen=True)
class CatalogEntry:
    """Metadata for a model feature: its exact name, matrix column, block and, if categorical, its level."""

    name: str
    column: str
    block: str
    level: str | None


def get_all_applicants(tables: Tables) -> DataFrame:
    """Return the union of the train and test application tables."""
    return union_applicants(tables["application_train"], tables["application_test"])


def get_categorical_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the tables whose string columns are one-hot encoded, with both application tables unioned."""
    return {
        APPLICATION: select_one_hot_inputs(get_all_applicants(tables)),
        **{name: tables[name] for name in HISTORY_TABLES},
    }


def prefilter_history(
    applicants: DataFrame, history: Tables, max_keys: int = MAX_BROADCAST_KEYS
) -> dict[str, DataFrame]:
    """Filter the history tables to the given applicants at scan time, using broadcast semi joins where possible.

    A table is left unfiltered if there are too many keys to broadcast, since aggregating all rows is then cheaper.
    """
    filtered = dict(history)
    if applicants.count() <= max_keys:
        applicant_ids = broadcast(applicants.select(APPLICANT))
        filtered |= {
            name: df.join(applicant_ids, APPLICANT, "left_semi")
            for name, df in filtered.items()
            if APPLICANT in df.columns
        }
        credit_ids = filtered["bureau"].select(CREDIT)
        if credit_ids.count() <= max_keys:
            filtered["bureau_balance"] = filtered["bureau_balance"].join(
                broadcast(credit_ids), CREDIT, "left_semi"
            )
    return filtered


def build_history_blocks(tables: Tables, encodings: Encodings) -> dict[str, DataFrame]:
    """Return the five history blocks as lazy DataFrames, keyed by block name."""
    return {block.name: block.build(tables, encodings) for block in HISTORY_BLOCKS}


def assemble_matrix(
    applicants: DataFrame, blocks: Mapping[str, DataFrame], encodings: Encodings
) -> DataFrame:
    """Encode the applicants and join the history blocks.

    An applicant missing from a source gets null in every column of that block, including counts. Every block
    has one row per applicant, so the joins share one partitioning and cannot be skewed.
    """
    partitioned = ensure_min_partitions(applicants, APPLICANT)
    encoded = build_applicant_block(
        partitioned, encodings.codes, encodings.vocabularies[APPLICATION]
    )
    # A history feature's prefix identifies its block. Application columns have arbitrary names, so tag them in metadata.
    block_metadata = {"block": APPLICATION}
    tagged_fields = [
        StructField(field.name, field.dataType, True, field.metadata | block_metadata)
        for field in encoded.schema
    ]
    return join_wide_tables(
        encoded.to(StructType(tagged_fields)), APPLICANT, blocks.values()
    )


def build_feature_catalog(
    matrix: DataFrame, exclude: Collection[str] = ()
) -> list[CatalogEntry]:
    """Return a catalog entry for every column except the target, the origin, the keys and those in ``exclude``."""
    entries = [
        CatalogEntry(
            name=feature_name(field),
            column=field.name,
            block=_get_block_name(field),
            level=feature_level(field),
        )
        for field in matrix.schema
    ]
    unknown = set(exclude) - {entry.name for entry in entries}
    if unknown:
        raise ValueError(
            f"cannot exclude unknown feature(s) {', '.join(sorted(unknown))}"
        )
    return [
        entry
        for entry in entries
        if entry.name not in {ORIGIN, TARGET, *KEYS, *exclude}
    ]


def _get_block_name(field: StructField) -> str:
    prefix_matches = (
        block.name
        for block in HISTORY_BLOCKS
        if field.name.partition("_")[0] in block.prefixes
    )
    return field.metadata.get("block") or next(prefix_matches, APPLICATION)


def numeric_features(matrix: DataFrame) -> list[str]:
    """Return the feature columns that do not represent a categorical level."""
    return [
        entry.column for entry in build_feature_catalog(matrix) if entry.level is None
    ]


def compute_stage_shapes(
    tables: Tables, blocks: Mapping[str, DataFrame], matrix: DataFrame
) -> DataFrame:
    """Return ``stage_name, row_count, column_count`` for the inputs, each block and both splits of the matrix.

    Column counts exclude the join key for blocks and ``origin`` for the matrix.
    """
    train = tables["application_train"]
    test = tables["application_test"]
    applicants = get_all_applicants(tables)
    matrix_width = len(matrix.columns) - 1
    stages = [
        ("train_input", train, len(train.columns)),
        ("test_input", test, len(test.columns)),
        *[
            (block.tables[0], blocks[block.name], len(blocks[block.name].columns) - 1)
            for block in HISTORY_BLOCKS
        ],
        ("labelled", applicants.filter(col(TARGET).isNotNull()), matrix_width),
        ("unlabelled", applicants.filter(col(TARGET).isNull()), matrix_width),
    ]
    return union_all(
        df.agg(
            lit(name).alias("stage_name"),
            count("*").alias("row_count"),
            lit(column_count).alias("column_count"),
        )
        for name, df, column_count in stages
    )
