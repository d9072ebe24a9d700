"""Jobs that refresh stored tables incrementally instead of rebuilding them.

An output folder is tied to the input versions it was initialized with; reusing it with other inputs is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.bureau import CREDIT_AGG_SPEC, SEGMENTS
from riskloom.features.bureau_history import BureauHistory
from riskloom.features.card_history import CardHistory
from riskloom.features.credit_register import CreditRegister
from riskloom.operators.ordering import split_by_range
from riskloom.operators.rollup import unpivot_segments
from riskloom.sources.schemas import APPLICANT
from riskloom.sources.stored_table import INITIAL_LOAD, apply_loads
from riskloom.sources.tables import (
    read_feature_inputs,
    read_table,
    read_tables,
    table_versions,
)
from riskloom.sources.workspace import resolve_resumable_folder


def bureau_update_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge bureau updates into a stored copy of the credits, batched in arrival order, and return the credits."""
    table_names = ["bureau", "bureau_updates"]
    credits, updates = read_tables(spark, data_dir, table_names).values()
    output = resolve_resumable_folder(
        spark, output_dir, "bureau_merge", table_versions(spark, data_dir, table_names)
    )
    register = CreditRegister(output / "credits")
    register.start(credits)
    apply_loads(register.merge, split_by_range(updates, "update_id", loads))
    return register.credits().select(*credits.columns, "update_id")


def bureau_features_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bureau feature block, then recompute it only for applicants affected by bureau updates.

    Returns the block's statistics by segment, with ``refreshed`` marking the recomputed applicants.
    """
    table_names = ["bureau", "bureau_balance", "bureau_updates"]
    credits, balances, updates = read_feature_inputs(
        spark, data_dir, table_names
    ).values()
    history = BureauHistory(
        resolve_resumable_folder(
            spark,
            output_dir,
            "bureau_refresh",
            table_versions(spark, data_dir, table_names),
        )
    )
    history.start(credits, balances)
    apply_loads(history.refresh, split_by_range(updates, "update_id", parts=1))
    block = history.stored().withColumn("refreshed", col("load_id") != INITIAL_LOAD)
    return unpivot_segments(
        block, APPLICANT, SEGMENTS, CREDIT_AGG_SPEC, keep=["refreshed"]
    )


def card_features_monthly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write card features for the older statements, then merge each of the last two months as an incremental load.

    Use :meth:`CardHistory.add` to merge later months into the same table.
    """
    statements = read_table(spark, data_dir, "credit_card_bal")
    month = col("mos_bal")
    output = resolve_resumable_folder(
        spark,
        output_dir,
        "card_refresh",
        table_versions(spark, data_dir, ["credit_card_bal"]),
    )
    history = CardHistory(output / "card_features")
    load_filters = {
        "older-months": month.isNull() | (month < -2),
        "month-before-last": month == -2,
        "last-month": month > -2,
    }
    apply_loads(
        history.add,
        {
            load_id: statements.filter(condition)
            for load_id, condition in load_filters.items()
        },
    )
    return history.numeric_features()
