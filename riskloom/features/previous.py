"""Features from previous applications to this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.columns import require_columns
from riskloom.functions.numeric import ratio, sentinel_to_null
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rollup import level_shares, roll_up, statistics
from riskloom.sources.schemas import APPLICANT, MISSING_DAY_SENTINEL

# Feature prefixes for all, approved and refused applications.
SEGMENTS = ("prev", "apr", "ref")

# Schedule columns that hold the sentinel value when the event never occurred.
SCHEDULE_DAY_COLUMNS = (
    "day_fst_drawing",
    "day_fst_due",
    "day_lst_due_1st_version",
    "day_lst_due",
    "day_term",
)

# Aggregations over each applicant's previous applications.
PREVIOUS_AGG_SPEC = {
    "amt_ann": ("min", "max", "mean"),
    "amt_appl": ("min", "max", "mean"),
    "amt_cred": ("min", "max", "mean"),
    "app_cred_pct": ("min", "max", "mean", "var"),
    "amt_down_pmnt": ("min", "max", "mean"),
    "amt_goods_price": ("min", "max", "mean"),
    "hr_appr_process_start": ("min", "max", "mean"),
    "rate_down_pmnt": ("min", "max", "mean"),
    "day_decision": ("min", "max", "mean"),
    "cnt_pmnt": ("mean", "sum"),
}


def clean_previous(applications: DataFrame) -> DataFrame:
    """Replace sentinel days with null and add ``app_cred_pct``, the ratio of requested to offered credit."""
    require_columns(
        applications,
        [*SCHEDULE_DAY_COLUMNS, "amt_appl", "amt_cred"],
        "previous_application",
    )
    cleaned_days = {
        column: sentinel_to_null(column, MISSING_DAY_SENTINEL)
        for column in SCHEDULE_DAY_COLUMNS
    }
    return applications.withColumns(
        {**cleaned_days, "app_cred_pct": ratio("amt_appl", "amt_cred")}
    )


def previous_block(applications: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate to one row per applicant: statistics for all, approved and refused applications, and category shares."""
    cleaned = clean_previous(applications)
    require_columns(
        cleaned,
        [APPLICANT, "name_k_stat", *PREVIOUS_AGG_SPEC, *vocabulary.texts],
        "previous_application",
    )
    status = col("name_k_stat")
    flagged = cleaned.withColumns(
        {"is_approved": status == "Approved", "is_refused": status == "Refused"}
    )
    features = [
        *statistics(PREVIOUS_AGG_SPEC, "prev_"),
        *level_shares(vocabulary, "prev_"),
        *statistics(PREVIOUS_AGG_SPEC, "apr_", where="is_approved"),
        *statistics(PREVIOUS_AGG_SPEC, "ref_", where="is_refused"),
    ]
    return roll_up(vocabulary.indexed(flagged), APPLICANT, features)
