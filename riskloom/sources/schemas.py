"""Keys, column types and conventions of the lender's tables."""

from __future__ import annotations

APPLICANT = "sk_id_curr"
CREDIT = "sk_id_bureau"
LOAN = "sk_id_prev"
KEYS = (APPLICANT, CREDIT, LOAN)
TARGET = "target"

# Sentinel value that the source systems write for a missing day offset.
MISSING_DAY_SENTINEL = 365243

EXTERNAL_SCORES = ("ext_score_1", "ext_score_2", "ext_score_3")


def _columns_of_type(type_name: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), type_name)


_APPLICATION = {
    **_columns_of_type(
        "string",
        "name_k_type code_gender flag_own_car flag_own_realty name_income_type",
    ),
    **_columns_of_type(
        "string",
        "name_education_type name_family_stat occupation_type organization_type",
    ),
    **_columns_of_type(
        "bigint",
        "cnt_children cnt_fam_members day_birth day_employed own_car_age region_rating flag_id_checked",
    ),
    **_columns_of_type(
        "double", "amt_income_total amt_cred amt_ann amt_goods_price amt_collateral"
    ),
    **_columns_of_type("double", "ext_score_1 ext_score_2 ext_score_3"),
}

_BUREAU = {
    **_columns_of_type("bigint", "sk_id_bureau sk_id_curr"),
    **_columns_of_type("string", "cred_active cred_currency cred_type"),
    **_columns_of_type(
        "bigint",
        "day_cred day_cred_overdue day_cred_enddate day_cred_update cnt_cred_prolong",
    ),
    **_columns_of_type(
        "double",
        "amt_cred_max_overdue amt_cred_sum amt_cred_sum_debt amt_cred_sum_overdue",
    ),
    **_columns_of_type("double", "amt_cred_sum_limit amt_ann"),
}

# Column types by table, applied when reading CSV files. Types of any additional columns are inferred.
COLUMN_TYPES: dict[str, dict[str, str]] = {
    "application_train": {APPLICANT: "bigint", TARGET: "int", **_APPLICATION},
    "application_test": {APPLICANT: "bigint", **_APPLICATION},
    "bureau": _BUREAU,
    "bureau_balance": {
        **_columns_of_type("bigint", "sk_id_bureau mos_bal"),
        "status": "string",
    },
    "previous_application": {
        **_columns_of_type("bigint", "sk_id_prev sk_id_curr"),
        **_columns_of_type(
            "string",
            "name_k_type name_k_stat code_reject_reason name_goods_category channel_type",
        ),
        **_columns_of_type("bigint", "hr_appr_process_start cnt_pmnt day_decision"),
        **_columns_of_type(
            "bigint",
            "day_fst_drawing day_fst_due day_lst_due_1st_version day_lst_due day_term",
        ),
        **_columns_of_type(
            "double",
            "amt_ann amt_appl amt_cred amt_down_pmnt amt_goods_price rate_down_pmnt",
        ),
    },
    "pos_cash_bal": {
        **_columns_of_type(
            "bigint",
            "sk_id_curr sk_id_prev mos_bal cnt_inst cnt_inst_future sk_dpd sk_dpd_def",
        ),
        "name_k_stat": "string",
    },
    "installments_payments": {
        **_columns_of_type(
            "bigint",
            "sk_id_curr sk_id_prev num_inst_version num_inst_number day_inst day_entry_pmnt",
        ),
        **_columns_of_type("double", "amt_inst amt_pmnt"),
    },
    "credit_card_bal": {
        **_columns_of_type(
            "bigint", "sk_id_curr sk_id_prev mos_bal cnt_drawings sk_dpd sk_dpd_def"
        ),
        **_columns_of_type(
            "double", "amt_bal amt_cred_limit amt_drawn amt_inst_min amt_pmnt_total"
        ),
        "name_k_stat": "string",
    },
    "bureau_updates": {
        "update_id": "bigint",
        "reported_at": "timestamp_ntz",
        "withdrawn": "boolean",
        **_BUREAU,
    },
    "application_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "sent_at": "timestamp_ntz",
        "line_text": "string",
    },
}

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_bal",
    "installments_payments",
    "credit_card_bal",
)
INPUT_TABLES = APPLICATION_TABLES + HISTORY_TABLES

# The fields of a delivered application line, in order.
DELIVERED_FIELDS = {
    APPLICANT: "bigint",
    **_columns_of_type(
        "string", "code_gender flag_own_car flag_own_realty organization_type"
    ),
    **_columns_of_type("bigint", "cnt_fam_members day_birth day_employed"),
    **_columns_of_type("double", "amt_income_total amt_cred amt_ann"),
}
