"""Build a deliberately corrupted copy of the input tables. All edge-case values and lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import COLUMN_TYPES

EDGE_CASE_VALUES = {
    "double": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 365243.0],
    "bigint": [None, 0, 365243],
    "int": [None, 2],
    "string": [
        None,
        "nan",
        "NaN",
        "",
        " ",
        "a.b`c",
        "it's ${java.home} \\",
        "\N{GRINNING FACE}",
        "￮",
    ],
}

NON_NULL_COLUMNS = {
    "application_train": {"sk_id_curr"},
    "application_test": {"sk_id_curr"},
    "bureau": {"sk_id_bureau"},
    "bureau_balance": set(),
    "previous_application": {"sk_id_prev"},
    "pos_cash_bal": {"sk_id_prev"},
    "installments_payments": {"sk_id_prev", "num_inst_number"},
    "credit_card_bal": {"sk_id_prev"},
    "bureau_updates": {"update_id", "reported_at", "withdrawn", "sk_id_bureau"},
}

# In these tables, rows that share a key (the first column) are duplicates, so they must be corrupted identically.
TABLES_WITH_DUPLICATES_BY_KEY = {"previous_application", "bureau_updates"}

EDGE_CASE_FILES = {
    "odd/lines.csv": [
        "A,B,C,D,E,F,G,H,I,J,K",
        "",
        ",",
        '""',
        '"',
        '5,"F","say ""hi""","a,b","",+2,-0,"365243",1e3,-2.5E-2,"NA"',
        '6,F"M',
        '7,"F"x',
        '8, "F"',
        "9,F,N,N,Shop,1,1,1,1,1,1,",
        "10,F,N,N,Shop,1.0",
        "11,F,N,N,Shop,1,1,1,.5",
        "12,F,N,N,Shop,1,1,1,5.",
        "13,F,N,N,Shop,1,1,1,1d",
        "14,F,N,N,Shop, 1",
        "15,F,N,N,Shop,1\n",
        '16,F,N,N,"two\nlines"',
        "1234567890123456789",
        "123456789012345678",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "NULL,F",
        '17,F,N,N,"' + '"",x' * 20_000 + '"',
    ],
    "odd/only_header.csv": ["A,,A"],
    "odd/broken_header.csv": ['A,"B', "18,F"],
    "odd/narrow.csv": ["A,B", "19,1", "20", "21,2,3"],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables and corrupt a few percent of their values, preserving only the key constraints."""
    for name in COLUMN_TYPES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "application_lines":
            rows += _edge_case_lines(first_id=max(row["line_id"] for row in rows) + 1)
        else:
            for i, row in enumerate(rows):
                _corrupt_row(
                    row,
                    name,
                    random.Random(
                        row[table.column_names[0]]
                        if name in TABLES_WITH_DUPLICATES_BY_KEY
                        else i
                    ),
                )
        if name == "application_test":
            rows[0]["sk_id_curr"] = pq.read_table(
                source_dir / "application_train.parquet"
            )["sk_id_curr"][0].as_py()
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _corrupt_row(row: dict, table_name: str, rng: random.Random) -> None:
    for column, type_name in COLUMN_TYPES[table_name].items():
        if column not in NON_NULL_COLUMNS[table_name] and rng.random() < 0.03:
            row[column] = (
                None
                if column.startswith("sk_id_")
                else rng.choice(EDGE_CASE_VALUES[type_name])
            )


def _edge_case_lines(first_id: int) -> list[dict]:
    lines = [
        (name, line_no, text)
        for name, texts in EDGE_CASE_FILES.items()
        for line_no, text in enumerate(texts)
    ]
    return [
        {
            "line_id": line_id,
            "file_name": name,
            "line_no": line_no,
            "sent_at": datetime(2025, 1, 1),
            "line_text": text,
        }
        for line_id, (name, line_no, text) in enumerate(lines, start=first_id)
    ]
