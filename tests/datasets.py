"""Edge-case tables that preserve only the source data's guarantees: IDs are non-null and, where specified, unique."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from lendscope.sources.schemas import TABLE_SCHEMAS

TABLES = (*TABLE_SCHEMAS, "application_csv")

_PROTECTED_COLUMNS = {
    "application_train": ("sk_id_curr", "target"),
    "application_test": ("sk_id_curr",),
    "application_csv": ("line_id", "file_name", "line_no"),
}
_NON_NULL_IDS = ("sk_id_bureau", "sk_id_prev", "row_order")
_TABLES_WITH_DUPLICATES = (
    "bureau_balance",
    "installments_payments",
    "credit_card_balance",
)

# Synthetic category values that exercise edge cases in column naming, quoting and CSV handling.
_EDGE_CASE_LEVELS = (
    "",
    " ",
    "nan",
    "NaN",
    "NA",
    "a.b",
    "A.B",
    "`",
    "${x}",
    "back\\slash",
    'two\r\n"lines"',
    "#1",
    "😀",
    "ｚ",
)
_ALL_NULL_COLUMNS = (
    "commonarea_avg",
    "amt_credit_sum_limit",
    "name_yield_group",
    "wallsmaterial_mode",
)
_CONSTANT_COLUMNS = {"livingarea_avg": 0.1, "amt_credit_sum_overdue": 0.7}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables, injecting synthetic edge-case values and duplicate rows."""
    rng = Random(7)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        for field in table.schema:
            if field.name not in _PROTECTED_COLUMNS.get(name, _NON_NULL_IDS):
                for row in rows:
                    row[field.name] = _make_edge_case_value(field, row[field.name], rng)
        if name in _TABLES_WITH_DUPLICATES:
            rows += rows[::7]
        rng.shuffle(rows)
        write_parquet_parts(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet", 3
        )


def write_parquet_parts(
    table: pa.Table, output_dir: Path, n_files: int, prefix: str = "part"
) -> None:
    """Write a table as several Parquet files."""
    output_dir.mkdir(parents=True, exist_ok=True)
    rows_per_file = -(-table.num_rows // n_files)
    for part in range(n_files):
        pq.write_table(
            table.slice(part * rows_per_file, rows_per_file),
            output_dir / f"{prefix}-{part}.parquet",
        )


def _make_edge_case_value(field: pa.Field, value, rng: Random):
    random_draw = rng.random()
    if random_draw < 0.06 or field.name in _ALL_NULL_COLUMNS:
        return None
    if field.name == "sk_id_curr":
        return 7_000_000 if random_draw > 2 / 3 else value
    if field.name in _CONSTANT_COLUMNS:
        return _CONSTANT_COLUMNS[field.name]
    if random_draw > 0.14:
        return value
    if pa.types.is_string(field.type):
        return rng.choice(_EDGE_CASE_LEVELS)
    return rng.choice(
        (0.0, -1.0, -12.0, float("nan"))
        if pa.types.is_floating(field.type)
        else (0, -1)
    )
