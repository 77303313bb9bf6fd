"""Tests for reading CSV tables and parsing raw lines. All input files, including corrupt ones, are synthetic."""

import csv
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from lendscope.functions.csv_fields import split_fields
from lendscope.plans.applications import application_features
from lendscope.plans.counts import head_rows, table_previews, threshold_shares
from lendscope.plans.ingest import (
    application_csv_ingest,
    csv_folder_load,
    csv_tables_load,
    load_csv_folder,
)
from lendscope.plans.previous_loans import pos_rollup
from lendscope.sources.csv_lines import infer_file_schemas, parse_lines
from lendscope.sources.tables import read_table
from tests.support import assert_tables_equal, read_pandas, settings


def make_csv_lines(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    indexed_rows = [(line_id, *row) for line_id, row in enumerate(rows)]
    return spark.createDataFrame(
        indexed_rows, "line_id long, file_name string, line_no long, line_text string"
    )


def test_split_fields_matches_stdlib_csv_on_random_lines(spark):
    rng = Random(8)
    lines = ["".join(rng.choices('a ,,""\\', k=rng.randint(1, 9))) for _ in range(2000)]
    df = spark.createDataFrame([(text,) for text in lines], "line string")
    for line, fields in df.select("line", split_fields(F.col("line"))).collect():
        records = list(csv.reader([line + "\n", "next\n"]))
        assert fields == (records[0] if len(records) == 2 else None), line


def test_line_statuses(spark):
    long_field = 'said ""no"", ' * 20_000
    cases = {
        "1,XNA,2.5": ("ok", 1, "XNA", 2.5),
        ' +7 , padded ," 1.2e5 "': ("ok", 7, " padded ", 120_000.0),
        '-9223372036854775808,"NA",nan': ("ok", -(2**63), None, None),
        f'1,"{long_field}",': ("ok", 1, long_field.replace('""', '"'), None),
        "": ("blank",),
        None: ("blank",),
        " ": ("malformed",),
        '1,a,"2': ("malformed",),
        "1,a,2,3": ("malformed",),
        "1.0,a,2": ("bad_number",),
        "9223372036854775808,a,2": ("bad_number",),
        "1,a,Infinity": ("bad_number",),
        "1,a,2d": ("bad_number",),
        "1,a, NA": ("bad_number",),
        "1,a,\t2": ("bad_number",),
        ",a,?": ("bad_number",),
        "NULL,a,2": ("no_key",),
    }
    parsed = parse_lines(
        make_csv_lines(spark, f=["ID,K,X", *cases]),
        {"id": "bigint", "k": "string", "x": "double"},
        "id",
    )
    actual = {
        row.line_text: (row.status, row.id, row.k, row.x) for row in parsed.collect()
    }
    assert actual == {
        line: (*expected, None, None, None)[:4] for line, expected in cases.items()
    }


def test_schema_inference(spark):
    invalid_lines = ["short", '1,"open', ""]
    lines = make_csv_lines(
        spark,
        full=[
            'WHOLE,"GAP, PY",HUGE,TEXT,EMPTY',
            " 1,1,1,1,",
            "+2,NA,99999999999999999999,x,N/A",
            *invalid_lines,
        ],
        bare=["ONLY"],
        broken=['"ID', "1"],
        blank=["", "1"],
    )
    assert sorted(map(tuple, infer_file_schemas(lines).collect())) == [
        ("bare", 1, "ONLY", "string", 0, 0),
        ("full", 1, "WHOLE", "bigint", 2, 0),
        ("full", 2, "GAP, PY", "double", 2, 1),
        ("full", 3, "HUGE", "double", 2, 0),
        ("full", 4, "TEXT", "string", 2, 0),
        ("full", 5, "EMPTY", "double", 2, 2),
    ]


def test_ingest_is_idempotent(spark, small_dir, store):
    for _ in range(2):
        application_csv_ingest(spark, small_dir, store.root)
    accepted = store.read("applications").toPandas()
    quarantined = store.read("quarantine").toPandas()
    lines = read_pandas(small_dir, "application_csv").query("line_no > 1")
    assert sorted([*accepted.line_id, *quarantined.line_id]) == sorted(lines.line_id)
    assert list(quarantined) == [
        "line_id",
        "file_name",
        "line_no",
        "line_text",
        "status",
    ]


def test_load_raises_on_missing_file_missing_column_or_invalid_number(
    spark, tmp_path, store
):
    (tmp_path / "bureau.csv").write_text("SK_ID_BUREAU,AMT\n1,two\n")
    with pytest.raises(FileNotFoundError, match="bureau_balance.csv"):
        load_csv_folder(spark, str(tmp_path), store, ["bureau", "bureau_balance"])
    with pytest.raises(ValueError, match="sk_id_curr"):
        load_csv_folder(
            spark,
            str(tmp_path),
            store,
            ["bureau"],
            {"bureau": {"sk_id_curr": "bigint"}},
        )
    with pytest.raises(
        Exception, match="Column amt holds a field that is no double: two"
    ):
        load_csv_folder(
            spark, str(tmp_path), store, ["bureau"], {"bureau": {"amt": "double"}}
        )
    assert store.find("bureau") is None


def test_jobs_run_on_raw_csv_and_ingested_tables(spark, tiny_dir, tmp_path, store):
    balances = (
        read_pandas(tiny_dir, "pos_cash_balance")
        .sort_values("row_order")
        .drop(columns="row_order")
    )
    balances.rename(columns=str.upper).to_csv(
        tmp_path / "POS_CASH_balance.csv", index=False, na_rep="NA"
    )
    load_csv_folder(spark, str(tmp_path), store, ["pos_cash_balance"])
    for data_dir in (str(tmp_path), store.root):
        assert_tables_equal(pos_rollup(spark, data_dir), pos_rollup(spark, tiny_dir))
    with pytest.raises(FileNotFoundError, match="no table bureau"):
        read_table(spark, str(tmp_path), "bureau")


def test_folder_load_infers_schema_and_preserves_file_order(spark, tmp_path, store):
    csv_dir = tmp_path / "delivery" / "BUREAU.csv"
    csv_dir.mkdir(parents=True)
    (csv_dir / "a.csv").write_text('ID,Gappy,NOTE\n9,1," a,\nb ""c"" "\n8,NA,XNA\n')
    (csv_dir / "b.csv").write_text(
        "ID,Gappy,NOTE\n" + "".join(f"{n},2,\n" for n in range(500, 0, -1))
    )
    report = csv_folder_load(spark, str(csv_dir.parent), store.root, tables=["bureau"])
    assert sorted(row[1:] for row in report.collect()) == [
        ("gappy", 2, "double", 502, 1, 1.0, 2.0, None, None),
        ("id", 1, "bigint", 502, 0, 1.0, 500.0, None, None),
        ("note", 3, "string", 502, 500, None, None, 13, 1),
    ]
    assert [row.id for row in head_rows(spark, store.root, "bureau").collect()] == [
        9,
        8,
        500,
        499,
        498,
    ]
    assert_tables_equal(
        *(
            table_previews(spark, path, ["bureau"])
            for path in (store.root, str(csv_dir.parent))
        )
    )
    totals = csv_tables_load(
        spark,
        str(csv_dir.parent),
        tables=["bureau"],
        columns={"bureau": {"gappy": "bigint"}},
    )
    assert totals.collect() == [
        ("bureau", "gappy", "bigint", 502, 1, 2, 1.0, 2.0, None)
    ]


@pytest.mark.parametrize("record", ["2", "2,b,c", '2,"never closed'])
def test_load_raises_on_malformed_record(spark, tmp_path, store, record):
    (tmp_path / "bureau.csv").write_text(f"ID,NOTE\n1,a\n{record}\n3,c\n")
    with pytest.raises(Exception, match="MALFORMED|never closed"):
        csv_folder_load(spark, str(tmp_path), store.root, tables=["bureau"])
    assert store.find("bureau") is None


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of each Parquet write."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def spy_parquet(writer, *args):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        write_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.mark.parametrize("splittable", [False, True])
def test_multi_file_load_preserves_order_in_one_write_without_global_sort(
    spark, tmp_path, store, written_plans, splittable
):
    csv_dir = tmp_path / "a delivery" / "pos_cash_balance.csv"
    csv_dir.mkdir(parents=True)
    for part in range(13):
        (csv_dir / f"{part:02d} é.csv").write_text(
            "\n".join(["N", *map(str, range(part**3, (part + 1) ** 3))])
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        csv_folder_load(
            spark,
            str(csv_dir.parent),
            store.root,
            tables=["pos_cash_balance"],
            splittable=splittable,
        )
    (plan,) = written_plans
    assert "rangepartitioning" not in plan and "SortMergeJoin" not in plan
    stored = store.read("pos_cash_balance").select(
        "_metadata.file_path", "_metadata.row_index", "*"
    )
    assert [row[2:] for row in sorted(stored.collect())] == [
        (n + 1, n) for n in range(13**3)
    ]


@pytest.mark.parametrize("ids", [[], [3, 1, 2]])
def test_load_with_explicit_schema_scans_and_writes_once(
    spark, tmp_path, store, written_plans, ids
):
    (tmp_path / "bureau.csv").write_text("\n".join(["ID", *map(str, ids)]))
    csv_tables_load(
        spark,
        str(tmp_path),
        store.root,
        tables=["bureau"],
        columns={"bureau": {"id": "bigint"}},
    )
    assert "".join(written_plans).count(
        "FileScan csv"
    ) == 1 and "FileScan parquet" not in "".join(written_plans)
    assert store.read("bureau").dtypes == [("id", "bigint")]
    assert [row.id for row in store.read("bureau").collect()] == ids
