"""Tests for the command-line interface."""

import pandas as pd
import pytest

from lendscope.__main__ import main
from lendscope.catalog import get_all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_job_accepts_options_and_writes_result(spark, tiny_dir, tmp_path):
    main(
        [
            "top_missing_columns",
            tiny_dir,
            "table=bureau",
            "count=2",
            "--result",
            str(tmp_path / "top"),
        ]
    )
    assert set(pd.read_parquet(tmp_path / "top").column_name) == {
        "amt_annuity",
        "amt_credit_max_overdue",
    }


def test_rejects_option_without_value(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        main(["head_rows", tiny_dir, "count"])
    assert "option=value" in capsys.readouterr().err
