"""Test the corpus report CLI."""

from __future__ import annotations

import pytest

from strata.llm.__main__ import main
from tests.support import get_sample_data_dir


def test_cli_lists_and_writes_reports(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_copies" in capsys.readouterr().out
    main(["document_secrets", get_sample_data_dir("sf0.001"), str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).count() == 200
