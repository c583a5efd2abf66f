"""Snapshot tables and scratch space."""

import pytest
from tabular_insights.sources.tables import read_if_present


def test_only_a_missing_path_reads_as_no_table(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "nothing")) is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "damaged"))
