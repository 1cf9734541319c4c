"""The command line lists and runs analyses."""

import os
import uuid

from sirenlake.__main__ import main
from sirenlake.plans.catalog import analyses


def test_catalog_names_every_entry():
    names = analyses()
    assert "busiest_week_fire" in names and "stream_calls_archive" in names and len(names) >= 70


def test_list_and_run(spark, data_root, scratch, capsys):
    assert main(["list"]) == 0
    assert "flagship_fire_neighborhoods" in capsys.readouterr().out
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    assert main(["flagship_fire_neighborhoods", os.path.join(data_root, "sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["Neighborhood", "n"]


def test_unknown_analysis_is_refused(capsys):
    import pytest

    with pytest.raises(SystemExit):
        main(["no_such_analysis", "/nowhere"])
    assert "unknown analysis" in capsys.readouterr().err
