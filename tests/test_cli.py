"""The command-line runner: job discovery and parameter parsing."""

from __future__ import annotations

import inspect

from aerolap import __main__ as cli
from aerolap import jobs


def test_every_job_is_available():
    table = cli.available_jobs()
    assert "airport_inefficiency" in table and "regional_report" in table
    assert not any(name.startswith("_") for name in table)
    for fn in table.values():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"]
    assert table["worst_carriers"] is jobs.worst_carriers


def test_parameters_are_python_literals():
    got = cli.parse_params(["years=[2007, 2017]", "k=5", "states=Texas", "start=None"])
    assert got == {"years": [2007, 2017], "k": 5, "states": "Texas", "start": None}


def test_ingest_command(tmp_path, capsys, spark):
    import os

    from aerolap.sources import ingest
    src = tmp_path / "src"
    os.makedirs(src / "Supp")
    (src / "a.csv").write_text('"k","v"\n1,"x"\n')
    (src / "Supp" / "b.csv").write_text('"k"\n1\n2\n')
    assert ingest.main(["--target", str(tmp_path / "out"), str(src), str(src / "Supp")]) == 0
    printed = capsys.readouterr().out.split("\n")
    assert "a.parquet\t1" in printed and "Supp/b.parquet\t2" in printed
