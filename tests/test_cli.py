"""The command-line runner."""

from pagesift.__main__ import JOBS, main


def test_list_and_run(capsys, spark, sf001, tmp_path):
    assert main(["--list"]) == 0
    assert "cleaning_audit" in capsys.readouterr().out.split()
    assert all(callable(f) for f in JOBS.values())
    out = str(tmp_path / "audit")
    assert main(["cleaning_audit", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).first().loaded > 0
