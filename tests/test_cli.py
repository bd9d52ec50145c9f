"""The command-line runner."""

import os

from corpusflow.__main__ import main


def test_runs_a_job_and_writes_its_result(spark, data_root, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "texts")
    main(["survey_texts", "--tables", os.path.join(data_root, "sf0.001"), "--out", out])
    assert "survey_texts:" in capsys.readouterr().out
    assert spark.read.parquet(out).columns == ["id", "content"]
