"""Tests for the CLI of the training-data jobs."""

import runpy
import sys


def test_cli_runs_job_and_writes_output(spark, sample_dir, folder, monkeypatch, capsys):
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "rostrum.llm",
            "fingerprint_documents",
            sample_dir,
            "--output-dir",
            folder.path,
        ],
    )
    runpy.run_module("rostrum.llm", run_name="__main__")
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert output_df.columns == ["doc_id", "fingerprint"] and output_df.count() > 0
