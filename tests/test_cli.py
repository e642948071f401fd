"""Tests for the command-line interface."""

import shutil

import pytest

from rostrum.cli import discover_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, folder, capsys):
    options = [
        "--countries",
        "XV",
        "XT",
        "--version",
        "0.1",
        "--output-dir",
        folder.path,
    ]
    main(["load_pinned_version", awkward_dir, *options])
    assert [
        row.text
        for row in spark.read.parquet(capsys.readouterr().out.strip()).collect()
    ] == ["oldest"]


def test_prints_result_when_output_dir_is_omitted(spark, awkward_dir, capsys):
    main(["trial_batch", awkward_dir, "--first", "2", "--last", "2"])
    assert "link_no" in capsys.readouterr().out


def test_loading_from_published_store_requires_only_catalog_tables(
    spark, awkward_dir, folder, tmp_path, capsys
):
    main(["publish_release", awkward_dir, "--output-dir", folder.path])
    for name in ("country_catalog", "country_aliases"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path)
    main(
        [
            "load_pinned_version",
            str(tmp_path),
            "--version",
            "0.1",
            "--releases-dir",
            f"{folder.path}/releases",
        ]
    )
    assert "oldest" in capsys.readouterr().out


def test_fields_option_accepts_only_supported_selectors(spark, awkward_dir, capsys):
    main(
        [
            "scrape_records",
            awkward_dir,
            "--fields",
            '{"heading": "//h2", "day": "time"}',
        ]
    )
    assert "Own|1 mai 1999" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["scrape_records", awkward_dir, "--fields", '{"text": "p + p"}'])
