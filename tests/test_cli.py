"""Tests for the command-line interface."""

import pytest

from reelfit.cli import discover_jobs, main
from reelfit.storage.bundles import load_bundle
from tests.support import build_zip


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_show_prints_result_saved_by_run(spark, odd_data, tmp_path, capsys):
    main(["run", "genre_counts", odd_data, str(tmp_path)])
    run_output = capsys.readouterr().out
    main(["show", str(tmp_path)])
    assert "Film-Noir" in run_output
    assert capsys.readouterr().out == f"genre_counts\n{run_output}"


def test_options_are_passed_to_job(spark, tmp_path):
    (tmp_path / "one.zip").write_bytes(build_zip({"stars.txt": "1::2::3::4"}))
    output_dir = str(tmp_path / "output")
    main(
        [
            "run",
            "archive_import",
            str(tmp_path),
            output_dir,
            "--ratings-member",
            "stars.txt",
        ]
    )
    assert load_bundle(spark, output_dir)["ratings"].count() == 1


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("boosted_grid_search data --rounds 3", "takes no tree settings"),
        ("tuned_lambdas data --splits saved", "takes no --splits"),
        ("genre_counts data --lambdas 1,1", "takes no --lambdas"),
        ("index_list_rmse data", "needs --positions"),
    ],
)
def test_rejects_unsupported_or_missing_option(command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", *command.split()])
