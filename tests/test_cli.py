import pytest

from earshot import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_passes_options_to_job_and_saves_result(spark, messy_dir, output):
    cli.main(
        [
            "top_artists_by_rating",
            messy_dir,
            "--age-group=30-39",
            "--n=3",
            "--save",
            output,
        ]
    )
    assert sorted(row.place for row in spark.read.parquet(output).collect()) == [
        1,
        2,
        3,
    ]


def test_accepts_inline_users_as_json(messy_dir, capsys):
    cli.main(
        [
            "new_user_clusters",
            messy_dir,
            "--rows",
            '[{"row_id": 1, "user_id": "visitor"}]',
        ]
    )
    assert "|visitor|" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
