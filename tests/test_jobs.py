"""Tests for settings, the shared checkpoint directory, and running each job through the CLI."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tailback.cli import main
from tailback.ingest.cleaning import to_readings
from tailback.models.delay import PREDICTION_COL, BoostingParams
from tailback.plans import catalog, stream_jobs
from tailback.schemas import RESPONSE
from tailback.session import get_shared_folder
from tailback.settings import Settings
from tailback.sources.topics import KafkaTopic
from tests.samples import at, body, write_stream_file, make_response
from tests.support import collect_sorted_rows

MINUTES = range(0, 120, 5)


@pytest.fixture
def home(spark, tmp_path, monkeypatch) -> Path:
    """Create a deployment with two hours of polls for one road, congested in the first hour."""
    monkeypatch.setattr("tailback.cli.build_session", lambda *_: spark)
    congested_body = body(currentSpeed=10.0, currentTravelTime=240)
    responses = [
        make_response(n, congested_body if n < 60 else body(), minutes=n)
        for n in MINUTES
    ]
    write_stream_file(
        tmp_path / "responses", [*responses, make_response(999, "")], RESPONSE
    )
    (tmp_path / "settings.toml").write_text(
        f'home = "{tmp_path}"\n[boosting]\ntrees = 2\n'
    )
    return tmp_path


def test_loads_example_settings(monkeypatch):
    # Dummy API key.
    monkeypatch.setenv("FLOW_SERVICE_KEY", "made-up")
    settings = Settings.load(str(Path(__file__).parents[1] / "tailback.example.toml"))
    assert settings.flow() == KafkaTopic(
        "broker:9092", "flow", {"minPartitions": "2000"}
    )
    assert (
        settings.model == "hdfs:///traffic/model"
        and settings.boosting == BoostingParams()
    )
    assert settings.service().url.endswith("?key=made-up&point={point}")
    assert settings.sink("predict").path == "console"
    assert settings.sink("parse").checkpoint == "hdfs:///traffic/checkpoints/parse"


@pytest.mark.parametrize(
    ("text", "problem"), [("", "'home'"), ('home = "a"\nmodle = ""', "modle")]
)
def test_settings_error_names_missing_or_unknown_key(tmp_path, text, problem):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=problem):
        Settings.load(str(tmp_path / "settings.toml"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)

    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///work"
    assert get_shared_folder(mock_spark) == "hdfs:///work"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work")


def test_pipeline_runs_end_to_end(spark, home, capsys):
    settings_path = str(home / "settings.toml")
    upstream_jobs = ["publish_flow", "publish_geometry", "features"]
    for stream in upstream_jobs:
        main([stream, settings_path, "--once"])
    for job in ("train", "quarantine", "inspect", "compact", "backfill", "graph"):
        main([job, settings_path])
    for stream in sorted(
        catalog.get_public_functions(stream_jobs).keys() - {"poll", *upstream_jobs}
    ):
        main([stream, settings_path, "--once"])
        assert (home / "outputs" / stream).is_dir()

    def read_output(folder: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(str(home / folder)), *columns)

    assert read_output("quarantine/flow_responses", "response_id") == [(999,)]
    assert read_output("outputs/status", "msg_time") == [(at(115),)]
    expected_predictions = [
        (at(n), 180.0 if n < 60 else 20.0) for n in range(0, 100, 10)
    ]
    assert (
        read_output("outputs/predict", "window_start", PREDICTION_COL)
        == expected_predictions
    )
    assert (
        read_output("outputs/predict_live", "window_start", PREDICTION_COL)
        == expected_predictions
    )
    assert (
        "1.500000,2.500000 | Congestion Ratio: 0.250 | Delay: 180"
        in capsys.readouterr().out
    )


def test_probes_polls_and_publishes_configured_points(spark, home, monkeypatch, capsys):
    response = 200, body(currentSpeed=12.5)
    monkeypatch.setattr(Settings, "service", lambda _: lambda point: response)
    (home / "points").write_text("1.0,2.0\n\n3.0,4.0\n")
    settings_path = home / "settings.toml"
    settings_path.write_text(f'home = "{home}"\nresponses = "{home}/log"\n')

    main(["probe", str(settings_path)])
    main(["poll", str(settings_path), "--once"])
    main(["publish_flow", str(settings_path), "--once"])

    assert "|12.5 " in capsys.readouterr().out
    readings_df = to_readings(Settings.load(str(settings_path)).flow().read(spark))
    assert collect_sorted_rows(readings_df, "point", "currentSpeed") == [
        ("1.0,2.0", 12.5),
        ("3.0,4.0", 12.5),
    ]


def test_chain_job_is_idempotent(spark, home):
    for output in ("first", "second"):
        main(["chain", str(home / "settings.toml"), "--output", str(home / output)])
    scored_df = spark.read.parquet(str(home / "second"))
    assert collect_sorted_rows(
        scored_df, "window_start", "traffic_events_10min", PREDICTION_COL
    ) == [(at(n), 2, 180.0 if n < 60 else 20.0) for n in MINUTES[::2]]


def test_queries_are_listed_and_run_by_name(home, small_dir, capsys):
    main(["queries"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in catalog.get_all_queries())
    main(["query", "training_set", small_dir, "--rows", "3"])
    assert "top 3 rows" in capsys.readouterr().out
