"""Tests for polling. No network requests are made; the URL and API key are dummy values."""

from http.client import IncompleteRead
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from tailback.ingest.polling import HttpService
from tailback.schemas import RESPONSE
from tailback.sources.tables import create_small_dataframe
from tailback.streaming.publishing import start_polling
from tailback.streaming.sinks import Sink
from tests.support import collect_sorted_rows

SERVICE = HttpService("https://flow.invalid/?key=made-up&point={point}")


@pytest.fixture
def urlopen():
    with patch("tailback.ingest.polling.urlopen") as mock_urlopen:
        yield mock_urlopen


def test_url_encodes_point_and_returns_response(urlopen):
    response = urlopen.return_value.__enter__.return_value
    response.status, response.read.return_value = 200, b"{}"
    assert SERVICE(" 1.5,-2&") == (200, "{}")
    urlopen.assert_called_once_with(
        SERVICE.url.format(point="%201.5,-2%26"), timeout=30
    )


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError("", 429, "", {}, None), 429),
        (TimeoutError(), None),
        (IncompleteRead(b""), None),
    ],
)
def test_failed_request_returns_status_without_raising(urlopen, failure, status):
    urlopen.side_effect = failure
    assert SERVICE("1,2") == (status, None)


def test_url_is_validated_and_hidden_from_repr():
    assert "made-up" not in repr(SERVICE)
    with pytest.raises(ValueError, match="must be an HTTP URL"):
        HttpService("https://flow.invalid/")


def test_polls_each_point_once_per_trigger_with_unique_id(spark, tmp_path):
    def fake_service(point):
        return (None, None) if point == "silent" else (200, point.upper())

    points_df = create_small_dataframe(
        spark, [("a",), ("silent",), ("a",)], "point string"
    )
    sink = Sink.once_under(str(tmp_path))
    for _ in range(2):
        start_polling(spark, points_df, fake_service, sink).awaitTermination()

    responses_df = spark.read.parquet(sink.path)
    assert responses_df.schema == RESPONSE
    assert collect_sorted_rows(
        responses_df.dropna(subset="polled_at").drop("polled_at")
    ) == [
        (0, "a", 200, "A"),
        (1, "silent", None, None),
        (2, "a", 200, "A"),
        (3, "silent", None, None),
    ]
