"""Factories for input rows. All values, payloads and API keys are synthetic test data."""

import json
from collections.abc import Mapping
from datetime import date, datetime, time

RUN_DATE = date(2026, 7, 2)
RUN_TIMESTAMP = datetime(2026, 7, 2, 6)
FIRST_FETCH = date(2026, 1, 10)
SECOND_FETCH = date(2026, 3, 31)
THIRD_FETCH = date(2026, 6, 20)


def record(
    series: str,
    day: date | str | None,
    value: object,
    fetch_date: date = FIRST_FETCH,
    **overrides,
) -> dict:
    """Build a ``raw_observations`` row."""
    return {
        "economy_id": 1,
        "series_id": series,
        "ingested_at": fetch_date,
        "obs_date": None if day is None else str(day),
        "obs_value": None if value is None else str(value),
        "realtime_start": str(fetch_date),
        "realtime_end": str(fetch_date),
    } | overrides


def make_price_bar(
    day: date, close: float | None, fetch_date: date = FIRST_FETCH, **overrides
) -> dict:
    """Build a ``price_bars`` row."""
    return {
        "economy_id": 1,
        "series_id": "GSPC",
        "ingested_at": fetch_date,
        "bar_time": day if isinstance(day, datetime) else datetime.combine(day, time()),
        "close_price": close,
    } | overrides


def make_series_entry(
    list_name: str,
    position: int,
    series: str,
    ingest: str | None = "daily",
    **overrides,
) -> dict:
    """Build a ``series_entries`` row."""
    return {
        "economy_id": 1,
        "list_name": list_name,
        "list_pos": position,
        "series_id": series,
        "ingest": ingest,
    } | overrides


def make_payload(values_by_date: Mapping[object, object]) -> str:
    """Build a JSON response payload with one observation per date."""
    records = [
        {"date": str(day), "value": str(value)} for day, value in values_by_date.items()
    ]
    return json.dumps({"count": len(records), "observations": records})


def make_series_metadata(series: str, **fields) -> str:
    """Build the JSON metadata payload for one series."""
    return json.dumps({"seriess": [{"id": series, **fields}]})


def make_response(
    number: int,
    series: str,
    body: str | None,
    since: str | None = "2024-07-02",
    **overrides,
) -> dict:
    """Build a ``provider_responses`` row."""
    return {
        "response_id": number,
        "economy_id": 1,
        "series_id": series,
        "requested_at": RUN_TIMESTAMP,
        "attempt": 1,
        "request_params": {
            "series_id": series,
            "file_type": "json",
            "observation_start": since,
            "api_key": overrides.pop("api_key", "made-up.key+1"),
        },
        "http_status": 200,
        "payload": body,
        "meta_payload": make_series_metadata(
            series, title=f"Title of {series}", units="Points"
        ),
    } | overrides


def make_landed_file(
    series: str,
    day: date | str,
    text: str,
    file_name: str = "response.json.gz",
    **overrides,
) -> dict:
    """Build a ``landed_files`` row."""
    prefix = overrides.pop("prefix", "statistics/series_id")
    path = f"{prefix}={series}/ingested_at={day}/{file_name}"
    return {
        "economy_id": 1,
        "file_path": path,
        "modified_at": RUN_TIMESTAMP,
        "file_text": text,
    } | overrides
