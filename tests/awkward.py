"""A small dataset of edge cases and malformed values that the input schemas allow.

All data is synthetic, including the API keys and the corrupted payloads.
"""

import hashlib
import json
import math
import random
from dataclasses import asdict
from datetime import date, datetime, timedelta

from macrotide.plans.derived import LIQUIDITY_FORMULAS
from macrotide.settings import DEFAULT_SIGNALS
from macrotide.vocabulary import CYCLES
from tests.inputs import (
    FIRST_FETCH,
    RUN_DATE,
    RUN_TIMESTAMP,
    SECOND_FETCH,
    THIRD_FETCH,
    make_price_bar,
    make_series_metadata,
    make_series_entry,
    make_landed_file,
    make_payload,
    record,
    make_response,
)
from tests.support import month

BAD_DATES = [
    None,
    "",
    "2024-1-05",
    " 2024-01-05",
    "2024-01-05 ",
    "2024-01-5T",
    "2025-02-30",
    "20245-1-11",
    "２０２４-01-05",
]
EDGE_CASE_VALUES = [
    None,
    "",
    ".",
    " . ",
    " 1.5 ",
    "+1.5e0",
    "-.5",
    "5.",
    "1e999",
    "NaN",
    "1d",
    "0x1p3",
    "\t1",
    "1\n",
    "1,5",
]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    "<html>Back soon</html>",
    '{"count": 1, "observations": [{"date": "2026-01-01"}',
    "{} x",
    "{}}",
]
EDGE_CASE_SERIES_IDS = [
    "001",
    "dff",
    "DFF ",
    'a,"b"\n\\c',
    "Ünï %2F=",
    "GSPC",
    "NET_LIQUIDITY",
]

_RATE_SERIES = ["DFF", "DGS3MO", "DGS2", "DGS5", "DGS10", "DGS30", "T10YFF", "BAA10Y"]
_LOW_FREQUENCY_SERIES = ["ICSA", "DTWEXBGS", "SAHMREALTIME", "DRTSCILM", "FEDTARMDLR"]
_LIQUIDITY_SERIES = [
    series_id for weights in LIQUIDITY_FORMULAS.values() for series_id in weights
]
_CLEAN_ECONOMY = {"economy_id": 8}


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables. Economies 1 to 3 have histories, 4 to 7 are degenerate and 8 is small and clean."""
    rng = random.Random(7)
    records, bars = [], []
    for economy_id, start, n_months in [
        (1, date(1984, 10, 1), 110),
        (2, date(2004, 1, 1), 130),
        (3, date(2022, 6, 1), 52),
    ]:
        records += _generate_history(rng, economy_id, start, n_months)
        bars += _generate_price_bars(rng, economy_id, start, n_months)
    records += _build_edge_case_records()
    bars += _build_edge_case_bars()
    rng.shuffle(records)
    return {
        "raw_observations": records,
        "price_bars": bars,
        "series_metadata": _build_metadata(),
        "batch_manifests": _generate_manifests(rng, records),
        "landed_files": _files(),
        "provider_responses": _build_responses(),
        "series_entries": _entries(),
        "marked_periods": _generate_periods(rng),
        "rule_entries": _build_rules(),
        "scenarios": _scenarios(),
    }


def _generate_history(
    rng: random.Random, economy_id: int, start: date, n_months: int
) -> list[dict]:
    """Generate a random walk per series in multiples of 1/8, so values often fall exactly on a threshold."""
    records = []
    for series_id in [
        *_RATE_SERIES,
        *_LOW_FREQUENCY_SERIES,
        *_LIQUIDITY_SERIES,
        "USREC",
    ]:
        level = 0.5
        for month_offset in range(n_months):
            level = max(-1.0, min(2.0, level + rng.choice([-2, -1, 0, 0, 1, 2]) / 8))
            for day in (
                (1, 15, 28)
                if series_id in _RATE_SERIES
                else (rng.choice([1, 1, 1, 9]),)
            ):
                obs_date = month(month_offset, start).replace(day=day)
                value = int(month_offset % 37 > 29) if series_id == "USREC" else level
                ingested_at = (
                    FIRST_FETCH if month_offset < n_months - 3 else THIRD_FETCH
                )
                if rng.random() > 0.1 and month_offset % 41 not in (30, 31, 32):
                    records.append(
                        record(
                            series_id,
                            obs_date,
                            value,
                            ingested_at,
                            economy_id=economy_id,
                        )
                    )
                for refetched_at in (SECOND_FETCH, THIRD_FETCH, THIRD_FETCH):
                    if rng.random() < 0.06:
                        revised_value = rng.choice(
                            [value, value, level + 0.25, ".", None]
                        )
                        records.append(
                            record(
                                series_id,
                                obs_date,
                                revised_value,
                                refetched_at,
                                economy_id=economy_id,
                            )
                        )
    return records + rng.sample(records, 40)


def _generate_price_bars(
    rng: random.Random, economy_id: int, start: date, n_months: int
) -> list[dict]:
    bars, close = [], 100.0
    for month_offset in range(n_months):
        for day in (3, 27):
            close = max(0.0, close + rng.choice([-10, -5, 0, 0, 5, 10]))
            bar_date = month(month_offset, start).replace(day=day)
            utc_offset = rng.choice([None, 0, -300, 540])
            if month_offset % 53 != 50:
                bars.append(
                    make_price_bar(
                        bar_date,
                        close,
                        economy_id=economy_id,
                        utc_offset_minutes=utc_offset,
                    )
                )
            if rng.random() < 0.1:
                revised_close = rng.choice([close + 1, None, math.nan, -math.inf])
                bars.append(
                    make_price_bar(
                        bar_date,
                        revised_close,
                        THIRD_FETCH,
                        economy_id=economy_id,
                        utc_offset_minutes=utc_offset,
                    )
                )
    return bars


def _build_edge_case_records() -> list[dict]:
    records = [record("JUNK", bad_date, 1) for bad_date in BAD_DATES * 2]
    records += [
        record("JUNK", month(i), raw_value)
        for i, raw_value in enumerate(EDGE_CASE_VALUES)
    ]
    records += [
        record("TIES", "2020-01-01", i, realtime_start=bad_date, realtime_end=None)
        for i, bad_date in enumerate(BAD_DATES)
    ]
    records += [
        record(series_id, obs_date, -2.5)
        for series_id in EDGE_CASE_SERIES_IDS
        for obs_date in ("1990-01-01", "1990-03-09", "2030-01-01")
    ]
    records += [
        record("LEAP", obs_date, i)
        for i, obs_date in enumerate(
            ["2023-02-28", "2023-03-01", "2024-02-29", "2024-03-31", "2025-02-28"]
        )
    ]
    return records + [
        record("TIES", "2020-02-01", "1.5", realtime_end="2025-01-01"),
        record("TIES", "2020-02-01", "1.50", realtime_end="9999-12-31"),
        record("OLD", "1500-03-01", "1e300"),
        record("DFF", "1984-12-31", 1, economy_id=4),
        record("DFF", "1985-02-10", ".", economy_id=5),
        record("ICSA", "1999-01-01", 1, economy_id=5),
        *(
            record("DFF", month(i, date(2026, 1, 1)), i, **_CLEAN_ECONOMY)
            for i in range(3)
        ),
    ]


def _build_edge_case_bars() -> list[dict]:
    return [
        make_price_bar(datetime(1990, 1, 5, 12), 19041.8203125, series_id="SMALL"),
        make_price_bar(datetime(1990, 1, 5, 9), 20000.0, series_id="SMALL"),
        make_price_bar(date(1995, 1, 5), 0.0234375, series_id="SMALL"),
        make_price_bar(
            date(1986, 1, 1), -3.0, series_id="DFF", economy_id=6, utc_offset_minutes=-1
        ),
        make_price_bar(date(2026, 1, 5), None, SECOND_FETCH),
        make_price_bar(date(2026, 12, 1), 50.0, date(2026, 12, 2), economy_id=3),
    ]


def _build_metadata() -> list[dict]:
    duplicate_id_payload = json.dumps(
        {
            "seriess": [
                {"title": "No id"},
                None,
                3,
                {"id": "DGS2", "title": "First"},
                {"id": "DGS2", "title": "Second"},
            ]
        }
    )
    documents = [
        (
            "DFF",
            FIRST_FETCH,
            make_series_metadata(
                "DFF", title="Rate", units="Percent", observation_start="1984-10-01"
            ),
        ),
        (
            "DFF",
            SECOND_FETCH,
            make_series_metadata(
                "DFF", title="Rate ", frequency_short="NA", observation_end="soon"
            ),
        ),
        (
            "DFF",
            THIRD_FETCH,
            make_series_metadata("DFF", units="Basis points", extra={"nested": [1]}),
        ),
        ("DGS10", SECOND_FETCH, make_series_metadata("DGS10", units="Old base")),
        (
            "DGS10",
            THIRD_FETCH,
            make_series_metadata(
                "DGS10", units="New base", title='Long, "quoted"\r\ntitle'
            ),
        ),
        ("A", FIRST_FETCH, duplicate_id_payload),
        ("B", FIRST_FETCH, make_series_metadata("DGS2", title="From a later id")),
        ("C", FIRST_FETCH, '{"seriess": {"id": "C"}}'),
        *(
            (f"BROKEN{i}", THIRD_FETCH, payload)
            for i, payload in enumerate(MALFORMED_JSON)
        ),
    ]
    return [
        {
            "economy_id": 1,
            "series_id": series_id,
            "ingested_at": ingested_at,
            "payload": payload,
        }
        for series_id, ingested_at, payload in documents
    ]


def _generate_manifests(rng: random.Random, records: list[dict]) -> list[dict]:
    batch_keys = [
        (row["economy_id"], row["series_id"], row["ingested_at"]) for row in records
    ]
    return [
        {
            "economy_id": economy_id,
            "series_id": series_id,
            "ingested_at": ingested_at,
            "endpoint": "records",
            "request_params": {
                "observation_start": rng.choice(
                    [None, "1990-01-01", "2010-01-15", "last year"]
                )
            },
            "retrieved_at": RUN_TIMESTAMP,
            "sha256": "0" * 64,
            "n_observations": rng.choice(
                [None, 0, 5, batch_keys.count((economy_id, series_id, ingested_at))]
            ),
            "observation_start": rng.choice(
                [None, date(1950, 1, 31), date(2030, 1, 1)]
            ),
        }
        for economy_id, series_id, ingested_at in [
            *sorted(set(batch_keys))[3:],
            (9, "EMPTY", FIRST_FETCH),
            (2, "DFF", RUN_DATE),
        ]
    ]


def _files() -> list[dict]:
    valid_payload = make_payload(
        {"1990-01-01": 7, "1990-01-15": ".", "1994-06-01": " 2 ", "someday": 1}
    )
    checksum = hashlib.sha256(valid_payload.encode()).hexdigest()
    schema_mismatch_payload = '{"observations": [1, null, {"date": "2026-01-01", "value": 2.5}, {"date": "2026-01-01", "value": "3"}]}'

    def make_manifest(
        series_id: str, ingested_at: date, offset_minutes: int, **fields
    ) -> dict:
        modified_at = RUN_TIMESTAMP + timedelta(minutes=offset_minutes)
        return make_landed_file(
            series_id,
            ingested_at,
            json.dumps(fields, indent=2),
            "manifest.json",
            modified_at=modified_at,
        )

    return [
        make_landed_file("DFF", RUN_DATE, valid_payload),
        make_manifest("DFF", RUN_DATE, 60, sha256=checksum, n_observations=4),
        make_landed_file("DFF", date(2025, 1, 1), valid_payload),
        make_manifest("DFF", date(2025, 1, 1), -61, sha256=checksum, n_observations=3),
        make_landed_file("DGS10", FIRST_FETCH, valid_payload),
        make_manifest(
            "DGS10", FIRST_FETCH, 61, sha256=checksum.upper(), n_observations=4
        ),
        make_manifest("DGS5", RUN_DATE, 0),
        make_landed_file(
            "DFF",
            RUN_DATE,
            make_series_metadata("DFF", title="Newer"),
            "series_meta.json.gz",
        ),
        make_landed_file(
            "DFF",
            date(2025, 1, 1),
            make_series_metadata("DFF", title="Older", units="Percent"),
            "series_meta.json.gz",
        ),
        make_landed_file("001", THIRD_FETCH, schema_mismatch_payload),
        make_landed_file("001", THIRD_FETCH, '{"sha256": ', "manifest.json"),
        make_landed_file("GSPC", THIRD_FETCH, valid_payload, prefix="equities/symbol"),
        make_landed_file(
            "GSPC", THIRD_FETCH, valid_payload, prefix="equities/series_id"
        ),
        make_landed_file("DGS2", RUN_DATE, valid_payload, "response.json.gz.tmp"),
        make_landed_file("DGS2", "latest", valid_payload),
        make_landed_file("DGS2", "2026-02-30", valid_payload),
        make_landed_file("A/B", RUN_DATE, valid_payload),
        make_landed_file("", THIRD_FETCH, valid_payload),
        make_landed_file("NONE", THIRD_FETCH, '{"observations": []}'),
        make_landed_file("DFF", RUN_DATE, valid_payload, file_path="response.json.gz"),
        *(
            make_landed_file(series_id, SECOND_FETCH, valid_payload)
            for series_id in EDGE_CASE_SERIES_IDS
        ),
        *(
            make_landed_file(f"BROKEN{i}", THIRD_FETCH, payload)
            for i, payload in enumerate(MALFORMED_JSON)
        ),
    ]


def _build_responses() -> list[dict]:
    later_timestamp = RUN_TIMESTAMP + timedelta(minutes=10)
    valid_payload = make_payload({"1991-01-01": 9, "1950-01-01": 1, "never": 0})
    auth_error = {
        "http_status": 401,
        "error_text": "bad key a.a+ in aXa+ a.a+a.a+",
        "attempt": 2,
    }
    responses = [
        make_response(1, "DFF", valid_payload),
        make_response(2, "DGS10", make_payload({"1991-01-01": 1})),
        make_response(3, "DGS10", valid_payload),
        make_response(4, "DGS10", valid_payload[:-1], requested_at=later_timestamp),
        make_response(
            5, "DGS30", valid_payload, requested_at=RUN_TIMESTAMP - timedelta(days=1)
        ),
        make_response(6, "BAA10Y", valid_payload, meta_payload="{"),
        make_response(7, "ICSA", "{}", meta_payload='{"seriess": []}'),
        make_response(8, "WALCL", None, api_key="a.a+", **auth_error),
        make_response(9, "WALCL", None, api_key="", **auth_error),
        make_response(
            10, "WALCL", None, api_key=None, http_status=None, error_text="timed out"
        ),
        make_response(11, "WALCL", None, http_status=302),
        make_response(
            12,
            "WALCL",
            None,
            http_status=503,
            requested_at=later_timestamp - timedelta(microseconds=1),
        ),
        make_response(13, "DGS2", valid_payload, since=None, meta_payload=None),
        make_response(
            14,
            "DGS5",
            valid_payload,
            since=None,
            requested_at=datetime(2026, 1, 10, 23, 59),
        ),
        make_response(15, "UNSEEN", '{"observations": []}', since=None),
        make_response(16, "DFF", make_payload({"2026-06-01": 4}), **_CLEAN_ECONOMY),
        *(
            make_response(20 + i, series_id, valid_payload)
            for i, series_id in enumerate(EDGE_CASE_SERIES_IDS)
        ),
        *(
            make_response(30 + i, "USREC", payload)
            for i, payload in enumerate(MALFORMED_JSON)
        ),
        make_response(40, "C/D", valid_payload),
        make_response(41, "C/D", valid_payload, since=None),
    ]
    return responses + responses[:4]


def _entries() -> list[dict]:
    formulas = [
        "WALCL - DFF + WALCL",
        "DFF - DFF",
        "001",
        "DFF + ABSENT",
        "DFF+DGS2",
        "DFF / DGS2",
        "DFF\n",
        "",
        None,
    ]
    formulas += [
        " - ".join(
            [*_LIQUIDITY_SERIES, *_LOW_FREQUENCY_SERIES, *_RATE_SERIES][:n_terms]
        )
        for n_terms in (4, 5, 16, 17)
    ]
    formulas += [" + ".join([*_RATE_SERIES, "ABSENT"])]
    return [
        *(
            make_series_entry("series", 10 * i, series_id, freq="D", pillar="credit")
            for i, series_id in enumerate([*_RATE_SERIES, *EDGE_CASE_SERIES_IDS])
        ),
        make_series_entry(
            "series",
            1,
            "ICSA",
            "weekly",
            freq="W",
            pillar="Growth",
            title_display=' Spaced, "quoted"\n\\ title ',
        ),
        make_series_entry(
            "series", 2, "USREC", "monthly", freq="M", pillar="", origin=""
        ),
        make_series_entry("series", 3, "A/B", freq="monthly"),
        make_series_entry("series", 4, "C/D"),
        make_series_entry("context", 0, "DFF", "monthly"),
        make_series_entry("context", 1, "ICSA", "daily"),
        make_series_entry("context", 2, "JUNK", "daily "),
        make_series_entry("context", 3, "", None),
        *(
            make_series_entry(
                "derived",
                i,
                f"F{i}",
                "weekly",
                formula=formula,
                inputs=["WALCL", None, "DFF"],
            )
            for i, formula in enumerate(formulas)
        ),
        make_series_entry(
            "derived",
            20,
            "F0",
            "daily",
            formula="DGS2",
            inputs=["WTREGEN", "WALCL"],
            title_display="Again",
        ),
        make_series_entry("derived", 21, "BARE", inputs=[]),
        make_series_entry(
            "equities", 0, "GSPC", "weekly", symbol="^SLOW", price_source="other"
        ),
        make_series_entry("equities", 1, "GSPC", symbol="^MAIN"),
        make_series_entry("drafts", 0, "DRAFT"),
        make_series_entry("series", 0, "DFF", "never", economy_id=2),
        make_series_entry("drafts", 0, "DRAFT", economy_id=7),
        make_series_entry("series", 0, "DFF", **_CLEAN_ECONOMY),
    ]


def _generate_periods(rng: random.Random) -> list[dict]:
    periods = []
    for period_id in range(90):
        economy_id, base_date = rng.choice(
            [(1, date(1984, 1, 1)), (2, date(2004, 1, 15)), (7, date(2000, 1, 1))]
        )
        kind = rng.choice(["bust", "shock", *CYCLES, "Bust"])
        start = base_date + timedelta(days=rng.randrange(3600))
        periods.append(
            {
                "period_id": period_id,
                "economy_id": economy_id,
                "period_kind": kind,
                "period_label": rng.choice(
                    [None, "REDUCE", *CYCLES.get(kind, ["A name"])]
                ),
                "start_month": rng.choice([None, start, *[start.replace(day=1)] * 6]),
                "end_month": rng.choice(
                    [None, *[month(rng.randrange(-3, 30), start)] * 7]
                ),
            }
        )
    return periods


def _build_rules() -> list[dict]:
    indicators = {
        "ff12": {"score_rule": "le", "score_t1": 0.25, "title": ' Δ, "quoted"\\\n'},
        "spr": {
            "score_rule": "band",
            "score_t1": 1,
            "score_t2": 0,
            "ref_lines": " 9 | x |",
            "clip": True,
        },
        "y1012": {
            "score_rule": "ge",
            "score_t1": "high",
            "first_month": "1990-6-1",
            "clip": None,
        },
        "baa12": {
            "score_rule": "band",
            "score_t2": 0,
            "ref_lines": "-5|-3",
            "clip": True,
        },
        "usd12": {
            "score_rule": "le",
            "score_t1": 0,
            "first_month": "1988-01-15",
            "unit": "",
        },
        "ffgap": {"flag_key": "S2", "score_rule": "LE", "extra": [1]},
        "sloos": {"flag_key": "s3", "monitor_group": "unknown"},
        "claims": {
            "unit": "k",
            "flag_key": "H2",
            "score_rule": "ge",
            "score_t1": 0.5,
            "clip": True,
        },
        "unlisted": {"clip": True},
    }
    entries = [
        ("indicators", key, json.dumps(fields)) for key, fields in indicators.items()
    ]
    entries += [
        (f"{cycle}s", key, json.dumps({"label": key.title()}))
        for cycle in ("phase", "stance")
        for key in CYCLES[cycle]
    ]
    entries += [
        ("indicators", "sahm", '{"unit": "k", "clip": true'),
        ("seasons", "spring", '{"label": ""}'),
        ("seasons", "summer", "{}"),
        ("seasons", "autumn", '{"label": "Fall"}'),
        ("seasons", "Winter", '{"label": "Frost"}'),
        ("flags", "S1", '{"stage": "vulnerability"}'),
    ]
    return [
        dict(zip(("list_name", "entry_key", "entry_json"), row, strict=True))
        for row in entries
    ]


def _scenarios() -> list[dict]:
    overrides_by_scenario = {
        "baseline": {},
        "baseline again": {},
        "eager": {
            "phase_confirm": 0,
            "vulnerability_min": 0,
            "breakdown_min": 1,
            "recovery_min": 1,
            "memory_months": 1,
        },
        "slow": {
            "phase_confirm": 4,
            "season_window": 13,
            "phase_window": 2,
            "season_gate": 0.0,
            "recovery_min": 4,
        },
        'strict "one"': {
            "require_t1": True,
            "spread_source": "business_day",
            "memory_months": 1000,
        },
        "unknown source": {"spread_source": "other", "season_window": 5000},
        "no window": {"phase_window": 0},
    }
    return [
        {"scenario": name, **asdict(DEFAULT_SIGNALS), **overrides}
        for name, overrides in overrides_by_scenario.items()
    ]
