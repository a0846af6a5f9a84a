"""Small input tables covering edge cases: nulls, duplicates, ties, boundary values and malformed JSON.

All data is synthetic, including the corrupted response bodies.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import TOTAL_LOAD, epoch_ms
from wattshed.schemas import WEATHER_MEASURES
from wattshed.semantic.model import AGGREGATES, ENERGY_MODEL

MAX_DECIMAL = "99999999999999.9999"

RUN_TIMES = [
    datetime(2026, 3, 8, 18, 5) + timedelta(hours=offset) for offset in range(4)
]
CHUNK_TIMESTAMPS = [
    epoch_ms(day)
    for day in (datetime(2023, 12, 25), datetime(2024, 1, 1), datetime(2026, 3, 2))
]

# Covers a year boundary, the European spring DST transition, a leap day and a week boundary.
_HOUR_RANGES = [
    (datetime(1969, 12, 31, 20), 8),
    (datetime(2024, 2, 29, 18), 10),
    (datetime(2024, 12, 31, 12), 30),
    (datetime(2025, 3, 29, 20), 14),
    (datetime(2026, 3, 1, 16), 60),
]
HOURS = [
    start + timedelta(hours=offset)
    for start, num_hours in _HOUR_RANGES
    for offset in range(num_hours)
]

_REGIONS = ("North", "north ", "Süd")
_GENERATION = (
    "Wind Onshore",
    "Wind Offshore",
    "Photovoltaik",
    "Biomasse",
    "Braunkohle",
    "Erdgas",
)
_LOADS = (TOTAL_LOAD, TOTAL_LOAD, "Residuallast")
_LOCATIONS = {"Harbour": "North", "Hill": "North", "München": "Süd", "Moor": "Nowhere"}
_UNREGISTERED_LOCATIONS = ("harbour", "München")

_QUESTIONS = (
    None,
    " ",
    "How much wind power was generated last week?",
    "  WHICH DAY had the peak load",
    "Which week had the fewest Tight hours?",
    "Temperature trend on 30 March 2025",
    "Share of renewables by grid status since Dec 2024",
    "Generation-load balance by year",
    "Total load on 2025-02-30",
)

_MALFORMED_BODIES = (
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    '{"a":1}{"a":1}',
    "{} trailing",
    "<html>",
)
_MALFORMED_INDEXES = (
    '{"timestamps":[]}',
    '{"timestamps":null}',
    '{"timestamps":[1,null]}',
    '{"timestamps":[1.5]}',
    '{"timestamps":["1"]}',
    '{"timestamps":[9223372036854775808]}',
    '{"timestamps":[-1,9223372036854775807,1999,0]}',
    '{"timestamps":[17',
)
_MALFORMED_SERIES = (
    '{"series":null}',
    '{"series":{}}',
    '{"series":[null]}',
    '{"series":[[1772409600000]]}',
    '{"series":[[1772409600000,1,2]]}',
    '{"series":[[null,1]]}',
    '{"series":[[-1,1]]}',
    '{"series":[[1772409600000,"12"]]}',
    '{"series":[[1772409600000,true]]}',
    '{"series":[[1772409600000,1e14]]}',
    '{"series":[[1772409600999,1.00005],[1772413200000,-2.5e-4]],"meta":{"tags":["a"]}}',
    '{"series":[[1772409600000,1],[17724',
)
_MALFORMED_FORECASTS = (
    '{"hourly":null}',
    '{"hourly":{"time":"now"}}',
    '{"hourly":{"time":[]}}',
    '{"hourly":{"time":["2026-03-02T00:00"],"cloud_cover":["heavy"]}}',
    '{"hourly":{"time":["2026-02-30T00:00",null,"2026-03-02 01:00"],"temperature_2m":[1,2,3,4]}}',
)


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "filter_ref": generator.filters[1:],
        "weather_locations": [
            {"location_name": name, "region": region}
            for name, region in _LOCATIONS.items()
        ],
        "grid_generation_raw": generator.grid_raw("Generation"),
        "grid_load_raw": generator.grid_raw("Load"),
        "weather_raw": generator.weather_raw(),
        "grid_stage": generator.grid_stage(),
        "weather_stage": generator.weather_stage(),
        "index_payloads": generator.index_payloads(),
        "series_payloads": generator.series_payloads(),
        "weather_payloads": generator.weather_payloads(),
        "semantic_requests": generator.semantic_requests(),
        "analyst_questions": [
            {"region": region, "question": question}
            for region in (*_REGIONS, "Nowhere", "Huge")
            for question in _QUESTIONS
        ],
    }


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        filter_types = [(name, "Generation") for name in _GENERATION] + [
            (name, "Load") for name in _LOADS
        ]
        series = [
            (region, *filter_type)
            for region in _REGIONS
            for filter_type in filter_types
        ]
        self.filters = [
            {
                "filter_id": filter_id,
                "region": region,
                "filter_name": name,
                "category": category,
            }
            for filter_id, (region, name, category) in enumerate(
                [*series, ("North", "Price", "Market")]
            )
        ]

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def time(self, hour: datetime) -> datetime | None:
        return self.rarely(
            hour, None, hour + timedelta(minutes=15), hour + timedelta(microseconds=1)
        )

    def copies(self) -> range:
        return range(self.rarely(1, 0, 2, 3))

    def written_at(self) -> datetime:
        return datetime(2026, 3, 8, 17) + timedelta(
            seconds=self.choice([-7200, -0.5, 0, 9000])
        )

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        """Assign unique ids in random order. Ids order rows within a run, but not across runs."""
        ids = self.sample(range(1, len(rows) + 1), len(rows))
        return [
            row | {id_column: row_id} for row, row_id in zip(rows, ids, strict=True)
        ]

    def reading(self, series: dict, hour: datetime) -> dict:
        """Generate a grid reading, usually a multiple of 1000 so balances hit the status thresholds exactly."""
        base_mwh = 1000 * (
            self.randint(3, 11) if series["category"] == "Load" else self.randint(0, 2)
        )
        name = series["filter_name"]
        return series | {
            "filter_name": self.rarely(name, name, None, name.lower(), f"{name} "),
            "timestamp_utc": self.time(hour),
            "value_mwh": self.rarely(
                1000 if name == "Biomasse" else base_mwh, None, -5, 0, "0.0001"
            ),
        }

    def weather(self, location: str, hour: datetime) -> dict:
        measures = {
            name: self.rarely(self.randint(0, 300) / 10, None, -0.1, 0.0, 400.0)
            for name in WEATHER_MEASURES
        }
        location_fields = {
            "location_name": location,
            "latitude": self.rarely(54.0, 54.1, None),
        }
        return location_fields | {"timestamp_utc": self.time(hour)} | measures

    def grid_raw(self, category: str) -> list[dict]:
        rows = [
            self.reading(series, hour) | {"ingested_at": self.written_at()}
            for series in self.filters
            for hour in HOURS[:-6]
            for _ in self.copies()
            if series["category"] == category or self.random() < 0.01
        ]
        cross_region_rows = [row | {"region": "Süd"} for row in self.sample(rows, 30)]
        max_value_row = {
            "filter_id": 99,
            "region": "Huge",
            "timestamp_utc": HOURS[-9],
            "value_mwh": MAX_DECIMAL,
        }
        return self.numbered(
            [*rows, *cross_region_rows, *[max_value_row] * 12], "record_id"
        )

    def weather_raw(self) -> list[dict]:
        rows = [
            self.weather(location, hour) | {"ingested_at": self.written_at()}
            for location in (*_LOCATIONS, *_UNREGISTERED_LOCATIONS)
            for hour in HOURS[20:-6]
            for _ in self.copies()
        ]
        return self.numbered(rows, "record_id")

    def grid_stage(self) -> list[dict]:
        rows = [
            self.reading(series, hour)
            | {"run_at": run_at}
            | self.rarely(
                {},
                {"region": "Süd"},
                {"region": "ü" * 20},
                {"region": "North" + " " * 16},
                {"category": "generation"},
                {"filter_name": "x" * 101},
                {"resolution": None},
            )
            for run_at in RUN_TIMES
            for series in self.filters
            for hour in HOURS[-10:] + self.sample(HOURS, 3)
            for _ in self.copies()
        ]
        retracted_rows = [
            series | {"run_at": RUN_TIMES[2], "timestamp_utc": hour, "value_mwh": -1}
            for series in self.filters
            for hour in HOURS[30:33]
        ]
        return self.numbered(rows + retracted_rows, "arrival_id")

    def weather_stage(self) -> list[dict]:
        rows = [
            self.weather(location, hour) | {"run_at": run_at}
            for run_at in RUN_TIMES
            for location in (*_LOCATIONS, "harbour", "ü" * 50, "ü" * 51)
            for hour in HOURS[-10:] + self.sample(HOURS, 3)
            for _ in self.copies()
        ]
        return self.numbered(rows, "arrival_id")

    def replies(
        self, requests: list[tuple[dict, dict]], malformed_payloads: tuple[str, ...]
    ) -> list[dict]:
        """Generate mostly valid responses, plus every failure mode and some duplicate deliveries."""
        rows = [
            request | {"payload": json.dumps(body, indent=self.rarely(None, 2))}
            for request, body in requests
            for _ in self.copies()
        ]
        faults = [
            {"payload": body} for body in (*_MALFORMED_BODIES, *malformed_payloads)
        ]
        faults += [{"http_status": None}, {"http_status": 503}]
        retry_rows = [self.choice(rows) | fault for fault in faults]
        for index, fault in zip(
            self.sample(range(len(rows)), len(faults)), faults, strict=True
        ):
            rows[index] |= fault
        rows = self.numbered(rows + retry_rows, "fetch_id")
        return rows + self.sample(rows, 10)

    def grid_requests(self) -> list[dict]:
        job_kinds = ("hourly", "backfill", "hourly", "backfill")
        return [
            series | {"run_at": run_at, "job_kind": job_kind}
            for run_at, job_kind in zip(RUN_TIMES, job_kinds, strict=True)
            for series in self.filters
        ]

    def index_payloads(self) -> list[dict]:
        indexes = [
            (
                request,
                {
                    "timestamps": self.rarely(
                        CHUNK_TIMESTAMPS,
                        CHUNK_TIMESTAMPS[::-1],
                        [*CHUNK_TIMESTAMPS, 0],
                        CHUNK_TIMESTAMPS * 2,
                    )
                },
            )
            for request in self.grid_requests()
        ]
        return self.replies(indexes, _MALFORMED_INDEXES)

    def series_payloads(self) -> list[dict]:
        def generate_points(chunk_ms: int) -> list[list]:
            timestamps = [
                chunk_ms + self.randint(-1, 4) * 3_600_000 + self.rarely(0, 999)
                for _ in range(6)
            ]
            return [
                [timestamp, self.rarely(1000 * self.randint(0, 9), None, -1.23456)]
                for timestamp in timestamps
            ]

        chunks = [
            (
                request | {"chunk_ms": chunk_ms},
                {"meta": {}, "series": generate_points(chunk_ms)},
            )
            for request in self.grid_requests()
            for chunk_ms in CHUNK_TIMESTAMPS
        ]
        return self.replies(chunks, _MALFORMED_SERIES)

    def weather_payloads(self) -> list[dict]:
        def generate_hourly_arrays() -> dict[str, list]:
            hours = [datetime(2025, 3, 30, 2), *HOURS[-9:]]
            timestamps = [
                self.rarely(f"{hour:%Y-%m-%dT%H:%M}", "soon") for hour in hours
            ]
            return {"time": timestamps} | {
                name: [
                    self.rarely(self.randint(0, 99) / 4, None)
                    for _ in range(self.randint(8, 12))
                ]
                for name in self.rarely(WEATHER_MEASURES, WEATHER_MEASURES[2:])
            }

        forecasts = [
            (
                {"run_at": run_at, "location_name": location},
                {"hourly": generate_hourly_arrays()},
            )
            for run_at in RUN_TIMES
            for location in (*_LOCATIONS, *_LOCATIONS, "harbour")
        ]
        return self.replies(forecasts, _MALFORMED_FORECASTS)

    def semantic_requests(self) -> list[dict]:
        def generate_range_bound() -> datetime | None:
            hour = self.choice(HOURS)
            day = hour.replace(hour=0)
            return self.choice(
                [None, hour, hour + timedelta(microseconds=1), day, day.replace(day=1)]
            )

        def generate_request() -> dict:
            measure = self.choice(
                [*ENERGY_MODEL.facts, *list(ENERGY_MODEL.metrics) * 3]
            )
            aggregate = (
                self.choice(AGGREGATES) if measure in ENERGY_MODEL.facts else None
            )
            return {
                "region": self.rarely(self.choice(_REGIONS), "Nowhere", "Huge"),
                "measure_name": self.rarely(
                    measure, None, measure.upper(), f" {measure}", "avg_cloud_cover"
                ),
                "agg_name": self.rarely(aggregate, None, "MAX", "median", "MİN"),
                "grid_status": self.choice(
                    [None, None, None, "Critical", "Surplus", "tight"]
                ),
                "range_start": generate_range_bound(),
                "range_end": generate_range_bound(),
            }

        requests = [generate_request() for _ in range(300)]
        return requests + requests[:20]
