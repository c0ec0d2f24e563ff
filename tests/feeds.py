"""Builders for small test feeds. All trains, stations and malformed strings are synthetic."""

import json
import os
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from railhouse import schemas

TABLES = {
    "train_events": schemas.BRONZE,
    "train_documents": schemas.TRAIN_DOCUMENT,
    "train_responses": schemas.RESPONSE,
    "stations": schemas.STATION_LOOKUP,
    "landing_files": schemas.LANDING_LISTING,
    "bronze_log": schemas.BRONZE_LOG,
    "silver_log": schemas.SILVER_LOG,
    "run_parameters": schemas.RUN_PARAMETERS,
    "stored_fact": schemas.STORED_FACT,
} | {f"stored_{name}s": schema for name, schema in schemas.STORED_DIMENSIONS.items()}


def to_arrow_table(rows: list, schema) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_feed(folder: Path, **tables: list) -> str:
    """Write a feed from the given rows (dicts or tuples), leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        table = to_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    return str(folder)


def row(row_id: int, **overrides) -> dict:
    """Build a bronze row from valid defaults and the given overrides."""
    defaults = {
        "row_id": row_id,
        "file_path": "a",
        "departureDate": "2025-02-03",
        "trainNumber": 1,
        "trainCategory": "Commuter",
        "trainType": "CM",
        "commuterLineID": "K",
        "stationShortCode": "AAA",
        "type": "DEPARTURE",
        "trainStopping": True,
        "commercialStop": True,
        "scheduledTime": "2025-02-03T10:00:00.000Z",
        "actualTime": "2025-02-03T10:01:00.000Z",
        "differenceInMinutes": 1,
        "operatorUICCode": 10,
        "operatorShortCode": "op",
        "cancelled": False,
    }
    return defaults | overrides


def make_bronze_row(day: str, row_id: int, **overrides) -> dict:
    """Build a default bronze row for a train run on ``day``, with optional overrides."""
    timestamps = {
        "scheduledTime": f"{day}T10:00:00.000Z",
        "actualTime": f"{day}T10:01:00.000Z",
    }
    return row(row_id, **{"departureDate": day} | timestamps | overrides)


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(list(rows), schemas.BRONZE))


def register(spark: SparkSession, **names_by_code: str) -> DataFrame:
    rows = [(name, code) for code, name in names_by_code.items()]
    return spark.createDataFrame(to_arrow_table(rows, schemas.STATION_LOOKUP))


def write_responses(folder: Path, *days: str) -> str:
    """Write one JSON response per day, each containing one train with a departure and an arrival."""
    folder.mkdir(exist_ok=True)
    for day in days:
        departure = make_bronze_row(day, 0)
        arrival = make_bronze_row(
            day, 0, type="ARRIVAL", stationShortCode="BBB", differenceInMinutes=9
        )
        document = departure | {"timeTableRows": [departure, arrival]}
        (folder / f"{day}_trains.json").write_text(json.dumps([document]))
    return str(folder)


def write_landing_file(
    folder: Path, file_name: str, mtime: int, *rows: dict, schema=schemas.LANDING
) -> None:
    """Write a landing file (no lineage columns) with modification time ``mtime``, in epoch seconds."""
    folder.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table(list(rows), schema), folder / file_name)
    os.utime(folder / file_name, (mtime, mtime))


FILES = [
    "in/a.parquet",
    "in/A.parquet",
    "in/b [2] (1).parquet",
    "../c%20+ä*",
    "",
    "d=1",
    "stray",
]
CODES = ["OND", "ond", "OND ", "ÄB", "ÄB", "", "Ａ", "\U0001f682", "A>B", "Q", "R"]
DAYS = [
    "2024-10-27",
    "2024-12-29",
    "2024-12-30",
    "2024-12-31",
    "2025-01-01",
    "2025-01-06",
    "2025-01-31",
    "2025-02-01",
    "2025-02-28",
    "2025-03-01",
    "2025-03-09",
    "2025-03-10",
    "2025-03-14",
    "2025-03-16",
    "2025-03-17",
    "2025-03-30",
    "2025-04-09",
    "2025-04-10",
]
BAD_DATES = [
    "",
    "2025-02-30",
    "2025-3-14",
    "2025-03-14 ",
    "2025-03-18\n",
    "0000-01-01",
    "zzz",
]
BAD_TIMES = [
    "",
    "unknown",
    "2025-02-30T10:00:00.000Z",
    "2025-03-14T24:00:00.000Z",
    "2025-03-14T10:00:60.000Z",
    "2025-03-14T10:00:00Z",
    "2025-03-14 10:00:00.000Z",
    "2025-03-14T10:00:00.000+02:00",
    "2025-03-14T10:00:00.000Z\n",
    "0000-00-00T00:00:00.000Z",
]
EDGE_CASE_BODIES = [
    None,
    "",
    " \n\t",
    "[]",
    "{}",
    "[{}]",
    "null",
    "7",
    '"text"',
    "[1]",
    "[null]",
    "[[]]",
    "<html>resting</html>",
    '{"errorCode":"BUSY"}',
    '{"trainNumber":1} tail',
    "[]]",
    "{},{}",
    '{"trainNumber":1}{"trainNumber":2}',
    "{'trainNumber':1}",
    '[{"trainNumber":1},5]',
    '{"trainNumber":"1"}',
    '{"trainNumber":1.5}',
    '{"trainNumber":1,"trainType":7}',
    '{"trainNumber":1,"train\\u0054ype":true}',
    '{"trainNumber":1,"version":"x"}',
    '{"trainNumber":1,"timeTableRows":{"type":"ARRIVAL"}}',
    '{"trainNumber":1,"timeTableRows":"[{\\"type\\":\\"ARRIVAL\\"}]"}',
    '{"trainNumber":1,"timeTableRows":[3,{"type":"ARRIVAL"}]}',
    '{"trainNumber":1,"timeTableRows":[{"causes":[{"categoryCode":[]}]}]}',
    '{"trainNumber":1,"timeTableRows":[null,{}],"extra":{"type":4},"TrainNumber":null}',
    '[{"trainNumber":null,"timeTableRows":[{"type":null}]},{"trainNumber":2,"timeTableRows":null}]',
]


def _format_time(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def _generate_stops(
    rng: random.Random, day: str, num_events: int, station_codes: list[str]
) -> list[dict]:
    """Generate a timetable with coarse time steps, so ties and exact boundary values are common."""
    base_time = datetime.fromisoformat(day) + timedelta(
        minutes=rng.choice([30, 235, 240, 245, 1420])
    )
    delay = rng.choice([-2, 0, 0, 4, 6, 12])
    station = rng.choice(station_codes)
    stops = []
    for i in range(num_events):
        if i % 2:
            station = rng.choice(station_codes)
        delay += rng.choice([-1, 0, 0, 0, 1, 2])
        scheduled_time = base_time + timedelta(
            milliseconds=rng.choice([0, 0, 0, 0, 120, 500, 999])
        )
        actual_time = scheduled_time + timedelta(
            minutes=delay, seconds=rng.choice([0, 0, 30, -30, 61])
        )
        stops.append(
            {
                "stationShortCode": station,
                "type": "ARRIVAL" if i % 2 else "DEPARTURE",
                "trainStopping": rng.random() < 0.9,
                "commercialStop": rng.random() < 0.9,
                "scheduledTime": _format_time(scheduled_time),
                "actualTime": _format_time(actual_time),
                "differenceInMinutes": delay,
                "cancelled": rng.random() < 0.05,
            }
        )
        base_time += timedelta(
            seconds=rng.choice([0, 60, 120, 180, 180, 300, 300, 1800, 3600])
        )
    return stops


def _corrupt_values(rng: random.Random, record: dict) -> dict:
    replacements = {
        "departureDate": BAD_DATES + DAYS,
        "scheduledTime": [None, *BAD_TIMES],
        "actualTime": [None] * 20 + BAD_TIMES,
        "type": [None, "arrival", ""],
        "differenceInMinutes": [None] * 20 + [720, 721, -721, 2**31],
        "operatorUICCode": [None, 2**31],
        "operatorShortCode": [None, "", "OP"],
    }
    return {
        name: (
            rng.choice(replacements.get(name, [None]))
            if name != "trainNumber" and rng.random() < 0.04
            else value
        )
        for name, value in record.items()
    }


def _generate_train_fields(rng: random.Random, train_number: int, day: str) -> dict:
    return {
        "departureDate": day,
        "trainNumber": train_number,
        "trainCategory": "Commuter" if train_number % 2 else "Cargo",
        "trainType": rng.choice(["CM", "CM", "CM", "CX"]),
        "commuterLineID": ["", "K", "Ö1"][train_number % 3],
        "operatorUICCode": 10 + train_number % 2,
        "operatorShortCode": "op" if train_number % 2 else "öp",
    }


def _generate_edge_case_events(rng: random.Random) -> list[dict]:
    rows = []
    for day_index, day in enumerate(DAYS):
        for train_number in rng.sample([-3, 1, 2, 3, 4, 5, 10, 2**40], 6):
            station_codes = (
                ["X", "Y", "Z"] if train_number == 10 else ["OND"] * 3 + CODES
            )
            train_fields = _generate_train_fields(rng, train_number, day)
            stops = _generate_stops(
                rng, day, rng.choice([1, 4, 6, 10, 24]), station_codes
            )
            paths = [
                FILES[day_index // 3],
                *rng.sample(FILES, rng.choice([0, 0, 1, 2])),
            ]
            for file_index, path in enumerate(paths):
                file_stops = stops[: len(stops) - file_index]
                rows += [
                    _corrupt_values(rng, train_fields | stop) | {"file_path": path}
                    for stop in file_stops
                ]
    # Simulate key skew: a third of all rows are versions of a single event.
    hot_key_row = row(0, stationShortCode="OND")
    for _ in range(len(rows) // 2):
        rows.append(
            hot_key_row
            | {"file_path": rng.choice(FILES), "cancelled": rng.random() < 0.1}
        )
    rows.sort(key=lambda record: FILES.index(record["file_path"]))
    return [record | {"row_id": i * 30_011 - 10**6} for i, record in enumerate(rows)]


def _generate_edge_case_documents(rng: random.Random) -> list[dict]:
    documents = []
    for day in DAYS[::2] + BAD_DATES[:2]:
        for train_number in (1, 2, 3):
            stops = _generate_stops(rng, day if day in DAYS else DAYS[0], 6, CODES)
            for version in rng.sample(range(9), rng.randint(1, 3)):
                timetable = [_random_timetable_row(rng, stop) for stop in stops]
                timetable = rng.choice([timetable] * 6 + [timetable[1:], [], None])
                flags = {"runningCurrently": rng.random() < 0.3, "cancelled": False}
                document = _generate_train_fields(
                    rng, train_number, day
                ) | _corrupt_values(rng, flags)
                document |= {"version": version, "timeTableRows": timetable}
                documents += [document] * rng.choice([1, 1, 2])
    return documents


def _random_timetable_row(rng: random.Random, stop: dict) -> dict | None:
    causes = [{"categoryCode": code} for code in ("A", "A", "a", "B", None)] + [None]
    details = {
        "liveEstimateTime": rng.choice([stop["scheduledTime"]] * 3 + [None, "soon"]),
        "estimateSource": rng.choice(["AUTO", "USER", None]),
        "trainReady": rng.choice(
            [None, {"source": "PHONE", "timestamp": stop["actualTime"]}]
        ),
        "causes": rng.choices(causes, k=rng.choice([0, 0, 1, 3])),
    }
    return None if rng.random() < 0.03 else _corrupt_values(rng, stop | details)


def _random_responses(rng: random.Random, documents: list[dict]) -> list[tuple]:
    valid_bodies = [
        json.dumps(
            documents[offset : offset + 5],
            indent=offset % 2 or None,
            ensure_ascii=offset % 3 > 0,
        )
        for offset in range(0, len(documents), 5)
    ]
    bodies = [
        *valid_bodies,
        *valid_bodies[:3],
        json.dumps(documents[0]),
        valid_bodies[0][:-1],
        valid_bodies[1][:900],
    ]
    bodies += EDGE_CASE_BODIES * 2
    rng.shuffle(bodies)
    days = [date(2024, 12, 31), date(2025, 3, 30), date(2025, 3, 31), date(2025, 4, 6)]
    fetch_times = [
        datetime(2025, 3, 31, 23, 30, tzinfo=UTC),
        datetime(2025, 4, 1, tzinfo=UTC),
    ]
    return [
        (i, rng.choice(days), fetch_times[i % 2], body) for i, body in enumerate(bodies)
    ]


def _random_star_tables(rng: random.Random) -> dict[str, list]:
    """Generate star schema tables with integrity violations.

    Dimension members may be duplicated, be missing, have two surrogate keys or share one.
    Facts have random foreign keys, including null and orphaned ones.
    """
    foreign_keys = [None, 1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 4, 5, 5, 9]
    facts = [
        {"fact_id": i - 9, "event_nk": f"{rng.randrange(400):064x}"}
        | {
            f"{dimension}_id": rng.choice(foreign_keys)
            for dimension in schemas.STORED_DIMENSIONS
        }
        for i in range(300)
    ]
    members = [
        (1, "OND"),
        (1, "OND"),
        (2, "OND"),
        (3, "R"),
        (3, None),
        (4, None),
        (5, "Q"),
    ]
    members.append((6, ""))
    station_names = [
        "Old",
        None,
        "Older",
        "Shared",
        "No code",
        "Without code",
        "",
        "Unused",
    ]
    dates_by_code = {code: date(2025, 1, 1 + i) for i, code in enumerate(CODES)}
    return {
        "stored_fact": facts,
        "stored_stations": [
            (*member, name) for member, name in zip(members, station_names)
        ],
        "stored_operators": members,
        "stored_trains": [
            (surrogate_key, 7, "Cargo", None, code) for surrogate_key, code in members
        ],
        "stored_dates": [
            (surrogate_key, dates_by_code.get(code)) for surrogate_key, code in members
        ],
    }


def boundary_value_rows() -> list[dict]:
    """Build stops with extreme integers at the min/max dates, Gregorian cutover and Unix epoch."""
    start_times = [
        "0001-01-01T00:00",
        "1582-10-10T12:00",
        "1969-12-31T23:56",
        "9999-12-31T23:56",
    ]
    rows = []
    for train_number, start_time in zip([-(2**63), 0, 11, 2**63 - 1], start_times):
        for path in FILES[1:3]:
            for i in range(4):
                timestamp = _format_time(
                    datetime.fromisoformat(start_time) + timedelta(minutes=i)
                )
                stop = {
                    "stationShortCode": f"{train_number}/{(i + 1) // 2}",
                    "type": "ARRIVAL" if i % 2 else "DEPARTURE",
                    "scheduledTime": timestamp,
                    "actualTime": timestamp,
                    "differenceInMinutes": (-1) ** (i // 3) * 2**50,
                }
                run_fields = {
                    "file_path": path,
                    "trainNumber": train_number,
                    "departureDate": start_time[:10],
                }
                rows.append(row(2**62 + len(rows), **run_fields, **stop))
    return rows


def write_edge_case_feed(
    folder: Path, seed: int = 1, more_rows: Sequence[dict] = ()
) -> str:
    """Write a feed with ties, nulls, duplicates and invalid values throughout its tables."""
    rng = random.Random(seed)
    documents = _generate_edge_case_documents(rng)
    columns = schemas.LANDING.names
    timestamps = [datetime(2025, 4, 1, hour, tzinfo=UTC) for hour in range(6)]
    return write_feed(
        folder,
        train_events=[*_generate_edge_case_events(rng), *more_rows],
        train_documents=documents,
        train_responses=_random_responses(rng, documents),
        stations=[
            ('The "Hub", lower\\level\r\nsüd', "OND"),
            ("Zed", "OND"),
            ("", "OND"),
            (" spaced ", "OND "),
            (None, "Q"),
            ("#1\\", "R"),
            ("stationName", "stationShortCode"),
            (None, ""),
            ("Codeless", ""),
            ("two\nlines", "ÄB"),
        ],
        landing_files=[
            (FILES[0], timestamps[0], columns),
            (FILES[1], timestamps[0], [*reversed(columns), "type", None]),
            (FILES[2], timestamps[2], [*columns, "track no. [1]", "row_id"]),
            (FILES[3], timestamps[1], columns[1:]),
            (FILES[4], timestamps[3], None),
            ("no rows", timestamps[4], columns),
            (FILES[5], timestamps[5], [name.replace("ID", "Id") for name in columns]),
        ],
        bronze_log=[
            (FILES[0], timestamps[0], 5),
            (FILES[1], timestamps[1], None),
            (FILES[1], timestamps[1], 7),
            (FILES[3], timestamps[2], None),
            (FILES[4], timestamps[3], 0),
            ("gone", timestamps[3], 0),
        ],
        silver_log=[
            (timestamps[0], date(2025, 3, 16), 5),
            (timestamps[1], None, 0),
            (timestamps[2], date(2025, 3, 2), 1),
        ],
        run_parameters=[("is_first_run", 1), ("is_first_run", None), ("other", 4)],
        **_random_star_tables(rng),
    )
