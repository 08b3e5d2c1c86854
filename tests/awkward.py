"""Small edge-case datasets. All data, including the malformed lines and payloads, is synthetic.

Covers nulls, NaN, infinities, boundary values, long and non-ASCII strings, key skew (one ship has a
third of the rows), one record duplicated 100 times, ties on every sort key, and orphaned keys.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from math import inf, isfinite, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wakeline.functions.dates import MONTH_NAMES
from wakeline.schema import MEASURES, SOURCE_FIELD_NAMES, SOURCE_COLUMNS
from wakeline.sources.datasets import SCHEMAS, dataset_path

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
SHIP_IDS = ["POOL"] * 6 + [
    "S1",
    "s1",
    "S1 ",
    "S2",
    "S3",
    "",
    None,
    "W" * 51,
    "～",
    "\U0001f6a2",
]
SHIP_TYPES = (
    ["Tanker"] * 3 + ["Tug"] * 3 + ["TUG", None, "Ferry" + " " * 120, "T" * 101]
)
ROUTES = ["A-B"] * 4 + ['Ø, "North"-B', "C-D", "c-d", None, "\U0001f6a2" * 50]
MONTHS = [
    *MONTH_NAMES[:5],
    "December",
    "jan",
    "MAY",
    "March ",
    None,
    "a month label that is too long",
]
FUELS = ["HFO"] * 4 + ["LNG"] * 2 + ["hfo", "MGO", None]
WEATHER = ["Calm"] * 3 + ["Stormy", "Moderate", " calm", None]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -3.5, 1.0, 21.1, 34.2, 58.6, 95.0]
# Just before the spring daylight saving time transition in North America.
START = datetime(2025, 3, 9, 1, 30)

_ARROW_TYPES = {"bigint": "int64", "int": "int32", "timestamp_ntz": "timestamp[us]"}


def dataset_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named dataset's schema, filling missing columns with nulls."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(column, _ARROW_TYPES.get(dtype, dtype)) for column, dtype in columns]
        ),
    )


def write_dataset(output_dir: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(
        dataset_table(name, rows),
        dataset_path(str(output_dir), name),
        row_group_size=150,
    )


def write_edge_case_datasets(
    output_dir: Path, seed: int = 1, empty: bool = False
) -> None:
    rng = random.Random(seed)
    records = [_random_record(rng) for _ in range(500)]
    records += [
        _random_record(rng, odd_share=0)
        | {"ship_id": "POOL", "route_id": "A-B", "month": "March"}
    ] * 100
    rng.shuffle(records)
    months = [
        (3, "March"),
        (1, "January"),
        (9, "March"),
        (2, None),
        (4, "jan"),
        (5, "February"),
        (6, "May"),
    ]
    datasets = {
        "voyages": _generate_voyages(rng, records),
        "voyage_csv_lines": _generate_csv_lines(rng),
        "voyage_messages": _generate_messages(rng),
        "stored_ships": [
            {"ship_id": ship_id, "ship_type": ship_type, "fuel_type": rng.choice(FUELS)}
            for ship_id, ship_type in {
                "POOL": "Tug",
                "S1": "Tug",
                "S2": None,
                "～": "Tanker",
                "idle": "Tug",
            }.items()
        ],
        "stored_routes": [
            {"route_id": route_id} for route_id in ("A-B", "C-D", "never sailed")
        ],
        "stored_months": [
            {
                "month_id": key,
                "month": name,
                "month_num": (
                    MONTH_NAMES.index(name) + 1 if name in MONTH_NAMES else None
                ),
            }
            for key, name in months
        ],
        "stored_facts": _generate_facts(rng, records, months),
        "passage_logs": _generate_passages(rng),
        "position_reports": _generate_position_reports(rng),
    }
    for name, rows in datasets.items():
        write_dataset(output_dir, name, [] if empty else rng.sample(rows, len(rows)))


def _random_number(
    rng: random.Random, typical_value: float, odd_share: float = 0.1
) -> float | None:
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < odd_share
        else round(typical_value, 2)
    )


def _random_record(rng: random.Random, odd_share: float = 0.1) -> dict:
    distance = rng.choice([1.0, 10.0, rng.uniform(5, 400)])
    fuel = distance * rng.lognormvariate(3.3, 0.4)
    categories = {
        "ship_id": SHIP_IDS,
        "ship_type": SHIP_TYPES,
        "route_id": ROUTES,
        "month": MONTHS,
        "fuel_type": FUELS,
    }
    measure_values = [
        distance,
        fuel,
        fuel * rng.uniform(2.4, 3.2),
        rng.uniform(60, 102),
    ]
    return (
        {name: rng.choice(values) for name, values in categories.items()}
        | {
            name: _random_number(rng, value, odd_share)
            for name, value in zip(MEASURES, measure_values)
        }
        | {"weather_conditions": rng.choice(WEATHER)}
    )


def _to_message_payload(record: dict) -> dict:
    non_finite_cols = [
        name
        for name in MEASURES
        if record[name] is not None and not isfinite(record[name])
    ]
    return {
        SOURCE_FIELD_NAMES[name]: None if name in non_finite_cols else record[name]
        for name in SOURCE_COLUMNS
    }


def _generate_voyages(rng: random.Random, records: list[dict]) -> list[dict]:
    record_a = _random_record(rng)
    record_b = _random_record(rng)
    original = records[560:]
    files = [
        records[:300],
        records[300:560],
        original,
        original[::-1],
        original,
        original[:-1] + [record_a],
    ]
    files += [[record_a, record_a, record_b], [record_a, record_b, record_b]]
    files += [
        [record_a | {"ship_type": "x", "fuel_type": None}],
        [record_a | {"ship_type": None, "fuel_type": "x"}],
    ]
    rows, src_seq = [], -20
    for file_idx, file_records in enumerate(files):
        delivery = {
            "file_name": f"{99 - file_idx}.csv",
            "delivered_at": START + timedelta(days=rng.randint(-70, 9)),
        }
        for record in file_records:
            src_seq += rng.choice([1, 1, 2, 10**15])
            rows.append(record | delivery | {"src_seq": src_seq})
    return rows


def _generate_facts(
    rng: random.Random, records: list[dict], months: list[tuple]
) -> list[dict]:
    month_ids = {name: key for key, name in months} | {"April": 10, "MAY": None}
    fact_records = (
        records[:250] + records[200:250] + [_random_record(rng) for _ in range(200)]
    )
    load_times = [
        None,
        START,
        START + timedelta(microseconds=1),
        START + timedelta(days=1),
    ]
    return [
        record
        | {
            "id": 7 * i,
            "month_id": month_ids.get(record["month"], 3),
            "created_at": rng.choice(load_times),
        }
        for i, record in enumerate(fact_records)
    ]


def _generate_csv_file(
    rng: random.Random, n_records: int, quoting: int = csv.QUOTE_MINIMAL
) -> list[str]:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        rng.sample([*SOURCE_FIELD_NAMES.values(), "remarks"], 11),
        quoting=quoting,
    )
    writer.writeheader()
    for _ in range(n_records):
        row = _to_message_payload(_random_record(rng)) | {
            "remarks": 'said "slow", twice'
        }
        writer.writerow(
            row
            | {
                name: rng.choice(["", "NA", "null"])
                for name in row
                if row[name] is None
            }
        )
    return buffer.getvalue().splitlines()


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    header = ",".join(SOURCE_FIELD_NAMES.values())
    invalid_numbers = ("1d", "inf", " ", '"1,5"', "1e")
    files = {
        "large.csv": _generate_csv_file(rng, 200),
        "Quoted 100%+.csv": _generate_csv_file(rng, 30, csv.QUOTE_ALL),
        "007": [
            "\ufeff" + header,
            "",
            "S9,Tug",
            ",,,,,,,,,",
            "S9, Tug ,A-B,May, +1.5e2 ,Null,.5,5.,NA ,-0",
            "",
        ],
        "header only.csv": [header],
        "lower case.csv": [header.lower(), "S1,Tug,A-B,May,x,HFO,1,1,Calm,1,extra"],
        "long line.csv": [
            header,
            "S1,Tug,A-B,May,x,HFO,1,1,Calm,1,",
            "S1,Tug,A-B,May,1,HFO,1,1,Calm,1",
        ],
        "numbers.csv": [
            header,
            header,
            *[f"S1,Tug,A-B,May,1,HFO,{number},x" for number in invalid_numbers],
        ],
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    edge_cases = [
        None,
        None,
        "",
        "42",
        "null",
        "[{}]",
        "{}",
        " {} ",
        "{} x",
        "{}}",
        "{},{}",
    ]
    edge_cases += ["{'month':'May'}", '{"month":"Ma']
    edge_cases += [
        '{"distance":"12"}',
        '{"distance":"NaN"}',
        '{"distance":""}',
        '{"distance":true}',
        '{"distance":[1]}',
    ]
    edge_cases += [
        '{"distance":12,"co2_emissions":"ignored","sender":{"distance":"nm"}}'
    ]
    payloads = edge_cases * 2 + [
        json.dumps(_to_message_payload(_random_record(rng))) for _ in range(80)
    ]
    messages = [
        {
            "report_id": rng.randint(1, 40),
            "sent_at": START + timedelta(days=25 * rng.randint(0, 3)),
            "payload": payload,
        }
        for payload in payloads
    ]
    deliveries = messages + rng.choices(messages, k=30) + [messages[-1]] * 70
    rng.shuffle(deliveries)
    delays = [0, 3600, 3600.000001, 5000, 10**7]
    return [
        message
        | {
            "delivery_id": 3 * i,
            "received_at": message["sent_at"] + timedelta(seconds=rng.choice(delays)),
        }
        for i, message in enumerate(deliveries)
    ]


def _generate_passages(rng: random.Random) -> list[dict]:
    passages = []
    for passage_id in range(150):
        sailed_at = START + timedelta(
            hours=rng.randint(0, 40), days=rng.choice([0, 0, 0, -400, 200])
        )
        duration_hours = rng.choice([None, -1, 0, 1, 5, 30, 10**4])
        passages.append(
            _random_record(rng)
            | {
                "passage_id": passage_id,
                "sailed_at": sailed_at,
                "arrived_at": (
                    None
                    if duration_hours is None
                    else sailed_at + timedelta(hours=duration_hours)
                ),
                "cargo_tonnes": _random_number(rng, rng.choice([0.0, 0.0, 900.0])),
                "deadweight_tonnes": _random_number(rng, 1000.0),
            }
        )
    return passages + rng.choices(passages, k=20)


def _generate_position_reports(rng: random.Random) -> list[dict]:
    return [
        {
            "ship_id": rng.choice(["POOL", "POOL", "S1", "S2", ""]),
            "reported_at": START + timedelta(minutes=30 * rng.randint(0, 120)),
            "latitude": rng.choice(
                [rng.uniform(-5, 5)] * 12 + [90.0, -90.0, 91.0, None, nan]
            ),
            "longitude": rng.choice(
                [rng.uniform(178, 180), rng.uniform(-180, -178)] * 6
                + [180.0, 181.0, None]
            ),
            "received_at": START + timedelta(days=rng.randint(0, 5)),
        }
        for _ in range(500)
    ]
