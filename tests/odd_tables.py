"""Generate small synthetic test tables that cover edge cases, including corrupted text.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values for every
time limit are common. The data is heavily skewed towards one athlete and one contest. Each table
is shuffled across several files, so a stream reading one file per batch gets out-of-order input.
"""

import json
import random
from datetime import date, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from enrichlake import schemas
from tests.support import parse_utc

N_FILES = 3

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
EDITION_COLUMNS = {"edition_id": "bigint", "host_noc": "string", "start_date": "date"}

ATHLETES = [1] * 12 + list(range(2, 26)) + [-4, 0, 2**53 + 1, 2**53 + 2]
UNREGISTERED = [90, 91]
CONTESTS = [5] * 10 + list(range(6, 26)) + [-1, 2**40]
SPORTS = ["Judo"] * 6 + [
    "Épée",
    "Canoe, Sprint",
    " JUDO ",
    "ÉPÉE",
    "Judo\t",
    "",
    " ",
    None,
]
COUNTRIES = ["QAA"] * 3 + ["QBB", "QBB", "QCC", "qaa ", "QAA ", "", None]
MEDALS = [None] * 4 + ["Gold", "Silver", "Bronze", " gold", "BRONZE", "NA", ""]
PLACES = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "=2",
    " 3 ",
    "007",
    "DNF",
    "1234567890",
    "4\t",
    "",
    None,
]
NAMES = ["Ana Bel"] * 12 + ['Cy "Do" Eff', "Gus, Jr.", "Žofia Ñu", " ana bel", None]
SEXES = ["Male", "Male", "Female", "Female", "male ", "Male\t", "", None]
NON_NUMERIC_VALUES = [None, "", "n/a", "170-175", "74,1"]
HEIGHTS = ["170", "175.5", "180", " 174 ", "1.9e2", "+166", "100", "250"] * 4 + [
    "1.8",
    "0",
    "NaN",
]
WEIGHTS = ["60", "70", "70.0", "82.5", "55", "25", "250", "91"] * 4 + [
    "-1",
    "700",
    "Infinity",
]
TIMESTAMPS = [
    parse_utc(f"{day}T00:00:00") + timedelta(minutes=minutes, microseconds=micros)
    for day in (
        "2022-01-01",
        "2023-01-01",
        "2024-01-01",
        "2024-01-02",
        "2024-12-31",
        "2025-01-01",
    )
    for minutes, micros in ((0, 0), (0, 0), (0, -1), (10, 0), (20, 1))
]
EDITIONS = [
    {"edition_id": 1, "host_noc": "QAA", "start_date": date(2022, 2, 3)},
    {"edition_id": 2, "host_noc": " qbb", "start_date": date(2023, 2, 3)},
    {"edition_id": 3, "host_noc": None, "start_date": date(2023, 2, 3)},
    {"edition_id": 4, "host_noc": "QCC", "start_date": date(2021, 7, 14)},
    {"edition_id": 5, "host_noc": "QCC", "start_date": None},
]


def write_tables(output_dir: Path, seed: int, size: int = 400) -> str:
    """Write all tables (``size`` results and messages, plus duplicates) and return the directory."""
    generator = _DataGenerator(seed)
    tables = {
        schemas.RESULTS: (
            schemas.RESULT_COLUMNS,
            generator.with_repeats(generator.result, size),
        ),
        schemas.BIOS: (
            schemas.BIO_COLUMNS,
            generator.with_repeats(generator.bio, size // 8),
        ),
        schemas.BIO_CHANGES: (
            schemas.BIO_CHANGE_COLUMNS,
            generator.with_repeats(generator.change, size // 3),
        ),
        schemas.EDITIONS: (EDITION_COLUMNS, EDITIONS[:size]),
        schemas.RESULT_MESSAGES: (
            schemas.MESSAGE_COLUMNS,
            generator.topic(generator.result_fields, size),
        ),
        schemas.STATS_MESSAGES: (
            schemas.MESSAGE_COLUMNS,
            generator.topic(generator.stats_fields, size),
        ),
        "landing_results": (LINE_COLUMNS, generator.archive(generator.result, size)),
        "landing_bio": (LINE_COLUMNS, generator.archive(generator.bio, size // 4)),
    }
    for name, (columns, rows) in tables.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        shuffled = generator.sample(rows, len(rows))
        path = output_dir / f"{name}.parquet"
        path.mkdir()
        for part in range(N_FILES):
            arrow_table = pa.Table.from_pylist(shuffled[part::N_FILES], schema)
            pq.write_table(arrow_table, path / f"part-{part}.parquet")
    return str(output_dir)


class _DataGenerator(random.Random):
    def with_repeats(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.sample(rows, count // 5)

    def result(self) -> dict:
        return {
            "result_id": self.choice(CONTESTS),
            "athlete_id": self.choice(ATHLETES + UNREGISTERED * 3 + [None]),
            "athlete_name": self.choice(NAMES),
            "edition_id": self.choice([1, 2, 3, 4, 5, 0, None]),
            "sport": self.choice(SPORTS),
            "event_name": self.choice(["Open, Men", None]),
            "country_noc": self.choice(COUNTRIES),
            "place": self.choice(PLACES),
            "medal": self.choice(MEDALS),
            "is_team": self.choice([False] * 6 + [True, None]),
            "held_at": self.choice([*TIMESTAMPS, None]),
        }

    def bio(self) -> dict:
        return {
            "athlete_id": self.choice(ATHLETES),
            "full_name": self.choice(NAMES),
            "sex": self.choice(SEXES),
            "born": self.choice(["1994-03-07", "2001-12-31", None]),
            "height": self.choice(HEIGHTS + NON_NUMERIC_VALUES),
            "weight": self.choice(WEIGHTS + NON_NUMERIC_VALUES),
            "country_noc": self.choice(COUNTRIES),
            "description": self.choice([None] * 20 + ['Said "no", twice. ' * 4000]),
        }

    def change(self) -> dict:
        change_kind = self.choice(
            ["update", "update", "insert", "insert", "delete", "Delete "]
        )
        values = self.choice(
            [
                ("Male", "180", "80", "QAA"),
                ("Female", "170", "60", None),
                (None, None, None, None),
            ]
        )
        return {
            "change_id": self.getrandbits(40),
            "athlete_id": self.choice(ATHLETES[:20] + UNREGISTERED * 2),
            "change_kind": change_kind,
            "changed_at": self.choice(TIMESTAMPS),
            **(
                {}
                if change_kind == "delete"
                else dict(zip(schemas.BIO_VALUE_COLUMNS, values, strict=True))
            ),
        }

    def result_fields(self) -> dict:
        fields = self.result()
        fields["timestamp"] = self._time_text(fields.pop("held_at"))
        if self.random() < 0.06:
            fields["athlete_id"] = self.choice(["7", 7.5, 2**64, [7]])
        if self.random() < 0.03:
            fields["Result_ID"] = fields.pop("result_id")
        return fields

    def stats_fields(self) -> dict:
        return {
            "sport": self.choice(["Judo", "Judo", "Judo", "Épée", None]),
            "medal": self.choice([None, None, "Gold", ""]),
            "sex": "Male",
            self.choice(["country_noc"] * 9 + ["noc_country"]): "QAA",
            "avg_height": self.choice([170.0] * 6 + [171.25, 170, "170.0", None]),
            "avg_weight": self.choice([70.5] * 9 + [None]),
            "timestamp": self._time_text(self.choice([*TIMESTAMPS, None])),
        }

    def topic(self, make_fields, count: int) -> list[dict]:
        offsets = sorted(
            self.sample(range(2**33, 2**33 + 2 * count), count + count // 5)
        )
        return [
            {
                "msg_partition": self.choice([0, 0, 0, 1]),
                "msg_offset": offset,
                "msg_key": self.choice(["5", "5", "6", "6 ", "", None]),
                "msg_value": self._json_text(fields),
                "msg_time": self.choice(TIMESTAMPS[5:]),
            }
            for offset, fields in zip(
                offsets, self.with_repeats(make_fields, count), strict=True
            )
        ]

    def archive(self, make_row, count: int) -> list[dict]:
        csv_lines = [self._csv_text(row) for row in self.with_repeats(make_row, count)]
        file_names = ["a.csv", "b c=é.csv", "_d/e.csv"][:count]
        return [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for index, name in enumerate(file_names)
            for line_no, text in enumerate(
                [",".join(make_row()), *csv_lines[index :: len(file_names)]], 1
            )
        ]

    def _time_text(self, timestamp) -> str | None:
        if timestamp is None:
            return self.choice([None, "03.02.2024 10:00", "2024-02-03T10:00:00"])
        tz = timezone(timedelta(hours=self.choice([0, 0, 2, -11])))
        return timestamp.astimezone(tz).isoformat().replace("+00:00", "Z")

    def _json_text(self, fields: dict) -> str | None:
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        text = json.dumps(non_null_fields, ensure_ascii=self.random() < 0.2)
        if self.random() < 0.08:
            return self.choice(
                [None, "", " ", "[]", "ping", text[:-9], f"[{text}]", f"{text} x"]
            )
        return json.dumps(text, ensure_ascii=False) if self.random() < 0.2 else text

    def _csv_text(self, row: dict) -> str:
        fields = [_csv_field(value) for value in row.values()]
        if self.random() < 0.15:
            fields = self.choice(
                [
                    [],
                    fields[:3],
                    [*fields, "x"],
                    ["", *fields[1:]],
                    ["pending", *fields[1:]],
                ]
            )
        return ",".join(fields)


def _csv_field(value) -> str:
    if value is None:
        return ""
    text = (
        value.isoformat().replace("+00:00", "Z")
        if hasattr(value, "isoformat")
        else str(value)
    )
    return '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
