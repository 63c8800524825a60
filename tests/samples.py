"""Small test inputs. All sensors, readings and malformed strings here are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.sources.tables import TABLE_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
# DST starts the next day in New York, the test session time zone: clocks skip from 02:00 to 03:00.
START = datetime(2024, 3, 9)

SENSORS = ["busy"] * 6 + ["a", "A", " a", "", "17", "Ａ", "\U0001f321", "b", "c", None]
METRICS = ["Temperature (C)", "Vibration (Hz)"] * 4 + [
    "Pressure (hPa)",
    "temperature",
    "Vibration (Hz) (axis X)",
    'Pressure (psi, 2" line)',
    "Humidité (%)",
    "",
    None,
]
BAD_TIMES = [
    "2024-02-30 08:15:00",
    "2024-03-09",
    "2024-03-09 24:00:00",
    "2024-03-09 01:00:00Z",
    " 2024-03-09 01:00:00",
]
BAD_NUMBERS = ["NaN", "Infinity", "1e999", " 1", "1d", "0x10", "1.2.3", "ERR"]
BAD_PAYLOADS = [None, "", "null", "17", "ping", '[{"sensor_id": "a"}]']
BAD_PAYLOADS += [
    '{"sensor_id": "a"',
    '{"a": 1} x',
    "{}{}",
    "{'a': 1}",
    '{"a": 1}, {"b": 2}]',
    '{"a": 1},null]',
]
FILE_STEMS = ["1", "2", "3", "a b", "50%", "%41+", "x[1]*", "../up", "温度", "a:b=c"]
LONG_NAME = "温度" * 20 + ".csv"


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table, padding rows shorter than the schema with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def payload(
    sensor_id: object,
    value: object,
    time: object,
    metric: object = "Vibration (Hz)",
    **extra,
) -> str:
    timestamp = str(time) if isinstance(time, datetime) else time
    return json.dumps(
        dict(
            sensor_id=sensor_id,
            metric_name=metric,
            metric_value=value,
            ingestion_timestamp=timestamp,
            **extra,
        )
    )


def messages(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        [(0, offset, at(offset), None, body) for offset, body in enumerate(payloads)],
        schemas.MESSAGE,
    )


def series(
    sensor_id: str, values: Iterable[float | None], start: float = 0, metric: str = "m"
) -> list[tuple]:
    """Return readings for one sensor and metric at one-minute intervals."""
    return [
        (sensor_id, metric, value, at(start + minute))
        for minute, value in enumerate(values)
    ]


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        parquet.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class EdgeCaseRowGenerator:
    """Generate random rows with frequent ties, boundary values, nulls, duplicates and malformed data."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "sensor_messages": self.messages(1200),
            "staged_readings": self.staged(2000),
            "wide_readings": self.wide(300),
            "batch_files": self.deliveries("sensor_batch_", self.wide_line),
            "stage_files": self.deliveries("_readings_", self.long_line),
            "sensor_master": self.master(),
            "sensor_history": self.history(300),
        }

    def rarely(
        self, default: object, *edge_cases: object, chance: float = 0.05
    ) -> object:
        return self.pick(edge_cases) if self.random.random() < chance else default

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def time(self) -> datetime:
        """Return a whole-minute timestamp, often near midnight or the DST gap, with occasional sub-second jitter."""
        minutes = self.pick([600, 1380, 1500, 2820]) + self.random.randrange(
            0, 150, self.pick([1, 5, 30])
        )
        return at(minutes) + timedelta(
            microseconds=self.rarely(0, -1, 1, 250_000, chance=0.1)
        )

    def device_time(self) -> datetime | None:
        return self.rarely(
            self.time(),
            None,
            datetime(2000, 1, 1),
            datetime(1969, 12, 31, 23, 58),
            chance=0.01,
        )

    def value(self) -> float:
        return self.rarely(
            round(self.random.gauss(82, 9), 2),
            5.0,
            75.0,
            80.0,
            90.0,
            0.0,
            -999.0,
            chance=0.15,
        )

    def measure(self) -> float | None:
        return self.rarely(self.value(), None, NAN, INFINITY, -INFINITY, chance=0.1)

    def messages(self, count: int) -> list[tuple]:
        rows = []
        for offset in self.random.sample(range(2 * count), count):
            event_time = self.device_time()
            json_payload = payload(
                self.rarely(
                    self.pick(SENSORS),
                    17,
                    True,
                    f"rare{offset}",
                    f"rare{offset}",
                    chance=0.12,
                ),
                self.rarely(
                    self.value(),
                    None,
                    "9.1e1",
                    "-.5",
                    91,
                    "",
                    [1],
                    False,
                    *BAD_NUMBERS,
                    chance=0.1,
                ),
                self.rarely(
                    event_time, event_time and event_time.isoformat(), "", 5, *BAD_TIMES
                ),
                self.rarely(self.pick(METRICS), "two (a)\nlines (b)"),
                status=self.pick(
                    ["OK", "WARNING", "CRITICAL", " ok ", "\tOK", "", None, 3]
                ),
                **self.rarely(
                    {}, {"STATUS": "OK"}, {"relay": {"sensor_id": "r"}}, {"a.b": [1.5]}
                ),
            )
            default_create_time = max(event_time or START, START) + timedelta(
                minutes=self.pick([0, 1, 90])
            )
            create_time = self.rarely(default_create_time, self.time(), chance=0.2)
            partition = self.pick([0, 0, 1, 7])
            body = self.rarely(
                json_payload, "{}", json_payload.replace(", ", ",\r\n"), *BAD_PAYLOADS
            )
            rows.append(
                (
                    partition,
                    offset + (2**32 - count) * partition,
                    create_time,
                    self.pick(SENSORS),
                    body,
                )
            )
        return self.with_repeats(rows)

    def staged(self, count: int) -> list[tuple]:
        rows = [
            (self.pick(SENSORS), self.pick(METRICS), self.measure(), self.device_time())
            for _ in range(count)
        ]
        rows += series(
            "flat", [self.rarely(0.1, 95.0, None) for _ in range(150)], start=1400
        )
        rows += [
            (
                f"rare{self.random.randrange(30)}",
                "m",
                self.pick([1.0, 99.0, NAN, None]),
                self.time(),
            )
            for _ in range(150)
        ]
        return self.with_repeats(
            [(*row, None, at(self.pick([0, 1439, 1440, 4400, 5800]))) for row in rows]
        )

    def wide(self, count: int) -> list[tuple]:
        file_names = [f"sensor_batch_{stem}.parquet" for stem in FILE_STEMS] + [
            "_hidden.parquet",
            "other.PARQUET",
        ]
        measurements = (
            (self.pick(SENSORS), self.measure(), self.measure(), self.measure())
            for _ in range(count)
        )
        rows = [
            (*row, self.rarely(str(self.time()), None, *BAD_TIMES))
            for row in measurements
        ]
        rows += [("steady", 0.1, float(step), self.value(), None) for step in range(4)]
        rows.append(("broken", None, 1.0, 2.0, None))
        return self.with_repeats(
            [
                (*row, at(self.pick([1570, 1630, 1630])), self.pick(file_names))
                for row in rows
            ]
        )

    def wide_line(self) -> str:
        return ",".join(
            map(
                self.field,
                [
                    self.pick(SENSORS),
                    self.value(),
                    self.value(),
                    self.value(),
                    self.time(),
                ],
            )
        )

    def long_line(self) -> str:
        return ",".join(
            map(
                self.field,
                [self.pick(SENSORS), self.pick(METRICS), self.value(), self.time()],
            )
        )

    def field(self, value: object) -> str:
        text = str(self.rarely(value, "") or "")
        quoted = '"' + text.replace('"', '""') + '"'
        valid_field = quoted if "," in text else self.rarely(text, quoted, chance=0.2)
        return self.rarely(
            valid_field,
            '"open',
            'in"side',
            '"a"b',
            "1,5",
            *BAD_NUMBERS,
            *BAD_TIMES,
            chance=0.02,
        )

    def deliveries(self, prefix: str, make_line) -> list[tuple]:
        file_names = [f"{prefix}{stem}.csv" for stem in FILE_STEMS] + [
            f"{prefix}1.CSV",
            f"{prefix}1.csv.gz",
            ".",
            "",
        ]
        rows = []
        for i in range(30):
            lines = [self.rarely("header", "﻿header", "", chance=0.2)]
            lines += [
                self.rarely(make_line(), "", "", " ")
                for _ in range(self.random.randrange(12))
            ]
            content = self.pick(["\n", "\r\n"]).join(lines + self.pick([[], [""]]))
            arrival_time = datetime(2024, 2, 28) + timedelta(
                hours=24 * (i % 18), seconds=i // 18
            )
            rows.append((self.pick(file_names), arrival_time, self.rarely(content, "")))
        return self.with_repeats(rows)

    def master(self) -> list[tuple]:
        sensor_ids = [
            "busy",
            "a",
            "",
            "Ａ",
            "\U0001f321",
            *(f"rare{i}" for i in range(20, 40)),
        ]
        return [
            (
                sensor_id,
                self.pick(METRICS),
                self.rarely(self.value(), None, NAN, chance=0.3),
                self.rarely(at(1500), at(600), None, chance=0.4),
            )
            for sensor_id in sensor_ids
        ]

    def history(self, count: int) -> list[tuple]:
        rows = []
        for _ in range(count):
            sensor_id = self.rarely(
                self.pick(SENSORS), f"rare{self.random.randrange(40)}", chance=0.3
            )
            value = self.pick([self.value(), 1.0, 99.0, NAN, None])
            start = self.time()
            end = self.rarely(
                start + timedelta(minutes=self.pick([0, 1, 5, 30])),
                None,
                self.time(),
                chance=0.4,
            )
            rows.append(
                (sensor_id, self.pick(METRICS), value, self.device_time(), start, end)
            )
        return self.with_repeats(rows)
