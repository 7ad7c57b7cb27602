"""Small edge-case tables covering ties, boundaries, nulls, duplicates, a hot key and malformed values.

All texts, hashes and statistics here are synthetic test data, including the corrupted ones.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from refrain.schemas import COUNTER_COLUMNS, EVENT_FIELDS, TABLE_SCHEMAS, as_struct

MIDNIGHT = datetime(2024, 2, 28, tzinfo=UTC)

HASHES = ["hot"] * 6 + ["a", "A", "a ", "", "-1", "10", "9", "é", "e\u0301", "～", "😷"]
TEXTS = [
    "mask",
    "mask",
    "MASK up",
    "fevers",
    "_fever",
    "anti-fever",
    "𝐀mask",
    "mas\u212a",
    "vaccine\u0301",
    "",
    None,
]
BAD_TIMES = [
    None,
    "",
    "2024-02-30 00:00:00",
    "2024-02-28 24:00:00",
    "2024-02-28 23:59:60",
    "2024-02-28T00:00:00",
    "2024-02-28 00:00:00\n",
    " 2024-02-28 00:00:00",
    "2024-02-28 00:00:00.",
    "2024-02-28 00:00:00.1234567",
    "2024-02-28T01:30:00.5+01:30",
    "1709078400001",
    "0000-01-01 00:00:00",
    "２０２４-02-28 00:00:00",
]
HISTORICAL_TIMES = [
    "0001-01-02 00:00:00",
    "1582-10-10 12:00:00.5",
    "1969-12-31 23:59:59.999999",
    "1970-01-01 00:00:00",
]
LINE_PARTS = [
    *[
        "RT:",
        "RT: ",
        "aRT:",
        "𝐀RT:",
        "²RT:",
        "e\u0301RT:",
        "R#T:",
        '"',
        "\n",
        "\r",
        "\r\n",
        "\ufeff",
        "\\",
    ],
    *[
        " ",
        " ",
        " ",
        "\u00a0",
        "\u2028",
        "\x1f",
        "\x85",
        "\u200b",
        "word",
        "other",
        "😷",
    ],
    *["#tag ", "#Tag", "#b#c ", "#ΟΔΟΣ ", "#İz ", "#_1 ", "#", "#😷", "#ａ ", "#𝐚 "],
    *["http://a.example/1 ", "https://WWW.A.example:80?x ", "www.b.example#f "],
    *["http:///x ", "http ", "awww ", "HTTP://x"],
]
BAD_VALUES = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "{",
        "{'tweet_hash':'a'}",
        '{"tweet_hash":NaN}',
    ],
    *[
        '{"tweet_hash":"a",}',
        '{"tweet_hash":"a"} x',
        '{"tweet_hash":"a"}]',
        '{"tweet_hash":"a"},{}',
    ],
    *[
        '[{"tweet_hash":"a"}]',
        '{"tweet_hash":"a\tb"}',
        '{"tweet":"\\q,"tweet_hash":"a"}',
    ],
    *['{"Tweet_Hash":"a"}', '{"tweet_hash":"a","tweet_hash":null}'],
    '{"tweet_hash":"b","tweet_hash":12345678901234567,"tweet":{"x": [1, true]},"event_time":"2024-02-28 00:00:01"}',
]
EDGE_CASE_COUNTERS = [
    *[None, 12.9, -12.9, 1e3, 1e30, 2**63 - 1, 2**63],
    *["+12", " 7 ", "-0", "7\t", "1,234", "12.9", "", True, [1]],
]


def write_tables(folder: Path, files: int = 1, **tables: list[tuple]) -> str:
    """Write a data folder, distributing each table's rows round-robin across files. Omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        for index in range(files):
            write_rows(
                folder / f"{name}.parquet" / f"part-{index}.parquet",
                ddl,
                tables.get(name, [])[index::files],
            )
    return str(folder)


def write_rows(path: Path, ddl: str, rows: list[tuple]) -> None:
    """Write a single Parquet file atomically."""
    schema = to_arrow_schema(as_struct(ddl))
    temp_path = path.with_name(f".{path.name}")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        temp_path,
    )
    temp_path.rename(path)


class EdgeCaseRowGenerator:
    """Generates reproducible random rows for all tables from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        hashtag_texts = [
            " ".join(f"#t{n}" for n in range(start, start + 14)) for start in (0, 9)
        ]
        text_variants = [
            *hashtag_texts,
            hashtag_texts[0].replace("#t1 ", "t1 "),
            hashtag_texts[0].replace("#t1", "t1"),
        ]
        long_lines = [
            (900 + n, 1, self.instant(), text) for n, text in enumerate(text_variants)
        ]
        return {
            "raw_lines": self.relanded(
                [
                    (n, self.pick([1, 1, 2, 3]), self.instant(), self.line())
                    for n in range(500)
                ]
            )
            + long_lines,
            "topic_records": [self.record(n) for n in range(600)],
            "offset_commits": [
                (
                    n,
                    self.pick(["c0", "C0", "other"]),
                    self.pick([0, 1, 7]),
                    self.pick(range(1200)),
                    self.instant(),
                )
                for n in range(60)
            ],
            "message_events": [
                (n, ts := self.instant(), *self.event(ts))
                for n in self.random.sample(range(900), 900)
            ],
            "window_partials": self.relanded(
                [
                    (
                        n,
                        MIDNIGHT,
                        self.pick(HASHES),
                        self.texts(),
                        self.time_text(MIDNIGHT),
                    )
                    for n in range(60)
                ]
            ),
            "enriched_windows": self.relanded(
                [
                    (
                        n**5,
                        ts := self.instant(),
                        self.pick(HASHES),
                        self.texts(),
                        self.time_text(ts),
                        self.stats(),
                    )
                    for n in range(200)
                ]
            ),
            "stored_documents": [
                self.document(key)
                for key in [*HASHES[7:12], *(f"k{n}" for n in range(130))]
            ],
            "stat_snapshots": [
                (n, max(self.instant(), MIDNIGHT), self.pick([0, 0, 1]), self.stats())
                for n in range(80)
            ],
            "typed_records": [self.typed(n) for n in range(80)],
        }

    def instant(self) -> datetime:
        """Return a timestamp near one of three midnights, usually within a microsecond of a window boundary."""
        seconds = self.pick(
            [
                -1200,
                -620,
                -600,
                -300,
                -80,
                -60,
                -40,
                -20,
                -5,
                0,
                0,
                20,
                40,
                100,
                600,
                3600,
            ]
        )
        micros = self.pick([0, 0, 0, -1, 1, 7_500_000])
        return MIDNIGHT + timedelta(
            days=self.pick([0, 1, 2]), seconds=seconds, microseconds=micros
        )

    def time_text(self, base_ts: datetime) -> str | None:
        random_value = self.random.random()
        if random_value < 0.12:
            return self.pick(BAD_TIMES if random_value < 0.08 else HISTORICAL_TIMES)
        ts = base_ts - timedelta(
            seconds=self.pick([0, 0, 0, 0, 1, -5, 20, 60, 600, 86_400, 3 * 86_400])
        )
        text = ts.strftime("%Y-%m-%d %H:%M:%S.%f")
        return self.pick([text, text.rstrip("0").removesuffix(".")])

    def event(self, ts: datetime) -> tuple:
        if self.random.random() < 0.1:
            key_index = self.pick(range(40))
            return (
                f"k{key_index}",
                f"text {key_index + self.pick([0, 1])}",
                self.time_text(ts),
            )
        return self.pick([*HASHES, None]), self.pick(TEXTS), self.time_text(ts)

    def line(self) -> str | None:
        random_text = "".join(self.random.choices(LINE_PARTS, k=self.pick(range(7))))
        text_with_url = (
            f"story {self.pick(range(40))} http://c.example/{self.pick(range(50))}"
        )
        return self.pick(
            [random_text] * 10
            + [
                "flood",
                "flood",
                "RT: flood",
                "RT: #flood",
                text_with_url,
                text_with_url,
                None,
            ]
        )

    def record(self, record_id: int) -> tuple:
        ts = self.instant()
        value = json.dumps(
            dict(zip(EVENT_FIELDS, self.event(ts))), ensure_ascii=record_id % 2 == 0
        )
        value = BAD_VALUES[record_id] if record_id < len(BAD_VALUES) else value
        source_id = self.pick(
            [None, 1, self.pick(range(60)), self.pick(range(60)), 1000 + record_id]
        )
        return (
            record_id,
            self.pick([0, 0, 1, 2]),
            record_id * 7 % 1201,
            ts,
            source_id,
            value,
        )

    def stats(self) -> str | None:
        record = {key: self.pick(range(2**40)) for key in COUNTER_COLUMNS}
        if self.random.random() < 0.4:
            record[self.pick(list(record))] = self.pick(EDGE_CASE_COUNTERS)
        text = json.dumps({"Area": "all", **record})
        return self.pick(
            [text] * 25
            + [
                None,
                text[:-1],
                text + "}",
                f"[{text}]",
                text.replace("NewCases", "newcases"),
            ]
        )

    def texts(self) -> list | None:
        return self.pick(
            [None, [], [None], ["mask"] * 2, self.random.choices(TEXTS, k=3)]
        )

    def document(self, key: str) -> tuple:
        counters = self.pick(
            [
                [None] * 8,
                [3, 1, 1, 0, 0, 0, 1, 0],
                self.random.choices([None, -1, 5, 2**63 - 1], k=8),
            ]
        )
        return key, self.texts(), self.time_text(self.instant()), *counters

    def typed(self, record_id: int) -> tuple:
        values_by_column = [
            ["k", "K", "k ", ""],
            [-128, 127],
            [True, False],
            [-(2**15)],
            [2**31 - 1],
            [-(2**63), 2**63 - 1],
            [-0.0, float("nan"), 1.5],
            [float("inf"), 5e-324],
            ["😷", " "],
            [Decimal("9" * 38)],
            [Decimal("-" + "9" * 20 + "." + "9" * 18)],
            [MIDNIGHT, datetime(1500, 1, 1, 0, 0, 0, 1, UTC)],
            [date(2024, 2, 29), date(1, 1, 1)],
            [86_399_999_999],
            [datetime(2024, 3, 10, 2, 30, 0, 1)],
            [{"a": None, "b": None}, {"a": 1, "b": ""}],
            [
                [],
                [None, {"k": None, "v": 1}],
                [{"k": key, "v": self.pick([None, 1, 2])} for key in "b😷a～bAb"],
            ],
            [[], [None, ""]],
        ]
        return record_id, *[self.pick([None, *values]) for values in values_by_column]

    def relanded(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))
