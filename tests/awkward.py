"""Generator for a small synthetic test dataset with many edge cases.

Values are drawn from small pools, so IDs repeat and collide. Keys are skewed: one user, title and
subscription account for a third of the rows. Columns include nulls, boundary values and
near-identical strings.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from showledger.model import ENTITIES, Entity
from tests.support import make_landing_rows

_ROW_COUNTS = {
    "users": 90,
    "content": 40,
    "subscriptions": 150,
    "payments": 400,
    "viewing_logs": 900,
}
_DAYS = [
    date(2024, 11, 25) + timedelta(days=n) for n in (*range(45), *range(45, 420, 13))
]
_DAYS += [date(1969, 12, 31), date(1970, 1, 1), date(2099, 12, 31)]
_EDGE_CASE_STRINGS = [
    "basic",
    "Basic",
    "basic ",
    "",
    "Comédie",
    "\U0001f3ac",
    "Ｙ",
    'a "b", c\r\nd',
    "x\\",
]
_VALUE_POOLS = {
    "user_id": [f"u{n}" for n in range(40)]
    + ["", " ", "U1", "é", "\U0001f3ac", "Ｙ", 'q"'],
    "content_id": [f"c{n}" for n in range(25)] + ["", "C1", "\U0001f3ac", "Ｙ"],
    "subscription_id": [*range(70), -1, 2**63 - 1],
    "payment_id": [*range(300)],
    "log_id": [*range(500), -(2**63)],
    "age": [-1, 0, 4, 5, 17, 18, 25, 26, 35, 36, 50, 51, 120, 121, 150, 151],
    "release_date": [-5, 0, 1999, 2025, 10**12],
    "duration_min": [-3, 0, 1, 45, 120, 2**31 - 1],
    "watch_time_m": [-(2**31), -1, 0, 1, 7, 44, 45, 119, 2**31 - 1],
    "amount": [
        *map(
            Decimal, ["-0.01", "0.00", "0.01", "7.99", "-12.50", "9999999999999999.99"]
        )
    ],
    "payment_status": [
        "success",
        "success",
        " SUCCESS ",
        "failed",
        "Failed",
        "refunded",
        "",
    ],
    "completion_flag": ["Yes", "y", "NO", "n", " y", "true", "1", "", "Ｙ", "not yet"],
}
_HOT_KEYS = {"user_id": "u0", "content_id": "c0", "subscription_id": 0}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {f"bronze_{e.name}": _rows(rng, e, _ROW_COUNTS[e.name]) for e in ENTITIES}
    tables["gateway_payments"] = tables["bronze_payments"]
    return tables | {"landing_files": make_landing_rows(_files(rng))}


def _rows(rng: random.Random, entity: Entity, count: int) -> list[tuple]:
    def generate_value(column: str):
        if rng.random() < 0.1:
            return None
        if column in _HOT_KEYS and rng.random() < 1 / 3:
            return _HOT_KEYS[column]
        return rng.choice(
            _VALUE_POOLS.get(
                column, _DAYS if column.endswith("date") else _EDGE_CASE_STRINGS
            )
        )

    rows = [tuple(map(generate_value, entity.columns)) for _ in range(count)]
    rows += rng.choices(rows[:10], k=count // 5)
    rng.shuffle(rows)
    return rows


def _files(rng: random.Random) -> list[tuple]:
    """Generate five deliveries with changing rows and resent, empty, corrupt or missing exports."""
    delivery_dates = [date(2025, month, 1) for month in range(1, 6)]
    files = [
        ("notes.txt", "no table", date(2025, 6, 1)),
        ("Users_raw.csv", None, delivery_dates[0]),
    ]
    for entity in ENTITIES:
        population = _rows(rng, entity, 60)
        scenarios = [
            "new",
            *rng.sample(["new", "resent", "empty", "broken", "absent"], 3),
            "new",
        ]
        contents: list[str | None] = []
        for delivery_date, scenario in zip(delivery_dates, scenarios):
            if scenario != "resent":
                row_counts = {"empty": [0], "absent": []}.get(scenario, [30, 15, 1])
                contents = [
                    _render_csv(rng, entity, rng.sample(population, n))
                    for n in row_counts
                ]
            if scenario == "broken":
                contents.append(
                    rng.choice([None, "", contents[0] + '\n"open', "surprise\n1\n"])
                )
            files += [
                (entity.file_name, content, delivery_date)
                for content in reversed(contents)
            ]
    return files


def _render_csv(rng: random.Random, entity: Entity, rows: list[tuple]) -> str:
    def format_field(value) -> str:
        if value is None:
            return rng.choice(["", "NA", '"NULL"', "nan"])
        if isinstance(value, date):
            return rng.choice(
                [f"{value}", f"{value} 10:00", f"{value}T1", f"{value:%d/%m/%Y}"]
            )
        if isinstance(value, str):
            needs_quotes = any(char in value for char in ',"\n') or rng.random() < 0.2
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value
        return rng.choice(
            [f"{value}", f"{value}", f" {value} ", f"{value}e0", f'"{value}"']
        )

    column_order = rng.sample(range(len(entity.columns)), len(entity.columns))
    headers = [
        rng.choice([name, f" {name.replace('_', '  ')} "]) for name in entity.columns
    ]
    lines = [
        ",".join(headers[i] for i in column_order)
        + rng.choice(["", ",", ",Unnamed: 9"])
    ]
    for row in rows:
        lines += [
            ",".join(format_field(row[i]) for i in column_order),
            *rng.choice([[], [], [""], [" \t"]]),
        ]
    prefix = rng.choice(["", "\N{BYTE ORDER MARK}", "\n"])
    return prefix + rng.choice(["\n", "\r\n"]).join(lines)
