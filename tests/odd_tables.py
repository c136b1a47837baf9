"""Generators for a small synthetic dataset of edge-case rows."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from riskloom import schema
from tests.support import utc, write_parquet

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CATEGORIES = [
    "a",
    "a",
    "A",
    " a",
    "",
    None,
    "missing",
    'x,"y"\\',
    "two\nlines",
    "ｚ",
    "🚜",
]
CHANNELS = ["web", "web", "app", "café", "café", None]
AMOUNTS = [
    0.0,
    -0.0,
    5.0,
    5.0,
    12.25,
    20.0,
    31.5,
    -40.0,
    250.0,
    9000.0,
    None,
    math.nan,
    math.inf,
]
NUMBER_TEXTS = [
    "5",
    " -7.5 ",
    "+.5",
    "3.",
    "2E+3",
    "",
    None,
    "15d",
    "1,250",
    "inf",
    "1e999",
    "\t4",
]
TIME_TEXTS = [
    "2024-12-30",
    "2024-03-10 02:15:00",
    " 2024-11-03T01:30:00.5Z ",
    "2025-01-01T05:00:00+03:00",
    "2024-10-02T20:30:00-03:30",
    "2024-02-30",
    "2024-06-01T24:00:00",
    "17/06/2024",
    "",
    None,
]


def make_request_body(**overrides) -> str:
    defaults = {
        "AccountId": "c1",
        "Amount": 10.0,
        "Value": 12,
        "ProductCategory": "a",
        "ChannelId": "web",
        "CountryCode": "901",
        "TransactionStartTime": "2025-01-02",
    }
    return json.dumps(defaults | overrides)


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    tables = {
        "payments": (_generate_payments(rng), schema.PAYMENTS_SCHEMA),
        "raw_payments": (_generate_raw_payments(rng), schema.RAW_PAYMENTS_SCHEMA),
        "export_lines": (_generate_export_lines(), schema.EXPORT_LINES_SCHEMA),
        "score_requests": (_generate_requests(rng), schema.REQUESTS_SCHEMA),
        "backtest_scores": (_generate_backtests(rng), schema.BACKTEST_SCHEMA),
        "model_runs": (_RUNS, schema.MODEL_RUNS_SCHEMA),
        "model_versions": (_VERSIONS, schema.MODEL_VERSIONS_SCHEMA),
        "model_terms": (_TERMS, schema.MODEL_TERMS_SCHEMA),
    }
    for name, (rows, table_schema) in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, table_schema)


def write_learnable_payments(folder: Path) -> None:
    """Write the edge-case payments plus 400 customers whose totals correlate with payment count."""
    rng = random.Random(11)
    rows = _generate_payments(rng)
    for n in range(400):
        inactive_days = 200 if rng.random() < 0.03 else 0
        for _ in range(rng.randint(1, 12)):
            amount = rng.randrange(40, 160) / 4
            rows.append(
                {
                    "transaction_id": f"t{len(rows)}",
                    "customer_id": f"regular{n}",
                    "product_category": rng.choice(CATEGORIES),
                    "channel_id": rng.choice(CHANNELS),
                    "amount": amount,
                    "txn_value": rng.choice([amount, amount + 1, None]),
                    "start_time": utc("2024-12-31")
                    - timedelta(inactive_days + rng.randrange(80)),
                    "default_flag": int(rng.random() < (0.8 if amount > 25 else 0.05)),
                    "loaded_at": utc("2025-01-01"),
                }
            )
    write_parquet(folder / "payments.parquet", rows, schema.PAYMENTS_SCHEMA)


def _random_customer_id(rng: random.Random) -> str | None:
    """Return a random customer ID, skewed so that one hot key gets about a third of the rows."""
    other_ids = ["C1", "c1 ", "", None, *(f"c{n}" for n in range(2, 25))]
    return "c1" if rng.random() < 1 / 3 else rng.choice(other_ids)


def _generate_payments(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(260):
        timestamp = utc("2025-01-01T02:00") - timedelta(
            hours=rng.choice([0, 2, rng.randrange(9000)])
        )
        rows.append(
            {
                "transaction_id": None if n % 29 == 0 else f"t{n // 2}",
                "subscription_id": "only",
                "account_id": _random_customer_id(rng),
                "customer_id": _random_customer_id(rng),
                "country_code": rng.choice(["901", None]),
                "product_category": rng.choice(CATEGORIES),
                "channel_id": rng.choice(CHANNELS),
                "amount": rng.choice(AMOUNTS),
                "txn_value": rng.choice([*AMOUNTS, n / 4]),
                "start_time": None if n % 17 == 0 else timestamp,
                "fraud_result": rng.choice([0, None]),
                "default_flag": rng.choice([0, 0, 1, 1, None, 2]),
                "loaded_at": utc(
                    rng.choice(["2024-11-30T23:00", "2024-12-01", "2025-01-01"])
                ),
            }
        )
    base_row = {"loaded_at": utc("2024-12-01")}
    single_payment_row = {
        "customer_id": "lone",
        "amount": 1.0,
        "start_time": utc("2024-06-01"),
        **base_row,
    }
    ids_only_row = {"account_id": "bare", "customer_id": "bare", **base_row}
    return [*rows, *rows[:10], single_payment_row, ids_only_row, base_row]


def _generate_raw_payments(rng: random.Random) -> list[dict]:
    return [
        {
            "record_id": 500 - 3 * n,
            "customer_id": _random_customer_id(rng),
            "product_category": rng.choice([*CATEGORIES, "new"]),
            "channel_id": rng.choice([*CHANNELS, "kiosk"]),
            "country_code": rng.choice(["901", "902", None]),
            "amount": rng.choice(NUMBER_TEXTS),
            "txn_value": rng.choice(NUMBER_TEXTS),
            "start_time": rng.choice(TIME_TEXTS),
        }
        for n in range(150)
    ]


def _generate_export_lines() -> list[tuple]:
    files = {
        "sound.csv": [
            "TransactionId,AccountId,CustomerId,Amount,Value,TransactionStartTime,Default,Amount",
            't1,a1,c1,5," 6 ",2024-01-05,1,99',
            't2,"a,""2""",c1,"",7,2024-03-01T01:00:00+03:00, 0,',
            "t3,,c2,n/a,8,2024-04-01,,1",
            "t4,a3,c\\2,1e2,9,,0,1",
            "",
            "t5,a1,c1",
            't6,"a1,c1,5,6,2024-01-05,1,1',
            't7,a"1,c1,5,6,2024-01-05,1,1',
        ],
        "late.csv": [
            '"TransactionStartTime",AccountId',
            "2024-02-01,a1",
            "soon,a1",
            "2024-13-01,",
        ],
        "untimed.csv": ["accountid,Amount,Big", "a1,1,1234567890123456789"],
        "headless.csv": ['Amount,"Value', "1,2"],
        "bare.csv": ["TransactionStartTime,Amount,CustomerId"],
    }
    lines = [
        (name, n, text)
        for name, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    return [*lines, ("cut.csv", 2, "1,2")]


def _generate_requests(rng: random.Random) -> list[tuple]:
    bodies = [
        make_request_body(
            AccountId=rng.choice([_random_customer_id(rng), "stranger"]),
            Amount=rng.choice([1, -2.5, " 7 ", 300, 1e6, "n/a", True]),
            ProductCategory=rng.choice([*CATEGORIES, "new"]),
            ChannelId=rng.choice(CHANNELS),
        )
        for _ in range(80)
    ]
    bodies += [
        bodies[0],
        None,
        "",
        "{}",
        "[]",
        make_request_body()[:-5],
        make_request_body(CountryCode=901),
    ]
    start = utc("2025-01-02")
    return [
        (n, start + timedelta(minutes=n * n // 9), body)
        for n, body in enumerate(bodies)
    ]


def _generate_backtests(rng: random.Random) -> list[tuple]:
    mixed_rows = [
        (
            "c",
            rng.choice([0, 1, 1, None, 2]),
            rng.choice([0.5, rng.random(), None, math.nan]),
        )
        for _ in range(120)
    ]
    runs = {
        "r1": mixed_rows,
        "r2": mixed_rows,
        "one_class": [("c", 0, 0.2), ("c", 0, 0.3)],
        "backwards": [("c", 1, 0.1), (None, 0, 0.9)],
        "unlisted": [("c", 1, 0.9), ("c", 0, -0.0), ("c", 1, 0.0)],
        "unusable": [("c", None, 0.7), ("c", 1, math.inf)],
    }
    return [(run_id, *row) for run_id, rows in runs.items() for row in rows]


_RUNS = [
    ("r1", "tied", "boosted_trees", utc("2024-01-02")),
    ("r2", "tied", "random_forest", utc("2024-01-01")),
    ("one_class", "tied", "random_forest", utc("2023-01-01")),
    ("backwards", "hopeless", "random_forest", utc("2024-01-01")),
    ("unscored", "idle", "random_forest", utc("2024-01-01")),
]
_VERSIONS = [
    (9, "old", "production", 5.0),
    (10, "r1", "production", 0.1),
    (11, "r2", "staging", -0.2),
]
_TERMS = [
    ("old", "amount_mean", "", 0.0, 0.0, 1.0, 9.0),
    ("r1", "amount_mean", "", 3.0, 20.0, 40.0, 0.5),
    ("r1", "amount_std", "", 7.0, 5.0, 0.0, -0.001),
    ("r1", "value_mean", "", 4.0, 10.0, 80.0, -0.3),
    ("r1", "product_category", "a", 0.0, 0.25, 0.5, 0.7),
    ("r1", "product_category", "", 0.0, 0.5, 0.0, -0.4),
    ("r1", "product_category", "🚜", 0.0, 0.0, 1.0, 1.5),
    ("r2", "value_sum", "", 0.0, 0.0, 100.0, 1.0),
    ("r2", "channel_id", "café", 0.0, 0.0, 1.0, 2.0),
]
