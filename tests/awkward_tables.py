"""Small synthetic test tables covering missing values, duplicates, ties and boundary values."""

import math
import random
from datetime import datetime, timedelta

from holdfast.functions.risk import RETENTION_TACTICS
from holdfast.schemas import CATEGORICAL_COLUMNS, CUSTOMER_RECORD_SCHEMA, MEASURE_SCHEMA
from tests.support import parse_timestamp

SKEWED_CUSTOMER_ID = "C007"

_CUSTOMER_IDS = [f"C{number:03d}" for number in range(60)] + [
    "",
    " C001",
    "c001",
    "Ç",
    "～",
    "😀",
]
_UNMATCHED_IDS = [None, "erased", "é" * 50, "x" * 51]
_TEXTS = [
    None,
    "",
    " ",
    "none",
    "Monthly",
    "annual",
    "a,b",
    'say "hi"',
    "it's",
    "～",
    "😀",
]
_SCORES = [None, math.nan, 0.0, 0.2, 0.2, 0.2, 0.3, 0.6, 1.0, math.nextafter(0.3, 1)]
_LABELS = [None, "low engagement", "é" * 50, *RETENTION_TACTICS]
_BOUNDARY_TIMESTAMPS = [
    "2023-08-01",
    "2023-08-31",
    "2023-09-01",
    "2023-10-24",
    "2023-11-05 01:30",
    "2023-11-17",
    "2023-11-30",
    "2023-12-01",
    "2024-01-01",
    "2024-01-16",
    "2024-02-01",
    "2024-02-08",
    "2024-02-15",
    "2024-02-16",
]
_VALID_NUMBERS = ["", "NA", '"N/A"', "NULL", "NaN", "3.0", "-0", "007", '"12"', "0"]
_INVALID_NUMBERS = [
    "2.5",
    "1e3",
    "+4",
    " 5",
    "5.",
    ".5",
    "nan",
    '"1,2"',
    "٣",
    "9" * 19,
    "9" * 400,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)

    def random_timestamp() -> datetime | None:
        if rng.random() < 0.05:
            return None
        if rng.random() < 0.5:
            return parse_timestamp(rng.choice(_BOUNDARY_TIMESTAMPS)) + timedelta(
                microseconds=rng.choice([-1, 0, 0, 1])
            )
        return parse_timestamp("2023-07-01") + timedelta(hours=rng.randrange(232 * 24))

    def random_event_and_load_times() -> tuple[datetime | None, datetime]:
        created_at = random_timestamp()
        delay = timedelta(
            days=rng.choice([0, 0, 1, 7, 7, 25]), microseconds=rng.choice([0, 1])
        )
        return created_at, (created_at or parse_timestamp("2024-02-10")) + delay

    def random_customer_id() -> str | None:
        return (
            SKEWED_CUSTOMER_ID
            if rng.random() < 1 / 3
            else rng.choice(_CUSTOMER_IDS + _UNMATCHED_IDS)
        )

    def random_amount() -> float | None:
        return rng.choice(
            [None, math.nan, 0.0, 1.01] + [rng.randint(-999, 99_999) / 100] * 6
        )

    def random_score() -> float | None:
        return rng.choice(_SCORES + [rng.random()] * 6)

    def random_categories() -> dict:
        return {
            column: rng.choice(_TEXTS + ["monthly"] * 6)
            for column in CATEGORICAL_COLUMNS
        }

    def random_measure(dtype: str) -> float | None:
        int_value = rng.choice([0, 0, 1, 2, 3, 5, 6, 8, 24, 25, 30, 31])
        non_null_value = (
            int_value
            if dtype == "bigint"
            else rng.choice([int_value, int_value + 0.25, math.nan])
        )
        return rng.choice([None] + [non_null_value] * 7)

    def with_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 8)

    def random_segment_assignment() -> tuple:
        run_timestamp = rng.choice(
            [
                None,
                parse_timestamp("2024-01-01"),
                parse_timestamp("2024-02-05"),
                parse_timestamp("2024-02-15"),
            ]
        )
        return (
            rng.randrange(5),
            rng.choice(_LABELS),
            rng.choice([None, "Call", "Write"]),
            run_timestamp,
        )

    def random_feed_row(feed_id: int) -> tuple:
        segment_id, label, tactic, run_timestamp = random_segment_assignment()
        probability = rng.choice([random_score()] * 8 + [-0.1, 1.5])
        label = rng.choice([label] * 9 + ["y" * 51])
        return (
            feed_id,
            random_customer_id(),
            probability,
            segment_id,
            label,
            tactic,
            run_timestamp,
        )

    return {
        "customers": [
            {
                "customer_id": customer_id,
                "created_at": rng.choice(
                    [
                        random_timestamp(),
                        parse_timestamp("2021-01-31"),
                        parse_timestamp("2023-03-01"),
                    ]
                ),
                "churned_at": rng.choice([None, random_timestamp()]),
                **random_categories(),
            }
            for customer_id in _CUSTOMER_IDS
        ],
        "billing": with_duplicates(
            [
                (customer_id, random_amount(), random_amount(), 3)
                for customer_id in [*_CUSTOMER_IDS[5:], "erased"]
            ]
        ),
        "support_tickets": with_duplicates(
            [
                (
                    i % 300,
                    random_customer_id(),
                    rng.choice([None, True, False]),
                    random_timestamp(),
                )
                for i in range(350)
            ]
        ),
        "login_sessions": with_duplicates(
            [
                (
                    rng.randrange(150),
                    random_customer_id(),
                    random_amount(),
                    *random_event_and_load_times(),
                )
                for _ in range(700)
            ]
        ),
        "customer_transactions": with_duplicates(
            [
                (
                    rng.randrange(200),
                    random_customer_id(),
                    random_amount(),
                    *random_event_and_load_times(),
                )
                for _ in range(300)
            ]
        ),
        "nps_responses": with_duplicates(
            [
                (random_customer_id(), random_measure("double"), random_timestamp())
                for _ in range(120)
            ]
        ),
        "churn_predictions": [
            (customer_id, random_score())
            for customer_id in [*_CUSTOMER_IDS[3:], "erased"]
        ],
        "customer_segments": [
            (customer_id, *random_segment_assignment())
            for customer_id in [*_CUSTOMER_IDS[8:], "erased", "x" * 51]
        ],
        "scoring_feed": [
            random_feed_row(feed_id) for feed_id in rng.sample(range(999), 300)
        ],
        "customer_records": [
            {
                "customer_id": customer_id,
                "churned": rng.choice([None, 0, 0, 0, 1, 1]),
                **{
                    column: random_measure(dtype)
                    for column, dtype in MEASURE_SCHEMA.items()
                },
                **random_categories(),
            }
            for customer_id in _CUSTOMER_IDS
        ],
        "customer_file_lines": _generate_csv_lines(rng),
    }


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    """Generate the lines of CSV files with shuffled headers and some deliberately malformed rows."""

    def random_field(column: str) -> str:
        if CUSTOMER_RECORD_SCHEMA.get(column, "string") != "string":
            return rng.choice(
                _INVALID_NUMBERS if rng.random() < 0.03 else _VALID_NUMBERS
            )
        text = (
            rng.choice(
                [*_CUSTOMER_IDS[:20], "NA"] if column == "customer_id" else _TEXTS
            )
            or ""
        )
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = []
    for file_index, omitted_columns in enumerate(
        [
            [],
            ["support_escalations"],
            ["avg_session_duration_mins"],
            ["customer_id"],
            [],
        ]
    ):
        header = [
            name for name in CUSTOMER_RECORD_SCHEMA if name not in omitted_columns
        ]
        header += ["notes", "tenure_months", "Region"]
        rng.shuffle(header)
        file_lines = [",".join(rng.choice([name, f'"{name}"']) for name in header)]
        for _ in range(60):
            line = ",".join(map(random_field, header))
            malformed_lines = [
                "",
                " ",
                line + ",",
                line + '"',
                '"' + line,
                'a"b' + line,
                line[5:],
            ]
            file_lines.append(
                line if rng.random() < 0.8 else rng.choice(malformed_lines)
            )
        numbered_lines = [
            (f"file {file_index}.csv", i, text)
            for i, text in enumerate(file_lines, start=1)
        ]
        lines += numbered_lines[1:] if file_index == 4 else numbered_lines
    return lines
