"""Synthetic warehouse tables in which low-NPS customers churn, combined with the edge-case rows.

The NPS score is the only feature that predicts churn, so a model has a single signal to learn.
"""

import random
from datetime import timedelta
from pathlib import Path

from holdfast.functions.risk import RETENTION_TACTICS
from holdfast.schemas import CATEGORICAL_COLUMNS, CUSTOMER_RECORD_SCHEMA, MEASURE_SCHEMA
from tests.awkward_tables import generate_edge_case_tables
from tests.support import parse_timestamp

SIGNAL_FEATURE = "nps_score"
N_SYNTHETIC_CUSTOMERS = 1_200


def generate_customer_record(customer_id: str, rng: random.Random) -> dict:
    nps_score = rng.randrange(11)
    return {
        "customer_id": customer_id,
        **{column: rng.randrange(40) for column in MEASURE_SCHEMA},
        **{
            column: rng.choice(["monthly", "annual", "none"])
            for column in CATEGORICAL_COLUMNS
        },
        SIGNAL_FEATURE: nps_score,
        "churned": int(rng.random() < (0.9 if nps_score < 3 else 0.02)),
    }


def generate_customer_records(n_customers: int) -> list[dict]:
    rng = random.Random(0)
    return [generate_customer_record(f"CUST_{i:08d}", rng) for i in range(n_customers)]


def write_csv_extract(output_dir: str, records: list[dict]) -> None:
    """Write customer records to a new directory as a single CSV file with a header row."""
    Path(output_dir).mkdir()
    lines = [",".join(CUSTOMER_RECORD_SCHEMA), *map(_format_csv_line, records)]
    Path(output_dir, "extract.csv").write_text("\n".join(lines))


def generate_synthetic_tables(seed: int = 2) -> dict[str, list]:
    rng = random.Random(seed)
    tables = generate_edge_case_tables()

    def random_timestamp():
        return parse_timestamp("2023-10-01") + timedelta(hours=rng.randrange(195 * 24))

    tables["customer_file_lines"].append(
        ("planted.csv", 1, ",".join(CUSTOMER_RECORD_SCHEMA))
    )
    for i in range(N_SYNTHETIC_CUSTOMERS):
        customer_id = f"P{i:04d}"
        login_at = random_timestamp()
        customer = generate_customer_record(customer_id, rng)
        new_customer = generate_customer_record(f"N{i:04d}", rng)
        churned_at = random_timestamp() if customer["churned"] else None
        row_by_table = {
            "customer_records": customer,
            "customers": {
                **customer,
                "created_at": parse_timestamp("2022-06-01"),
                "churned_at": churned_at,
            },
            "nps_responses": (
                customer_id,
                customer[SIGNAL_FEATURE],
                parse_timestamp("2023-07-01"),
            ),
            "login_sessions": (1_000 + i, customer_id, 5.0, login_at, login_at),
            "customer_segments": (customer_id, i % 5, list(RETENTION_TACTICS)[i % 5]),
            "customer_file_lines": (
                "planted.csv",
                i + 2,
                _format_csv_line(new_customer),
            ),
        }
        for table, row in row_by_table.items():
            tables[table].append(row)
    return tables


def _format_csv_line(record: dict) -> str:
    return ",".join(str(record[column]) for column in CUSTOMER_RECORD_SCHEMA)
