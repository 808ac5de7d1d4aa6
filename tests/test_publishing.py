"""Tests that publishing scores and segments customers once and matches the standalone jobs."""

import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from holdfast.models.churn import ChurnModel
from holdfast.plans import dashboard, modelling
from holdfast.queries.modelling import dashboard_publish
from holdfast.schemas import CUSTOMER_RECORD_SCHEMA
from tests.planted_tables import generate_customer_records
from tests.support import create_arrow_table, read_csv_records


def spy_on(target, name: str):
    return patch.object(target, name, autospec=True, side_effect=getattr(target, name))


def published(output_dir: Path) -> dict:
    tables = {path.name: read_csv_records(path) for path in output_dir.glob("*.csv")}
    return tables | {"summary": (output_dir / "retention_lift.json").read_text()}


def test_publish_scores_once_and_matches_standalone_jobs(spark, model_path, tmp_path):
    # Synthetic customers, plus duplicate and null IDs, null labels and a row with only an ID.
    records = generate_customer_records(200)
    edge_cases = [
        row | overrides for row in records[:20] for overrides in ({}, {"churned": None})
    ]
    edge_cases += [records[0] | {"customer_id": None}, {"customer_id": "blank"}]
    extract_path = f"{tmp_path}/extract.parquet"
    pq.write_table(
        create_arrow_table(records + edge_cases, CUSTOMER_RECORD_SCHEMA), extract_path
    )
    standalone_dir, combined_dir = (
        shutil.copytree(model_path, tmp_path / name) for name in ("apart", "both")
    )

    modelling.measure_lift(spark, extract_path, str(standalone_dir), 0.3)
    dashboard.export_dashboards(
        spark, extract_path, str(standalone_dir), str(standalone_dir), 0.3
    )
    with spy_on(ChurnModel, "score") as score_spy:
        dashboard.publish_dashboards(
            spark, extract_path, str(combined_dir), str(combined_dir), 0.3
        )

    assert len(published(combined_dir)) == 10 and published(combined_dir) == published(
        standalone_dir
    )
    assert score_spy.call_count == 1


def test_changing_budget_reuses_scores_and_segments(spark, awkward_source):
    with spy_on(ChurnModel, "score") as score_spy, spy_on(
        dashboard, "fit_segments"
    ) as segment_spy:
        files = (
            dashboard_publish(spark, awkward_source)
            .filter("file_name LIKE '06%'")
            .collect()
        )
    n_customers = pq.read_metadata(
        f"{awkward_source}/customer_records.parquet"
    ).num_rows
    assert {row.run_no: row.n_rows for row in files} == {
        1: n_customers // 4,
        2: n_customers // 5,
    }
    assert (score_spy.call_count, segment_spy.call_count) == (1, 1)
