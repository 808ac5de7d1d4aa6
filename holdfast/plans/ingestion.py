"""Jobs that ingest raw customer CSV files into a typed table and derive features from it."""

import logging

from pyspark.sql import SparkSession

from holdfast.operators import customer_files
from holdfast.operators.features import derive_features, compute_high_spender_threshold
from holdfast.sources.store import Draft, Store
from holdfast.sources.text_lines import read_lines

ACCEPTED = "accepted"
REJECTED = "rejected"
PREPARED = "prepared"
CURRENT_CUSTOMERS = "current_customers"

log = logging.getLogger(__name__)


def ingest_customer_files(
    spark: SparkSession, input_path: str, output_path: str
) -> Store:
    """Publish valid lines as ``accepted`` and quarantine invalid lines as ``rejected``."""
    store = Store(spark, output_path)
    with store.update() as draft:
        ingest_into(draft, input_path)
    return store


def prepare_customer_files(
    spark: SparkSession, input_path: str, output_path: str, for_modelling: bool = True
) -> Store:
    """Ingest the files, and publish the accepted lines with their derived features as ``prepared``.

    ``for_modelling`` also publishes ``current_customers``, deduplicated to each customer's last
    line, so that the output can be used as the data path of the modelling jobs.
    """
    store = Store(spark, output_path)
    with store.update() as draft:
        ingest_into(draft, input_path)
        records = draft.read(ACCEPTED)
        spender_threshold = draft.notes["prepared_spender_limit"] = (
            compute_high_spender_threshold(records)
        )
        draft.replace(PREPARED, derive_features(records, spender_threshold))
        if for_modelling:
            draft.replace(
                CURRENT_CUSTOMERS,
                customer_files.deduplicate_customers(draft.read(PREPARED)),
            )
    log.info("Prepared %d records", store.read(PREPARED).count())
    return store


def ingest_into(draft: Draft, input_path: str) -> None:
    """Validate the files and write accepted and rejected lines to the draft in a single pass."""
    validated = customer_files.validate_lines(read_lines(draft.spark, input_path))
    draft.retire(PREPARED, CURRENT_CUSTOMERS)
    draft.route(
        validated,
        by=f"nvl2(reason, '{REJECTED}', '{ACCEPTED}')",
        columns={
            ACCEPTED: customer_files.ACCEPTED_COLUMNS,
            REJECTED: customer_files.REJECTED_COLUMNS,
        },
    )
