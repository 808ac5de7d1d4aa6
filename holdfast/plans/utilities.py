"""Utility jobs for inspecting a store and registering its tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.literals import create_small_dataframe
from holdfast.schemas import MissingInputError
from holdfast.sources import catalog
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.store import Store

log = logging.getLogger(__name__)


def read_dataset(spark: SparkSession, store_path: str, dataset: str) -> DataFrame:
    """Read the current version of a dataset published by a batch or streaming job."""
    store = Store(spark, store_path)
    keyed_table = KeyedTable.named(store, dataset)
    return keyed_table.read(store) if keyed_table else store.read(dataset)


def open_store(spark: SparkSession, store_path: str) -> Store:
    """Open a store to locate its current datasets. Other version directories may be expired."""
    store = Store(spark, store_path)
    if not store.current().number:
        raise MissingInputError(f"Nothing has been published in {store_path}")
    return store


def register_tables(spark: SparkSession, store_path: str, database: str) -> DataFrame:
    """Register a store's reports and tables under stable names in a catalog database and list them.

    Run this after each job so that dashboards pick up the latest data and jobs reading
    ``catalog:<database>`` see the updated predictions and segments. Multi-part tables have no
    single location to register, so they are skipped with a warning.
    """
    store = open_store(spark, store_path)
    table_names = catalog.list_plain_datasets(store)
    for name, dataset in store.current().datasets.items():
        if dataset.file_format and name not in table_names:
            log.warning(
                "Not registering %s, which lies in parts; read it with 'show'", name
            )
    for name in table_names:
        catalog.register(store, name, database)
    table_locations = [(name, *store.folders(name)) for name in table_names]
    return create_small_dataframe(
        spark, table_locations, {"table_name": "string", "folder": "string"}
    )
