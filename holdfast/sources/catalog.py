"""Register stable catalog tables for a store's datasets, whose paths change with every run."""

from pyspark.sql.types import StructType

from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.store import READ_OPTIONS, Store


def list_plain_datasets(store: Store) -> list[str]:
    """List datasets that any tool can read directly: one Parquet, CSV or JSON directory each."""
    return [
        name
        for name, dataset in sorted(store.current().datasets.items())
        if dataset.file_format
        and len(dataset.parts) == 1
        and not KeyedTable.named(store, name)
    ]


def register(store: Store, name: str, database: str) -> None:
    """Point an external table at a plain dataset's current location without modifying any files.

    The table comment identifies the owning store. A table this store does not own is never altered.
    """
    spark, dataset = store.spark, store.dataset(name)
    table = f"{database}.`{name}`"
    comment = f"Published in {store.files.root_uri()}"
    location = store.files.qualified(*dataset.parts.values())
    if not spark.catalog.tableExists(table):
        schema = StructType.fromJson(dataset.schema)
        options = READ_OPTIONS.get(dataset.file_format, {})
        spark.catalog.createTable(
            table, location, dataset.file_format, schema, comment, **options
        )
    elif spark.catalog.getTable(table).description != comment:
        raise ValueError(f"{table} exists, and does not belong to {store.path}")
    elif spark.table(table).dtypes != store.read(name).dtypes:
        raise ValueError(
            f"The columns of {name} have changed; drop {table} and register again"
        )
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=location)
