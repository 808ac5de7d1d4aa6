"""A versioned output directory with atomic commits across datasets.

Overwriting a directory in place loses data if the job fails midway, and is impossible while the
job is reading from it. Instead, a job writes to a new subdirectory and then commits a small
manifest that lists the current directories of every dataset::

    reports/v000002-5d1c9a30/churn_feature_base/part-*.parquet
    reports/_versions/000002.json

Readers use the latest version. Nothing is ever deleted, so in-flight queries are safe too; expiring
old directories is left to the storage retention policy. A store supports one writer at a time.
"""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.schemas import MissingInputError
from holdfast.session import map_concurrently
from holdfast.sources.files import Files

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    "csv": CSV_DIALECT | {"header": "true"},
    "json": {"ignoreNullFields": "false"},
}
# A null sentinel absent from real data lets the reader tell empty fields from quoted empty strings.
READ_OPTIONS = {
    "csv": CSV_DIALECT | {"header": "true", "multiLine": "true", "nullValue": "\uffff"},
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """A dataset's manifest entry, mapping part names to directories relative to the store."""

    parts: dict[str, str]
    file_format: str | None = None
    schema: dict | None = None


@dataclass
class Version:
    """A snapshot of a store's datasets, with job progress metadata in ``notes``."""

    number: int = 0
    datasets: dict[str, Dataset] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class _VersionReader(ABC):
    """Read access to one version's datasets."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @abstractmethod
    def current(self) -> Version: ...

    def __contains__(self, name: str) -> bool:
        return name in self.current().datasets

    @property
    def notes(self) -> dict[str, Any]:
        return self.current().notes

    def dataset(self, name: str) -> Dataset:
        dataset = self.current().datasets.get(name)
        if dataset is None:
            raise MissingInputError(f"{self.path} holds no '{name}'")
        return dataset

    def parts(self, name: str) -> list[str]:
        """Return a dataset's part names, or an empty list if it does not exist."""
        return list(self.current().datasets.get(name, Dataset({})).parts)

    def folders(self, name: str) -> list[str]:
        """Return the directories containing a dataset's current files."""
        return [
            f"{self.path}/{directory}"
            for directory in self.dataset(name).parts.values()
        ]

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a dataset, optionally restricted to ``parts``. Unknown parts are ignored."""
        dataset = self.dataset(name)
        selected_parts = dataset.parts if parts is None else set(parts)
        return self.spark.read.load(
            [
                f"{self.path}/{directory}"
                for part, directory in dataset.parts.items()
                if part in selected_parts
            ],
            dataset.file_format,
            StructType.fromJson(dataset.schema),
            **READ_OPTIONS.get(dataset.file_format, {}),
        )

    def read_if_present(
        self, name: str, parts: Collection[str] | None = None
    ) -> DataFrame | None:
        return self.read(name, parts) if name in self else None


class Store(_VersionReader):
    """The published datasets under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.files = Files(spark, self.path)
        self._known = Version()

    def current(self) -> Version:
        """Load the latest version. Numbers are contiguous, so an exponential search finds it."""
        cached_number, step = self._known.number, 1
        while self.files.exists(_version_file_path(cached_number + step)):
            step *= 2
        if step > 1:
            candidates = range(cached_number + 1, cached_number + step)
            num_newer = bisect_left(
                candidates,
                True,
                key=lambda n: not self.files.exists(_version_file_path(n)),
            )
            manifest = json.loads(
                self.files.read_text(_version_file_path(cached_number + num_newer))
            )
            datasets = {
                name: Dataset(**entry) for name, entry in manifest["datasets"].items()
            }
            self._known = Version(manifest["number"], datasets, manifest["notes"])
        return self._known

    @contextmanager
    def update(self, **notes: Any) -> Iterator["Draft"]:
        """Stage changes in a draft and commit them if the block exits without an error."""
        base = self.current()
        version = Version(
            base.number + 1, dict(base.datasets), deepcopy(base.notes) | notes
        )
        yield Draft(self, version)
        self.files.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._known = version
        changed_names = [
            name
            for name, dataset in version.datasets.items()
            if dataset != base.datasets.get(name)
        ]
        if changed_names:
            log.info("Published in %s: %s", self.path, ", ".join(sorted(changed_names)))

    def publish(
        self, datasets: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Overwrite several datasets in a single commit, writing them concurrently."""
        with self.update() as draft:
            draft.replace_all(datasets, file_format)

    def note(self, **notes: Any) -> None:
        """Commit a metadata-only version that updates ``notes``."""
        with self.update(**notes):
            pass


class Draft(_VersionReader):
    """The uncommitted next version of a store. Other readers see its writes only after commit."""

    def __init__(self, store: Store, version: Version):
        super().__init__(store.spark, store.path)
        self._files = store.files
        self._version = version
        self._datasets = version.datasets
        self._name = f"v{version.number:06d}-{uuid.uuid4().hex[:8]}"

    def current(self) -> Version:
        return self._version

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        directory = f"{self._name}/{name}"
        options = WRITE_OPTIONS.get(file_format, {})
        df.write.save(f"{self.path}/{directory}", file_format, **options)
        self._datasets[name] = Dataset(
            {self._name: directory}, file_format, df.schema.jsonValue()
        )

    def replace_all(
        self, datasets: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        map_concurrently(
            self.spark, lambda n: self.replace(n, datasets[n], file_format), datasets
        )

    def append(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` as a new part prefixed with ``label`` and return the rows as written."""
        part = f"{label}@{self._name}"
        directory = f"{self._name}/{name}"
        df.write.parquet(f"{self.path}/{directory}")
        self._put_parts(name, {part: directory}, df.schema)
        return self.read(name, [part])

    def replace_parts(
        self, name: str, df: DataFrame, by: str, values: Sequence[str]
    ) -> None:
        """Overwrite only the parts in ``values``, partitioning by the SQL expression ``by``."""
        self._put_parts(name, self._write_divided(name, df, by, values), df.schema)

    def append_parts(self, name: str, df: DataFrame, labels: Sequence[str]) -> None:
        """Append one part per label, partitioning rows by the label in their ``part`` column."""
        partition_dirs = self._write_divided(name, df, "part", labels)
        parts = {
            f"{label}@{self._name}": directory
            for label, directory in partition_dirs.items()
        }
        self._put_parts(name, parts, df.drop("part").schema)

    def take_out(self, name: str, parts: Collection[str]) -> DataFrame:
        """Remove ``parts`` from this version and return their rows for rewriting."""
        df = self.read(name, parts)
        dataset = self._datasets[name]
        remaining_parts = {
            part: directory
            for part, directory in dataset.parts.items()
            if part not in parts
        }
        self._datasets[name] = Dataset(
            remaining_parts, dataset.file_format, dataset.schema
        )
        return df

    def sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each part of a dataset."""
        return [*map(self._files.size, self.dataset(name).parts.values())]

    def route(
        self, df: DataFrame, by: str, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite each dataset in ``columns`` in one pass; ``by`` gives each row's dataset."""
        for name, directory in self._write_divided(
            "+".join(columns), df, by, [*columns]
        ).items():
            self.retire(name)
            self._put_parts(
                name, {self._name: directory}, df.select(*columns[name]).schema
            )

    def folder(self, name: str) -> str:
        """Reserve a directory for an artifact with its own writer, such as a model."""
        self._datasets[name] = Dataset({self._name: f"{self._name}/{name}"})
        return f"{self.path}/{self._name}/{name}"

    def retire(self, *names: str) -> None:
        """Remove datasets from this version without deleting their files."""
        for name in names:
            self._datasets.pop(name, None)

    def _write_divided(
        self, name: str, df: DataFrame, by: str, values: Sequence[str]
    ) -> dict[str, str]:
        labelled_df = df.withColumn("part", F.expr(by))
        labelled_df.write.partitionBy("part").parquet(
            f"{self.path}/{self._name}/{name}"
        )
        partition_dirs = {
            value: f"{self._name}/{name}/part={value}" for value in values
        }
        for directory in partition_dirs.values():
            self._files.make_folder(directory)
        return partition_dirs

    def _put_parts(self, name: str, parts: dict[str, str], schema: StructType) -> None:
        existing_parts = self._datasets[name].parts if name in self._datasets else {}
        self._datasets[name] = Dataset(
            existing_parts | parts, "parquet", schema.jsonValue()
        )


def _version_file_path(number: int) -> str:
    return f"_versions/{number:06d}.json"
