"""Publish reports at fixed paths, for tools that connect directly to a file.

Each file is written to a staging directory and then renamed into place, so it is replaced
atomically. The ``_published.json`` manifest lists the published files, and no other file is ever
overwritten. Only the staging directory is deleted: a file that a run no longer produces is
replaced with one that has no rows.
"""

import json
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.schemas import MissingInputError
from holdfast.session import map_concurrently
from holdfast.sources.files import Files
from holdfast.sources.store import READ_OPTIONS, WRITE_OPTIONS

_MANIFEST_FILE = "_published.json"


class _PublishedOutput(NamedTuple):
    file_format: str
    schema: dict
    files: list[str]
    is_current: bool

    def without_rows(self) -> str:
        column_names = StructType.fromJson(self.schema).names
        return f"{','.join(column_names)}\n" if self.file_format == "csv" else ""


class FixedFiles:
    """Outputs published at fixed paths directly under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = Files(spark, self.path)

    def __contains__(self, name: str) -> bool:
        return name in self.names()

    def names(self) -> list[str]:
        return sorted(
            name for name, output in self._outputs().items() if output.is_current
        )

    def path_of(self, name: str) -> str:
        if name not in self:
            raise MissingInputError(f"{self.path} holds no '{name}'")
        return f"{self.path}/{name}.{self._outputs()[name].file_format}"

    def read(self, name: str) -> DataFrame:
        path, (file_format, schema, *_) = self.path_of(name), self._outputs()[name]
        options = READ_OPTIONS.get(file_format, {})
        return self.spark.read.load(
            path, file_format, StructType.fromJson(schema), **options
        )

    def publish(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        withdrawn: Collection[str] = (),
        in_parts: Collection[str] = (),
        as_json: Collection[str] = (),
    ) -> None:
        """Stage outputs concurrently, then move them into place once all writes have finished.

        Each output is a single file, ``<name>.csv`` or ``<name>.json``. Outputs in ``in_parts``
        grow with the data, so each is instead a directory of that name, holding part files in row
        order with their own headers. Previously published ``withdrawn`` outputs are truncated.
        """
        published = self._outputs()
        stale_names = [
            name
            for name in withdrawn
            if name in published and published[name].is_current
        ]
        if not builders and not stale_names:
            return
        with self._files.staging_folder() as staging_dir:

            def stage_output(name: str) -> tuple[_PublishedOutput, list[str]]:
                file_format = "json" if name in as_json else "csv"
                df = builders[name]()
                writer = (df if name in in_parts else df.coalesce(1)).write.format(
                    file_format
                )
                writer.save(
                    f"{self.path}/{staging_dir}/{name}", **WRITE_OPTIONS[file_format]
                )
                parts = self._files.parts_in(f"{staging_dir}/{name}")
                target = f"{name}.{file_format}"
                part_targets = [
                    f"{target}/part-{n:05d}.{file_format}" for n in range(len(parts))
                ]
                files = part_targets if name in in_parts else [target]
                return (
                    _PublishedOutput(file_format, df.schema.jsonValue(), files, True),
                    parts,
                )

            staged = map_concurrently(self.spark, stage_output, builders)
            for name in stale_names:
                staged[name] = published[name]._replace(files=[], is_current=False), []
            self._put_in_place(staged, staging_dir)

    def _put_in_place(
        self, staged: Mapping[str, tuple[_PublishedOutput, list[str]]], staging_dir: str
    ) -> None:
        outputs, moves = self._outputs(), {}
        for name, (output, parts) in staged.items():
            tracked_files = outputs[name].files if name in outputs else []
            new_paths = (
                set(output.files) - set(tracked_files)
                if tracked_files
                else [f"{name}.{output.file_format}"]
            )
            if conflicts := [file for file in new_paths if self._files.exists(file)]:
                raise FileExistsError(
                    f"{self.path}/{conflicts[0]} was not written by this job"
                )
            moves |= dict(zip(output.files, parts, strict=True))
            for index, stale_file in enumerate(set(tracked_files) - set(output.files)):
                moves[stale_file] = f"{staging_dir}/{name}-{index}"
                self._files.create_text(moves[stale_file], output.without_rows())
            outputs[name] = output._replace(
                files=sorted({*tracked_files, *output.files})
            )
        # Move the manifest first so that an interrupted run leaves no untracked files.
        self._files.create_text(f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(outputs))
        for target, source in {
            _MANIFEST_FILE: f"{staging_dir}/{_MANIFEST_FILE}",
            **moves,
        }.items():
            self._files.move_into_place(source, target)

    def _outputs(self) -> dict[str, _PublishedOutput]:
        manifest_json = (
            self._files.read_text(_MANIFEST_FILE)
            if self._files.exists(_MANIFEST_FILE)
            else "{}"
        )
        return {
            name: _PublishedOutput(*output)
            for name, output in json.loads(manifest_json).items()
        }
