"""Stored API responses as a Spark data source, readable at once or as a stream.

``store_responses`` adds responses to a folder; each call makes one arrival, which becomes visible
as a whole. After ``register(spark)``, ``spark.read.format("api_responses")`` reads all of them and
``spark.readStream`` takes the arrivals in order. A stream notes the last arrival it has read in
its checkpoint, so it goes on there after a stop.

Options: ``path``; ``runs``, a comma-separated list of run ids; ``first_page`` and ``last_page``.
Each file is one partition and is read in batches. Files without a chosen run are skipped by their
statistics.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from starbrew.plans.layout import DECLARED_SCHEMAS

FORMAT = "api_responses"


def store_responses(responses: DataFrame, folder: str) -> None:
    """Add responses to the folder as a new arrival, sorted by run and page."""
    rows = responses.select(*DECLARED_SCHEMAS["api_pages"].names).repartitionByRange("run_id", "page").sortWithinPartitions("run_id", "page")
    rows.write.parquet(f"{folder.rstrip('/')}/arrival={time.time_ns():020d}")


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ResponseSource)


@dataclass
class _File(InputPartition):
    path: str


class _Stored:
    """The files of the arrivals that are complete, and the rows asked for."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        runs = [int(r) for r in options.get("runs", "").split(",") if r.strip()]
        self.asked = [ds.field("run_id").isin(runs)] if runs else []
        if "first_page" in options:
            self.asked.append(ds.field("page") >= int(options["first_page"]))
        if "last_page" in options:
            self.asked.append(ds.field("page") <= int(options["last_page"]))

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder)

    def arrivals(self) -> list[str]:
        store, top = self._store()
        found = store.get_file_info(fs.FileSelector(top, recursive=True, allow_not_found=True))
        return sorted(f.path.split("/")[-2] for f in found if f.base_name == "_SUCCESS")

    def files(self, arrivals: list[str]) -> list[_File]:
        store, top = self._store()
        found = [f for a in arrivals for f in store.get_file_info(fs.FileSelector(f"{top}/{a}"))]
        return [_File(f.path) for f in found if f.base_name.endswith(".parquet")]

    def rows(self, file: _File) -> Iterator[pa.RecordBatch]:
        condition = None
        for part in self.asked:
            condition = part if condition is None else condition & part
        instant = pa.timestamp("us", "UTC")
        for batch in ds.dataset(file.path, filesystem=self._store()[0], format="parquet").to_batches(filter=condition, batch_size=1024):
            at = batch.schema.get_field_index("fetched_at")
            times = batch.column(at)
            # Spark stores instants in UTC, with or without naming the zone.
            times = times.cast(pa.timestamp("us", times.type.tz), safe=False).cast(pa.int64()).cast(pa.timestamp("us")).cast(instant)
            yield batch.set_column(at, pa.field("fetched_at", instant), times)


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.stored = _Stored(options)

    def partitions(self) -> list[InputPartition]:
        # A source without files still needs one partition.
        return self.stored.files(self.stored.arrivals()) or [_File("")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        return self.stored.rows(partition) if partition.path else iter(())


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.stored = _Stored(options)

    def initialOffset(self) -> dict:
        return {"arrival": ""}

    def latestOffset(self) -> dict:
        return {"arrival": max(self.stored.arrivals(), default="")}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.stored.files([a for a in self.stored.arrivals() if start["arrival"] < a <= end["arrival"]])

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        return self.stored.rows(partition)


class ResponseSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return DECLARED_SCHEMAS["api_pages"]

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(dict(self.options))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(dict(self.options))
