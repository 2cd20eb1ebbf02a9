"""Catalog tables: load modes, listings, counts and SQL scripts.

A store is a catalog database whose comment names the current build: another database, with
plain Parquet tables. A load that changes tables writes them into a new build, which also takes
over the other tables without copying them. Naming it in the comment makes all of it current at
once, so readers see the whole old build or the whole new one, and a load that fails changes
nothing. Old builds stay readable; clearing them away is left to the owner of the location. Only
appended rows go into the current build itself. One job at a time may write to a store, and
opening it again in another session takes a catalog that outlives the first.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starbrew.session import new_work_folder


class TableExistsError(ValueError):
    """A create-only load found a table of that name."""


class UnknownColumnsError(ValueError):
    """An append carried columns the target table does not have."""


class UnknownTablesError(ValueError):
    """Requested tables do not exist (or are views and views were not allowed)."""


class TableStore:
    """Parquet tables that :attr:`database` leads to, with their data below ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.location}'")

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "TableStore":
        """A new, empty store below the shared folder."""
        folder = new_work_folder(spark, purpose)
        return cls(spark, f"starbrew_{uuid.uuid4().hex[:12]}", folder)

    @property
    def database(self) -> str:
        """The database of the current build; the store's own before the first."""
        return self.spark.catalog.getDatabase(self.name).description or self.name

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def _make_current(self, build: str) -> None:
        self.spark.sql(f"COMMENT ON DATABASE `{self.name}` IS '{build}'")

    def publish(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Make new tables, or new rows and columns of old ones, current together; returns their rows.

        Views belong to the build they were made in.
        """
        build = f"{self.name}_{uuid.uuid4().hex[:12]}"
        folder = f"{self.location}/{build}"
        others = [n for n, kind in self.kinds().items() if kind == "table" and n not in tables]
        self.spark.sql(f"CREATE DATABASE `{build}` LOCATION '{folder}'")
        written = {}
        for name, df in tables.items():
            seen = Observation(f"write-{name}-{uuid.uuid4().hex}")
            counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
            counted.write.option("path", f"{folder}/{name}").saveAsTable(f"`{build}`.`{name}`", format="parquet")
            written[name] = int(seen.get["rows"])
        for name in others:
            old = self.qualified(name)
            place = self.spark.sql(f"DESCRIBE FORMATTED {old}").where("col_name = 'Location'").first()["data_type"]
            self.spark.sql(f"CREATE TABLE `{build}`.`{name}` LIKE {old} LOCATION '{place}'")
        self._make_current(build)
        return written

    def replace(self, df: DataFrame, name: str) -> int:
        """Replace rows and schema of ``name`` with ``df``; returns the rows written."""
        return self.publish({name: df})[name]

    def create(self, df: DataFrame, name: str) -> int:
        """Write ``df`` as a new table; fail without change if ``name`` exists."""
        if self.exists(name):
            raise TableExistsError(f"table {self.name}.{name} already exists")
        return self.replace(df, name)

    def add_column(self, name: str, column: str, kind: str) -> None:
        """Give ``name`` a column that is NULL in all old rows, without rewriting them."""
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS (`{column}` {kind})")

    def append(self, df: DataFrame, name: str) -> int:
        """Append by column name. Missing columns become NULL; unknown ones fail the load.

        Nothing is written when the check fails; the append itself becomes visible at
        job commit, all or nothing.
        """
        target = self.table(name).schema
        known = {f.name for f in target.fields}
        unknown = [c for c in df.columns if c not in known]
        if unknown:
            raise UnknownColumnsError(f"columns not in {self.name}.{name}: {', '.join(unknown)}")
        aligned = df.select(
            *[
                (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.fields
            ]
        )
        seen = Observation(f"append-{name}-{uuid.uuid4().hex}")
        aligned.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").insertInto(self.qualified(name))
        return int(seen.get["rows"])

    def list_tables(self, include_views: bool = False) -> DataFrame:
        """Tables (and views) of the database by kind, then name; internal names hidden."""
        rows = []
        for t in self.spark.catalog.listTables(self.database):
            if t.name.startswith("_") or t.isTemporary:
                continue
            kind = "view" if t.tableType == "VIEW" else "table"
            if kind == "view" and not include_views:
                continue
            rows.append((t.name, kind))
        rows.sort(key=lambda r: (r[1], r[0]))
        return self.spark.createDataFrame(rows, "name string, kind string")

    def kinds(self) -> dict[str, str]:
        return {
            t.name: ("view" if t.tableType == "VIEW" else "table")
            for t in self.spark.catalog.listTables(self.database)
            if not t.isTemporary
        }

    def summary(self, names: list[str]) -> DataFrame:
        """``(table_name, cnt)`` per name in order; -1 where no such table exists."""
        parts = []
        for i, name in enumerate(names):
            if self.exists(name):
                part = self.table(name).agg(F.count(F.lit(1)).alias("cnt"))
            else:
                part = self.spark.range(1).select(F.lit(-1).cast("long").alias("cnt"))
            parts.append(part.select(F.lit(i).alias("i"), F.lit(name).alias("table_name"), "cnt"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.orderBy("i").drop("i")

    def run_sql_files(self, paths: list[str]) -> DataFrame:
        """Run SQL script files, read where this program runs, in order with this database as the current one.

        All files are read before the first runs, so a missing file fails the job before
        any step. Each file runs as one SQL script block; the first failing file stops
        the job and is named in the error. Returns ``(step, file, status)`` per file.
        """
        texts = []
        for p in paths:
            try:
                texts.append(Path(p).read_text(encoding="utf-8"))
            except OSError as e:
                raise FileNotFoundError(f"SQL script not found: {p}") from e
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        done = []
        try:
            for i, (path, text) in enumerate(zip(paths, texts), start=1):
                try:
                    self.spark.sql(f"BEGIN\n{text}\nEND").collect()
                except Exception as e:
                    raise RuntimeError(f"SQL script {path} failed: {e}") from e
                done.append((i, path, "done"))
        finally:
            self.spark.catalog.setCurrentDatabase(previous)
        return self.spark.createDataFrame(done, "step int, file string, status string")


def validate_names(store: TableStore, names: list[str], include_views: bool = False) -> None:
    """Fail, naming every missing one, unless all names are tables (or allowed views)."""
    kinds = store.kinds()
    missing = [n for n in names if n not in kinds or (kinds[n] == "view" and not include_views)]
    if missing:
        raise UnknownTablesError(f"no such table: {', '.join(missing)}")
