"""Extract job: stored API pages to JSON Lines snapshots and a flattened, stamped raw table.

Order of work: the records of each successful run are written
as a snapshot before anything is flattened; flattening then reads the snapshot back, so
recomputing a later step never needs the responses again. A run that failed writes
nothing. Restarts are safe: every start writes new attempt folders only, and a commit log
names the attempt that counts for each run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starbrew.functions.time import utc_compact_stamp, utc_iso_seconds
from starbrew.plans.layout import KNOWN_RECORD_KEYS, read_table
from starbrew.session import materialize, new_work_folder, session_time_zone
from starbrew.sources.commits import commit, committed, data_path, new_attempt, write_attempt
from starbrew.sources.pages import (
    decode_pages,
    page_drift_duplicates,
    paginated_scan,
    reassemble_runs,
    run_page_audit,
)
from starbrew.sources.records import discover_schema, flatten_records, key_profile
from starbrew.sources.snapshots import (
    ingest_snapshot_lines,
    late_file_report,
    line_numbers,
    read_snapshots,
    write_snapshots,
)
from starbrew.sources.tables import TableStore

DEFAULT_SOURCE = "brewery_api"
#: Lineage column of stored raw rows; unlike run_id, no payload key is called so.
RUN = "lineage_run_id"
STAMP_COLUMNS = ["ingested_at_utc", "source"]


def run_stamps(pages: DataFrame) -> DataFrame:
    """Per run: the batch stamp (earliest response, UTC seconds) and its snapshot name."""
    tz = session_time_zone(pages.sparkSession)
    first = pages.groupBy("run_id").agg(F.min("fetched_at").alias("started"))
    return first.select(
        "run_id",
        utc_iso_seconds("started", tz).alias("ingested_at_utc"),
        F.concat(F.lit("directory_"), utc_compact_stamp("started", tz), F.lit("_"), F.col("run_id"), F.lit(".jsonl")).alias("snapshot_name"),
    )


def snapshot_lines_of(pages: DataFrame) -> DataFrame:
    """``(run_id, snapshot_name, line_no, line)``: records of successful runs in page order."""
    records, _ = paginated_scan(pages)
    numbered = line_numbers(records, "run_id", ["page", "position"])
    stamps = run_stamps(pages)
    return numbered.join(stamps, "run_id").select(
        "run_id", "snapshot_name", "line_no", F.col("record").alias("line"), "ingested_at_utc"
    )


def raw_rows(lines: DataFrame, source: str = DEFAULT_SOURCE, keep: list[str] | None = None) -> DataFrame:
    """Flatten stamped snapshot lines into the raw table layout.

    ``lines`` has ``line`` and ``ingested_at_utc``. Known keys come first as text in
    their fixed order (absent keys NULL), then the batch stamp and the source label (both
    overwrite payload keys of those names), then every other key path found in the
    records, then the ``keep`` columns.
    """
    keep = keep or []
    schema = discover_schema(lines, "line")
    flat = flatten_records(lines, ["ingested_at_utc", *keep], "line", schema)
    payload = [c for c in flat.columns if c not in ("ingested_at_utc", *keep)]
    extras = _extras_in_order([c for c in payload if c not in KNOWN_RECORD_KEYS and c not in STAMP_COLUMNS])
    known = [(F.col(k) if k in payload else F.lit(None)).cast("string").alias(k) for k in KNOWN_RECORD_KEYS]
    return flat.select(
        *known,
        F.col("ingested_at_utc"),
        F.lit(source).alias("source"),
        *[F.col(f"`{c}`") for c in extras],
        *[F.col(c) for c in keep],
    )


# Extra payload keys the directory is known to send, in the raw table's order; others follow.
KNOWN_EXTRAS = ["tags", "social_handle"]


def _extras_in_order(extras: list[str]) -> list[str]:
    return [c for c in KNOWN_EXTRAS if c in extras] + [c for c in extras if c not in KNOWN_EXTRAS]


def raw_layout(columns: list[str]) -> list[str]:
    """Raw table column order: known keys, stamp columns, then extras."""
    fixed = KNOWN_RECORD_KEYS + STAMP_COLUMNS
    return [c for c in fixed if c in columns] + _extras_in_order([c for c in columns if c not in fixed])


@dataclass
class IngestResult:
    """``by_run`` is ``raw`` with the fetch run of each row in the column :data:`RUN`."""

    raw: DataFrame
    snapshots: DataFrame
    failed_runs: DataFrame
    by_run: DataFrame


def ingest_raw(
    pages: DataFrame,
    out_folder: str,
    source: str = DEFAULT_SOURCE,
    mode: str = "replace",
    after_step: Callable[[str], None] | None = None,
) -> IngestResult:
    """Run the extract job over stored pages, writing under ``out_folder``.

    Each start is an attempt that writes only new folders: the JSON Lines snapshots of
    the runs still pending (``snapshots/data/attempt=<id>/run_id=<run>/snapshot_name=<name>``), then
    their raw rows (``raw/data/attempt=<id>/lineage_run_id=<run>``), and finally one commit row
    per run. Readers see committed runs only, so a stop after any step leaves nothing
    half-visible, and a restart skips committed runs and redoes the others in a new
    attempt; nothing is ever overwritten or deleted. ``replace`` (the default) returns
    the raw table of this job's runs; ``append`` also keeps runs committed earlier into
    the same folder. ``after_step`` is called with the name of each finished step.
    """
    spark = pages.sparkSession
    step = after_step or (lambda name: None)
    snapshots, raw_folder = f"{out_folder}/snapshots", f"{out_folder}/raw"
    done = committed(spark, raw_folder, "run_id bigint, snapshot_name string")
    succeeded = reassemble_runs(pages).runs.where("succeeded").select("run_id")
    pending = succeeded.join(done.select("run_id"), "run_id", "left_anti") if done is not None else succeeded
    if done is None or pending.limit(1).collect():
        attempt = new_attempt()
        lines = snapshot_lines_of(pages).join(pending, "run_id", "left_semi")
        # Written once to the shared folder: the snapshot and the flattening both read it.
        lines, _ = materialize(lines, "snapshot-lines")
        write_snapshots(lines.select("run_id", "snapshot_name", "line_no", "line"), data_path(snapshots, attempt))
        step("snapshots")
        rows = raw_rows(lines.select("line", "ingested_at_utc", F.col("run_id").alias(RUN)), source, keep=[RUN])
        write_attempt(rows, raw_folder, attempt, partition_by=[RUN])
        step("raw")
        # One commit covers both outputs of a run: its snapshot and its raw rows.
        # Runs without records count too, or each restart would try them again.
        units = run_stamps(pages).join(pending, "run_id", "left_semi")
        commit(units.select("run_id", "snapshot_name"), raw_folder, attempt)
        step("commit")
        if done is None:
            # This attempt wrote every run: its own layout is the table's layout.
            written = T.StructType(rows.schema.fields + [T.StructField("attempt", T.StringType())])
            return _result(spark, pages, raw_folder, snapshots, None, written)
    return _result(spark, pages, raw_folder, snapshots, succeeded if mode == "replace" else None)


def _result(
    spark: SparkSession,
    pages: DataFrame,
    raw_folder: str,
    snapshots: str,
    runs: DataFrame | None,
    schema: T.StructType | None = None,
) -> IngestResult:
    log = committed(spark, raw_folder, "run_id bigint, snapshot_name string")
    first = log.groupBy("run_id").agg(F.min("attempt").alias("attempt"))
    if schema is not None:
        raw = spark.read.schema(schema).parquet(f"{raw_folder}/data")
    else:
        # Attempts may carry different extra keys: merge their schemas on reading.
        raw = spark.read.option("mergeSchema", "true").parquet(f"{raw_folder}/data")
    raw = raw.join(first.withColumnRenamed("run_id", RUN), [RUN, "attempt"], "left_semi")
    if runs is not None:
        raw = raw.join(runs.withColumnRenamed("run_id", RUN), RUN, "left_semi")
    columns = raw_layout([c for c in raw.columns if c not in (RUN, "attempt")])
    snapshot = committed_snapshots(spark, snapshots, log)
    return IngestResult(raw.select(*columns), snapshot, _failed(pages), raw.select(*columns, F.col(RUN).cast("long")))


def committed_snapshots(spark: SparkSession, snapshots: str, log: DataFrame | None) -> DataFrame:
    """``(run_id, snapshot_name, line_no, line)`` of the snapshot folders named in the commit ``log``."""
    if log is None:
        return spark.createDataFrame([], "run_id bigint, snapshot_name string, line_no bigint, line string")
    first = log.groupBy("run_id").agg(F.min("attempt").alias("attempt"))
    return read_snapshots(spark, f"{snapshots}/data", only=first, keys=("run_id", "snapshot_name"))


def _failed(pages: DataFrame) -> DataFrame:
    return paginated_scan(pages)[1]


def run_decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all good responses; the others are written to the table page_quarantine."""
    decoded = decode_pages(read_table(spark, data_dir, "api_pages"))
    TableStore.scratch(spark, "decode-pages").create(decoded.quarantine, "page_quarantine")
    return decoded.records


def run_paginated_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all successful runs; the others are written to the table failed_runs."""
    records, failed = paginated_scan(read_table(spark, data_dir, "api_pages"))
    TableStore.scratch(spark, "paginated-scan").create(failed, "failed_runs")
    return records


def run_run_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_page_audit(read_table(spark, data_dir, "api_pages"))


def run_page_drift_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_drift_duplicates(paginated_scan(read_table(spark, data_dir, "api_pages"))[0])


def run_flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    records = decode_pages(read_table(spark, data_dir, "api_pages")).records
    return flatten_records(records, ["fetch_id", "position"], "record", first=KNOWN_RECORD_KEYS)


def run_record_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    records = decode_pages(read_table(spark, data_dir, "api_pages")).records
    return key_profile(records, ["run_id"])


def run_jsonl_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "api_pages")
    folder = new_work_folder(spark, "jsonl-snapshot")
    write_snapshots(snapshot_lines_of(pages).select("run_id", "snapshot_name", "line_no", "line"), folder)
    back = read_snapshots(spark, folder, keys=("run_id", "snapshot_name"))
    return back.withColumn("run_id", F.col("run_id").cast("long"))


def run_ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "api_pages")
    return ingest_raw(pages, new_work_folder(spark, "ingest")).raw


def run_resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract job run, then started again over the same folder: the rerun adds nothing."""
    pages = read_table(spark, data_dir, "api_pages")
    folder = new_work_folder(spark, "resume-ingest")
    ingest_raw(pages, folder)
    return ingest_raw(pages, folder).raw



def run_ingest_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all record lines; the others are written to the table line_quarantine."""
    rows, quarantine = ingest_snapshot_lines(read_table(spark, data_dir, "snapshot_lines"))
    store = TableStore.scratch(spark, "ingest-snapshot-files")
    store.publish({"line_quarantine": quarantine, "snapshot_rows": rows})
    return store.table("snapshot_rows")


def run_late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_file_report(read_table(spark, data_dir, "snapshot_lines"))
