"""The lake's layers and the jobs that move data between them.

Layout under one root folder::

    landing/<table>/arrival_day=D/...        daily drops (when laid out as files)
    bronze/<table>/ingest_day=D/             every landed row, plus lineage
    ledger/                                  one row per ingested file
    merged/                                  one row per ingested file merged into silver
    withdrawn/                               one row per file taken back out
    silver/orders/order_month=M/             current orders by business month
    silver/order_items/order_month=M/        current lines by their order's month
    silver/customers/snapshot=current/       current customers (type 1)
    quarantine/orders/                       rows that cannot be merged, with a reason
    gold/<mart>/snapshot=current/            published marts
    journal/<table>/                         what each merge was to do, and that it was done
    changes/<table>/merge=N/                 the old and new row of every key that a merge changed
    months/<table>/<column>/                 the months in which a key is stored

Bronze is append-only and never cleaned, so silver can always be rebuilt from
it.  A merge finds the stored rows of its keys through the directory of months, writes
what it changes to the changes, and then rewrites only the months that held or now hold a changed row,
through a dynamic partition overwrite.  A merge that stopped halfway is finished from its changes
by the next one, and the marts follow from the changes that they have not seen yet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import batch_id, business_month, instant
from ..functions.hashing import row_fingerprint
from ..operators.changes import merged_changes, paired
from ..operators.current import align, latest_per_key, rejection, union_by_name, valid_rows
from ..operators.files import file_checksums, suspected_resends, verified_copies
from ..sources import key_directory, storage
from ..sources.records import read_record, record_names, write_record
from ..spec import LAKE_SPECS, SPECS, TableSpec


@dataclass(frozen=True)
class Lake:
    """Paths of one lake."""

    root: str

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, mart: str) -> str:
        return f"{self.root}/gold/{mart}"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    def compacted(self, table: str) -> str:
        return f"{self.root}/compacted/{table}"

    def clustered(self, table: str) -> str:
        return f"{self.root}/clustered/{table}"

    def landing(self, table: str) -> str:
        return f"{self.root}/landing/{table}"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def merged(self) -> str:
        return f"{self.root}/merged"

    @property
    def withdrawn(self) -> str:
        return f"{self.root}/withdrawn"

    def journal(self, table: str) -> str:
        return f"{self.root}/journal/{table}"

    def changes(self, table: str, merge: int) -> str:
        return f"{self.root}/changes/{table}/merge={merge}"

    def months(self, table: str, column: str) -> str:
        return f"{self.root}/months/{table}/{column}"


# Columns that bronze adds to landed rows, beside ``_source_file``.
BRONZE_LINEAGE = ("_batch_id", "_ingested_at", "ingest_day")
# Parts of a month that are written apart.
MONTH_PARTS = 16
# Rows of a batch from which on looking up their keys costs more than reading all rows that may have them.
MANY_ROWS = 1_000_000
# What a merge rewrote: per table the business months, or ``all`` for one that is replaced whole.
Rewritten = dict[str, list[str]]


# ---------------------------------------------------------------- ledger


def seed_ledger(spark: SparkSession, lake: Lake, ledger: DataFrame) -> None:
    """Start the lake's ledger from a list of files that an earlier run took."""
    cols = [F.col(c) for c in ("file_name", "table_name", "md5", "batch_id", "ingested_at")]
    seeded = ledger.select(*cols,
                           F.lit(None).cast("date").alias("arrival_day"),
                           F.lit(None).cast("bigint").alias("rows"),
                           F.lit(None).cast("timestamp").alias("landed_at"))
    storage.append(seeded, lake.ledger)


def _standing(spark: SparkSession, lake: Lake, files: DataFrame, since: str) -> DataFrame:
    """``files`` without those withdrawn after the instant ``since``."""
    if not storage.has_data(spark, lake.withdrawn):
        return files
    gone = (spark.read.parquet(lake.withdrawn).groupBy("table_name", "file_name").agg(F.max("withdrawn_at").alias("withdrawn_at")))
    return (files.join(gone, ["table_name", "file_name"], "left")
            .where(F.col("withdrawn_at").isNull() | (F.col("withdrawn_at") < F.col(since))).select(*files.columns))


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """The files that bronze holds; one that was withdrawn counts again once it is taken anew."""
    if not storage.has_data(spark, lake.ledger):
        return None
    return _standing(spark, lake, spark.read.parquet(lake.ledger), "ingested_at")


# ---------------------------------------------------------------- bronze


def bronze_days(spark: SparkSession, lake: Lake, table: str) -> set[dt.date]:
    """Ingest days present in bronze, from the folder names (no data is read)."""
    return {dt.date.fromisoformat(v) for v in storage.partition_values(spark, lake.bronze(table), "ingest_day")}


def read_bronze(spark: SparkSession, lake: Lake, table: str,
                days: list[dt.date] | None = None) -> DataFrame | None:
    """Bronze rows of ``table``; with ``days``, only those ingest-day partitions.

    Only the folders of the wanted days are listed.  Columns that came later read as
    NULL in the files written before them.
    """
    path = lake.bronze(table)
    if not storage.has_data(spark, path):
        return None
    if days is None:
        return storage.read_table(spark, path)
    there = bronze_days(spark, lake, table).intersection(days)
    return storage.read_table(spark, path, [f"ingest_day={d.isoformat()}" for d in sorted(there)]) if there else None


def write_layout(df: DataFrame, partition_col: str) -> DataFrame:
    """Deal rows out for a partitioned write: each partition value to few tasks, a large one to several.

    Adaptive execution sizes the tasks from the data that was shuffled, whatever its volume.
    """
    return df.hint("rebalance", partition_col)


def read_landing(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """The drops written under the lake's landing folder as a feed: a file is known by its path and landed on its day."""
    landed = spark.read.option("mergeSchema", True).parquet(lake.landing(table))
    day = F.timestamp_seconds(F.unix_date("arrival_day").cast("bigint") * 86400)
    return landed.withColumns({"file_name": F.col("_metadata.file_path"), "landed_at": day})


def with_source(rows: DataFrame) -> DataFrame:
    """Landed rows with ``_source_file``: the path a stream read them from, or else their ``file_name``."""
    return rows if "_source_file" in rows.columns else rows.withColumn("_source_file", F.col("file_name"))


def with_lineage(rows: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Landed rows as bronze stores them: source file, batch id, ingest instant and ingest day."""
    return with_source(rows).withColumns({
        "_batch_id": batch_id("arrival_day"),
        "_ingested_at": instant(ingested_at),
        "ingest_day": F.col("arrival_day"),
    })


def run_instant(ledger: DataFrame | None, wanted: dt.datetime | None = None) -> dt.datetime:
    """The ingest instant of a run: now (or ``wanted``), strictly after every instant in the ledger.

    The instant identifies a run's files in the ledger, so two runs never share one.  A withdrawn file is
    taken anew at a later instant than its withdrawal.
    """
    now = wanted or dt.datetime.now(dt.UTC)
    if ledger is not None:
        latest = ledger.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
        if latest is not None and latest >= (now - epoch) // dt.timedelta(microseconds=1):
            now = epoch + dt.timedelta(microseconds=latest + 1)
    return now


def ingest_files(spark: SparkSession, lake: Lake, feeds: dict[str, DataFrame],
                 ingested_at: dt.datetime | None = None) -> DataFrame:
    """Append every landed file not yet ingested to bronze, with lineage; returns the files taken.

    ``feeds`` maps a table name (``orders``, ``order_items``, ``customers``) to its
    landed rows, each carrying ``file_name``, ``arrival_day`` and ``landed_at``.
    A file is skipped when the ledger lists it, whatever its content, so a rerun
    adds nothing and a file that lands later in an old drop is taken alone.  A
    file counts as taken once the ledger lists it.  Rows that a stopped run left in
    bronze without recording their file may be only part of it: they are removed,
    and the file is taken whole.  Each taken file is recorded in the ledger with a
    content checksum and its row count.  One row per taken file:
    ``table_name, file_name, arrival_day, batch_id, rows``.
    """
    ledger = read_ledger(spark, lake)
    now = run_instant(ledger, ingested_at)
    for table, feed in feeds.items():
        content = [c for c in feed.columns if c not in ("file_name", "landed_at", "_source_file")]
        new, path = with_source(feed), lake.bronze(table)
        known = None
        if ledger is not None:
            known = ledger.where(F.col("table_name") == table).select(F.col("file_name").alias("_source_file")).distinct()
            new = new.join(known, "_source_file", "left_anti")
        if open_ingests(spark, lake, table) and storage.has_data(spark, path):
            remove_unrecorded(spark, lake, table, [r[0] for r in new.select("arrival_day").distinct().collect()], known)
        entry = begin_ingest(spark, lake, table)
        columns = storage.known_schema(spark, path)
        rows = with_lineage(new if columns is None else align(new, T.StructType([f for f in columns if f.name not in BRONZE_LINEAGE])), now)
        storage.widen_schema(rows, path)
        storage.append(write_layout(rows, "ingest_day"), path, ["ingest_day"])
        storage.append(_ledger_entries(new, table, content, now).hint("rebalance"), lake.ledger)
        for name in {entry, *open_ingests(spark, lake, table)}:
            write_record(spark, lake.journal(f"{table}-ingest"), f"{name}.done", {})
    return (spark.read.parquet(lake.ledger)
            .where(F.col("ingested_at") == instant(now))
            .select("table_name", "file_name", "arrival_day", "batch_id", "rows"))


def begin_ingest(spark: SparkSession, lake: Lake, table: str) -> str:
    """Record that files are about to be written to bronze; returns the record's name."""
    path = lake.journal(f"{table}-ingest")
    name = f"{sum(n.endswith('.begun') for n in record_names(spark, path)):08d}"
    write_record(spark, path, f"{name}.begun", {})
    return name


def open_ingests(spark: SparkSession, lake: Lake, table: str) -> list[str]:
    """Ingests that began and did not end, so that bronze may hold part of a file."""
    return open_records(record_names(spark, lake.journal(f"{table}-ingest")))


def open_records(names: list[str]) -> list[str]:
    """Names in ``names`` that have a record of their begin and none of their end."""
    done = {n.removesuffix(".done") for n in names if n.endswith(".done")}
    return [n.removesuffix(".begun") for n in names if n.endswith(".begun") and n.removesuffix(".begun") not in done]


def remove_unrecorded(spark: SparkSession, lake: Lake, table: str, days: list[dt.date],
                      recorded: DataFrame | None) -> None:
    """Remove from bronze's ``days`` the rows whose ``_source_file`` is not in ``recorded``.

    Only the days that hold such rows are rewritten.
    """
    written = read_bronze(spark, lake, table, days)
    if written is None:
        return
    if recorded is None:
        recorded = written.select("_source_file").limit(0)
    stray = written.select("_source_file", "ingest_day").distinct().join(recorded, "_source_file", "left_anti")
    touched = [r[0] for r in stray.select("ingest_day").distinct().collect()]
    if touched:
        kept = read_bronze(spark, lake, table, touched).join(recorded, "_source_file", "left_semi")
        kept = kept.select(*[c for c in kept.columns if c != "ingest_day"], "ingest_day")
        storage.replace_partitions(write_layout(kept, "ingest_day"), lake.bronze(table), "ingest_day", touched)


def _ledger_entries(rows: DataFrame, table: str, content: list[str], now: dt.datetime) -> DataFrame:
    """One ledger row per file of ``rows``: checksum, row count, batch and first arrival day."""
    taken = file_checksums(rows, "_source_file", content, {"arrival_day": F.min("arrival_day"), "landed_at": F.min("landed_at")})
    return taken.select(F.col("_source_file").alias("file_name"), F.lit(table).alias("table_name"), "md5",
                        batch_id("arrival_day").alias("batch_id"),
                        instant(now).alias("ingested_at"), "arrival_day", "rows", "landed_at")


def resent_files(spark: SparkSession, lake: Lake, table: str) -> DataFrame | None:
    """Files in bronze that repeat an earlier one under another name: file_name and copy_of.

    The ledger's checksums, taken at ingest, name the suspects; only the days of their files are read.
    """
    ledger = read_ledger(spark, lake)
    if ledger is None:
        return None
    taken = ledger.where((F.col("table_name") == table) & F.col("rows").isNotNull())
    suspected = suspected_resends(taken)
    both = suspected.select("file_name").union(suspected.select("copy_of")).distinct()
    days = [r[0] for r in taken.join(both, "file_name", "left_semi").select("arrival_day").distinct().collect()]
    rows = read_bronze(spark, lake, table, days)
    if rows is None:
        return suspected
    content = [c for c in rows.columns if c not in ("file_name", "landed_at", "_source_file", *BRONZE_LINEAGE)]
    return verified_copies(rows.drop("file_name").withColumnRenamed("_source_file", "file_name"), suspected, content)


# ---------------------------------------------------------------- silver


def silver_columns(spec: TableSpec) -> list[str]:
    extra = [v for v in spec.version if v not in spec.columns]
    cols = list(spec.columns) + extra + ["_batch_id", "_ingested_at"]
    if spec.partitioned:
        cols.append("order_month")
    return cols


def read_silver(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame | None:
    path = lake.silver(spec.name)
    if not storage.has_data(spark, path):
        return None
    if spec.partitioned:
        return storage.read_table(spark, path)
    return storage.read_published(spark, path)


# Landing and bronze bookkeeping that current tables do not keep.
NOT_CARRIED = ("file_name", "arrival_day", "ingest_day", "_source_file", "order_month")


def _incoming(batch: DataFrame, spec: TableSpec, known: T.StructType | None = None) -> DataFrame:
    """Valid rows of a batch in the stored layout: every column of the table in its type, new ones behind.

    ``known`` are the columns that the stored table has; those that the batch lacks are NULL.
    """
    fields = {f.name: f for f in T.StructType.fromDDL(spec.optional)} if spec.optional else {}
    fields |= {f.name: f for f in known or () if f.name not in NOT_CARRIED}
    rows = align(valid_rows(batch, spec), T.StructType(list(fields.values())))
    if spec.partitioned:
        rows = rows.withColumn("order_month", business_month(spec.partition_time))
    cols = silver_columns(spec)
    extra = [c for c in rows.columns if c not in cols and c not in NOT_CARRIED]
    return rows.select(*cols[:-1] if spec.partitioned else cols, *extra,
                       *(["order_month"] if spec.partitioned else []))


def quarantine_rejected(spark: SparkSession, lake: Lake, batch: DataFrame, spec: TableSpec) -> None:
    """Append rows missing a required column to the table's quarantine, with a reason, unless they are there."""
    if not (spec.required or spec.allowed):
        return
    rejected = batch.withColumn("reason", rejection(spec)).where(F.col("reason").isNotNull())
    path, row = lake.quarantine(spec.name), row_fingerprint(batch.columns)
    if storage.has_data(spark, path):
        known = storage.read_table(spark, path)
        if set(batch.columns) <= set(known.columns):
            rejected = rejected.withColumn("_row", row).join(known.select(row.alias("_row")).distinct(), "_row", "left_anti").drop("_row")
    storage.append(rejected, path)
    storage.widen_schema(rejected, path)


def _batch_profile(batch: DataFrame, spec: TableSpec) -> tuple[list[str], int, int]:
    """Months of a batch's valid rows, and how many rows are valid and rejected."""
    month = business_month(spec.partition_time) if spec.partitioned else F.lit(None).cast("string")
    rows = batch.groupBy(rejection(spec).isNull().alias("ok"), month.alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()
    months = sorted({r["m"] for r in rows if r["ok"] and r["m"] is not None})
    return months, sum(r["n"] for r in rows if r["ok"]), sum(r["n"] for r in rows if not r["ok"])


def next_merge(spark: SparkSession, lake: Lake, spec: TableSpec) -> int:
    """The number of the table's next merge; the first is 1."""
    names = record_names(spark, lake.journal(spec.name))
    return max((int(n.split(".")[0]) for n in names), default=0) + 1


def merge_batch(spark: SparkSession, lake: Lake, batch: DataFrame, spec: TableSpec, run: str | None = None) -> list[str]:
    """Upsert one batch of bronze rows into the current table of ``spec``; returns partitions written.

    Partitioned tables rewrite only the months that held or now hold a row that
    the batch changes.  What it changes is written first, so a merge that stops halfway is finished by
    the next one.  An empty batch writes nothing.  Dimensions, and a table's first batch, are written whole
    (a dimension is reported as ``all``).  Merging the same batch twice changes nothing.  ``run`` names
    the merge in the journal, see :func:`merge_report`.
    """
    finish_merges(spark, lake, spec)
    months, valid, rejected = _batch_profile(batch, spec)
    if rejected:
        quarantine_rejected(spark, lake, batch, spec)
    if not valid + rejected:
        return []
    stored, path = read_silver(spark, lake, spec), lake.silver(spec.name)
    incoming = _incoming(batch, spec, stored.schema if stored is not None else None)
    told = {"run": run, "rows": valid, "rejected": rejected, "months": months, "moved_from": []}
    if valid and (stored is None or not spec.partitioned):
        return _write_whole(spark, lake, spec, incoming if stored is None else union_by_name(stored, incoming), told)
    merge = next_merge(spark, lake, spec)
    if not valid:
        _note(spark, lake, spec, merge, told | {"written": []})
        return []
    keys = incoming.select(spec.key)
    held = None if spec.fixed_partition else key_directory.months_of(keys, lake.months(spec.name, spec.key))
    if spec.fixed_partition:
        stored = stored.where(F.col("order_month").isin(months))
    elif held is not None:
        stored = stored.where(F.col("order_month").isin(held))
    return write_changes(spark, lake, spec, merged_changes(stored, incoming, spec.key, spec.version, valid >= MANY_ROWS), told)


def _note(spark: SparkSession, lake: Lake, spec: TableSpec, merge: int, told: dict) -> None:
    """Record what merge number ``merge`` did, as begun and done at once."""
    for state in ("begun", "done"):
        write_record(spark, lake.journal(spec.name), f"{merge:08d}.{state}", told)


def _write_whole(spark: SparkSession, lake: Lake, spec: TableSpec, rows: DataFrame, told: dict) -> list[str]:
    """Write the current table from ``rows`` as a whole, with its directories of months."""
    merge, path = next_merge(spark, lake, spec), lake.silver(spec.name)
    current = latest_per_key(rows, spec.key, spec.version)
    write_record(spark, lake.journal(spec.name), f"{merge:08d}.begun", told | {"whole": True})
    storage.widen_schema(current, path)
    if spec.partitioned:
        storage.overwrite(write_layout(current, "order_month"), path, ["order_month"])
        table = storage.read_table(spark, path)
        if not spec.fixed_partition:
            for column in (spec.key, *spec.found_by):
                key_directory.build(table, lake.months(spec.name, column), column)
    else:
        storage.publish(current, path)
    write_record(spark, lake.journal(spec.name), f"{merge:08d}.done", {})
    return sorted(storage.partition_values(spark, path, "order_month")) if spec.partitioned else ["all"]


def write_changes(spark: SparkSession, lake: Lake, spec: TableSpec, changes: DataFrame, told: dict) -> list[str]:
    """Carry ``changes`` out on the current table; returns the months rewritten.

    The changes are stored and recorded before the table is touched.
    """
    merge = next_merge(spark, lake, spec)
    path = lake.changes(spec.name, merge)
    storage.overwrite(changes, path)  # grouped by key just now, so they lie in even parts
    written = spark.read.schema(changes.schema).parquet(path)
    pairs = written.groupBy(F.col("before.order_month").alias("old"), F.col("after.order_month").alias("new")).agg(F.count("*")).collect()
    told = told | {"written": sorted({m for r in pairs for m in r[:2] if m is not None}),
                   "moved_from": sorted({r["old"] for r in pairs if r["old"] is not None and r["new"] is not None and r["old"] != r["new"]})}
    write_record(spark, lake.journal(spec.name), f"{merge:08d}.begun", told)
    _carry_out(spark, lake, spec, merge, told["written"])
    return told["written"]


def read_changes(spark: SparkSession, lake: Lake, spec: TableSpec, merge: int) -> DataFrame:
    """What merge number ``merge`` changed: key, before and after."""
    return spark.read.parquet(lake.changes(spec.name, merge))


def _carry_out(spark: SparkSession, lake: Lake, spec: TableSpec, merge: int, months: list[str]) -> None:
    """Rewrite ``months`` of the current table by the changes of a merge; doing it again changes nothing."""
    if months:
        changes = read_changes(spark, lake, spec, merge)
        rows = changes.where(F.col("after").isNotNull()).select("after.*")
        if not spec.fixed_partition:
            fresh = changes.where(F.col("after").isNotNull() & ~F.col("before.order_month").eqNullSafe(F.col("after.order_month"))).select("after.*")
            for column in (spec.key, *spec.found_by):
                listed = rows if column != spec.key else fresh
                key_directory.add(listed, lake.months(spec.name, column), column)
        stored = read_silver(spark, lake, spec).where(F.col("order_month").isin(months))
        gone = changes.where(F.col("before").isNotNull()).select(F.col("key").alias(spec.key), "before.order_month")
        _write_months(replaced_rows(stored, gone, rows, spec.key), lake.silver(spec.name), months)
    write_record(spark, lake.journal(spec.name), f"{merge:08d}.done", {})


def replaced_rows(stored: DataFrame, gone: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """``stored`` rows without those ``gone`` and with the new ``rows``, dealt out by month for the write.

    A row is known by its month and key.  All rows are shuffled once, to where their month is written; a month is
    written in up to ``MONTH_PARTS`` parts.
    """
    columns = union_by_name(stored.limit(0), rows.limit(0)).columns
    sides = [(stored, 0, True), (gone, 1, False), (rows, 2, True)]
    whole = union_by_name(*[df.withColumns({"_rank": F.lit(rank), "_stays": F.lit(stays)}) for df, rank, stays in sides])
    place = {"_part": F.pmod(F.xxhash64(key), F.lit(MONTH_PARTS))}
    rest = [c for c in columns if c not in (key, "order_month")]
    last = (whole.withColumns(place).repartition("order_month", "_part").groupBy("order_month", "_part", key)
            .agg(F.max_by(F.struct("_stays", *rest), "_rank").alias("_row")).where("_row._stays"))
    return last.select(*[F.col(c if c in (key, "order_month") else f"_row.{c}").alias(c) for c in columns])


def finish_merges(spark: SparkSession, lake: Lake, spec: TableSpec) -> None:
    """Finish merges of the table that stopped after their changes were recorded."""
    for name in open_records(record_names(spark, lake.journal(spec.name))):
        told = read_record(spark, lake.journal(spec.name), f"{name}.begun")
        _carry_out(spark, lake, spec, int(name), [] if told.get("whole") else told["written"])


def merge_report(spark: SparkSession, lake: Lake, specs: tuple[TableSpec, ...]) -> list[dict]:
    """What each merge did, from the journal, in order.

    ``run``, ``table_name``, ``rows`` merged and ``rejected``, ``months`` of the merged rows, ``written`` months, and
    ``moved_from``: months that lost a row to another month.
    """
    out = []
    for spec in specs:
        path = lake.journal(spec.name)
        out += [read_record(spark, path, n) | {"merge": int(n.split(".")[0]), "table_name": spec.name}
                for n in record_names(spark, path) if n.endswith(".begun")]
    return out


def _write_months(merged: DataFrame, path: str, months: list[str]) -> None:
    """Dynamic overwrite of ``months`` with rows that are dealt out by month; a month left without rows is emptied."""
    storage.widen_schema(merged, path)
    storage.replace_partitions(merged, path, "order_month", months)


def merge_days(spark: SparkSession, lake: Lake, days: list[dt.date] | None,
               specs: tuple[TableSpec, ...] = SPECS) -> Rewritten:
    """Merge bronze's partitions of ``days`` into silver, one write per table.

    ``days=None`` merges every bronze day.  Reading the requested days from
    bronze, rather than remembering what a run
    ingested, makes the step safe to repeat: a rerun after a stop between ingest
    and merge converges to the same current tables.
    """
    rewritten: Rewritten = {}
    for spec in specs:
        batch = read_bronze(spark, lake, spec.name, days)
        if batch is None:
            continue
        parts = merge_batch(spark, lake, batch, spec)
        if parts:
            rewritten[spec.name] = parts
    return rewritten


def rebuild_current(spark: SparkSession, lake: Lake, specs: tuple[TableSpec, ...] = SPECS,
                    source: Callable[[TableSpec], DataFrame | None] | None = None) -> Rewritten:
    """Recompute every current table from all of bronze, replacing each whole.

    ``source`` may give the rows of a table from elsewhere, such as a compacted copy of bronze.

    Tables without bronze files are skipped.  Months that no longer hold rows do
    not remain, because each partitioned table is overwritten as a whole.
    """
    rewritten: Rewritten = {}
    for spec in specs:
        bronze = read_bronze(spark, lake, spec.name) if source is None else source(spec)
        if bronze is None:
            continue
        finish_merges(spark, lake, spec)
        rejected = 0
        if spec.required or spec.allowed:
            rejected = _batch_profile(bronze, spec)[2]
            if rejected:
                quarantine_rejected(spark, lake, bronze, spec)
        known = storage.known_schema(spark, lake.silver(spec.name))
        rewritten[spec.name] = _write_whole(spark, lake, spec, _incoming(bronze, spec, known), {"run": None, "rejected": rejected, "moved_from": []})
    return rewritten


def withdraw_days(spark: SparkSession, lake: Lake, spec: TableSpec, days: list[dt.date]) -> DataFrame:
    """Take the drops of ``days`` back out of the lake, as if they had never arrived; returns what this changes.

    Only keys whose current row came with those drops can change: each gets its next-best version back from the
    rest of bronze, or goes.  The result has the columns key, before and after.  Then the rows leave bronze
    and their files the ledger, so the files can be taken anew.  Stopped halfway, it is finished by calling
    it again.
    """
    finish_merges(spark, lake, spec)
    bronze, stored = read_bronze(spark, lake, spec.name), read_silver(spark, lake, spec)
    gone = bronze.where(F.col("ingest_day").isin(days))
    batches = [r[0] for r in gone.select("_batch_id").distinct().collect()]
    held = key_directory.months_of(gone.select(spec.key), lake.months(spec.name, spec.key)) if spec.partitioned else None
    if held is not None:
        stored = stored.where(F.col("order_month").isin(held))
    before = stored.where(F.col("_batch_id").isin(batches))
    rest = bronze.where(~F.col("ingest_day").isin(days)).join(before.select(spec.key), spec.key, "left_semi")
    after = latest_per_key(_incoming(rest, spec, stored.schema), spec.key, spec.version)
    merge = next_merge(spark, lake, spec)
    write_changes(spark, lake, spec, paired(before, after, spec.key), {"run": "withdrawal", "rows": 0, "rejected": 0, "months": []})

    files = gone.select(F.lit(spec.name).alias("table_name"), F.col("_source_file").alias("file_name")).distinct()
    at = run_instant(read_ledger(spark, lake))
    storage.append(files.withColumn("withdrawn_at", instant(at)), lake.withdrawn)
    nothing = spark.createDataFrame([], bronze.schema)
    storage.replace_partitions(nothing, lake.bronze(spec.name), "ingest_day", [d.isoformat() for d in days])
    return read_changes(spark, lake, spec, merge)


def current_table(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """The stored current table of ``spec`` with its output columns (lineage dropped)."""
    df = read_silver(spark, lake, spec)
    if df is None:
        raise FileNotFoundError(f"no current table {spec.name} in {lake.root}")
    cols = list(spec.columns) + (["order_month"] if spec.partitioned else [])
    return df.select(*cols)


def feeds_by_table(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Map landing feed tables (``order_feed`` ...) to the lake's table names."""
    return {s.name: tables[s.feed] for s in SPECS if s.feed in tables}


def pending_files(spark: SparkSession, lake: Lake, table: str) -> DataFrame | None:
    """Files the ledger lists for ``table`` that no merge has recorded yet."""
    ledger = read_ledger(spark, lake)
    if ledger is None:
        return None
    listed = ledger.where(F.col("table_name") == table).select("file_name", "arrival_day")
    if storage.has_data(spark, lake.merged):
        done = _standing(spark, lake, spark.read.parquet(lake.merged), "merged_at").where(F.col("table_name") == table).select("file_name")
        listed = listed.join(done, "file_name", "left_anti")
    return listed


def merge_pending(spark: SparkSession, lake: Lake, specs: tuple[TableSpec, ...] = SPECS,
                  ingested: dict[str, tuple[DataFrame, dt.datetime]] | None = None) -> Rewritten:
    """Merge every ingested file that is not yet merged, then record it as merged.

    The batch is exactly the rows of those files.  ``ingested`` may hand over
    the landed rows a run has just appended (with their ingest instant), so
    they are merged without reading their many small bronze files back; files
    left pending by an earlier run are read from bronze's partitions of their
    days.  A stop after the merge but before the record only repeats an
    idempotent merge on the next run.
    """
    rewritten: Rewritten = {}
    ingested = ingested or {}
    for spec in specs:
        pending = pending_files(spark, lake, spec.name)
        if pending is None:
            continue
        parts_of_batch = []
        older = pending
        if spec.name in ingested:
            rows, now = ingested[spec.name]
            this_run = read_ledger(spark, lake).where(
                (F.col("table_name") == spec.name) & (F.col("ingested_at") == instant(now))).select("file_name")
            mine = with_source(rows).join(this_run.toDF("_source_file"), "_source_file", "left_semi")
            parts_of_batch.append(with_lineage(mine, now))
            older = pending.join(this_run, "file_name", "left_anti")
        days = [r[0] for r in older.select("arrival_day").distinct().collect() if r[0] is not None]
        bronze = read_bronze(spark, lake, spec.name, days) if days else None
        if bronze is not None:
            names = older.select(F.col("file_name").alias("_source_file"))
            parts_of_batch.append(bronze.join(names, "_source_file", "left_semi"))
        if not parts_of_batch:
            continue
        batch = parts_of_batch[0]
        for extra in parts_of_batch[1:]:
            batch = batch.unionByName(extra, allowMissingColumns=True)
        parts = merge_batch(spark, lake, batch, spec)
        if parts:
            rewritten[spec.name] = parts
        record = pending.select("file_name", F.lit(spec.name).alias("table_name"),
                                F.current_timestamp().alias("merged_at"))
        storage.append(record.hint("rebalance"), lake.merged)
    return rewritten


def run_days(spark: SparkSession, lake: Lake, feeds: dict[str, DataFrame],
             days: list[dt.date] | None = None) -> Rewritten:
    """Ingest the landed files of ``days`` (default: every drop) and merge every file not yet merged.

    Many days go through one ingest and one merge per table.  Running it again
    over the same input, or after a stop between ingest and merge, converges to
    the same current tables: the ingest takes nothing twice, and the merge picks
    up whatever was ingested but never merged.
    """
    if days is not None:
        wanted = list(days)
        feeds = {t: f.where(F.col("arrival_day").isin(wanted)) for t, f in feeds.items()}
    now = run_instant(read_ledger(spark, lake))
    ingest_files(spark, lake, feeds, now)
    ingested = {t: (f, now) for t, f in feeds.items()}
    return merge_pending(spark, lake, tuple(s for s in LAKE_SPECS if s.name in feeds), ingested)
