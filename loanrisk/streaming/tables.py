"""Stream sources and merge-on-read tables kept current by a stream.

Parquet files cannot be updated in place, and rewriting a whole table on
every micro-batch would cost the size of the table per batch. Instead each
micro-batch writes only the rows it changed, into its own folder
(`batch_id=<n>`, overwritten if the batch is replayed, so a restart never
duplicates rows), and a catalog view presents the current table by combining
the change folders: the last value per key by batch, or, for delivered rows,
the greatest line id per key over the starting table. Writing costs the size
of the batch; the view's aggregation is combined map-side when read, and
accumulated change folders are folded into a snapshot between runs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from loanrisk.session import shared_path
from loanrisk.sources.sinks import DEFAULT_DATABASE, ensure_database, qualified


# Batch id of the empty seed snapshot, below every real batch id.
NO_SNAPSHOT = -2


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (a folder, or a single file) as a stream of new files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        # A file source watches a folder; a one-file table is read through its folder.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_root(spark: SparkSession, name: str, source: str) -> str:
    """Shared folder for one stream over one source: checkpoint and change folders."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return shared_path(spark, "streams", f"{name}-{digest}")


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (a replay rewrites it)."""
    rows.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


def parquet_source(path: str) -> str:
    """SQL table reference for Parquet files at `path`."""
    return "parquet.`" + path.replace("`", "``") + "`"


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """(Re)define catalog view `name` and return it."""
    ensure_database(spark, DEFAULT_DATABASE)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(name)} AS {sql}")
    return spark.table(qualified(name))


def latest_with_snapshot_sql(changes: str, snapshots: str, key: list[str], values: list[str]) -> str:
    """Current rows of an update-mode change log: per key, the values written
    by the latest batch (NULL keys group together). Reading starts from the
    newest snapshot folder (`upto=<batch id>`, the full table as of that
    batch) and takes only change folders of later batches."""
    cols = ", ".join(f"`{c}`" for c in [*key, *values])
    # The seed snapshot (upto=-2) has no rows, so an empty maximum means "no snapshot yet".
    newest = f"(SELECT coalesce(max(upto), {NO_SNAPSHOT}) FROM {parquet_source(snapshots)})"
    merged = (
        f"SELECT {cols}, upto AS batch_id FROM {parquet_source(snapshots)} WHERE upto = {newest} "
        f"UNION ALL SELECT {cols}, batch_id FROM {parquet_source(changes)} WHERE batch_id > {newest}"
    )
    payload = ", ".join(f"'{v}', `{v}`" for v in values)
    keys = ", ".join(f"`{k}`" for k in key)
    fields = ", ".join(f"r.`{v}` AS `{v}`" for v in values)
    return (
        f"SELECT {keys}, {fields} FROM (SELECT {keys}, max_by(named_struct({payload}), batch_id) AS r "
        f"FROM ({merged}) GROUP BY {keys})"
    )


def compact(spark: SparkSession, view: str, changes: str, snapshots: str, compact_after: int) -> int | None:
    """Write the view's current rows as a new snapshot when at least
    `compact_after` change folders have landed since the newest one.

    Run only while the stream that writes `changes` is stopped. Returns the
    batch id of the new snapshot, or None.
    """
    from pyspark.sql import functions as F

    newest = spark.read.parquet(snapshots).agg(F.coalesce(F.max("upto"), F.lit(NO_SNAPSHOT))).first()[0]
    later = [
        r[0]
        for r in spark.read.parquet(changes).where(F.col("batch_id") > newest).select("batch_id").distinct().collect()
    ]
    if len(later) < compact_after:
        return None
    upto = max(later)
    spark.table(qualified(view)).write.mode("overwrite").parquet(os.path.join(snapshots, f"upto={upto}"))
    return upto


def upserted_sql(starting: str, folder: str, key: list[str], columns: list[str], order: str = "line_id") -> str:
    """The starting table with every delivered key replaced by its delivered row
    with the greatest `order`; a missing key part equals only another missing one."""
    keys = ", ".join(f"`{k}`" for k in key)
    payload = [c for c in columns if c not in key]
    struct = ", ".join(f"'{c}', `{c}`" for c in payload)
    match = " AND ".join(f"b.`{k}` <=> w.`{k}`" for k in key)
    names = ", ".join(f"b.`{c}`" for c in columns)
    winners = ", ".join(f"w.`{c}`" if c in key else f"w.r.`{c}`" for c in columns)
    return (
        f"WITH w AS (SELECT {keys}, max_by(named_struct({struct}), `{order}`) AS r "
        f"FROM {parquet_source(folder)} GROUP BY {keys}) "
        f"SELECT {names} FROM {parquet_source(starting)} b LEFT ANTI JOIN w ON {match} "
        f"UNION ALL SELECT {winners} FROM w"
    )


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
