"""Structured Streaming over ledger delivery files.

Delivery files land in a folder; each stream reads them with the declared ledger schema and keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off.

Every stream keeps a clean ledger with one row per trans_id, partitioned by range of ids and by the
micro-batch that brought the posting. The earliest delivery of a posting counts, whichever arrives
first. So each micro-batch is compared with the id ranges it touches, which gives its *changes*: new
postings, and postings whose values an earlier delivery corrects (the old row counts -1, the new one
+1). Corrected rows stay in the partition of the row they replace; only such partitions are rewritten.

Alerts and totals follow from the changes alone. Sums take them with their sign. Only where a correction
takes away an account's last posting is the one before it looked up in the ledger. Totals live in a
table partitioned by a hash bucket of the account, of which touched buckets are rewritten.

Changes and rewritten partitions are staged under the stream's id and the batch number. A micro-batch
that is repeated after a stop takes them from there, so it writes exactly what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, LedgerConfig
from ledgerlens.functions import codes
from ledgerlens.functions import columns as C
from ledgerlens.operators import silver
from ledgerlens.schemas import RAW_SCHEMAS
from ledgerlens.sources.layers import replace_partitions, staged

BUCKETS = 64
ID_RANGE = 1_000_000
#: Most tasks that write into one id range or bucket.
WRITERS = 8
MONEY_SUM = "decimal(28,2)"
LEDGER = ("trans_id bigint, account_id bigint, trans_date date, direction string, operation string, "
          "amount decimal(18,2), balance decimal(18,2), purpose string, first_ingested_at timestamp_ntz")
ALERT_COLUMNS = ["trans_id", "account_id", "trans_date", "amount", "balance", "first_ingested_at"]
TOTALS = ["n_transactions", "money_in", "money_out", "net_flow", "n_penalty", "n_negative"]


def delivery_stream(spark: SparkSession, source_dir: str, pattern: str = "trans*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Ledger delivery files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["trans"]).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that the stream's checkpoint keeps over restarts."""
    return spark.read.json(f"{checkpoint_dir}/metadata").first().id


# the ledger and its changes ---------------------------------------------------
def posting_changes(spark: SparkSession, postings: DataFrame, ledger_dir: str, batch_id: int) -> DataFrame:
    """The ledger's columns, id_range, batch and sign: rows to add (1) and rows they replace (-1).

    ``postings`` has one row per trans_id. Posting ids rise with time, so a batch touches neighbouring
    id ranges, and only those from its lowest to its highest are read."""
    postings = postings.withColumn("id_range", F.floor(F.col("trans_id") / ID_RANGE).cast("long"))
    ledger = _read_or_none(spark, ledger_dir)
    if ledger is None:
        return postings.select("*", F.lit(batch_id).alias("batch"), F.lit(1).alias("sign"))
    lowest, highest = postings.agg(F.min("id_range"), F.max("id_range")).first()
    columns = postings.columns
    known = ledger.where(F.col("id_range").between(lowest, highest)).select(
        F.col("trans_id").alias("known_id"), F.struct(*columns, "batch").alias("known"))
    joined = postings.join(known, F.col("trans_id") == F.col("known_id"), "left")
    earlier = F.col("known").isNull() | (F.col("first_ingested_at") < F.col("known.first_ingested_at"))
    now = F.struct(*columns, F.coalesce("known.batch", F.lit(batch_id)).alias("batch"), F.lit(1).alias("sign"))
    before = F.struct(*[F.col(f"known.{c}").alias(c) for c in [*columns, "batch"]], F.lit(-1).alias("sign"))
    return joined.where(earlier).select(F.explode(F.when(F.col("known").isNull(), F.array(now)).otherwise(F.array(now, before))).alias("c")).select("c.*")


def write_changes(spark: SparkSession, changes: DataFrame, ledger_dir: str, step: str) -> None:
    """Bring the changes into the ledger; partitions without a replaced row are left alone."""
    def rows() -> DataFrame:
        added = changes.where("sign = 1").drop("sign")
        ledger, replaced = _read_or_none(spark, ledger_dir), changes.where("sign = -1")
        if ledger is not None:
            kept = (ledger.join(replaced.select("id_range", "batch").distinct(), ["id_range", "batch"], "left_semi")
                    .join(replaced.select("trans_id"), "trans_id", "left_anti"))
            added = added.unionByName(kept)
        return added.repartition("id_range", F.pmod("trans_id", F.lit(WRITERS)))

    replace_partitions(spark, rows, ledger_dir, ["id_range", "batch"], step)


def follow_ledger(spark: SparkSession, source_dir: str, ledger_dir: str, checkpoint_dir: str, pattern: str,
                  max_files_per_trigger: int | None, config: LedgerConfig,
                  then: Callable[[DataFrame, int, str], None] = lambda changes, batch_id, step: None) -> None:
    """Process all deliveries that have arrived: update the ledger, then call ``then`` with each
    micro-batch's changes, its number, and a name that stays the same when it is repeated."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        step = f"{_stream_id(spark, checkpoint_dir)}-{batch_id}"

        def compared() -> DataFrame:
            first = silver.first_deliveries(batch, silver.SILVER_SOURCE_COLUMNS)
            return posting_changes(spark, silver.clean_postings(first, config, keep=["first_ingested_at"]), ledger_dir, batch_id)

        changes = staged(spark, compared, f"{ledger_dir}_changes", step)
        write_changes(spark, changes, ledger_dir, step)
        then(changes, batch_id, step)

    stream = delivery_stream(spark, source_dir, pattern, max_files_per_trigger)
    query = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
           pattern: str = "trans*.parquet", max_files_per_trigger: int | None = None,
           config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep the clean ledger at ``sink_dir`` current: each posting once, as first delivered; returns the ledger."""
    follow_ledger(spark, source_dir, sink_dir, checkpoint_dir, pattern, max_files_per_trigger, config)
    empty = spark.createDataFrame([], LEDGER)
    ledger = _read_or_none(spark, sink_dir)
    return empty if ledger is None else ledger.select(*empty.columns)


def overdraft_alerts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                     pattern: str = "trans*.parquet", max_files_per_trigger: int | None = None,
                     config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """One alert per posting that leaves its account below zero, never two for one trans_id.

    Each micro-batch appends its alerts, and what became of alerts whose posting it corrected; the
    earliest delivery of a posting then tells whether its alert stands."""
    alert_dir = f"{sink_dir}/alerts"

    def raise_alerts(changes: DataFrame, batch_id: int, step: str) -> None:
        doubtful = changes.where("balance < 0").select("trans_id").distinct()
        alerts = changes.where("sign = 1").join(doubtful, "trans_id", "left_semi").select(*ALERT_COLUMNS)
        alerts.write.mode("overwrite").parquet(f"{alert_dir}/batch={batch_id}")

    follow_ledger(spark, source_dir, f"{sink_dir}/ledger", checkpoint_dir, pattern, max_files_per_trigger, config, raise_alerts)
    alerts = _read_or_none(spark, alert_dir)
    if alerts is None:
        return spark.createDataFrame([], LEDGER).select(*ALERT_COLUMNS)
    values = [c for c in ALERT_COLUMNS if c != "trans_id"]
    latest = alerts.groupBy("trans_id").agg(F.min(F.struct("first_ingested_at", *values[:-1])).alias("a"))
    return latest.select("trans_id", *[f"a.{c}" for c in values]).where("balance < 0")


# totals per account, or per account and month -----------------------------------
def _latest(condition=None):
    """The last posting with a balance, by date and id, as (trans_date, trans_id, balance)."""
    known = F.col("balance").isNotNull() if condition is None else F.col("balance").isNotNull() & condition
    return F.max(F.when(known, F.struct("trans_date", "trans_id", "balance")))


def change_totals(changes: DataFrame, keys: list[str]) -> DataFrame:
    """What the changes add to the sums of each key, and the last posting they add and take away."""
    sign, amount = F.col("sign"), F.col("amount")
    money = lambda value: F.sum(sign * value).cast(MONEY_SUM)
    return changes.groupBy(*keys).agg(
        F.sum(sign).alias("n_transactions"),
        money(F.when(F.col("direction") == codes.CREDIT, amount).otherwise(0)).alias("money_in"),
        money(F.when(F.col("direction") == codes.DEBIT, amount).otherwise(0)).alias("money_out"),
        money(C.signed_amount("direction", "amount")).alias("net_flow"),
        F.sum(F.when(F.col("purpose") == codes.PENALTY_PURPOSE, sign).otherwise(0)).alias("n_penalty"),
        F.sum(F.when(F.col("balance") < 0, sign).otherwise(0)).alias("n_negative"),
        _latest(sign == 1).alias("added"), _latest(sign == -1).alias("removed"))


def _with_month(postings: DataFrame) -> DataFrame:
    return postings.withColumn("month_start", F.trunc("trans_date", "month"))


def update_totals(spark: SparkSession, changes: DataFrame, ledger_dir: str, table_dir: str, keys: list[str], step: str) -> None:
    """Bring the changes into a table of totals (``keys``, sums, last posting), in the buckets they touch.

    ``ledger_dir`` already has the changes. A key may end with no postings; its row then stays with a
    count of zero, so that no bucket becomes empty and escapes being rewritten."""
    bucket = F.pmod(F.xxhash64("account_id"), F.lit(BUCKETS)).cast("int").alias("bucket")

    def merged() -> DataFrame:
        delta, current = change_totals(changes, keys), _read_or_none(spark, table_dir)
        if current is None:
            return delta.select(*keys, *TOTALS, F.col("added").alias("last"), bucket)
        touched = current.join(F.broadcast(changes.select(bucket).distinct()), "bucket", "left_semi")
        same = [F.col(f"c.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]
        both = touched.alias("c").join(delta.alias("d"), same, "full")
        # Nothing in the table is later than its last posting, so taking that away is the only way to lose it.
        lost = F.coalesce(F.col("d.removed") == F.col("c.last"), F.lit(False))
        joined = both.select(
            *[F.coalesce(f"c.{k}", f"d.{k}").alias(k) for k in keys],
            *[(F.coalesce(f"c.{t}", F.lit(0)) + F.coalesce(f"d.{t}", F.lit(0))).cast(current.schema[t].dataType).alias(t) for t in TOTALS],
            F.greatest("c.last", "d.added").alias("last"), lost.alias("lost"))
        if changes.where("sign = -1").isEmpty():
            return joined.select(*keys, *TOTALS, "last", bucket)
        postings = _with_month(spark.read.parquet(ledger_dir)).join(joined.where("lost").select("account_id").distinct(), "account_id", "left_semi")
        found = postings.groupBy(*keys).agg(_latest().alias("found")).alias("f")
        again = joined.alias("j").join(found, [F.col(f"j.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys], "left")
        return again.select(*[F.col(f"j.{c}") for c in [*keys, *TOTALS]],
                            F.when(F.col("lost"), F.col("found")).otherwise(F.col("last")).alias("last")).select("*", bucket)

    replace_partitions(spark, lambda: merged().repartition("bucket", F.pmod("account_id", F.lit(WRITERS))), table_dir, "bucket", step)


def _follow_totals(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, pattern: str,
                   max_files_per_trigger: int | None, config: LedgerConfig, keys: list[str]) -> DataFrame:
    ledger_dir, totals_dir = f"{table_dir}/ledger", f"{table_dir}/totals"
    follow_ledger(spark, source_dir, ledger_dir, checkpoint_dir, pattern, max_files_per_trigger, config,
                  lambda changes, batch_id, step: update_totals(spark, _with_month(changes), ledger_dir, totals_dir, keys, step))
    table = _read_or_none(spark, totals_dir)
    if table is None:
        nothing = _with_month(spark.createDataFrame([], LEDGER)).withColumn("sign", F.lit(1))
        table = change_totals(nothing, keys).withColumnRenamed("added", "last")
    return table.where("n_transactions > 0")


def monthly_activity(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     pattern: str = "trans*.parquet", max_files_per_trigger: int | None = None,
                     config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (account, month) activity of all postings, kept current as deliveries arrive."""
    totals = _follow_totals(spark, source_dir, table_dir, checkpoint_dir, pattern, max_files_per_trigger, config, ["account_id", "month_start"])
    return totals.select("account_id", "month_start", *TOTALS[:-1], (F.col("n_negative") > 0).cast("int").alias("had_negative_balance"),
                         F.col("last.balance").alias("end_balance"))


def closing_balance(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                    pattern: str = "trans*.parquet", max_files_per_trigger: int | None = None,
                    config: LedgerConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each account's latest posting and balance, whatever the order deliveries arrive in."""
    totals = _follow_totals(spark, source_dir, table_dir, checkpoint_dir, pattern, max_files_per_trigger, config, ["account_id"])
    return totals.where("last is not null").select("account_id", F.col("last.trans_id").alias("last_trans_id"),
                                                   F.col("last.trans_date").alias("last_date"), F.col("last.balance").alias("closing_balance"))
