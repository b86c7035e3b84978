"""Loading one monthly delivery, end to end.

Order of writes, each one safe to repeat:

1. ``register`` - the delivery is logged in ``pending_log`` under a batch id
   (an open pending batch of the same feed and period is reused);
2. ``land``     - its text lines become the batch's ``sellout_raw`` partition
   (skipped when the partition is there, unless its landing stopped halfway);
3. ``products`` - unseen products are staged with their keys, then appended to
   ``product_dim`` unless their keys are already there;
4. ``fact``     - the conformed, keyed fact is staged durably, so history and
   publish read one fixed copy;
5. ``history``  - the slices the batch touches are recomputed (survivors plus
   the batch's rows), staged, then overwritten; others are not touched;
6. ``publish``  - the fact is written as the batch's own partition of
   ``publish``, so a retry replaces rather than doubles it;
7. ``commit``   - pending rows move to ``load_log`` and leave ``pending_log``.

Nothing is committed unless every earlier step succeeded, and a rerun after
a failure at any point ends with the same tables as one clean run.

A load that is to run to its end notes this in a journal. If it stops, whichever load
comes next first takes it through step 5, so that both change products and history in
the order in which they began. The stopped load stays pending; its own restart, or
``recover_open_loads``, publishes and commits it. Loads started with ``stop_after``
wait for their restart and hold up no other.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.config import FeedConfig
from varejo.functions.dates import batch_id as format_batch_id
from varejo.functions.layout import store_bucket
from varejo.operators.batches import batch_rows, due_period, files_for_period, open_batch, pending_row, rows_to_commit
from varejo.operators.facts import build_sellout_fact, conform_batch
from varejo.operators.history import upsert_sellout_history
from varejo.operators.products import register_new_products
from varejo.schemas import BATCH_COL, PUBLISH_COLUMNS, RAW_FIELDS, SCHEMAS
from varejo.sources.delimited import land_lines, parse_lines, read_delimited
from varejo.sources.tables import Warehouse
from varejo.sources.workbooks import ingest_workbooks

STEPS = ("register", "land", "products", "fact", "history", "publish", "commit")

SUMMARY_SCHEMA = (
    "period string, file_name string, batch_id string, raw_rows bigint, fact_rows bigint, "
    "new_products bigint, rows_without_product bigint, history_rows bigint"
)


@dataclass
class LoadSummary:
    period: str
    file_name: str
    batch_id: str
    raw_rows: int
    fact_rows: int
    new_products: int
    rows_without_product: int
    history_rows: int


def summaries_frame(spark: SparkSession, summaries: list[LoadSummary]) -> DataFrame:
    return spark.createDataFrame([tuple(asdict(s).values()) for s in summaries], SUMMARY_SCHEMA)


def now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class EmptyDeliveryError(RuntimeError):
    """A delivery produced no raw rows (missing or unreadable file); nothing is committed."""


@dataclass(frozen=True)
class Delivery:
    """A delivery file chosen for loading."""

    period: str
    file_name: str
    path: str | None = None


def land_rows(wh: Warehouse, rows: DataFrame, batch: str) -> DataFrame:
    """Write raw rows (18 fields) as the batch's raw partition; other partitions are unchanged."""
    wh.overwrite_partitions(rows.select(*RAW_FIELDS).withColumn(BATCH_COL, F.lit(batch)), "sellout_raw")
    return batch_rows(wh.read("sellout_raw"), batch)


def land_delivery(wh: Warehouse, feed: FeedConfig, file_name: str, batch: str) -> DataFrame:
    """Parse the file's lines from the line table into the batch's raw partition."""
    return land_rows(wh, land_lines(wh.read("feed_lines"), file_name, batch, feed), batch)


def land_from_lines(wh: Warehouse, feed: FeedConfig, delivery: Delivery, batch: str) -> DataFrame:
    """Landing from the line table (the delivery's text form)."""
    return land_delivery(wh, feed, delivery.file_name, batch)


def land_from_workbook(wh: Warehouse, feed: FeedConfig, delivery: Delivery, batch: str, header_rows: int = 0) -> DataFrame:
    """Landing by reading the delivery workbook at its listed path."""
    return land_rows(wh, ingest_workbooks(wh.spark, delivery.path, feed, header_rows), batch)


def land_from_text_file(wh: Warehouse, feed: FeedConfig, delivery: Delivery, batch: str) -> DataFrame:
    """Landing by reading the delivery's text file at its listed path."""
    return land_rows(wh, read_delimited(wh.spark, delivery.path, feed), batch)


def land_text_files(wh: Warehouse, feed: FeedConfig, folder: str, run_time: datetime | None = None) -> DataFrame:
    """Land every text file under a folder as a raw batch of its own; return file_name and the raw fields.

    A file is named by its folder if that is called ``file_name=...``, else by itself.
    Files may be split for reading anywhere. The driver holds one name per file.
    """
    lines = wh.spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
    if "file_name" not in lines.columns:
        lines = lines.select("line", F.col("_metadata.file_name").alias("file_name"))
    names, when, batches = sorted(r[0] for r in lines.select("file_name").distinct().collect()), run_time or now(), []
    for name in names:
        when = unused_batch_time(wh, when)
        batches.append((name, format_batch_id(when)))
        when += timedelta(seconds=1)
    ids = F.broadcast(wh.spark.createDataFrame(batches, f"file_name string, {BATCH_COL} string"))
    wh.overwrite_partitions(parse_lines(lines, feed, keep=("file_name",)).join(ids, "file_name").select(*RAW_FIELDS, BATCH_COL), "sellout_raw")
    landed = wh.read("sellout_raw").where(F.col(BATCH_COL).isin([b for _, b in batches]))
    return landed.join(ids, BATCH_COL).select("file_name", *RAW_FIELDS)


Lander = Callable[[Warehouse, FeedConfig, Delivery, str], DataFrame]


def register_products(wh: Warehouse, feed: FeedConfig, batch: str) -> DataFrame:
    """Stage the batch's new products and append those whose keys the dimension lacks.

    Once staged, products keep their keys, however little of them was appended before a stop.
    """
    if wh.marked(f"{batch}/keyed"):
        new = wh.staged(f"{batch}/new_products", SCHEMAS["product_dim"])
    else:
        raw = batch_rows(wh.read("sellout_raw"), batch)
        found = register_new_products(raw, wh.read("product_dim"), batch, feed.product_source)
        new = wh.stage(found.select(*SCHEMAS["product_dim"].fieldNames()), f"{batch}/new_products")
        wh.mark(f"{batch}/keyed")
    held = wh.read("product_dim").select("chave_produto", "last_upd_date")
    missing = wh.stage(new.join(held, ["chave_produto", "last_upd_date"], "left_anti"), f"{batch}/new_products_missing")
    wh.append(missing, "product_dim")
    return new


def build_fact(wh: Warehouse, feed: FeedConfig, batch: str) -> DataFrame:
    """Conform the batch, attach product keys, and stage the fact durably."""
    raw = batch_rows(wh.read("sellout_raw"), batch)
    conformed = conform_batch(raw, wh.read("store_dim"), wh.read("brand_map"), feed)
    fact = build_sellout_fact(conformed, wh.read("product_dim"), feed)
    return wh.stage(fact, f"{batch}/fact")


SLICE_SCHEMA = "semana2_data date, store_bucket int"


def touched_slices(wh: Warehouse, fact: DataFrame, batch: str) -> list[tuple]:
    """(month, store bucket) slices of history the batch's fact falls in or that hold rows of the batch.

    A fact row can only replace history rows of its own month and store, so
    only these slices change, together with those that already hold rows
    of this batch id (they are dropped).  Those are found with a filter on the
    batch id pushed to the Parquet scan; batch ids grow with time, so files
    holding only older batches are skipped from their statistics.  The list is
    bounded by months times buckets.
    """
    slices = fact.select("semana2_data", store_bucket("cnpj_pdv").alias("store_bucket"))
    return slices_of(slices.union(slices_with(wh, F.col(BATCH_COL) == F.lit(batch))))


def slices_with(wh: Warehouse, chosen: Column) -> DataFrame:
    """The history slices of the chosen rows, repeats included."""
    return wh.read_with_layout("sellout_hist").where(chosen).select("semana2_data", "store_bucket")


def slices_of(slices: DataFrame) -> list[tuple]:
    return [tuple(r) for r in slices.distinct().collect()]


def history_slices(history: DataFrame, slices: list[tuple]) -> DataFrame:
    """History rows of the given (month, store bucket) slices; a NULL month selects
    the NULL-month folder.  ``history`` must carry ``store_bucket``
    (``Warehouse.read_with_layout``), so on the partitioned history this is a
    partition filter and only those slices' files are read."""
    buckets_by_month: dict = {}
    for month, bucket in slices:
        buckets_by_month.setdefault(month, set()).add(bucket)
    cond = F.lit(False)
    for month, buckets in buckets_by_month.items():
        same_month = F.col("semana2_data").isNull() if month is None else F.col("semana2_data") == F.lit(month)
        cond = cond | (same_month & F.col("store_bucket").isin(sorted(buckets)))
    return history.where(cond).drop("store_bucket")


def upsert_history(wh: Warehouse, fact: DataFrame, batch: str) -> None:
    """Put the batch's fact in history, rewriting only the slices it touches."""
    finish_overwrite(wh)
    slices = touched_slices(wh, fact, batch)
    history = history_slices(wh.read_with_layout("sellout_hist"), slices)
    replace_slices(wh, upsert_sellout_history(history, fact, batch), slices, batch)


def replace_slices(wh: Warehouse, rows: DataFrame, slices: list[tuple], owner: str) -> None:
    """Overwrite history slices with rows, which may read them.

    From the moment the staged copy is whole until history has taken it over, the
    owner's name beside it tells everyone who changes history to finish this overwrite first.
    """
    wh.stage(rows, "history/rows")
    wh.stage(wh.spark.createDataFrame(slices, SLICE_SCHEMA), "history/slices")
    wh.stage(wh.spark.createDataFrame([(owner,)], OWNER_SCHEMA).coalesce(1), "history/owner")
    finish_overwrite(wh)


OWNER_SCHEMA = "owner string"

#: The mark that stored totals cover all of history, and the slices changed since they were counted.
TOTALS_COUNTED, STALE_TOTALS = "totals/counted", "totals/stale"


def finish_overwrite(wh: Warehouse) -> None:
    """Put the staged slices in place if an overwrite of history is under way, and note that its owner's is done."""
    owner = wh.staged("history/owner", OWNER_SCHEMA)
    owner = owner.first() if owner is not None else None
    if owner is None:
        return
    if wh.marked(TOTALS_COUNTED):
        wh.stage_more(wh.staged("history/slices", SLICE_SCHEMA), STALE_TOTALS)
    staged = wh.staged("history/rows", SCHEMAS["sellout_hist"])
    wh.overwrite_partitions(staged, "sellout_hist")
    # A slice left without rows (it held only rows that go) is emptied.
    kept = set(slices_of(staged.select("semana2_data", store_bucket("cnpj_pdv"))))
    emptied = [tuple(s) for s in wh.staged("history/slices", SLICE_SCHEMA).collect() if tuple(s) not in kept]
    if emptied:
        wh.clear_partitions("sellout_hist", emptied)
    wh.mark(f"{owner.owner}/in_history")
    wh.release("history/owner", OWNER_SCHEMA)
    wh.release("history/rows", SCHEMAS["sellout_hist"])


def publish(wh: Warehouse, fact: DataFrame) -> None:
    """Write the fact as its batch's partition of the publish table."""
    wh.overwrite_partitions(fact, "publish")


def published_rows(wh: Warehouse) -> DataFrame:
    """What readers of the publish table see: 30 columns, no batch id."""
    return wh.read("publish").select(*PUBLISH_COLUMNS)


def commit(wh: Warehouse, chosen: Column | None = None) -> None:
    """Move the chosen pending rows (or all) to the committed log, then remove them from pending.

    Rows that a stopped attempt already moved are not moved again.
    """
    pending = wh.read("pending_log")
    chosen = F.lit(True) if chosen is None else F.coalesce(chosen, F.lit(False))
    wh.append(wh.stage(rows_to_commit(pending.where(chosen), wh.read("load_log")), "commit"), "load_log")
    wh.replace(pending.where(~chosen), "pending_log")


def unused_batch_time(wh: Warehouse, when: datetime) -> datetime:
    """The first second from ``when`` on whose batch id no raw row and no log row holds."""
    tables = [wh.read(name).select(BATCH_COL) for name in ("sellout_raw", "load_log", "pending_log")]
    while any(t.where(F.col(BATCH_COL) == format_batch_id(when)).limit(1).count() for t in tables):
        when += timedelta(seconds=1)
    return when


def register_batch(
    wh: Warehouse, feed: FeedConfig, delivery: Delivery, run_time: datetime | None = None, resume: bool = True
) -> str:
    """The batch id of the delivery: an open pending batch of its period when
    ``resume``, otherwise a new pending row under the run time's batch id."""
    batch = open_batch(wh.read("pending_log"), feed.feed, delivery.period) if resume else None
    if batch is None:
        when = unused_batch_time(wh, run_time or now())
        batch = format_batch_id(when)
        wh.append(pending_row(wh.spark, feed.feed, delivery.file_name, delivery.period, when), "pending_log")
    return batch


def run_batch_registration(wh: Warehouse, feed: FeedConfig, run_time: datetime | None = None) -> str | None:
    """Log the feed's next due delivery as pending unless that period is already pending.

    Returns the batch id in use for the period, or None when no file is due.
    """
    period = due_period(wh.read("delivery_files"), wh.read("load_log"), feed.feed, feed.file_token)
    delivery = delivery_for(wh, feed, period)
    return register_batch(wh, feed, delivery, run_time) if delivery else None


def run_batch(
    wh: Warehouse,
    feed: FeedConfig,
    delivery: Delivery,
    run_time: datetime | None = None,
    resume: bool = True,
    stop_after: str | None = None,
    lander: Lander = land_from_lines,
) -> LoadSummary | None:
    """Load one delivery file as a batch; return its summary, or None when stopped early.

    ``resume`` reuses an open pending batch of the same period and commits all
    of the feed's pending rows of that period (otherwise only this batch's).  ``stop_after``
    names the last step to run, leaving the batch pending (for example to
    review the staged fact before it is published).  ``lander`` turns the
    delivery into raw rows when the batch has none yet.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
    batch = register_batch(wh, feed, delivery, run_time, resume)
    if stop_after == "register":
        return None
    entry = JournalEntry(batch, json.dumps(asdict(feed)), delivery.period, delivery.file_name, delivery.path, resume)
    if stop_after is None:
        wh.stage(wh.spark.createDataFrame([astuple(entry)], JOURNAL_SCHEMA).coalesce(1), f"{batch}/journal")
    for other in journal(wh):
        if other.batch < batch:
            write_through_history(wh, other, lander)
    return run_entry(wh, entry, lander, stop_after)


@dataclass(frozen=True)
class JournalEntry:
    """A load under way: its batch, feed settings and delivery, and whether it commits its whole period."""

    batch: str
    feed_settings: str
    period: str
    file_name: str
    path: str | None
    whole_period: bool

    @property
    def feed(self) -> FeedConfig:
        return FeedConfig(**json.loads(self.feed_settings))


JOURNAL_SCHEMA = "batch string, feed_settings string, period string, file_name string, path string, whole_period boolean"


def journal(wh: Warehouse) -> list[JournalEntry]:
    """Loads that were to run to their end and are still pending, oldest first."""
    batches = sorted(r[0] for r in wh.read("pending_log").select(BATCH_COL).distinct().collect())
    entries = [wh.staged(f"{batch}/journal", JOURNAL_SCHEMA) for batch in batches]
    return [JournalEntry(*r) for e in entries if e is not None for r in e.collect()]


def landed_rows(wh: Warehouse, entry: JournalEntry, lander: Lander) -> DataFrame:
    """The batch's raw rows, landed now if there are none or an earlier landing stopped halfway."""
    rows = batch_rows(wh.read("sellout_raw"), entry.batch)
    if rows.isEmpty() or wh.marked(f"{entry.batch}/landing"):
        wh.mark(f"{entry.batch}/landing")
        rows = lander(wh, entry.feed, Delivery(entry.period, entry.file_name, entry.path), entry.batch)
        if rows.isEmpty():
            raise EmptyDeliveryError(f"delivery {entry.file_name} of {entry.period} gave no rows; batch {entry.batch} stays pending")
        wh.unmark(f"{entry.batch}/landing")
    return rows


def write_through_history(wh: Warehouse, entry: JournalEntry, lander: Lander, stop_after: str | None = None) -> bool:
    """Land the batch and write its products, fact and history; False if told to stop before the end of that."""
    batch = entry.batch
    finish_overwrite(wh)
    if wh.marked(f"{batch}/in_history"):
        return True
    landed_rows(wh, entry, lander)
    if stop_after == "land":
        return False
    register_products(wh, entry.feed, batch)
    if stop_after == "products":
        return False
    fact = build_fact(wh, entry.feed, batch)
    if stop_after == "fact":
        return False
    upsert_history(wh, fact, batch)
    return True


def run_entry(wh: Warehouse, entry: JournalEntry, lander: Lander, stop_after: str | None = None) -> LoadSummary | None:
    """Take a registered batch to its end, from wherever it stands."""
    batch, feed = entry.batch, entry.feed
    if not write_through_history(wh, entry, lander, stop_after) or stop_after == "history":
        return None
    new, fact = (wh.staged(f"{batch}/{key}", STAGED_SCHEMAS[key]) for key in ("new_products", "fact"))
    publish(wh, fact)
    if stop_after == "publish":
        return None

    fact_counts = fact.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("product_id").isNull(), 1)).alias("keyless")
    ).first()
    summary = LoadSummary(
        period=entry.period,
        file_name=entry.file_name,
        batch_id=batch,
        raw_rows=batch_rows(wh.read("sellout_raw"), batch).count(),
        fact_rows=fact_counts["rows"],
        new_products=new.count(),
        rows_without_product=fact_counts["keyless"],
        history_rows=wh.read("sellout_hist").count(),
    )
    own = F.col(BATCH_COL) == batch
    commit(wh, (F.col("sourcefile") == feed.feed) & (F.col("semana_fim") == entry.period) | own if entry.whole_period else own)
    for key, schema in STAGED_SCHEMAS.items():
        wh.release(f"{batch}/{key}", schema)
    return summary


# What a load stages under its batch id.
STAGED_SCHEMAS = {
    "new_products": SCHEMAS["product_dim"],
    "new_products_missing": SCHEMAS["product_dim"],
    "fact": SCHEMAS["sellout_hist"],
    "journal": JOURNAL_SCHEMA,
}


def recover_open_loads(wh: Warehouse, lander: Lander = land_from_lines) -> list[LoadSummary]:
    """Finish all loads that stopped on their way, of whatever feed, in the order in which they began.

    Pending batches that no load has taken up, or that were told to wait, stay pending.
    """
    return [run_entry(wh, entry, lander) for entry in journal(wh)]


def delivery_for(wh: Warehouse, feed: FeedConfig, period: str | None) -> Delivery | None:
    """The accepted delivery file of a period, if the listing has one."""
    if period is None:
        return None
    chosen = files_for_period(wh.read("delivery_files"), feed.file_token, period).collect()
    return Delivery(period, chosen[0].file_name, chosen[0].path) if chosen else None


def load_next_delivery(
    wh: Warehouse,
    feed: FeedConfig,
    run_time: datetime | None = None,
    start_period: str | None = None,
    stop_after: str | None = None,
    lander: Lander = land_from_lines,
) -> LoadSummary | None:
    """Finish the feed's newest open batch, or else load its next due delivery.

    None when no batch is open and no file is due.
    """
    opened = open_delivery(wh, feed)
    if opened is not None:
        return run_batch(wh, feed, opened, run_time, stop_after=stop_after, lander=lander)
    period = due_period(wh.read("delivery_files"), wh.read("load_log"), feed.feed, feed.file_token, start_period)
    delivery = delivery_for(wh, feed, period)
    if delivery is None:
        return None
    return run_batch(wh, feed, delivery, run_time, stop_after=stop_after, lander=lander)


def catch_up_deliveries(
    wh: Warehouse, feed: FeedConfig, run_time: datetime | None = None, lander: Lander = land_from_lines
) -> list[LoadSummary]:
    """Load due deliveries one month at a time until a month has no file.

    Each round sees the tables the previous round committed; run times (and
    so batch ids) increase by one second per round.
    """
    start = run_time or now()
    loaded: list[LoadSummary] = []
    while True:
        summary = load_next_delivery(wh, feed, start + timedelta(seconds=len(loaded)), lander=lander)
        if summary is None:
            return loaded
        loaded.append(summary)


def reload_period(
    wh: Warehouse, feed: FeedConfig, period: str, run_time: datetime | None = None, lander: Lander = land_from_lines
) -> LoadSummary | None:
    """Reload one month under a new batch id, whatever the committed log says.

    Restated history keys are replaced, the publish table gains the batch, and
    the committed log gains this batch's row only.
    """
    delivery = delivery_for(wh, feed, period)
    if delivery is None:
        return None
    return run_batch(wh, feed, delivery, run_time, resume=False, lander=lander)


def open_delivery(wh: Warehouse, feed: FeedConfig) -> Delivery | None:
    """The delivery of the feed's newest pending batch, if one is pending."""
    pending = wh.read("pending_log").where(F.col("sourcefile") == feed.feed)
    newest = pending.orderBy(F.col(BATCH_COL).desc()).limit(1).collect()
    if not newest:
        return None
    row = newest[0]
    listed = wh.read("delivery_files").where(F.col("file_name") == F.lit(row.targettable)).select("path").limit(1).collect()
    return Delivery(row.semana_fim, row.targettable, listed[0].path if listed else None)


def restart_failed_load(
    wh: Warehouse, feed: FeedConfig, run_time: datetime | None = None, lander: Lander = land_from_lines
) -> LoadSummary | None:
    """Finish the feed's newest pending batch, whichever step it stopped after.

    With nothing pending this is an ordinary ``load_next_delivery``, which resumes too.
    """
    return load_next_delivery(wh, feed, run_time, lander=lander)
