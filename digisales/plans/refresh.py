"""Writing the mart: full refresh, first-run creation, resume and incremental merge.

A full refresh writes five staging tables (valued sales, agent flag, first issue
dates, holdings, follow-on candidates) and then the 36-column mart from what was
written, each to a new version folder.  One commit makes all six current together,
so a run that stops anywhere leaves the old mart readable beside its own staging
tables.  Finished steps are recorded in a log kept beside the tables, with the run
date and a fingerprint of the input files:

* ``resume_mart_refresh`` goes on with an interrupted run: it keeps the staging
  versions that this run had finished and writes the others, so no staging rows of
  two runs are mixed;
* ``incremental_mart_refresh`` recomputes only the owners whose rows changed
  and merges them into the existing mart.  Every mart row belongs to one owner
  and depends only on that owner's policies, links, submissions, customer row
  and datamart rows (plus the lookup tables), so the merge equals a full
  refresh.  It falls back to a full refresh where the stored mart was not built
  from the earlier inputs, a lookup table changed, or the run date is in another year.

Staging tables are bucketed by owner, so the last joins read them without a shuffle.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.functions.calendar import as_date
from digisales.plans.mart import (
    MART_STAGES,
    assemble_from_stages,
    digital_sales_mart,
    mart_stage_frames,
)
from digisales.schemas import INPUT_SCHEMAS, MART_COLUMNS
from digisales.session import discard, written
from digisales.sources.store import TableStore, committed, file_version
from digisales.sources.tables import Inputs

MART_TABLE = "digital_sales_mart"
LOG_FOLDER = "_refresh_log"

# Lookup tables: a change may move any owner's rows.
LOOKUP_TABLES = ("margin_history", "plan_map", "location_map", "agents", "agent_scorecard")

_LOG_SCHEMA = "run_id string, as_of date, fingerprint string, step string, version string, finished_at timestamp"


def input_fingerprint(t: Inputs) -> str:
    """A digest of the files behind every input: names, lengths and times of change; no data is read."""
    h = hashlib.sha256()
    for name in INPUT_SCHEMAS:
        h.update(name.encode())
        for f in sorted(t.table(name).inputFiles()):
            h.update(f"{f} {file_version(t.spark, f)}".encode())
    return h.hexdigest()[:16]


def _log_path(store: TableStore) -> str:
    return f"{store.location}/{LOG_FOLDER}"


def refresh_log(store: TableStore) -> DataFrame:
    """Every finished step of every refresh run in this store, with the version that it wrote."""
    if not committed(store.spark, _log_path(store)):
        return store.spark.createDataFrame([], _LOG_SCHEMA)
    return store.spark.read.schema(_LOG_SCHEMA).parquet(_log_path(store))


def _staged(store: TableStore, df: DataFrame, name: str, create: bool) -> dict:
    """Write one staging table or the mart to a new version; it keeps its columns unless created anew."""
    rows = df if create or not store.exists(name) else store.conformed(df, name)
    owner = next((c for c in MART_STAGES.get(name, ()) if c in ("cli_num", "po_num")), None)
    return store.stage(rows, name, bucket_by=owner)


def staged_mart(
    t: Inputs, store: TableStore, as_of=None, create: bool = False, run_id: str | None = None, done: dict[str, dict] | None = None
) -> tuple[dict[str, dict], dict[str, str]]:
    """New versions of the staging tables and the mart, none current yet, and the facts to commit them with.

    ``done`` holds versions that the run ``run_id`` has already written.
    """
    as_of = as_date(as_of)
    facts = {"run_id": run_id or uuid.uuid4().hex[:12], "as_of": as_of.isoformat(), "fingerprint": input_fingerprint(t)}
    versions = dict(done or {})
    for name, df in mart_stage_frames(t, as_of).items():
        if name not in versions:
            versions[name] = _staged(store, df, name, create)
            step = (facts["run_id"], as_of, facts["fingerprint"], name, json.dumps(versions[name]), _dt.datetime.now())
            store.spark.createDataFrame([step], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(store))
    stages = {name: store.read_version(name, versions[name]) for name in MART_STAGES}
    versions[MART_TABLE] = _staged(store, assemble_from_stages(stages, t), MART_TABLE, create)
    return versions, facts


def refresh_mart(t: Inputs, store: TableStore, as_of=None, create: bool = False) -> DataFrame:
    """Replace the five staging tables and the mart built from them, all at once.

    With ``create`` every table takes the columns of its query (first run or schema
    change); otherwise existing tables keep their definition and get all rows
    replaced.  Returns the mart table.
    """
    versions, facts = staged_mart(t, store, as_of, create)
    store.commit(versions, **facts)
    return store.read(MART_TABLE)


def create_mart_tables(t: Inputs, store: TableStore, as_of=None) -> DataFrame:
    """Recreate the staging tables and the mart from the same queries."""
    return refresh_mart(t, store, as_of, create=True)


def unfinished_run(store: TableStore) -> tuple[str, _dt.date, str, dict[str, dict]] | None:
    """The latest run if its mart was never committed: (run_id, as_of, fingerprint, finished versions)."""
    log = refresh_log(store)
    latest = log.orderBy(F.desc("finished_at")).first()
    if latest is None or latest.run_id == store.facts(MART_TABLE).get("run_id"):
        return None
    steps = log.where(F.col("run_id") == latest.run_id).collect()
    return latest.run_id, latest.as_of, latest.fingerprint, {r.step: json.loads(r.version) for r in steps}


def resume_mart_refresh(t: Inputs, store: TableStore, as_of=None) -> DataFrame:
    """Finish an interrupted refresh, or run a full one when none is pending.

    Staging versions that the interrupted run finished are kept and the others written
    before the mart is built.  If the run date or the input files differ from the
    interrupted run's, nothing of it is reused and a full refresh runs instead.
    """
    pending = unfinished_run(store)
    if pending is None or pending[1:3] != (as_date(as_of), input_fingerprint(t)):
        return refresh_mart(t, store, as_of)
    versions, facts = staged_mart(t, store, as_of, run_id=pending[0], done=pending[3])
    store.commit(versions, **facts)
    return store.read(MART_TABLE)


def changed_rows(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Distinct ``keys`` of rows that one version of a table has more often than the other.

    Columns are matched by name.  Only the keys and a hash of each row are shuffled, once.
    """
    names = [F.col(c) for c in sorted(new.columns)]

    def counted(df: DataFrame, n: int) -> DataFrame:
        row = F.xxhash64(*names, *[c.isNull() for c in names])
        return df.select(*keys, row.alias("_row"), F.lit(n).alias("_n"))

    both = counted(new, 1).unionByName(counted(old, -1))
    changed = both.groupBy(*keys, "_row").agg(F.sum("_n").alias("_n")).where("_n != 0")
    return changed.select(*keys).distinct()


def affected_owners(old: Inputs, new: Inputs) -> DataFrame:
    """Distinct ``cli_num`` of owners whose mart rows may differ between the versions.

    Changed keys are stored, as they are few and meet large tables.  These are only looked up in
    ``new``: a link or customer that only ``old`` has is a changed row itself.
    """
    changed = lambda name, *keys: changed_rows(old.table(name), new.table(name), *keys)
    links = written(changed("policy_links", "pol_num", "cli_num"), "changed-links")
    policies = reduce(DataFrame.unionByName, [changed("policies", "pol_num"), changed("submissions", "pol_num"), links.select("pol_num")])
    policies = written(policies.where("pol_num is not null").distinct(), "changed-policies")
    via_policy = new.policy_links.join(policies, "pol_num", "left_semi").select("cli_num")
    ids = changed("agent_master", "id_num").where("id_num is not null")
    via_agent = new.customers.join(ids, "id_num", "left_semi").select("cli_num")
    via_datamart = changed("policy_mart", "po_num").withColumnRenamed("po_num", "cli_num")
    owners = [via_policy, via_agent, via_datamart, links.select("cli_num"), changed("customers", "cli_num")]
    owners = written(reduce(DataFrame.unionByName, owners).where("cli_num is not null").distinct(), "affected-owners")
    discard(links, policies)
    return owners


def restrict_to_owners(t: Inputs, owners: DataFrame) -> Inputs:
    """The inputs cut down to what the mart rows of ``owners`` depend on.

    Each is stored, so that the mart's many reads of a table don't search the whole one every time.
    """
    links = written(t.policy_links.join(owners, "cli_num", "left_semi"), "owners-links")
    pols = links.select("pol_num").distinct()
    datamart = t.policy_mart.join(owners.select(F.col("cli_num").alias("po_num")), "po_num", "left_semi")
    return t.replace(
        policy_links=links,
        policies=written(t.policies.join(pols, "pol_num", "left_semi"), "owners-policies"),
        submissions=written(t.submissions.join(pols, "pol_num", "left_semi"), "owners-submissions"),
        customers=written(t.customers.join(owners, "cli_num", "left_semi"), "owners-customers"),
        policy_mart=written(datamart, "owners-datamart"),
    )


def lookups_changed(old: Inputs, new: Inputs) -> bool:
    """Whether any lookup table differs between the versions."""
    key = {"margin_history": "plan_code", "plan_map": "plan_code", "location_map": "loc_cd"}
    return any(not changed_rows(old.table(n), new.table(n), key.get(n, "agt_code")).isEmpty() for n in LOOKUP_TABLES)


def incremental_mart_refresh(old: Inputs, new: Inputs, store: TableStore, as_of=None) -> DataFrame:
    """Bring the stored mart (built from ``old``) up to date with ``new``.

    Only owners touched by a changed policy, link, submission, customer, agent
    record or datamart row are recomputed; their old rows are replaced by the
    new ones and all other rows are kept.  The merged mart becomes current at once; the
    staging tables stay as the last full refresh left them.  A full refresh runs where
    the stored mart does not come from ``old``, where a lookup table changed, and for a
    run date in another year, because sales of every owner then enter or leave the
    mart's window of years.
    """
    as_of = as_date(as_of)
    facts = store.facts(MART_TABLE)
    built = facts.get("fingerprint") == input_fingerprint(old) and facts["as_of"][:4] == str(as_of.year)
    if not built or lookups_changed(old, new):
        return refresh_mart(new, store, as_of)
    owners = affected_owners(old, new)
    of_owners = restrict_to_owners(new, owners)
    fresh = digital_sales_mart(of_owners, as_of)
    kept = store.read(MART_TABLE).join(owners, "cli_num", "left_anti")
    merged = kept.select(*MART_COLUMNS).unionByName(fresh.select(*MART_COLUMNS))
    store.publish(merged, MART_TABLE, run_id=uuid.uuid4().hex[:12], as_of=as_of.isoformat(), fingerprint=input_fingerprint(new))
    discard(owners, of_owners.policy_links, of_owners.policies, of_owners.submissions, of_owners.customers, of_owners.policy_mart)
    return store.read(MART_TABLE)


SUBMISSION_COLUMNS = tuple(f.name for f in INPUT_SCHEMAS["submissions"].fields)
CURATED_SUBMISSIONS = "submissions_curated"
# The curated table's parts by order id; a batch rewrites those that its orders fall in.
ORDER_PART, ORDER_PARTS = "order_part", 64


def latest_per_order(rows: DataFrame) -> DataFrame:
    """One row per non-NULL order id: the one with the latest import time.

    Rows sharing the latest time are ordered by their other columns, so the
    choice does not depend on arrival order and replaying a batch is a no-op.
    The aggregate combines map-side, so one busy order id costs no skew.
    """
    cols = list(SUBMISSION_COLUMNS)
    order = ["api_import_time"] + [c for c in cols if c != "api_import_time"]
    best = (
        rows.where(F.col("shopee_order_id").isNotNull())
        .groupBy("shopee_order_id")
        .agg(F.max(F.struct(*order)).alias("_best"))
    )
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def submission_upsert(batch: DataFrame, store: TableStore) -> DataFrame:
    """Merge a feed batch into the curated table of latest imports per order.

    Orders are spread over ``ORDER_PARTS`` partitions by a hash of their id.  Only the
    partitions of the batch's orders are read and rewritten.
    """
    part = F.pmod(F.xxhash64("shopee_order_id"), F.lit(ORDER_PARTS)).cast("int")
    incoming = batch.select(*SUBMISSION_COLUMNS).where("shopee_order_id is not null")
    if store.exists(CURATED_SUBMISSIONS):
        touched = [r[0] for r in incoming.select(part).distinct().collect()]
        stored = store.read(CURATED_SUBMISSIONS).where(F.col(ORDER_PART).isin(touched))
        incoming = stored.select(*SUBMISSION_COLUMNS).unionByName(incoming)
    latest = latest_per_order(incoming).withColumn(ORDER_PART, part)
    store.overwrite_partitions(latest.repartition(ORDER_PART), CURATED_SUBMISSIONS, ORDER_PART)
    return store.read(CURATED_SUBMISSIONS).select(*SUBMISSION_COLUMNS)


# The curated table stated as SQL (DuckDB), with the same choice among rows
# sharing the latest import time: the largest row in column order.
SUBMISSION_UPSERT_SQL = """
SELECT pol_num, source, api_import_time, batch_trxn_dt, batch_trxn_amt, shopee_order_id,
       case_status, case_count, agent_location_code, agent_code_level_6, reporting_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY shopee_order_id
    ORDER BY api_import_time DESC NULLS LAST, pol_num DESC NULLS LAST, source DESC NULLS LAST,
             batch_trxn_dt DESC NULLS LAST, batch_trxn_amt DESC NULLS LAST,
             shopee_order_id DESC NULLS LAST, case_status DESC NULLS LAST,
             case_count DESC NULLS LAST, agent_location_code DESC NULLS LAST,
             agent_code_level_6 DESC NULLS LAST, reporting_date DESC NULLS LAST
  ) AS rn
  FROM submissions WHERE shopee_order_id IS NOT NULL
) WHERE rn = 1
"""
