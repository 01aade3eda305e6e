"""CRM histories: replication as type-2 history, the full history view and data checks.

The CRM objects arrive as type-2 histories (``__START_AT`` inclusive,
``__END_AT`` exclusive, null = current).  The checks here find what the
campaign joins would otherwise silently lose or duplicate.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.history import END, START, versions_from_changes
from feedloom.operators.intervals import overlapping_keys
from feedloom.operators.rows import distinct_union, greatest_per_group, latest_by
from feedloom.plans.campaign import current_rows, firm_order
from feedloom.session import job_dir, read_table
from feedloom.sources.stores import has_data, read_parquet

CONTACT_ALLOW_LIST = ["AccountId", "Rep_CRD__c", "Email"]


def replicate_history(
    captures: DataFrame, keys: Sequence[str], sequence: str, allow_list: Sequence[str], delete_flag: str = "IsDeleted"
) -> DataFrame:
    """Type-2 history of an allow-listed projection of captured record states.

    Projecting before comparing means a change outside the allow-list never
    opens a version.  Per key and sequence value a delete wins, then the
    greatest allowed values (text, nulls lowest); deletes end a version.
    """
    rows = captures.where(F.col(sequence).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    rows = rows.select(*keys, sequence, *allow_list, F.coalesce(F.col(delete_flag), F.lit(False)).alias("__delete"))
    chosen = greatest_per_group(rows, [*keys, sequence], [F.col("__delete")], ["__delete", *allow_list])
    return versions_from_changes(chosen, keys, sequence, allow_list)


def contact_history_replica(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts replicated as history of (AccountId, Rep_CRD__c, Email), written as a history table."""
    history = replicate_history(read_table(spark, tables, "crm_contacts"), ["Id"], "SystemModstamp", CONTACT_ALLOW_LIST)
    path = job_dir(spark, "contact_history") + "/history"
    history.write.mode("overwrite").parquet(path)
    return read_parquet(spark, path)


def full_history_view(live: DataFrame, archive: DataFrame, view: str) -> DataFrame:
    """Closed archive rows plus all live rows, by column name, duplicates removed; published as ``view``."""
    closed = archive.where(F.col(END).isNotNull()).select(*[F.col(f"`{c}`") for c in live.columns])
    union = distinct_union([closed, live])
    union.createOrReplaceTempView(view)
    return live.sparkSession.table(view)


def account_full_history(spark: SparkSession, tables: str, archive_path: str | None = None) -> DataFrame:
    """Publish ``account_full_history``; the archive twin is created empty when absent."""
    live = read_table(spark, tables, "crm_accounts")
    archive_path = archive_path or job_dir(spark, "crm") + "/crm_accounts_history"
    if not has_data(spark, archive_path):
        live.limit(0).write.mode("overwrite").parquet(archive_path)
    archive = spark.read.schema(live.schema).parquet(archive_path)
    return full_history_view(live, archive, "account_full_history")


def interval_violations(history: DataFrame, table_name: str) -> DataFrame:
    """Per Id: several open versions, overlapping versions, or an empty interval.

    Counts per Id are partial aggregates; overlaps come from
    ``operators.intervals.overlapping_keys``, which splits a large Id over
    many tasks.
    """
    rows = history.distinct()
    empty = F.col(END).isNotNull() & (F.col(END) <= F.col(START))
    overlaps = overlapping_keys(rows, "Id", START, END).withColumn("__overlap", F.lit(1))
    per = rows.groupBy("Id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col(END).isNull()).alias("__open"),
        F.max(empty.cast("int")).alias("__empty"),
    )
    per = per.join(overlaps, "Id", "left")
    problems = F.array(
        F.when(F.col("__open") > 1, F.lit("multiple_open")),
        F.when(F.col("__overlap") == 1, F.lit("overlap")),
        F.when(F.col("__empty") == 1, F.lit("empty_interval")),
    )
    return per.select(
        F.lit(table_name).alias("table_name"), "Id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("violation"), "versions"
    )


def history_integrity_check(spark: SparkSession, tables: str) -> DataFrame:
    out = None
    for name in ("crm_accounts", "crm_contacts", "crm_record_types"):
        part = interval_violations(read_table(spark, tables, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def firm_crd_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Firm numbers (exact text) held by more than one current account, with the account kept."""
    current = current_rows(read_table(spark, tables, "crm_accounts")).where(F.col("Firm_CRD__c").isNotNull())
    counts = current.groupBy("Firm_CRD__c").agg(F.count_distinct("Id").alias("accounts")).where("accounts > 1")
    kept = latest_by(current, ["Firm_CRD__c"], firm_order()).select("Firm_CRD__c", F.col("Id").alias("kept_id"))
    return counts.join(kept, "Firm_CRD__c").select(F.col("Firm_CRD__c").alias("firm_crd"), "accounts", "kept_id")


def contact_account_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Current contacts whose account is missing, unknown or no longer current."""
    contacts = current_rows(read_table(spark, tables, "crm_contacts")).select("Id", "AccountId").distinct()
    accounts = read_table(spark, tables, "crm_accounts").groupBy(F.col("Id").alias("__acct")).agg(
        F.max(F.col(END).isNull().cast("int")).alias("__has_current")
    )
    joined = contacts.join(accounts, contacts["AccountId"] == accounts["__acct"], "left")
    reason = (
        F.when(F.col("AccountId").isNull(), F.lit("no_account"))
        .when(F.col("__acct").isNull(), F.lit("unknown_account"))
        .when(F.col("__has_current") == 0, F.lit("closed_account"))
    )
    return joined.select("Id", "AccountId", reason.alias("reason")).where(F.col("reason").isNotNull())


def resolve_top_parents(nodes: DataFrame) -> DataFrame:
    """Follow parent links from every node to the top: (Id, ultimate_parent_id, depth).

    ``nodes`` has ``Id`` and ``ParentId``; a link counts only when the parent
    is itself a node.  Each step is one join of the still-moving walks with
    the node table, so the work per step shrinks as walks finish; the path
    carried by a walk detects cycles, which stop before a revisit, so every walk ends.  Lineage is
    cut with a checkpoint every few steps.
    """
    edges = nodes.select(F.col("Id").alias("__node"), F.col("ParentId").alias("__parent")).where("__parent IS NOT NULL")
    known = nodes.select(F.col("Id").alias("__parent")).distinct()
    links = edges.join(known, "__parent", "left_semi")
    walks = nodes.select("Id", F.col("Id").alias("__at"), F.array("Id").alias("__path"), F.lit(0).alias("depth"), F.lit(True).alias("__moving"))
    done = None
    for step in itertools.count():
        moving = walks.where("__moving")
        stepped = moving.join(links, moving["__at"] == links["__node"], "left")
        can_move = F.col("__parent").isNotNull() & ~F.array_contains(F.col("__path"), F.col("__parent"))
        walks = stepped.select(
            "Id",
            F.when(can_move, F.col("__parent")).otherwise(F.col("__at")).alias("__at"),
            F.when(can_move, F.concat(F.col("__path"), F.array(F.col("__parent")))).otherwise(F.col("__path")).alias("__path"),
            F.when(can_move, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            can_move.alias("__moving"),
        )
        if step % 4 == 3:
            walks = walks.checkpoint(eager=True)
        finished = walks.where(~F.col("__moving"))
        done = finished if done is None else done.unionByName(finished)
        if step % 4 == 3 and walks.where("__moving").limit(1).count() == 0:
            break
    return done.select("Id", F.col("__at").alias("ultimate_parent_id"), F.col("depth").cast("int").alias("depth"))


def ultimate_parent_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Each current account's top parent and the AUM of all current accounts under the same top parent."""
    current = latest_by(current_rows(read_table(spark, tables, "crm_accounts")), ["Id"], [F.col(START).desc()])
    nodes = current.select("Id", "ParentId", "AUM__c").checkpoint(eager=True)
    tops = resolve_top_parents(nodes)
    with_aum = tops.join(nodes.select("Id", "AUM__c"), "Id")
    group = with_aum.groupBy("ultimate_parent_id").agg(F.sum("AUM__c").alias("group_aum"))
    return tops.join(group, "ultimate_parent_id").select("Id", "ultimate_parent_id", "depth", "group_aum")
