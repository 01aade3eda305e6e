"""Monthly advisor campaign: firm attributes, contact identity, vehicle and overall quintiles.

Inputs are the CRM type-2 histories (accounts, contacts, record types) and
the monthly advisor metrics (per product segment, and overall).  Firms and
advisors are joined on identifiers compared as whole numbers, so ``'007'``
matches 7 while junk matches nothing.  Quintiles are exact ``6 - NTILE(5)``
values (5 is the top), computed by the distributed tiler so that a month is
never sorted inside one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_date_lenient
from feedloom.functions.text import numeric_key
from feedloom.operators.rows import broadcast_if_small, latest_by, same_known_key
from feedloom.operators.tiles import exact_ntile
from feedloom.plans.campaign_tables import CAMPAIGN_OVERALL, CAMPAIGN_VEHICLE, FIRM_ATTRIBUTES
from feedloom.session import job_dir, read_table
from feedloom.sources.dated import conform, read_dated, replace_slice

# The product segment the monthly campaign targets.
OZ_ASSET_CLASS = "Real Estate"
OZ_WRAPPER = "DST 1031 - Opportunity Zone Fund"
# Fund-list markers that make an account eligible for contact matching (case-sensitive substrings).
ELIGIBLE_FUND_MARKERS = ["OZ", "All Funds"]
HOUSE_PREFIX = "House"
VEHICLE_QUINTILE = "1031/oz_quintile"
VEHICLE_RANK = "1031/oz_sales_rank_12mo"

def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of a type-2 history."""
    return history.where(F.col("__END_AT").isNull())


def valid_at_end_of(history: DataFrame, day: Column) -> DataFrame:
    """Versions valid at the end of ``day``: started before the next UTC midnight, not ended by it."""
    edge = F.timestamp_seconds(F.unix_date(F.date_add(day, 1)).cast("long") * 86400)
    return history.where((F.col("__START_AT") < edge) & (F.col("__END_AT").isNull() | (F.col("__END_AT") >= edge)))


# ---------------------------------------------------------------- firms

_FIRM_SOURCE = [
    ("Firm_CRD__c", "firm_crd"),
    ("Name", "institution_name"),
    (None, "institution_record_type"),
    ("X18_Digit_Institution_ID__c", "institution_id_18digit"),
    ("Funds_Available__c", "funds_available"),
    ("Total_Assets_mil__c", "total_assets_$mil"),
    ("Total_Fund_Commitment_new__c", "total_fund_commitments_($mn)"),
    ("Last_Activity_Date__c", "last_activity"),
    ("Last_Appointment_Date__c", "last_appointment_date"),
    ("OwnerId", "lead"),
    ("Internal_Coverage__c", "support"),
    ("AUM__c", "aum_$mil"),
    ("Lead_Management__c", "lead_management"),
    ("Relationship_Status__c", "relationship_status"),
    ("Likelihood_of_Reinvestment__c", "likelihood_of_reinvestment"),
    ("BillingCity", "business_city"),
    ("BillingState", "business_state_province"),
    ("BillingCountry", "business_country"),
    ("Phone", "phone"),
    ("Vendor_Firm_ID__c", "vendor_firm_id"),
    ("ParentId", "parent_institution"),
    ("Region__c", "sub_region"),
    ("Territory__c", "territory"),
]
_ROUNDED = {"total_assets_$mil", "total_fund_commitments_($mn)", "aum_$mil"}


def firm_order() -> list[Column]:
    """Which account a firm number keeps: latest modification, then smallest Id, then latest version."""
    return [F.col("LastModifiedDate").desc(), F.col("Id").asc(), F.col("__START_AT").desc()]


def firm_attributes_from(accounts: DataFrame, record_types: DataFrame, as_of: Column) -> DataFrame:
    """One row per firm number from the given account rows, with its record type name.

    ``as_of`` is a column so one plan can build several dated slices at once
    (rows then carry their own ``as_of_date`` in ``__as_of``).
    """
    firms = accounts.where(F.col("Firm_CRD__c").isNotNull())
    keys = ["Firm_CRD__c"] + (["__as_of"] if "__as_of" in accounts.columns else [])
    chosen = latest_by(firms, keys, firm_order())
    dated = "__as_of" in accounts.columns
    types = record_types.select(
        F.col("Id").alias("__rt_id"), F.col("Name").alias("__rt_name"), *([F.col("__as_of").alias("__rt_as_of")] if dated else [])
    )
    on = chosen["RecordTypeId"] == types["__rt_id"]
    if dated:
        on = on & (chosen["__as_of"] == types["__rt_as_of"])
    joined = chosen.join(types, on, "left")
    cols = []
    for source, target in _FIRM_SOURCE:
        c = F.col("__rt_name") if source is None else F.col(source)
        if target in _ROUNDED:
            c = F.round(c, 2)
        cols.append(c.alias(target))
    return conform(joined.select(*cols, as_of.alias("as_of_date"), F.current_timestamp().alias("loaded_at")), FIRM_ATTRIBUTES)


def build_firm_attributes(accounts: DataFrame, record_types: DataFrame, as_of: dt.date, current_types: bool = True) -> DataFrame:
    """Current accounts with a firm number, the newest per number, with type name and rounded amounts.

    Record types are a type-2 history too; by default only their open versions
    are joined, so a renamed type does not duplicate firms (``current_types=False``
    joins every version, as a plain join on the type id would).
    """
    types = current_rows(record_types) if current_types else record_types
    return firm_attributes_from(current_rows(accounts), types, F.lit(as_of))


def build_firm_attributes_as_of(accounts: DataFrame, record_types: DataFrame, days: DataFrame) -> DataFrame:
    """Firm attributes of every date in ``days`` (column ``as_of_date``) from the CRM state at its end.

    The dates table is one row per month and is broadcast; each account
    version is paired only with the dates it was valid at.
    """
    d = broadcast_if_small(days.select(F.col("as_of_date").alias("__as_of")).distinct())
    edge = F.timestamp_seconds(F.unix_date(F.date_add(F.col("__as_of"), 1)).cast("long") * 86400)

    def at(history: DataFrame) -> DataFrame:
        return history.join(
            d, (F.col("__START_AT") < edge) & (F.col("__END_AT").isNull() | (F.col("__END_AT") >= edge)), "inner"
        )

    return firm_attributes_from(at(accounts), at(record_types), F.col("__as_of"))


# ---------------------------------------------------------------- contacts


def contact_identity_from(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Advisor number to one CRM contact id, among current contacts at eligible current accounts.

    The eligibility filter comes before the choice, so an older contact at an
    eligible account beats a newer one at an ineligible account.
    """
    c = current_rows(contacts).where(F.col("Rep_CRD__c").isNotNull())
    funds = F.col("Funds_Available__c")
    eligible = F.lit(False)
    for marker in ELIGIBLE_FUND_MARKERS:
        eligible = eligible | funds.contains(marker)
    a = current_rows(accounts).where(F.coalesce(eligible, F.lit(False))).select(F.col("Id").alias("__acct")).distinct()
    matched = c.join(a, c["AccountId"] == a["__acct"], "left_semi")
    chosen = latest_by(matched, ["Rep_CRD__c"], [F.col("LastModifiedDate").desc(), F.col("X18_Digit_Contact_ID__c").asc()])
    return chosen.select(F.col("Rep_CRD__c").alias("crd_number"), F.col("X18_Digit_Contact_ID__c").alias("sf_18_digit_id"))


def contact_identity(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the advisor-number-to-contact map as the temporary view ``contact_identity``."""
    identity = contact_identity_from(read_table(spark, tables, "crm_contacts"), read_table(spark, tables, "crm_accounts"))
    identity.createOrReplaceTempView("contact_identity")
    return spark.table("contact_identity")


# ---------------------------------------------------------------- vehicle


def vehicle_order() -> list[Column]:
    """Ranked advisors first by 12-month sales rank, then by AUM rank with nulls last; ties broken by ids."""
    return [
        F.col("sales_rank_12mo").isNull().asc(),
        F.col("sales_rank_12mo").asc_nulls_last(),
        F.col("rank_aum").asc_nulls_last(),
        F.col("contact_id").asc_nulls_last(),
        F.col("crd_number").asc_nulls_last(),
    ]


def vehicle_rows(vehicle: DataFrame) -> DataFrame:
    """Vehicle metrics with the two text dates parsed leniently."""
    return vehicle.withColumn("last_purchase", parse_date_lenient("last_purchase")).withColumn(
        "last_red", parse_date_lenient("last_red")
    )


def vehicle_campaign_from(
    vehicle: DataFrame, as_of: dt.date, asset_class: str = OZ_ASSET_CLASS, wrapper: str = OZ_WRAPPER
) -> DataFrame:
    """One month and product segment, with the inverted vehicle quintile (5 = best ranked)."""
    rows = vehicle_rows(
        vehicle.where((F.col("as_of_date") == F.lit(as_of)) & (F.col("asset_class") == asset_class) & (F.col("vehicle_wrapper") == wrapper))
    )
    tiled = exact_ntile(rows, 5, vehicle_order(), name="__tile")
    out = tiled.withColumn(VEHICLE_QUINTILE, (6 - F.col("__tile")).cast("int")).withColumn("loaded_at", F.current_timestamp())
    out = out.withColumn("crd_number", numeric_key("crd_number").try_cast("int"))
    return conform(out, CAMPAIGN_VEHICLE)


def vehicle_campaign_all_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Every month and product segment scored at once with the vehicle quintile."""
    v = read_table(spark, tables, "advisor_vehicle")
    groups = ["as_of_date", "asset_class", "vehicle_wrapper"]
    narrow = v.select(*groups, "contact_id", "crd_number", "sales_rank_12mo", "rank_aum")  # rows are sorted and stored
    tiled = exact_ntile(narrow, 5, vehicle_order(), partition_by=groups, name="__tile")
    return tiled.select(
        *groups,
        "contact_id",
        "crd_number",
        "sales_rank_12mo",
        "rank_aum",
        (6 - F.col("__tile")).cast("int").alias("segment_quintile"),
    )


# ---------------------------------------------------------------- overall


def not_house(df: DataFrame) -> DataFrame:
    """Drop placeholder house accounts by name prefix (case-sensitive; null names kept)."""
    return df.where(F.col("contact_name").isNull() | ~F.col("contact_name").startswith(HOUSE_PREFIX))


def overall_eligible() -> Column:
    fa = F.col("funds_available")
    return fa.isNotNull() & (fa != "#N/A") & F.col("rank_aum").isNotNull()


def overall_tiebreak() -> list[Column]:
    return [
        F.col("contact_id").asc_nulls_last(),
        F.col("crd_number").asc_nulls_last(),
        F.col("firm_crd").asc_nulls_last(),
        F.col("funds_available").asc_nulls_last(),
    ]


def add_overall_quintile(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """``overall_alt_quintile``: inverted quintile of ``rank_aum`` among eligible rows, null otherwise."""
    flagged = df.withColumn("__eligible", overall_eligible())
    tiled = exact_ntile(
        flagged, 5, [F.col("rank_aum").asc_nulls_last(), *overall_tiebreak()], partition_by=[*partition_by, "__eligible"], name="__otile"
    )
    return tiled.withColumn("overall_alt_quintile", F.when(F.col("__eligible"), 6 - F.col("__otile")).cast("int")).drop(
        "__eligible", "__otile"
    )


def overall_campaign_from(
    overall: DataFrame, firms: DataFrame, identity: DataFrame, vehicle: DataFrame, as_of: dt.date
) -> DataFrame:
    """Left-join firm, contact and vehicle rows, drop house accounts, then flag and compute both quintiles."""
    o = overall.where(F.col("as_of_date") == F.lit(as_of)).alias("o")
    pw = firms.where(F.col("as_of_date") == F.lit(as_of)).select(
        numeric_key("firm_crd").alias("__pw_key"),
        "funds_available",
        F.col("total_fund_commitments_($mn)").alias("firm_total_commitments_mn"),
        F.col("last_activity").alias("Firm_Last_Activity"),
        F.col("last_appointment_date").alias("Firm_Last_Appointment"),
        F.col("institution_record_type").alias("Institution_Type"),
    )
    cl = identity.select(numeric_key("crd_number").alias("__cl_key"), "sf_18_digit_id")
    v = vehicle.where(F.col("as_of_date") == F.lit(as_of)).select(
        numeric_key("crd_number").alias("__v_key"),
        F.col("crd_number").alias("__v_crd"),
        "asset_class",
        "vehicle_wrapper",
        F.col("sales_rank_12mo").alias("__v_rank"),
        _q(VEHICLE_QUINTILE).alias("__v_quintile"),
    )
    joined = (
        o.join(pw, same_known_key(numeric_key(F.col("o.firm_crd")), pw["__pw_key"], F.col("o.contact_id")), "left")
        .join(cl, same_known_key(numeric_key(F.col("o.crd_number")), cl["__cl_key"], F.col("o.contact_id")), "left")
        .join(v, same_known_key(numeric_key(F.col("o.crd_number")), v["__v_key"], F.col("o.contact_id")), "left")
    )
    enriched = not_house(joined).select(
        F.col("o.*"),
        F.lit(None).cast("string").alias("sf_18_digit_id_formula"),
        "sf_18_digit_id",
        "funds_available",
        "firm_total_commitments_mn",
        "Firm_Last_Activity",
        "Firm_Last_Appointment",
        "Institution_Type",
        "asset_class",
        "vehicle_wrapper",
        F.when(F.col("__v_crd").isNotNull() & F.col("__v_rank").isNull(), F.lit(0.0)).otherwise(F.col("__v_rank")).alias(VEHICLE_RANK),
    )
    # Staged once: both tilings count and read these rows.
    flagged = enriched.withColumn("alt_user", F.when(F.col("rank_aum").isNotNull(), F.lit("Y")).otherwise(F.lit(""))).checkpoint(
        eager=True
    )
    scored = add_overall_quintile(flagged, [])
    has_rank = F.col(VEHICLE_RANK).isNotNull()
    tiled = exact_ntile(
        scored.withColumn("__has_rank", has_rank),
        5,
        [_q(VEHICLE_RANK).asc_nulls_last(), *overall_tiebreak()],
        partition_by=["__has_rank"],
        name="__vtile",
    )
    out = tiled.withColumn(VEHICLE_QUINTILE, F.when(F.col("__has_rank"), 6 - F.col("__vtile")).cast("int")).withColumn(
        "loaded_at", F.current_timestamp()
    )
    out = out.withColumn("crd_number", numeric_key("crd_number").try_cast("int")).withColumn(
        "firm_crd", F.col("firm_crd").try_cast("int")
    )
    return conform(out, CAMPAIGN_OVERALL)


# ---------------------------------------------------------------- the monthly run


def campaign_inputs(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, tables, name)
        for name in ("advisor_overall", "advisor_vehicle", "crm_accounts", "crm_record_types", "crm_contacts")
    }


def newest_month(vehicle: DataFrame) -> dt.date:
    """The campaign date: the newest ``as_of_date`` of the vehicle metrics; fails on an empty table."""
    newest = vehicle.agg(F.max("as_of_date")).first()[0]
    if newest is None:
        raise ValueError("advisor_vehicle is empty: no campaign date")
    return newest


def run_campaign(inputs: dict[str, DataFrame], root: str, as_of: dt.date | None = None) -> DataFrame:
    """Replace the ``as_of`` slice of the firm, vehicle and overall tables under ``root``.

    Each slice is staged before its partition is swapped in; reruns on the
    same inputs leave the tables as they were (apart from ``loaded_at``).
    """
    spark = inputs["advisor_vehicle"].sparkSession
    as_of = as_of or newest_month(inputs["advisor_vehicle"])
    firms_path, vehicle_path, overall_path = (f"{root}/firm_attributes", f"{root}/campaign_vehicle", f"{root}/campaign_overall")
    firms = build_firm_attributes(inputs["crm_accounts"], inputs["crm_record_types"], as_of)
    n_firms = replace_slice(firms, firms_path, FIRM_ATTRIBUTES, as_of)
    identity = contact_identity_from(inputs["crm_contacts"], inputs["crm_accounts"])
    identity.createOrReplaceTempView("contact_identity")
    vehicle = vehicle_campaign_from(inputs["advisor_vehicle"], as_of)
    n_vehicle = replace_slice(vehicle, vehicle_path, CAMPAIGN_VEHICLE, as_of)
    overall = overall_campaign_from(
        inputs["advisor_overall"],
        read_dated(spark, firms_path, FIRM_ATTRIBUTES),
        identity,
        read_dated(spark, vehicle_path, CAMPAIGN_VEHICLE),
        as_of,
    )
    n_overall = replace_slice(overall, overall_path, CAMPAIGN_OVERALL, as_of)
    return spark.createDataFrame(
        [("firm_attributes", as_of, n_firms), ("campaign_vehicle", as_of, n_vehicle), ("campaign_overall", as_of, n_overall)],
        "table_name string, as_of_date date, rows long",
    )


def monthly_campaign(spark: SparkSession, tables: str) -> DataFrame:
    return run_campaign(campaign_inputs(spark, tables), job_dir(spark, "campaign"))


def firm_attributes(spark: SparkSession, tables: str, as_of: dt.date | None = None) -> DataFrame:
    """The firm slice of the campaign for ``as_of`` (default: the newest vehicle month)."""
    inputs = campaign_inputs(spark, tables)
    as_of = as_of or newest_month(inputs["advisor_vehicle"])
    return build_firm_attributes(inputs["crm_accounts"], inputs["crm_record_types"], as_of)


def firm_attributes_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Firm attributes of every vehicle month, from the CRM state at each month end."""
    inputs = campaign_inputs(spark, tables)
    days = inputs["advisor_vehicle"].select("as_of_date").distinct()
    return build_firm_attributes_as_of(inputs["crm_accounts"], inputs["crm_record_types"], days)


def vehicle_campaign(spark: SparkSession, tables: str, as_of: dt.date | None = None) -> DataFrame:
    """The opportunity-zone vehicle slice of the campaign for ``as_of`` (default: the newest month)."""
    vehicle = read_table(spark, tables, "advisor_vehicle")
    return vehicle_campaign_from(vehicle, as_of or newest_month(vehicle))


def overall_campaign(spark: SparkSession, tables: str, as_of: dt.date | None = None) -> DataFrame:
    """The overall slice of the campaign for ``as_of``, joined to the firm, contact and vehicle slices."""
    inputs = campaign_inputs(spark, tables)
    as_of = as_of or newest_month(inputs["advisor_vehicle"])
    firms = build_firm_attributes(inputs["crm_accounts"], inputs["crm_record_types"], as_of).checkpoint(eager=True)
    identity = contact_identity_from(inputs["crm_contacts"], inputs["crm_accounts"])
    vehicle = vehicle_campaign_from(inputs["advisor_vehicle"], as_of).checkpoint(eager=True)
    return overall_campaign_from(inputs["advisor_overall"], firms, identity, vehicle, as_of)


# ---------------------------------------------------------------- monthly backfills and checks


def overall_quintile_rows(inputs: dict[str, DataFrame]) -> DataFrame:
    """Every month of the overall metrics scored with firm eligibility from the CRM state at month end."""
    overall = not_house(inputs["advisor_overall"])
    vehicle_days = inputs["advisor_vehicle"].select("as_of_date").distinct()
    firms = build_firm_attributes_as_of(inputs["crm_accounts"], inputs["crm_record_types"], vehicle_days).select(
        F.col("as_of_date").alias("__f_as_of"), numeric_key("firm_crd").alias("__f_key"), "funds_available"
    )
    joined = overall.join(
        firms, (F.col("as_of_date") == F.col("__f_as_of")) & (numeric_key(F.col("firm_crd")) == F.col("__f_key")), "left"
    ).select("as_of_date", "contact_id", "crd_number", "firm_crd", "funds_available", "rank_aum").checkpoint(eager=True)
    scored = add_overall_quintile(joined, ["as_of_date"])
    return scored.select(
        "as_of_date", "contact_id", "crd_number", "firm_crd", "funds_available", "rank_aum", "overall_alt_quintile"
    )


def overall_quintile_backfill(spark: SparkSession, tables: str) -> DataFrame:
    return overall_quintile_rows(campaign_inputs(spark, tables))


def quintile_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Advisors moving between overall quintiles from one month to the next."""
    rows = overall_quintile_rows(campaign_inputs(spark, tables)).checkpoint(eager=True)
    best = rows.where(F.col("overall_alt_quintile").isNotNull()).groupBy("contact_id", "as_of_date").agg(
        F.min("overall_alt_quintile").alias("q")
    )
    months = rows.select("as_of_date").distinct()
    nxt = months.select("as_of_date", F.lead("as_of_date").over(Window.orderBy("as_of_date")).alias("__next"))
    start = best.join(broadcast_if_small(nxt), "as_of_date").select("contact_id", F.col("__next").alias("as_of_date"), F.col("q").alias("from_quintile"))
    end = best.select("contact_id", "as_of_date", F.col("q").alias("to_quintile"))
    moved = start.join(end, ["contact_id", "as_of_date"])
    return moved.groupBy("as_of_date", "from_quintile", "to_quintile").agg(F.count(F.lit(1)).alias("advisors"))


def advisor_match_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per month: overall rows, and how many find a firm, a CRM contact and a vehicle row."""
    inputs = campaign_inputs(spark, tables)
    vehicle_days = inputs["advisor_vehicle"].select("as_of_date").distinct()
    overall = not_house(inputs["advisor_overall"]).join(broadcast_if_small(vehicle_days), "as_of_date", "left_semi")
    firm_keys = (
        build_firm_attributes_as_of(inputs["crm_accounts"], inputs["crm_record_types"], vehicle_days)
        .select(F.col("as_of_date").alias("__fa"), numeric_key("firm_crd").alias("__fk"))
        .where("__fk IS NOT NULL")
        .distinct()
    )
    contact_keys = (
        contact_identity_from(inputs["crm_contacts"], inputs["crm_accounts"])
        .select(numeric_key("crd_number").alias("__ck"))
        .where("__ck IS NOT NULL")
        .distinct()
    )
    oz = inputs["advisor_vehicle"].where((F.col("asset_class") == OZ_ASSET_CLASS) & (F.col("vehicle_wrapper") == OZ_WRAPPER))
    vehicle_keys = oz.select(F.col("as_of_date").alias("__va"), numeric_key("crd_number").alias("__vk")).where("__vk IS NOT NULL").distinct()
    flagged = (
        overall.join(firm_keys, (F.col("as_of_date") == F.col("__fa")) & (numeric_key(F.col("firm_crd")) == F.col("__fk")), "left")
        .join(contact_keys, same_known_key(numeric_key(F.col("crd_number")), F.col("__ck"), F.col("contact_id")), "left")
        .join(vehicle_keys, (F.col("as_of_date") == F.col("__va")) & (numeric_key(F.col("crd_number")) == F.col("__vk")), "left")
    )
    return flagged.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("__fk").alias("firm_matched"),
        F.count("__ck").alias("contact_matched"),
        F.count("__vk").alias("vehicle_matched"),
    )


def crd_outcome(text: Column) -> Column:
    """``clean`` (canonical digits), ``padded`` (digits after trimming, signs or leading zeros) or ``junk``."""
    clean = text.rlike("^[0-9]+$") & (text == text.try_cast("bigint").cast("string"))
    padded = text.rlike(r"^\s*[+-]?[0-9]+\s*$")
    return F.when(clean, F.lit("clean")).when(padded, F.lit("padded")).otherwise(F.lit("junk"))


def crd_normalization_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Advisor-number text in both metric tables classified as clean, padded or junk."""
    parts = []
    for name in ("advisor_vehicle", "advisor_overall"):
        t = read_table(spark, tables, name).where(F.col("crd_number").isNotNull())
        parts.append(t.select(F.lit(name).alias("table_name"), F.col("crd_number").alias("__t")))
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("table_name", crd_outcome(F.col("__t")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("__t").alias("texts")
    )


def date_text_format(text: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit("iso"))
        .when(text.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.lit("us4"))
        .when(text.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"), F.lit("us2"))
        .otherwise(F.lit("other"))
    )


def vehicle_date_parse_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Text dates of the vehicle metrics by format, and how many the lenient parse accepts."""
    v = read_table(spark, tables, "advisor_vehicle")
    pairs = v.select(
        F.inline(
            F.array(
                F.struct(F.lit("last_purchase").alias("column_name"), F.col("last_purchase").alias("__t")),
                F.struct(F.lit("last_red").alias("column_name"), F.col("last_red").alias("__t")),
            )
        )
    )
    return pairs.groupBy("column_name", date_text_format(F.col("__t")).alias("format")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(parse_date_lenient(F.col("__t"))).alias("parsed")
    )


def house_account_exclusions(spark: SparkSession, tables: str, as_of: dt.date | None = None) -> DataFrame:
    """House-like advisor names of one month: which the campaign drops, and which it keeps because of case."""
    overall = read_table(spark, tables, "advisor_overall")
    as_of = as_of or newest_month(read_table(spark, tables, "advisor_vehicle"))
    rows = overall.where((F.col("as_of_date") == F.lit(as_of)) & F.lower("contact_name").startswith("house"))
    return rows.select(
        "as_of_date",
        "contact_id",
        "contact_name",
        F.when(F.col("contact_name").startswith(HOUSE_PREFIX), F.lit("excluded")).otherwise(F.lit("kept")).alias("decision"),
    )


def aum_quantile_boundaries(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Monthly AUM quintile cut points from Spark's approximate percentile sketch.

    Each value is an AUM of that month whose rank is within about ``N / accuracy``
    of the exact rank, computed in one partial-then-final aggregate, without
    sorting a month.
    """
    overall = read_table(spark, tables, "advisor_overall").where(F.col("aum").isNotNull())
    cuts = overall.groupBy("as_of_date").agg(F.percentile_approx("aum", [0.2, 0.4, 0.6, 0.8], accuracy).alias("__p"))
    return cuts.select("as_of_date", *[F.col("__p")[i].alias(f"p{20 * (i + 1)}") for i in range(4)])


def quintile_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Advisors per month and overall quintile: exact tiles differ in size by at most one row."""
    rows = overall_quintile_rows(campaign_inputs(spark, tables)).where(F.col("overall_alt_quintile").isNotNull())
    return rows.groupBy("as_of_date", "overall_alt_quintile").agg(F.count(F.lit(1)).alias("advisors"))
