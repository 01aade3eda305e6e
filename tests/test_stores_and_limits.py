"""Streams over folders given as URIs, stores across settings and deletes, and inputs of any depth or length."""

from pyspark.sql import functions as F

from feedloom.plans import campaign, crm


def test_parent_chains_of_any_length_and_cycles(spark):
    chain = [(f"n{k}", f"n{k + 1}" if k < 80 else None) for k in range(81)]
    nodes = spark.createDataFrame([*chain, ("a", "b"), ("b", "a")], "Id string, ParentId string")
    found = {r.Id: (r.ultimate_parent_id, r.depth) for r in crm.resolve_top_parents(nodes).collect()}
    assert found["n0"] == ("n80", 80) and found["n79"] == ("n80", 1) and found["n80"] == ("n80", 0)
    assert found["a"] == ("b", 1) and found["b"] == ("a", 1)


def test_firm_keeps_its_newest_account(spark):
    # made-up accounts: two share a firm number, one has none, one is closed
    columns = [source for source, _ in campaign._FIRM_SOURCE if source] + ["Id", "RecordTypeId"]
    base = spark.createDataFrame(
        [("A", "7", "Old", "2024-01-01", None), ("B", "7", "New", "2024-05-01", None), ("C", None, "None", "2024-05-01", None), ("D", "8", "Closed", "2024-05-01", "2024-06-01")],
        "Id string, Firm_CRD__c string, Name string, modified string, ended string",
    ).withColumn("RecordTypeId", F.lit("T"))
    numbers = {"Total_Assets_mil__c", "Total_Fund_Commitment_new__c", "AUM__c"}
    accounts = base.select(
        *[F.col(c) if c in base.columns else F.lit(1.239 if c in numbers else None).cast("double" if c in numbers else "string").alias(c) for c in columns],
        F.to_timestamp("modified").alias("LastModifiedDate"), F.to_timestamp("modified").alias("__START_AT"), F.to_timestamp("ended").alias("__END_AT"),
    )
    types = spark.createDataFrame([("T", "Bank", None)], "Id string, Name string, __END_AT timestamp")
    found = campaign.build_firm_attributes(accounts, types, F.lit("2024-06-30").cast("date")).collect()
    assert [(r.firm_crd, r.institution_name, r.institution_record_type, r["aum_$mil"]) for r in found] == [("7", "New", "Bank", 1.24)]
