"""Campaign rules on small made-up rows, and the approximate AUM cut points against exact ranks."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_date_lenient
from feedloom.functions.text import numeric_key
from feedloom.plans import campaign


def test_numeric_key_matching(spark):
    df = spark.createDataFrame([("007",), (" 7 ",), ("7.0",), ("n/a",), (None,)], "t string")
    got = [r[0] for r in df.select(numeric_key("t")).collect()]
    assert got == [7, 7, None, None, None]


def test_house_prefix_is_case_sensitive(spark):
    names = [("House Account",), ("Houseman",), ("house",), (None,)]
    df = spark.createDataFrame(names, "contact_name string")
    kept = [r[0] for r in campaign.not_house(df).collect()]
    assert kept == ["house", None]


def test_lenient_dates(spark):
    df = spark.createDataFrame([("2024-03-07",), ("3/7/2024",), ("3/7/24",), ("2/30/2024",)], "t string")
    got = [r[0] for r in df.select(parse_date_lenient("t")).collect()]
    assert got == [dt.date(2024, 3, 7), dt.date(2024, 3, 7), None, None]


def test_aum_cut_points_within_tolerance(spark, sf001):
    got = {r["as_of_date"]: r for r in campaign.aum_quantile_boundaries(spark, sf001).collect()}
    values = {}
    for r in spark.read.parquet(f"{sf001}/advisor_overall.parquet").where("aum IS NOT NULL").select("as_of_date", "aum").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, math.floor(0.01 * n))
        for f, col in ((0.2, "p20"), (0.4, "p40"), (0.6, "p60"), (0.8, "p80")):
            exact = math.ceil(f * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[day][col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack


def test_monthly_campaign_rerun_and_empty_input(spark, sf001, scratch):
    inputs = campaign.campaign_inputs(spark, sf001)
    first = {r["table_name"]: r["rows"] for r in campaign.run_campaign(inputs, scratch).collect()}
    again = {r["table_name"]: r["rows"] for r in campaign.run_campaign(inputs, scratch).collect()}
    assert first == again
    overall = spark.read.parquet(f"{scratch}/campaign_overall")
    assert overall.count() == first["campaign_overall"]
    empty = dict(inputs, advisor_vehicle=inputs["advisor_vehicle"].limit(0))
    with pytest.raises(ValueError):
        campaign.run_campaign(empty, scratch)


def test_vehicle_quintile_sorts_unranked_last(spark):
    """An advisor with no sales rank gets the lowest vehicle quintile."""
    rows = [(dt.date(2025, 1, 31), i, str(i), campaign.OZ_ASSET_CLASS, campaign.OZ_WRAPPER, None if i == 5 else float(i), float(i)) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "as_of_date date, contact_id int, crd_number string, asset_class string, vehicle_wrapper string, sales_rank_12mo double, rank_aum double")
    for c in ("last_purchase", "last_red"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r["contact_id"]: r[campaign.VEHICLE_QUINTILE] for r in campaign.vehicle_campaign_from(df, dt.date(2025, 1, 31)).collect()}
    assert got == {1: 5, 2: 4, 3: 3, 4: 2, 5: 1}


def test_distinct_investor_estimates_within_five_percent(spark, sf001):
    from feedloom.plans import deals

    got = {r["month"]: r["approx_investors"] for r in deals.distinct_investors_approx(spark, sf001).collect()}
    exact = {
        r[0]: r[1]
        for r in spark.read.parquet(f"{sf001}/deal_changes.parquet")
        .where("snapshot_date IS NOT NULL AND buyer_investor_id IS NOT NULL")
        .groupBy(F.trunc("snapshot_date", "month"))
        .agg(F.count_distinct("buyer_investor_id"))
        .collect()
    }
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_overall_slice_and_both_quintiles(spark, sf001):
    """Twelve made-up advisors of one month: joins by number, house accounts, eligibility, ties."""
    import datetime as dt

    from pyspark.sql import functions as F

    month = dt.date(2025, 6, 30)
    # contact, advisor number, firm number, name, rank by assets
    rows = [(k, f" 00{k}", 1, "Ann", float(k)) for k in range(1, 8)]
    rows += [(8, "8", 2, "No funds", 1.0), (9, "9", 3, "Unknown firm", 2.0), (10, "n/a", 1, None, None), (11, None, 1, "House 11", 1.0), (12, "12", 1, "house 12", 7.0)]
    base = spark.createDataFrame(rows, "contact_id int, crd_number string, firm_crd long, contact_name string, rank_aum double").withColumn("as_of_date", F.lit(month))
    schema = spark.read.parquet(f"{sf001}/advisor_overall.parquet").schema
    overall = base.select(*[(F.col(f.name) if f.name in base.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
    overall = overall.unionByName(overall.limit(3).withColumn("as_of_date", F.lit(dt.date(2025, 5, 31))))
    firms = spark.createDataFrame([("1", "OZ Fund"), ("2", "#N/A")], "firm_crd string, funds_available string").select(
        F.lit(month).alias("as_of_date"), "*", F.lit(2.5).alias("total_fund_commitments_($mn)"),
        *[F.lit(None).cast("date").alias(c) for c in ("last_activity", "last_appointment_date")], F.lit("Bank").alias("institution_record_type"),
    )
    identity = spark.createDataFrame([("1.0", "X"), ("2", "C2")], "crd_number string, sf_18_digit_id string")
    vehicle = spark.createDataFrame([("1", 30.0), ("2", 10.0), ("3", None), ("8", 20.0)], "crd_number string, sales_rank_12mo double").select(
        F.lit(month).alias("as_of_date"), "*", F.lit("A").alias("asset_class"), F.lit("W").alias("vehicle_wrapper"), F.lit(1).alias(campaign.VEHICLE_QUINTILE)
    )
    found = {int(r.contact_id): r for r in campaign.overall_campaign_from(overall, firms, identity, vehicle, month).collect()}
    assert set(found) == {*range(1, 11), 12}
    # seven ranked advisors of firms with funds, and number 12, which shares the last rank
    assert {k: r.overall_alt_quintile for k, r in found.items()} == {1: 5, 2: 5, 3: 4, 4: 4, 5: 3, 6: 3, 7: 2, 12: 1, 8: None, 9: None, 10: None}
    assert {k: r[campaign.VEHICLE_RANK] for k, r in found.items() if r[campaign.VEHICLE_RANK] is not None} == {1: 30.0, 2: 10.0, 3: 0.0, 8: 20.0}
    assert {k: r[campaign.VEHICLE_QUINTILE] for k, r in found.items() if r[campaign.VEHICLE_QUINTILE]} == {3: 5, 2: 4, 8: 3, 1: 2}
    assert found[2].sf_18_digit_id == "C2" and found[1].sf_18_digit_id is None and found[8].Institution_Type == "Bank" and found[9].Institution_Type is None
    assert found[10].alt_user == "" and found[7].alt_user == "Y" and found[1].crd_number == 1 and found[10].crd_number is None
