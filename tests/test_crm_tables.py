"""Replicas and archives of CRM objects, and investor activity, on small made-up rows."""

import datetime as dt

from feedloom.plans import crm_tables, deals
from feedloom.sources.stores import publish_table, published_table, read_state


def day(n, year=2024):
    return dt.datetime(year, 1, n)


def test_late_states_do_not_bring_records_back(spark, scratch):
    schema = "Id string, Name string, IsDeleted boolean, SystemModstamp timestamp, __START_AT timestamp, __END_AT timestamp"
    a1, a2 = ("a", "old", False, day(1), day(1), day(2)), ("a", "gone", True, day(2), day(2), None)
    b1, b2 = ("b", "old", None, day(1), day(1), None), ("b", "new", None, day(1), day(3), None)

    def update(*rows):
        return sorted((r.Id, r.Name) for r in crm_tables.update_replica(spark.createDataFrame(rows, schema), scratch).collect())

    assert update(a1, b1, b1) == [("a", "old"), ("b", "old")]
    assert update(a2, b2) == [("b", "new")]
    assert update(a1, b1) == [("b", "new")]


def test_an_update_rewrites_only_its_buckets(spark, scratch):
    schema = "Id string, Name string, SystemModstamp timestamp, __START_AT timestamp, __END_AT timestamp"
    crm_tables.update_replica(spark.createDataFrame([(str(k), "old", day(1), day(1), None) for k in range(200)], schema), scratch, buckets=16)
    before = read_state(spark, f"{scratch}/state")["parts"]
    found = crm_tables.update_replica(spark.createDataFrame([("7", "new", day(2), day(2), None)], schema), scratch, buckets=16)
    after = read_state(spark, f"{scratch}/state")["parts"]
    assert len(before) == 16 and sum(before[b] != after[b] for b in before) == 1
    assert found.count() == 200 and [r.Id for r in found.where("Name = 'new'").collect()] == ["7"]


def test_archiving_keeps_the_whole_history(spark, scratch):
    rows = [("a", day(1), day(2)), ("a", day(2), day(1, 2025)), ("a", day(1, 2025), None), ("b", day(3), day(4)), ("b", day(3), day(4))]
    live, archive = f"{scratch}/live", f"{scratch}/archive"
    history = spark.createDataFrame(rows, "Id string, __START_AT timestamp, __END_AT timestamp")
    publish_table(history, live)
    for _ in range(2):
        crm_tables.archive_closed_versions(spark, live, archive, dt.date(2025, 1, 1))
        assert published_table(spark, live).count() == 2
        found = crm_tables.whole_history(spark, live, archive, "made_up_history").collect()
        assert {tuple(r) for r in found} == {(*r, r[2] is not None and r[2].year == 2024) for r in rows} and len(found) == 4
    publish_table(history, live)  # as after a stop between the two writes
    assert crm_tables.whole_history(spark, live, archive, "made_up_history").count() == 4


def test_activity_reads_dates_and_values(spark):
    rows = [("i", "2024-02-29", " 1,000.5 "), ("i", "3/1/2024", "undisclosed"), ("i", "2/30/2024", "2"), ("i", None, "1e3"), ("j", "2024-05-01", None)]
    found = deals.activity_by_quarter(spark.createDataFrame(rows, "buyer_investor_id string, announced_date string, txn_value_usd_mn string"))
    assert {tuple(r) for r in found.collect()} == {
        ("i", dt.date(2024, 1, 1), 2, 1, 1000.5), ("i", None, 2, 1, 2.0), ("j", dt.date(2024, 4, 1), 1, 0, None)
    }
