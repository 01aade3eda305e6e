"""Jobs that stop between their writes leave the stored tables as they were; the next run completes them."""

import datetime as dt

import pytest
from feedloom.sources import stores


def stop(*_):
    raise RuntimeError("stopped")


def test_published_table_after_a_stop(spark, scratch, monkeypatch):
    stores.publish_table(spark.range(3), scratch)
    with monkeypatch.context() as patched:
        patched.setattr(stores, "write_state", stop)
        with pytest.raises(RuntimeError):
            stores.publish_table(stores.published_table(spark, scratch).limit(0), scratch)
    assert stores.published_table(spark, scratch).count() == 3
    assert stores.publish_table(stores.published_table(spark, scratch).where("id > 0"), scratch).count() == 2


def rows_of(df):
    return sorted(map(str, df.collect()))
