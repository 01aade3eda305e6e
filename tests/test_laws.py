"""Laws between jobs: as-of views reproduce snapshots, current state equals the open history."""

from pyspark.sql import functions as F

from feedloom.operators.history import END, START
from feedloom.plans import deals


def test_current_state_equals_open_history(spark, sf001):
    changes = deals.deal_changes(spark, sf001)
    cols = [*deals.DEAL_KEYS, *deals.DEAL_PAYLOAD]
    open_rows = deals.build_deal_history(changes).where(F.col(END).isNull()).select(*cols)
    current = deals.current_state(changes).select(*cols)
    assert open_rows.exceptAll(current).count() == 0 and current.exceptAll(open_rows).count() == 0
    assert deals.build_deal_history(changes).where(F.col(START) >= F.col(END)).count() == 0
