"""Retracted files and scheduled runs over one set of tables, on made-up feeds."""

import datetime as dt
from contrail.config import TableNames
from contrail.operators import restatements
from tests.test_restatements import made_up_feed

NAMES = TableNames()
LOADED = ("bronze_loaded_at", "silver_loaded_at", "gold_loaded_at")


def test_watermark_of_a_made_up_feed(spark):
    bronze, files = made_up_feed(spark)
    got = {r["watermark_days"]: tuple(r)[1:] for r in restatements.watermark_losses(bronze, files, 2).collect()}
    # With one day, A keeps its first delay and B the line that its last version withdrew.
    # Without any, A has no line left. C and D have no date and always count.
    assert got == {0: (9, 1, 0, 0, 1), 1: (4, 0, 1, 1, 2), 2: (0,) * 5}
