"""Steps that run at the same time, and tables that are stored once."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F

from keepwise.session import materialize, run_together


def test_steps_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=60)

    def step(n: int) -> int:
        both.wait()  # fails unless the other step gets here too
        return spark.range(n).agg(F.sum("id")).first()[0]

    assert run_together(spark, lambda: step(4), lambda: step(5)) == [6, 10]


def test_stored_table_is_not_stored_again(spark):
    stored = materialize(spark.range(3))
    assert materialize(stored) is stored
    assert materialize(stored.where("id > 0")).count() == 2
