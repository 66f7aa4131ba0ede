"""Streams of submitted records: nothing is lost or repeated, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt
import os

from twinseek.streaming import intake as st


def deliver(spark, folder, name, rows):
    # Made-up submissions: (id, hour of arrival, day of submission).
    start = dt.datetime(2025, 3, 1)
    full = [(i, start + dt.timedelta(hours=h), start + dt.timedelta(days=d)) + (None,) * 12 for i, h, d in rows]
    spark.createDataFrame(full, st.INTAKE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_late_and_repeated_messages_over_restarts(spark, tmp_path):
    folder, sink, daily = (str(tmp_path / n) for n in ("in", "out", "daily"))
    os.makedirs(folder)
    deliver(spark, folder, "intake.parquet", [(1, 500, 0), (2, 501, 1), (2, 501, 1)])
    st.redelivery_dedup(spark, folder, sink)
    st.daily_counts(spark, folder, daily)
    # The second delivery is weeks older than the first and repeats one message of it.
    deliver(spark, folder, "intake-2.parquet", [(3, 2, 0), (1, 500, 0), (4, 502, 1)])
    data = st.redelivery_dedup(spark, folder, sink)
    assert sorted(r["intake_id"] for r in spark.read.parquet(data).collect()) == [1, 2, 3, 4]
    days = st.latest_per_key(spark.read.parquet(st.daily_counts(spark, folder, daily)), "day")
    assert sorted((r["day"].day, r["submissions"]) for r in days.collect()) == [(1, 2), (2, 2)]
