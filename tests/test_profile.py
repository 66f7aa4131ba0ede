"""The bounded sample, the same rows however they are dealt, and the profile of a growing table."""

from __future__ import annotations
from twinseek.plans.profiles import column_profile_history
from twinseek.sources.tables import read_table


def test_profile_history_covers_all_rows_up_to_each_month(spark, small, tmp_path):
    rows = read_table(spark, small, "persons").collect()
    months = sorted({r["created_at"].strftime("%Y-%m") for r in rows if r["created_at"]})
    got = {(r["month"], r["column_name"]): r for r in column_profile_history(spark, small).collect()}
    assert len(got) == len(months) * len(rows[0])
    for month in months[::20] + months[-1:]:
        covered = [r for r in rows if not r["created_at"] or r["created_at"].strftime("%Y-%m") <= month]
        for column in rows[0].asDict():
            values = [r[column] for r in covered if r[column] is not None]
            row = got[month, column]
            assert row["rows"] == len(covered) and row["non_null_share"] == len(values) / len(covered)
            assert abs(row["approx_distinct"] - len(set(values))) <= 0.05 * len(set(values))

    # A table that grows between two runs: the second adds to what the first stored.
    folder, store = str(tmp_path / "growing"), str(tmp_path / "store")
    table = read_table(spark, small, "persons")
    table.where("created_at < '2020-06-15' OR created_at IS NULL").write.parquet(f"{folder}/persons.parquet")
    column_profile_history(spark, folder, store)
    table.where("created_at >= '2020-06-15'").write.mode("append").parquet(f"{folder}/persons.parquet")
    assert {(r["month"], r["column_name"]): r for r in column_profile_history(spark, folder, store).collect()} == got
