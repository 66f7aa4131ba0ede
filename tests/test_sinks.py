"""Publishing tables, header lines of CSV files and names of database tables."""

import os

import pytest

from twinseek.sources import sinks


def test_publishing_keeps_existing_tables_and_survives_dead_writes(spark):
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    first, second = spark.range(5), spark.range(9)
    assert sinks.publish_if_absent(first, "published") and not sinks.publish_if_absent(second, "published")
    assert spark.table("published").count() == 5
    # Half a table that no catalog knows, as a write that died leaves it.
    os.makedirs(f"{warehouse}/halfway")
    open(f"{warehouse}/halfway/part-0.parquet", "w").close()
    assert sinks.publish_if_absent(second, "halfway") and spark.table("halfway").count() == 9
    assert os.listdir(f"{warehouse}/halfway") == ["part-0.parquet"]
    assert sorted(t.name for t in spark.catalog.listTables()) == ["halfway", "published"]


def test_a_failed_write_does_not_stop_the_next(spark):
    with pytest.raises(Exception, match="broken"):
        sinks.publish_if_absent(spark.range(5).selectExpr("if(id = 3, raise_error('broken'), id) AS id"), "retried")
    assert sinks.publish_if_absent(spark.range(5), "retried") and spark.table("retried").count() == 5


def test_csv_header(spark, tmp_path):
    assert sinks.header_names(["a.b.id", "id", "c.id", "name", "id_dup1"]) == ["id", "id_dup1", "id_dup2", "name", "id_dup1_dup1"]
    path = sinks.write_csv(spark.range(3).selectExpr("id AS `t.id`", "-id AS id"), str(tmp_path / "csv"), ["id_dup1"], single=True)
    assert [tuple(r) for r in sinks.read_csv(spark, path, "id long, id_dup1 long").collect()] == [(2, -2), (1, -1), (0, 0)]
