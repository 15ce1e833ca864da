"""A database that other sessions can read."""

import uuid

from tillroll.plans.warehouse import SEGMENTS_VIEW, TABLES, publish_warehouse
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import load_tables, publish_view, register_tables, save_tables


def small_folder(golden, spark, folder):
    """The golden tables as a data folder; suppliers and shipments stay empty."""
    given = {"transactions": "tx", "order_details": "lines", "customers": "customers", "products": "products", "stores": "stores"}
    for name in TABLES:
        rows = golden[given[name]] if name in given else spark.createDataFrame([], SCHEMAS[name])
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_another_session_reads_all_objects_and_a_rerun_changes_nothing(spark, golden, scratch):
    data, database = small_folder(golden, spark, scratch), f"shop_{uuid.uuid4().hex}"
    first = sorted(map(tuple, publish_warehouse(spark, data, database).collect()))
    assert first == sorted([
        ("transactions", "table", 13), ("order_details", "table", 6), ("customers", "table", 6), ("products", "table", 4),
        ("stores", "table", 3), ("suppliers", "table", 0), ("shipments", "table", 0), (SEGMENTS_VIEW, "view", 6),
    ])
    for _ in range(2):
        other = spark.newSession()
        for name, _, rows in first:
            assert other.table(f"{database}.{name}").count() == rows
        assert {t.name for t in other.catalog.listTables(database) if not t.isTemporary} == {*TABLES, SEGMENTS_VIEW}
        best = other.sql(f"SELECT customer_segment FROM {database}.{SEGMENTS_VIEW} WHERE customer_id = 1").first()
        assert best.customer_segment == "Champions / VIP"
        assert {r.channel for r in other.sql(f"SELECT channel FROM {database}.transactions").collect() if r.channel != r.channel.strip()} == set()
        assert sorted(map(tuple, publish_warehouse(spark, data, database).collect())) == first


def test_tables_follow_new_rows_and_columns(spark):
    database = f"shop_{uuid.uuid4().hex}"
    save_tables(spark, {"t": spark.range(3)}, database)
    save_tables(spark, {"t": spark.range(5)}, database)
    assert spark.table(f"{database}.t").count() == 5
    save_tables(spark, {"t": spark.range(2).selectExpr("id", "'x' AS label")}, database)
    assert sorted(map(tuple, spark.newSession().table(f"{database}.t").collect())) == [(0, "x"), (1, "x")]


def test_registered_tables_are_found_in_their_database(spark, data_root):
    database, before = f"shop_{uuid.uuid4().hex}", spark.catalog.currentDatabase()
    try:
        register_tables(spark, load_tables(spark, f"{data_root}/odd", ["stores", "products"]), database)
        assert spark.sql("SELECT count(*) FROM stores").first()[0] == spark.newSession().table(f"{database}.stores").count() > 0
    finally:
        spark.catalog.setCurrentDatabase(before)


def test_a_lasting_view_is_replaced_as_a_whole(spark):
    database = f"shop_{uuid.uuid4().hex}"
    assert publish_view(spark.range(4), "v", database).count() == 4
    publish_view(spark.range(2).selectExpr("id AS other"), "v", database)
    assert spark.newSession().table(f"{database}.v").columns == ["other"]
