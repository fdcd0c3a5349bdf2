"""Type 2 merges and insert-if-absent loads on small hand-made extracts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators.history import empty_dimension, insert_if_absent, scd2_merge

CLIENT_SCHEMA = ("client_id string, last_name string, first_name string, patronymic string, "
                 "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
                 "create_dt timestamp_ntz, update_dt timestamp_ntz")
TYPES = {"client_id": "string", "last_name": "string", "first_name": "string", "patronymic": "string",
         "date_of_birth": "date", "passport_num": "string", "passport_valid_to": "date", "phone": "string"}
DOB = dt.date(1980, 1, 1)


def client(cid, phone="+70000000000", patronymic="Ivanovich", update=None, last="Ivanov"):
    return (cid, last, "Ivan", patronymic, DOB, "P" + (cid or ""), None, phone, None, update)


def merge(spark, dim, rows, **kw):
    return scd2_merge(dim, spark.createDataFrame(rows, CLIENT_SCHEMA), config.CLIENTS, **kw)


def versions(df):
    return sorted(((r["client_id"], r["phone"], r["patronymic"], r["effective_from"], r["effective_to"],
                    r["deleted_flg"]) for r in df.collect()), key=lambda v: (v[0], v[3]))


def test_new_key_without_change_time_starts_at_unknown_start(spark):
    dim = merge(spark, empty_dimension(spark, config.CLIENTS, TYPES), [client("C1")])
    assert versions(dim) == [("C1", "+70000000000", "Ivanovich", dt.date(1800, 1, 1),
                              dt.date(3000, 1, 1), False)]


def test_change_closes_and_opens_on_change_date(spark):
    dim = merge(spark, empty_dimension(spark, config.CLIENTS, TYPES), [client("C1")])
    dim = merge(spark, dim, [client("C1", phone="+71111111111", update=dt.datetime(2021, 3, 2, 15, 30))])
    assert versions(dim) == [
        ("C1", "+70000000000", "Ivanovich", dt.date(1800, 1, 1), dt.date(2021, 3, 2), True),
        ("C1", "+71111111111", "Ivanovich", dt.date(2021, 3, 2), dt.date(3000, 1, 1), False)]


def test_change_to_or_from_null_is_ignored_unless_null_safe(spark):
    base = merge(spark, empty_dimension(spark, config.CLIENTS, TYPES), [client("C1", patronymic=None)])
    later = [client("C1", patronymic="Petrovich", update=dt.datetime(2021, 3, 5))]
    assert versions(merge(spark, base, later)) == versions(base)
    safe = merge(spark, base, later, null_safe=True)
    assert [v[2] for v in versions(safe)] == [None, "Petrovich"]


def test_change_without_change_time_fails(spark):
    dim = merge(spark, empty_dimension(spark, config.CLIENTS, TYPES), [client("C1")])
    with pytest.raises(Exception, match="change without a change date"):
        merge(spark, dim, [client("C1", phone="+71111111111")]).collect()


def test_change_dated_before_its_version_fails(spark):
    dim = merge(spark, empty_dimension(spark, config.CLIENTS, TYPES),
                [client("C1", update=dt.datetime(2021, 3, 5))])
    with pytest.raises(Exception, match="dated before"):
        merge(spark, dim, [client("C1", phone="+7999", update=dt.datetime(2021, 3, 1))]).collect()


def test_same_extract_twice_changes_nothing(spark):
    rows = [client("C1"), client("C2", update=dt.datetime(2021, 3, 1, 8))]
    once = merge(spark, empty_dimension(spark, config.CLIENTS, TYPES), rows)
    assert versions(merge(spark, once, rows)) == versions(once)


def test_missing_key_stays_current_or_is_closed(spark):
    dim = merge(spark, empty_dimension(spark, config.CLIENTS, TYPES), [client("C1"), client("C2")])
    kept = merge(spark, dim, [client("C1")])
    assert [v[5] for v in versions(kept)] == [False, False]
    closed = merge(spark, dim, [client("C1")], close_missing=True, snapshot_date=dt.date(2021, 3, 10))
    assert versions(closed)[1] == ("C2", "+70000000000", "Ivanovich", dt.date(1800, 1, 1),
                                   dt.date(2021, 3, 10), True)
    back = merge(spark, closed, [client("C1"), client("C2")], close_missing=True,
                 snapshot_date=dt.date(2021, 3, 19))
    assert versions(back)[-1] == ("C2", "+70000000000", "Ivanovich", dt.date(2021, 3, 19),
                                  dt.date(3000, 1, 1), False)


def test_duplicate_key_in_one_extract_fails_and_copies_collapse(spark):
    dim = empty_dimension(spark, config.CLIENTS, TYPES)
    assert len(versions(merge(spark, dim, [client("C1"), client("C1")]))) == 1
    with pytest.raises(Exception, match="two different rows"):
        merge(spark, dim, [client("C1"), client("C1", phone="+7999")]).collect()
    with pytest.raises(Exception, match="NULL key"):
        merge(spark, dim, [client(None)]).collect()


FACT_SCHEMA = "trans_id string, amt int, card_num string"


def test_insert_if_absent(spark):
    facts = spark.createDataFrame([("1", 10, "K1"), ("2", 20, None)], FACT_SCHEMA)
    batch = spark.createDataFrame([("1", 10, "K1"), ("2", 20, None), ("3", 30, "K3")], FACT_SCHEMA)
    cols = ["trans_id", "amt", "card_num"]
    assert [r[0] for r in insert_if_absent(facts, batch, "trans_id", cols).collect()] == ["3"]
    changed = spark.createDataFrame([("1", 11, "K1")], FACT_SCHEMA)
    with pytest.raises(Exception, match="different row"):
        insert_if_absent(facts, changed, "trans_id", cols).collect()


def test_only_ids_are_read_of_facts_that_no_row_can_equal(spark, tmp_path):
    schema = "trans_id string, amt int, card_num string, day int"
    spark.createDataFrame([("1", 10, "K1", 1), ("2", 20, None, 2), ("3", 30, "K3", None)], schema).write.partitionBy("day").parquet(f"{tmp_path}/facts")
    facts, cols = spark.read.schema(schema).parquet(f"{tmp_path}/facts"), ["trans_id", "amt", "card_num", "day"]
    near = F.coalesce(F.col("day") == 2, F.lit(False))
    new = insert_if_absent(facts, spark.createDataFrame([("2", 20, None, 2), ("4", 40, "K4", 2)], schema), "trans_id", cols, near=near)
    assert [r[0] for r in new.collect()] == ["4"]
    assert "ReadSchema: struct<trans_id:string>" in new._jdf.queryExecution().toString()
    for moved in [("1", 10, "K1", 2), ("3", 30, "K3", 2)]:
        with pytest.raises(Exception, match="different row"):
            insert_if_absent(facts, spark.createDataFrame([moved], schema), "trans_id", cols, near=near).collect()
