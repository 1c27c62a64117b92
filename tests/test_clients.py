"""Pseudonyms and distinct clients."""

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from accesslens.plans import clients
from accesslens.schema import SITE_SNAPSHOT_COLUMNS
from accesslens.session import setting
from accesslens.sources.tables import read_log_snapshot
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("key", [b"made up for tests", b"longer than one block " * 4])
def test_pseudonyms(spark, odd, tmp_dir, key):
    def stands_for(value):
        if value in (None, "-", "unknown"):
            return value
        return "p" + hmac.new(key, value.encode(), hashlib.sha256).hexdigest()

    def row(r):
        r = r.asDict()
        chain = r["http_x_forwarded_for"]
        return tuple((r | {"remote_addr": stands_for(r["remote_addr"]), "remote_user": stands_for(r["remote_user"]),
                           "http_x_forwarded_for": chain if chain is None else ", ".join(
                               stands_for(x.strip(" ")) for x in chain.split(","))}).values())

    log = read_log_snapshot(spark, odd).select(*SITE_SNAPSHOT_COLUMNS)
    got = clients.export_pseudonymous(log, f"{tmp_dir}/export", key)
    assert Counter(map(tuple, got.collect())) == Counter(map(row, log.collect()))


@pytest.mark.parametrize("most", [0, 500])
def test_address_history(spark, odd, monkeypatch, most):
    monkeypatch.setattr(clients, "MOST_LITERALS", most)
    assert_same(clients.run_address_history(spark, odd), clients.ADDRESS_HISTORY_SQL, odd)


def test_each_address_is_a_filter_on_the_files(spark, tmp_dir):
    log = spark.range(200_000).selectExpr(*(
        "concat('10.', id % 5000) AS remote_addr" if c == "remote_addr" else
        "timestamp_seconds(id) AS time" if c == "time" else f"'x' AS {c}" for c in SITE_SNAPSHOT_COLUMNS))
    stored = clients.store_by_address(log.repartition(8), tmp_dir + "/log")
    found = clients.requests_of(stored, spark.createDataFrame([("10.7",), ("10.4999",)], "remote_addr string"))
    assert len(found.collect()) == 80
    pushed = found._jdf.queryExecution().executedPlan().toString()
    assert "Or(EqualTo(remote_addr,10.4999),EqualTo(remote_addr,10.7))" in pushed


def test_short_keys_are_refused(spark, odd):
    with pytest.raises(ValueError):
        clients.pseudonymous(read_log_snapshot(spark, odd), b"short")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_clients(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {r[:2]: r[2:] for r in duck(folder).sql(clients.UNIQUE_CLIENTS_SQL).fetchall()}
    got = {(r[0], r[1]): r[2:] for r in map(tuple, clients.run_unique_clients_range(spark, folder).collect())}
    assert got.keys() == want.keys()
    for key, exact in want.items():
        assert all(abs(g - e) <= 0.05 * e for g, e in zip(got[key], exact)), (key, got[key], exact)


def test_export_writes_sites_side_by_side(spark, sf0001, tmp_dir, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def watched(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(writer, *args, **kwargs)

    before = spark.conf.get(setting)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    log = read_log_snapshot(spark, sf0001)
    assert clients.export_pseudonymous(log, f"{tmp_dir}/log", b"made up for the test").count() == log.count()
    assert seen[0] >= log.select("site").distinct().count() and spark.conf.get(setting) == before


def test_many_addresses_do_not_shuffle_the_log(spark, sf0001):
    log = read_log_snapshot(spark, sf0001)
    some = [r[0] for r in log.select("remote_addr").where("remote_addr IS NOT NULL").distinct().limit(3).collect()]
    address = F.when(F.col("id") < 3, F.get(F.lit(some), F.col("id").cast("int"))).otherwise(F.concat(F.lit("x"), "id"))
    many = spark.range(100_000).where("id % 100 < 3").select(address.alias("remote_addr"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100k"):
        found = clients.requests_of(log, many)
        text = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
        assert found.count() == log.where(F.col("remote_addr").isin(some)).count()
