"""Physical-plan checks: the shapes that keep reports cheap at scale."""

from accesslens.plans import dashboard as db
from accesslens.plans import notebook as nb
from accesslens.sources.tables import read_log_snapshot


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_shuffle(spark, sf0001):
    text = plan(nb.protocol_counts(read_log_snapshot(spark, sf0001)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    df = nb.broken_pages_top(read_log_snapshot(spark, sf0001))
    text = plan(df)
    assert "ReadSchema: struct<site:string,status:smallint,path:string>" in text
    assert "EqualTo(status,404)" in text


def test_date_range_is_pushed(spark, sf0001):
    text = plan(db.popular_pages_all(read_log_snapshot(spark, sf0001)))
    assert "GreaterThanOrEqual(time" in text and "LessThanOrEqual(time" in text


def test_label_counts_scan_once(spark, sf0001):
    text = plan(nb.browser_counts(read_log_snapshot(spark, sf0001)))
    assert text.count("FileScan parquet") == 1


def test_partial_aggregation(spark, sf0001):
    text = plan(nb.top_user_agents(read_log_snapshot(spark, sf0001)))
    assert "partial_count" in text


def test_sessions_order_periods_not_rows(spark, sf0001):
    from accesslens.plans import sessions as se
    text = plan(se.sessionize_visits(read_log_snapshot(spark, sf0001)))
    lines = [line.lstrip(" :|+-") for line in text.split("== Initial Plan ==")[-1].splitlines()]
    windows = [i for i, line in enumerate(lines) if line.startswith("Window [")]
    assert windows
    for i in windows:  # what a window reads has been summed up per visitor and period
        below = [line for line in lines[i:] if line.startswith(("HashAggregate", "SortAggregate", "FileScan"))]
        assert "_period" in below[0] and "Aggregate" in below[0]


def test_sessions_shuffle_requests_once(spark, sf0001):
    from accesslens.plans import sessions as se
    df = se.sessionize_visits(read_log_snapshot(spark, sf0001))
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0].splitlines()
    by_day = [line for line in final if "hashpartitioning" in line and "_day#" in line and "Reused" not in line]
    assert len(by_day) == 1


def test_date_range_prunes_day_partitions(spark, sf0001, tmp_dir):
    from accesslens.plans import quality as qu
    from accesslens.sources.store import SnapshotStore
    store = SnapshotStore(spark, tmp_dir + "/store")
    laid_out = qu.partition_snapshot_by_day(spark, read_log_snapshot(spark, sf0001), store)
    df = db.popular_pages_all(laid_out)
    text = plan(df)
    scan = [line for line in text.splitlines() if "PartitionFilters:" in line][0]
    filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert ">= 2024-10-01" in filters and "<= 2024-10-20" in filters


def test_month_layout_prunes_and_sorts(spark, sf0001, tmp_dir):
    from accesslens.plans import ingest as ig
    from accesslens.sources.store import SnapshotStore
    from accesslens.sources.tables import read_log_lines, table_path
    store = SnapshotStore(spark, tmp_dir + "/store")
    ig.adopt_snapshot(spark, store, table_path(sf0001, "log_snapshot"))
    ig.nightly_ingest(spark, read_log_lines(spark, sf0001), store)
    assert store.current().layout == "month"
    text = plan(db.popular_pages_all(store.read()))
    scan = [line for line in text.splitlines() if "PartitionFilters:" in line][0]
    assert ">= 2024-10-01" in scan and "<= 2024-10-01" in scan and "month" in scan
    assert "GreaterThanOrEqual(time" in scan


def exchanges(df) -> int:
    return plan(df).split("== Initial Plan ==")[-1].count(" Exchange ")


def test_distinct_rows_are_shuffled_once(spark, sf0001):
    from accesslens.sources.store import laid_out
    log = read_log_snapshot(spark, sf0001)
    out = laid_out(log.unionByName(log), "month", distinct=True)
    assert exchanges(out) == 1
    assert out.count() == log.distinct().count()


def test_preview_sorts_nothing(spark, sf0001):
    text = plan(nb.log_preview(read_log_snapshot(spark, sf0001)))
    assert "Sort" not in text and "Window" not in text


def test_session_reports_shuffle_rows_once_and_periods_once(spark, sf0001):
    from accesslens.plans import sessions as se
    log = read_log_snapshot(spark, sf0001)
    for report in (se.session_exit_pages, se.session_entry_pages, se.session_summary_daily):
        assert exchanges(report(log)) == 3  # the last one is for the report's own groups


def test_rows_are_dealt_out_before_they_are_compared(spark, sf0001, tmp_dir):
    from accesslens.plans import quality as qu
    from accesslens.plans.ingest import adopt_snapshot
    from accesslens.plans.rollup import DailyRollup
    from accesslens.sources.store import SnapshotStore
    from accesslens.sources.tables import table_path
    store = SnapshotStore(spark, tmp_dir + "/store")
    version = adopt_snapshot(spark, store, table_path(sf0001, "log_snapshot"))
    for df in (qu.snapshot_quality_report(read_log_snapshot(spark, sf0001)), DailyRollup(store)._gained(None, version)):
        lines = [line.lstrip(" :|+-") for line in plan(df).split("== Initial Plan ==")[-1].splitlines()]
        by_row = [i for i, line in enumerate(lines) if line.startswith("HashAggregate") and "http_referer" in line]
        assert by_row and by_row[-1] < max(i for i, line in enumerate(lines) if line.startswith("Exchange"))
