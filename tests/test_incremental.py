"""The incremental call-log table and the cleaned call table."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext

from dunwell import jobs
from dunwell.config import ReportConfig
from dunwell.operators.calls import call_log
from dunwell.plans.calls import write_clean_calls
from dunwell.plans import report_sql
from dunwell.sources.schemas import SCHEMAS
from dunwell.sources.tables import Tables
from dunwell.streaming import upsert
from dunwell.streaming.account_history import apply_extract, read_history
from dunwell.streaming.runner import latest_result, publish_each_batch
from dunwell.streaming.upsert import call_log_runs, catch_up_call_log, read_call_log_table, tables_for_loads_since, upsert_call_log

from compare import diff, duck, sf_dir

CUTOFF = datetime(2026, 2, 1, 6, 0, 0)
AFTER_CUTOFF = CUTOFF + timedelta(microseconds=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    root = sf_dir(request.param)
    return root, duck(root)


def test_upsert_empties_a_touched_date_that_no_longer_qualifies(spark, dataset):
    """When no portfolio is live any more, every date the late loads touch is left empty; other dates keep their rows."""
    root, con = dataset
    tables = Tables(spark, root)
    cfg = ReportConfig()
    table = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    upsert_call_log(spark, tables, cfg, table, AFTER_CUTOFF)
    before = read_call_log_table(spark, table).collect()

    no_live = Tables.of(
        spark, phone_call=tables.phone_call, account=tables.account, portfolio=tables.portfolio.limit(0)
    )
    second = upsert_call_log(spark, no_live, cfg, table)
    assert second.loaded_rows > 0 and second.dates
    touched = set(second.dates)
    assert any(r["call_made_date"] in touched for r in before)
    after = read_call_log_table(spark, table).collect()
    kept = [r for r in before if r["call_made_date"] not in touched]
    assert sorted(map(tuple, after), key=repr) == sorted(map(tuple, kept), key=repr)


def test_clean_calls_reports_removed_rows(spark, dataset):
    root, con = dataset
    out = os.path.join(tempfile.mkdtemp(prefix="clean-", dir="/tmp"), "phone_call")
    written = write_clean_calls(spark, Tables(spark, root), out)
    total, distinct = con.execute(
        "SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM phone_call)) FROM phone_call"
    ).fetchone()
    assert written["input_rows"] == total
    assert written["output_rows"] == distinct
    assert written["removed_rows"] == total - distinct
    assert diff(spark.read.parquet(out), con, report_sql("phone_call_dedup")) == ""


def test_clean_call_job_logs_removed_rows(spark, dataset, caplog):
    root, con = dataset
    with caplog.at_level("INFO", logger="dunwell.jobs"):
        kept = jobs.phone_call_dedup(spark, root).count()
    total = con.execute("SELECT count(*) FROM phone_call").fetchone()[0]
    assert f"{total - kept} of {total} rows removed" in caplog.text


def test_repeating_a_finished_run_changes_nothing(spark, dataset):
    root, _ = dataset
    tables, cfg = Tables(spark, root), ReportConfig()
    table = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    days = [datetime(2026, 6, day) for day in (28, 29)]
    runs = [upsert_call_log(spark, tables, cfg, table, day) for day in days]
    rows, log = (sorted(map(tuple, f(spark, table).collect()), key=repr) for f in (read_call_log_table, call_log_runs))
    assert [upsert_call_log(spark, tables, cfg, table, day).run_no for day in days] == [run.run_no for run in runs] == [1, 2]
    assert sorted(map(tuple, read_call_log_table(spark, table).collect()), key=repr) == rows
    assert sorted(map(tuple, call_log_runs(spark, table).collect()), key=repr) == log
    assert runs[1].table_rows == len(rows)


def test_upsert_computes_each_row_of_the_log_once(spark, dataset, monkeypatch):
    root, _ = dataset
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def watched_log(*args, **options):
        log = call_log(*args, **options)
        return log.mapInArrow(counted, log.schema)

    monkeypatch.setattr(upsert, "call_log", watched_log)
    run = upsert_call_log(spark, Tables(spark, root), ReportConfig(), tempfile.mkdtemp(prefix="upsert-", dir="/tmp"))
    assert computed.value == run.table_rows > 0


def test_catching_up_equals_separate_runs(spark):
    """Made-up calls: loaded late, twice, without load or call time, account or owner; one account has two current versions."""
    june = lambda day: datetime(2026, 6, day, 5)
    calls = [(i, i % 4, june(1 + i % 9), "Ann", june(1 + i % 9)) for i in range(40)]
    calls += [(50, 1, june(2), "Ann", june(20)), (50, 1, june(2), "Ann", june(20)), (51, 2, None, "Ann", june(20)), (52, 3, june(2), "Ann", None)]
    calls += [(53, None, june(3), "Ann", june(21)), (54, 1, june(4), None, june(21)), (55, 9, june(4), "Ann", june(22)), (56, 2, june(6), "Ann", None)]
    accounts = [(1, 7, None), (1, 7, None), (2, 7, june(1)), (2, 7, None), (3, 8, None), (0, 7, None), (None, 7, None)]
    table = lambda name, rows, columns: spark.createDataFrame([], SCHEMAS[name]).unionByName(spark.createDataFrame(rows, columns), allowMissingColumns=True)
    tables = Tables.of(
        spark,
        phone_call=table("phone_call", calls, "call_id long, account_id long, created_at timestamp_ntz, owner string, effective_start timestamp_ntz"),
        account=table("account", accounts, "account_id long, portfolio_id long, effective_end timestamp_ntz"),
        portfolio=table("portfolio", [(7, "Seven"), (8, "Dummy")], "portfolio_id long, base_name string"),
    )
    cfg, stops = ReportConfig(), [june(19), june(21), june(22), None]
    one_by_one, caught_up = (tempfile.mkdtemp(prefix="upsert-", dir="/tmp") for _ in range(2))
    for before in stops:
        upsert_call_log(spark, tables, cfg, one_by_one, before)
    catch_up_call_log(spark, tables, cfg, caught_up, stops[0], stops[1:])
    for read in (read_call_log_table, call_log_runs):
        assert sorted(map(repr, read(spark, caught_up).collect())) == sorted(map(repr, read(spark, one_by_one).collect()))
    assert [r.loaded_rows for r in call_log_runs(spark, caught_up).orderBy("run_no").collect()] == [40, 3, 2, 1]

    # Later runs read the calls of touched dates and of late loads only, and the accounts called there.
    late = tables_for_loads_since(tables, cfg, june(19))
    assert late.phone_call.count() == sum(c[2] is None or c[2].day in (2, 3, 4) for c in calls)
    assert late.account.count() == 5


def test_clean_call_counts_are_written_beside_the_table(spark, dataset):
    root, _ = dataset
    out = os.path.join(tempfile.mkdtemp(prefix="clean-", dir="/tmp"), "phone_call")
    written = write_clean_calls(spark, Tables(spark, root), out)
    assert spark.read.json(f"{out}-counts").first().asDict() == written


EXTRACT = "account_id long, stage string, balance decimal(19,4)"


def history(spark, folder):
    return {(r.account_id, r.stage, r.effective_start.month, r.effective_end and r.effective_end.month) for r in read_history(spark, folder, EXTRACT).collect()}


def test_account_history_from_extracts(spark):
    """Values that change and change back, nulls, an account that leaves and returns, and one that has no id."""
    extracts = {
        1: [(1, "New", None), (2, None, None), (3, "Legal", None), (None, "New", None)],
        2: [(1, "new", None), (2, None, None)],
        3: [(1, "New", None), (2, None, None), (3, "Legal", None)],
        4: [],
        5: [(2, "Closed", None)],
    }
    folder = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    assert history(spark, folder) == set()
    for month, rows in extracts.items():
        apply_extract(spark, folder, spark.createDataFrame(rows, EXTRACT), datetime(2026, month, 28))
        for earlier in range(1, month + 1):
            valid = {(i, s) for i, s, start, end in history(spark, folder) if start <= earlier and (end is None or end > earlier)}
            assert valid == {(i, s) for i, s, _ in extracts[earlier] if i}
    final = {(1, "New", 1, 2), (1, "new", 2, 3), (1, "New", 3, 4), (2, None, 1, 4), (3, "Legal", 1, 2), (3, "Legal", 3, 4), (2, "Closed", 5, None)}
    assert history(spark, folder) == final
    apply_extract(spark, folder, spark.createDataFrame(extracts[5], EXTRACT), datetime(2026, 5, 28))
    assert history(spark, folder) == final
    with pytest.raises(ValueError, match="too late"):
        apply_extract(spark, folder, spark.createDataFrame(extracts[4], EXTRACT), datetime(2026, 4, 28))


def test_a_published_batch_is_one_file_that_many_tasks_computed(spark):
    folder = f"{tempfile.mkdtemp(prefix='published-', dir='/tmp')}/result"

    def with_task(batches):
        for rows in batches:
            yield rows.assign(task=TaskContext.get().taskAttemptId())

    batch = spark.range(0, 40, 1, 8).mapInPandas(with_task, "id long, task long")
    publish_each_batch(folder)(batch, 0)
    result = latest_result(spark, folder)
    assert sorted(r.id for r in result.collect()) == list(range(40))
    assert result.select("task").distinct().count() == 8
    assert len(result.inputFiles()) == 1
