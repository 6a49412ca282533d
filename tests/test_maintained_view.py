"""Views kept current batch by batch: any split, stops in mid-batch and repeated batches give the whole result."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerview import sql_reference as sql
from ledgerview.operators import aggregates, joins
from ledgerview.operators.changelog import is_insert
from ledgerview.plans.bounded_lateness import BoundedView, bounded_view
from ledgerview.plans.maintained import MaintainedView
from ledgerview.plans.shipping_priority import shipping_priority_as_of
from ledgerview.plans.snapshots import stored_buckets
from ledgerview.plans.stored_rows import StoredRows
from ledgerview.session import work_dir
from ledgerview.sources.tables import LOG_NAMES, ChangeLogs, read_change_logs
from ledgerview.streaming import jobs as streams

from helpers import D, build_logs, day, duckdb_rows, rows


class Stopped(Exception):
    """Stands for a driver that is lost."""


def _stop_once(monkeypatch, owner, name: str, matches=lambda *args: True, after: bool = False) -> None:
    """Let the first matching call of ``owner.name`` fail, before or after its work."""
    original = getattr(owner, name)

    def failing(*args, **kwargs):
        if not matches(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        monkeypatch.setattr(owner, name, original)
        raise Stopped

    monkeypatch.setattr(owner, name, failing)


def _random_events(seed: int, commits: int) -> list[tuple]:
    """Made-up logs on few keys: repeated inserts, deletes of absent rows, parents that leave and return."""
    draw, events = random.Random(seed), []
    for seq in range(1, commits + 1):
        table = draw.choice("colll")
        if table == "c":
            row = (draw.randint(1, 3), draw.choice(["BUILDING", "BUILDING", "MACHINERY"]))
        elif table == "o":
            row = (draw.randint(1, 5), draw.randint(1, 4), day(draw.choice(["1995-03-01", "1995-02-01", "1996-01-01"])), 0)
        else:
            row = (draw.randint(1, 5), draw.randint(1, 2), D("100.05"), D(draw.choice(["0.05", "0.10"])), day(draw.choice(["1995-03-20", "1995-01-01"])))
        events.append((seq, draw.choice(["INSERT", "INSERT", "DELETE", None]), table, row))
    return events


def _batch(logs: ChangeLogs, after: int, upto: int) -> dict:
    """Events of some commits, as the maintained view takes them."""
    named = {"customer": logs.customers, "orders": logs.orders, "lineitem": logs.lines}
    return {
        feed: log.where((F.col("seq") > after) & (F.col("seq") <= upto)).select(
            "*", F.struct("seq", "event_id").alias("rank"), F.col("seq").alias("at"), is_insert().alias("is_insert"))
        for feed, log in named.items()
    }


def test_batches_give_view_and_history(spark, monkeypatch):
    """A batch that stops while it stores its results is applied again; stored rows are folded on the way."""
    logs = build_logs(spark, _random_events(5, 150))
    view = MaintainedView(spark, work_dir(spark, "maintained"))
    view.apply(50, _batch(logs, 0, 50))
    view.compact(50)
    _stop_once(monkeypatch, StoredRows, "write", lambda table, *_: table.path.endswith("groups"))
    with pytest.raises(Stopped):
        view.apply(110, _batch(logs, 50, 110))
    view = MaintainedView(spark, view.root)
    for after, upto in [(50, 110), (110, 150)]:
        view.apply(upto, _batch(logs, after, upto))
    for upto in (50, 110, 150):
        assert rows(view.view(upto)) == rows(shipping_priority_as_of(logs, as_of=upto))
    states = aggregates.group_states_per_seq(joins.revenue_deltas(logs, joins.ViewParams())).withColumnRenamed("seq", "at")
    assert rows(spark.read.parquet(f"{view.root}/history"), states.columns) == rows(states)


def test_stored_rows_split_their_buckets_as_they_grow(spark):
    table = StoredRows(spark, work_dir(spark, "stored-rows"), ["k", "n"], "k", rows_per_bucket=100)
    made = lambda first, last: spark.range(first, last).select("id", (F.col("id") % 7).alias("k"), (F.col("id") % 1000).alias("n"), F.col("id").alias("v"))
    buckets = lambda: sorted(b.buckets for b in table._named_bases())
    table.write(1, made(0, 90).drop("id"))
    table.compact(1)
    table.write(2, made(0, 9000).groupBy("k", "n").agg(F.max("v").alias("v")))
    before = rows(table.now())
    table.compact(2)
    assert buckets() == [1, 70] and rows(table.now()) == before
    wanted = spark.createDataFrame([(3,), (3,), (None,)], "k bigint")
    assert rows(table.before(2, wanted)) == rows(made(0, 90).where("k = 3").select("k", "n", "v"))
    # A version that is written again renews the base made from it.
    table.write(2, made(0, 7).drop("id"))
    assert rows(table.now()) == rows(made(0, 90).drop("id"))


def test_first_write_that_was_stopped_is_no_obstacle(spark, tmp_path):
    """A write that never finished leaves a folder without a table."""
    for name in ("rows/changes/version=1", "buckets/_buckets"):
        (tmp_path / name / "_temporary" / "0").mkdir(parents=True)
    table = StoredRows(spark, str(tmp_path / "rows"), ["id"], "id")
    assert table.now() is None
    table.write(1, spark.range(3))
    assert table.now().count() == 3
    assert [stored_buckets(spark, str(tmp_path / "buckets"), n) for n in (7, 9)] == [7, 7]


@pytest.mark.parametrize("by_arrival", [False, True])
def test_result_text_is_whole_after_a_stop_and_more_events(spark, monkeypatch, by_arrival):
    """The job stops when its lines are written but not recorded; then the logs grow."""
    logs = build_logs(spark, _random_events(11, 160))
    logged = F.timestamp_micros(F.col("seq") * 1000 - F.pmod(F.hash("seq"), F.lit(9)) * 2000 + 20_000)
    logs = ChangeLogs(*[log.withColumn("logged_at", logged) for log in (logs.customers, logs.orders, logs.lines)])
    job = streams.result_text_by_arrival if by_arrival else streams.result_text
    arrived = F.unix_micros("logged_at") < 90_000
    early = ChangeLogs(*[log.where(arrived if by_arrival else F.col("seq") < 90) for log in (logs.customers, logs.orders, logs.lines)])
    root = work_dir(spark, "stopped-lines")
    _stop_once(monkeypatch, streams, "_append_lines", after=True)
    with pytest.raises(Stopped):
        job(spark, early, root)
    found = rows(job(spark, logs, root))
    assert found == rows(job(spark, logs, work_dir(spark, "lines-at-once"))) and len(found) > 20
    assert sorted(r.value for r in spark.read.text(f"{root}/text").collect()) == sorted(r[-1] for r in found)


def test_arrivals_end_in_the_view(spark, sf001):
    """The last line of each group says what the view holds, however the arrivals were cut into batches."""
    logs = read_change_logs(spark, sf001)
    found = streams.result_text_by_arrival(spark, logs, work_dir(spark, "arrivals"), batches=2)
    group = F.regexp_extract("line", "l_orderkey.*, revenue", 0)
    last = found.groupBy(group.alias("g")).agg(F.max_by("line", "logged_at").alias("line")).where("line LIKE '%isValid=true%'")
    totals = last.select(F.regexp_extract("line", r"l_orderkey=(\d+)", 1).cast("bigint").alias("l_orderkey"), F.regexp_extract("line", r"revenue=([\d.]+)", 1).alias("revenue"))
    view = shipping_priority_as_of(logs).select("l_orderkey", "revenue")
    assert rows(totals) == rows(view)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_returned_items_from_shuffled_streams(spark, data_root, folder, monkeypatch):
    """Events come in two parts that each hold some of every commit; the second part is applied twice."""
    data_dir = f"{data_root}/{folder}"
    logs, inputs, root = read_change_logs(spark, data_dir), work_dir(spark, "mixed-logs"), work_dir(spark, "returned-items")
    nation = spark.read.parquet(f"{data_dir}/nation.parquet")
    for part in range(2):
        given = {}
        for name in LOG_NAMES:
            log = logs.by_name(name)
            log.where(F.pmod(F.hash("event_id"), F.lit(2)) == part).write.mode("append").parquet(f"{inputs}/{name}")
            given[name] = spark.readStream.schema(log.schema).parquet(f"{inputs}/{name}")
        if part == 1:
            _stop_once(monkeypatch, StoredRows, "write", lambda table, *_: table.path.endswith("report/report"))
            with pytest.raises(Exception, match="Stopped"):
                streams.returned_items_view(spark, given, nation, root)
        report = streams.returned_items_view(spark, given, nation, root).report()
    assert rows(report) == duckdb_rows(data_dir, sql.RETURNED_ITEMS_SQL, report.columns)
    assert report.count() > 0


def _plain_bounded_view(events: list[tuple], lateness: int) -> tuple[dict, dict]:
    """Commit by commit over plain sets: who is present, since when a wait lasts, and what is dropped."""
    customers, waits = set(), {"o": {}, "l": {}}
    params = {"c": lambda r: r[1] == "BUILDING", "o": lambda r: r[2] < day("1995-03-15"), "l": lambda r: r[4] > day("1995-03-15")}
    for seq in range(1, max(e[0] for e in events) + 1):
        for rows_of in waits.values():
            for row in [r for r, since in rows_of.items() if since is not None and since + lateness < seq]:
                del rows_of[row]
        for _, op, table, row in [e for e in events if e[0] == seq and params[e[2]](e[3])]:
            if table == "c":
                customers = customers - {row[0]} if op == "DELETE" else customers | {row[0]}
            elif op == "DELETE":
                waits[table].pop(row, None)
            else:
                waits[table].setdefault(row, None)
        for table, served in (("o", lambda r: r[1] in customers), ("l", lambda r: any(o[0] == r[0] and w is None for o, w in waits["o"].items()))):
            for row, since in waits[table].items():
                waits[table][row] = None if served(row) else seq if since is None else since
    view: dict = {}
    for order, wait in waits["o"].items():
        for line in [r for r in waits["l"] if wait is None and r[0] == order[0]]:
            group = (order[0], order[2].isoformat(), order[3])
            view[group] = view.get(group, 0) + (line[2] * (1 - line[3])).quantize(D("0.01"), "ROUND_HALF_UP")
    return view, waits["l"]


@pytest.mark.parametrize("seed, batches", [(3, 1), (4, 3)])
def test_bounded_lateness(spark, seed, batches):
    """Rows that waited too long are out of the view and of the stored state; without a bound the view is whole."""
    events = _random_events(seed, 200)
    logs = build_logs(spark, events)
    for lateness in (6, 10_000):
        root = work_dir(spark, "bounded")
        found = bounded_view(spark, logs, root, lateness=lateness, batches=batches)
        view, lines = _plain_bounded_view(events, lateness)
        assert {r[:3]: D(r[3]) for r in rows(found)} == view
        stored = BoundedView(spark, f"{root}/view").lines.now()
        waiting_too_long = {r for r, since in lines.items() if since is not None and since + lateness <= 200}
        assert {r[:-1] for r in map(tuple, stored.collect())} == set(lines) - waiting_too_long
    assert rows(found) == rows(shipping_priority_as_of(logs))
