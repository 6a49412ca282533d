"""Random malformed logs: the history jobs against a brute-force replay in plain Python.

The replay applies events commit by commit (copies once, last event of an
identity wins) and recomputes the whole view after every commit.
"""

from __future__ import annotations

import random
from collections import defaultdict

from ledgerview.operators import aggregates, joins
from ledgerview.plans.shipping_priority import shipping_priority_as_of

from helpers import D, build_logs, day, rows

SEGMENTS = ["BUILDING", "MACHINERY", "BUILDING "]
DATES = [day("1995-03-10"), day("1995-03-14"), day("1995-03-15"), day("1995-03-16")]


def random_events(seed: int, commits: int = 40) -> list[tuple]:
    rnd = random.Random(seed)
    events = []
    for seq in range(1, commits + 1):
        used = set()
        for _ in range(rnd.randint(1, 4)):
            table = rnd.choice("ccoolll")
            if table == "c":
                row = (rnd.randint(1, 3), rnd.choice(SEGMENTS))
            elif table == "o":
                row = (rnd.randint(1, 3), rnd.randint(1, 3), rnd.choice(DATES[:2] + DATES[2:3]), rnd.randint(0, 1))
            else:
                row = (rnd.randint(1, 3), rnd.randint(1, 3), D(rnd.choice(["10.05", "100.00", "7.77"])),
                       D(rnd.choice(["0.10", "0.00", "0.05"])), rnd.choice(DATES))
            if (table, row) in used:  # one event per identity and commit
                continue
            used.add((table, row))
            op = rnd.choice(["INSERT", "INSERT", "DELETE", None])
            events.append((seq, op, table, row))
            if rnd.random() < 0.1:  # a redelivered copy is added below with the same event id
                events.append((seq, op, table, row, "copy"))
    return events


def replay(events):
    """View (orderkey, date, prio) -> revenue after every commit, plus joined-line counts."""
    state = {"c": {}, "o": {}, "l": {}}
    by_seq = defaultdict(list)
    for e in events:
        by_seq[e[0]].append(e)
    views = {}
    for seq in sorted(by_seq):
        for _, op, table, row, *_ in by_seq[seq]:
            state[table][row] = op != "DELETE"
        customers = {k for (k, seg), on in state["c"].items() if on and seg == "BUILDING"}
        view = defaultdict(D)
        count = defaultdict(int)
        for (ok, ck, od, sp), on in state["o"].items():
            if not on or od >= day("1995-03-15") or ck not in customers:
                continue
            for (lk, ln, price, disc, ship), lon in state["l"].items():
                if lon and lk == ok and ship > day("1995-03-15"):
                    rev = (price * (1 - disc)).quantize(D("0.01"), rounding="ROUND_HALF_UP")
                    view[(lk, od.isoformat(), sp)] += rev
                    count[(lk, od.isoformat(), sp)] += 1
        views[seq] = ({k: format(v, "f") for k, v in view.items()}, sum(count.values()))
    return views


def test_history_matches_replay(spark):
    for seed in (1, 2, 3):
        events = random_events(seed)
        schemas = build_logs(spark, [])
        # Copies repeat the event id of the event they copy.
        rows_c, rows_o, rows_l, last = [], [], [], 0
        for e in events:
            if len(e) == 4:
                last += 1
            target = {"c": rows_c, "o": rows_o, "l": rows_l}[e[2]]
            target.append((last, e[0], e[1], *e[3]))
        logs = type(schemas)(
            spark.createDataFrame(rows_c, schemas.customers.schema),
            spark.createDataFrame(rows_o, schemas.orders.schema),
            spark.createDataFrame(rows_l, schemas.lines.schema),
        )
        expected = replay([e for e in events if len(e) == 4])
        params = joins.ViewParams()
        deltas = joins.revenue_deltas(logs, params)
        seqs = logs.customers.select("seq").unionByName(logs.orders.select("seq")).unionByName(logs.lines.select("seq"))
        summary = {r.seq: (r.joined_lines, r.group_count, format(r.total_revenue, "f"))
                   for r in aggregates.summary_per_seq(deltas, seqs).collect()}
        for seq, (view, joined) in expected.items():
            total = format(sum((D(v) for v in view.values()), D("0.00")), "f")
            assert summary[seq] == (joined, len(view), total), (seed, seq)
        for seq in sorted(expected)[:: max(1, len(expected) // 4)]:
            got = rows(shipping_priority_as_of(logs, params, as_of=seq))
            want = sorted(((k[0], k[1], k[2], v) for k, v in expected[seq][0].items()), key=repr)
            assert got == want, (seed, seq)
