"""Per-key state functions for ``applyInPandasWithState``.

Change events may arrive in any micro-batch split and out of commit order, and
redelivered copies may arrive in different batches. Each function keeps, per
key, just enough to decide the key's state by commit order, and emits changes
of that state:

* ``normalization_step``: per row identity, all its distinct events; emits, for
  each event whose "changes the current rows" verdict flips, the new verdict.
* ``duplicate_key_step``: per order key, all its distinct order events; emits,
  for each insert whose "key already current" verdict flips, the new verdict.

``by_identity`` runs a step for every identity of a hash bucket of identities,
which is the grouping key of the stateful operator.

Event order is a triple ``(ord_s, ord_n, ord_m)``: ``('', seq, event_id)``. The steps work on
plain tuples (an identity holds few events) and leave identities without new
events untouched.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import types as T

ORDER_FIELDS = [
    T.StructField("ord_s", T.StringType()),
    T.StructField("ord_n", T.LongType()),
    T.StructField("ord_m", T.LongType()),
]

EVENT_STRUCT = T.StructType(
    ORDER_FIELDS
    + [
        T.StructField("event_id", T.LongType()),
        T.StructField("is_insert", T.BooleanType()),
        T.StructField("ident", T.StringType()),
        T.StructField("flag", T.BooleanType()),
    ]
)
# Positions in an event tuple.
ORD_S, ORD_N, ORD_M, EVENT_ID, IS_INSERT, IDENT, FLAG = range(7)


def _merged(stored: list[tuple], incoming: list[tuple]) -> list[tuple] | None:
    """Stored events plus unseen incoming ones in event order; None when nothing is new."""
    known = {e[EVENT_ID] for e in stored}
    fresh = []
    for s, n, m, event_id, insert, ident in incoming:
        if event_id not in known:
            known.add(event_id)
            fresh.append((str(s), int(n), int(m), int(event_id), bool(insert), str(ident), None))
    if not fresh:
        return None
    return sorted(stored + fresh, key=lambda e: (e[ORD_S], e[ORD_N], e[ORD_M]))


# ---------------------------------------------------------------- bucketed state

ENTRY_STRUCT = T.StructType(
    [
        T.StructField("ident", T.StringType()),
        T.StructField("events", T.ArrayType(EVENT_STRUCT)),
        T.StructField("version", T.LongType()),
    ]
)
BUCKET_STATE = T.StructType([T.StructField("entries", T.ArrayType(ENTRY_STRUCT))])


def by_identity(identity: Sequence[str], step, out_columns: Sequence[str], with_ident: bool = False):
    """State function over a hash bucket of row identities, applying ``step`` per identity.

    Grouping the stateful operator by a bucket of identities instead of by each
    identity cuts the per-group call overhead; the bucket count is chosen so a
    bucket holds a few dozen identities, which keeps each bucket's state small.
    ``step(values, stored_events, version, incoming)`` returns None (nothing new)
    or ``(events, version, output_rows)``.
    """
    cols = list(identity)

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        incoming: dict[str, list[tuple]] = {}
        values: dict[str, tuple] = {}
        for frame in batches:
            columns = [frame[c].tolist() for c in cols]
            idents = frame["ident"].tolist() if with_ident else [""] * len(frame)
            rows = zip(
                frame["ord_s"].tolist(), frame["ord_n"].tolist(), frame["ord_m"].tolist(),
                frame["event_id"].tolist(), frame["is_insert"].tolist(), idents,
            )
            for i, row in enumerate(rows):
                ident_values = tuple(c[i] for c in columns)
                name = repr(ident_values)
                incoming.setdefault(name, []).append(row)
                values[name] = ident_values
        entries: dict[str, tuple[list[tuple], int]] = {}
        if state.exists:
            for entry in state.get[0]:
                entries[entry[0]] = ([tuple(e) for e in entry[1]], int(entry[2]))
        out: list[tuple] = []
        changed = False
        for name, rows in incoming.items():
            stored, version = entries.get(name, ([], 0))
            result = step(values[name], stored, version, rows)
            if result is None:
                continue
            events, version, emitted = result
            entries[name] = (events, version)
            out.extend(emitted)
            changed = True
        if changed:
            state.update(([(name, [e[:FLAG] + (bool(e[FLAG]),) for e in ev], v) for name, (ev, v) in entries.items()],))
        if out:
            yield pd.DataFrame(out, columns=list(out_columns))

    return fn


def normalization_step(log_name: str):
    def step(values, stored, version, incoming):
        events = _merged(stored, incoming)
        if events is None:
            return None
        changed, updated, previous = [], [], False
        for e in events:
            kept = e[IS_INSERT] != previous
            previous = e[IS_INSERT]
            if (e[FLAG] is None and kept) or (e[FLAG] is not None and e[FLAG] != kept):
                changed.append((e, kept))
            updated.append(e[:FLAG] + (kept,))
        if not changed:
            return updated, version, []
        version += 1
        rows = [
            (log_name, e[EVENT_ID], e[ORD_N], "INSERT" if e[IS_INSERT] else "DELETE", kept, version)
            for e, kept in changed
        ]
        return updated, version, rows

    return step


def duplicate_key_step(values, stored, version, incoming):
    """One order key: flag inserts made while another row of the key is current."""
    events = _merged(stored, incoming)
    if events is None:
        return None
    current: dict[str, bool] = {}
    changed, updated, i = [], [], 0
    # Walk commits in order; every event of a commit is judged against the state before it.
    while i < len(events):
        j = i
        while j < len(events) and events[j][ORD_N] == events[i][ORD_N]:
            j += 1
        any_current = any(current.values())
        for e in events[i:j]:
            flag = bool(e[IS_INSERT]) and any_current
            if (e[FLAG] is None and flag) or (e[FLAG] is not None and e[FLAG] != flag):
                changed.append((e, flag))
            updated.append(e[:FLAG] + (flag,))
        for e in events[i:j]:
            current[e[IDENT]] = bool(e[IS_INSERT])
        i = j
    if not changed:
        return updated, version, []
    version += 1
    rows = [(e[EVENT_ID], e[ORD_N], values[0], e[IDENT], flag, version) for e, flag in changed]
    return updated, version, rows
