"""Reference SQL (DuckDB dialect) stating what the jobs compute, used as independent checks.

Each constant is a full query over the tables registered as views under their
names (``cust_log``, ``order_log``, ``line_log``, ``cust_text``, ...). The history
queries are written as a brute force: for every line-and-order pair and every
commit at which one of its inputs has an event, the state of each input is looked
up directly (``arg_max`` of the op over events up to that commit) and
consecutive states are compared. This shares nothing with the period-based Spark
plans, which is the point of the check. Parameters are the defaults of the jobs:
segment ``BUILDING``, cutoff ``1995-03-15``, the middle commit
``(min + max) // 2`` of all logs, ``k = 10``.
"""

from __future__ import annotations

SEGMENT = "'BUILDING'"
CUTOFF = "DATE '1995-03-15'"
MIDDLE_SEQ = (
    "(SELECT (min(seq) + max(seq)) // 2 FROM (SELECT seq FROM cust_log UNION ALL "
    "SELECT seq FROM order_log UNION ALL SELECT seq FROM line_log))"
)
MAX_SEQ = (
    "(SELECT max(seq) FROM (SELECT seq FROM cust_log UNION ALL "
    "SELECT seq FROM order_log UNION ALL SELECT seq FROM line_log))"
)

LINE_ID = "l_orderkey, l_linenumber, l_extendedprice, l_discount, l_shipdate"
ORDER_ID = "o_orderkey, o_custkey, o_orderdate, o_shippriority"
PAIR = f"{LINE_ID}, o_custkey, o_orderdate, o_shippriority"
REVENUE = "CAST(round(l_extendedprice * (1 - l_discount), 2) AS DECIMAL(18,2))"

EVENTS = f"""
ev_c AS (SELECT DISTINCT event_id, seq, coalesce(op, 'INSERT') <> 'DELETE' AS ins, c_custkey, c_mktsegment FROM cust_log),
ev_o AS (SELECT DISTINCT event_id, seq, coalesce(op, 'INSERT') <> 'DELETE' AS ins, {ORDER_ID} FROM order_log),
ev_l AS (SELECT DISTINCT event_id, seq, coalesce(op, 'INSERT') <> 'DELETE' AS ins, {LINE_ID} FROM line_log)"""


def current(as_of: str = "NULL") -> str:
    """CTEs cur_c, cur_o, cur_l: identities whose last event up to ``as_of`` is an insert."""
    cond = f"({as_of} IS NULL OR seq <= {as_of})"
    return f"""{EVENTS},
cur_c AS (SELECT c_custkey, c_mktsegment FROM ev_c WHERE {cond}
          GROUP BY ALL HAVING arg_max(ins, [seq, event_id])),
cur_o AS (SELECT {ORDER_ID} FROM ev_o WHERE {cond} GROUP BY ALL HAVING arg_max(ins, [seq, event_id])),
cur_l AS (SELECT {LINE_ID} FROM ev_l WHERE {cond} GROUP BY ALL HAVING arg_max(ins, [seq, event_id]))"""


def view(as_of: str = "NULL", segment: str = SEGMENT) -> str:
    return f"""WITH {current(as_of)}
SELECT l_orderkey, o_orderdate, o_shippriority,
       CAST(sum(round(l_extendedprice * (1 - l_discount), 2)) AS DECIMAL(38,2)) AS revenue
FROM cur_l JOIN cur_o ON l_orderkey = o_orderkey
WHERE l_shipdate > {CUTOFF} AND o_orderdate < {CUTOFF}
  AND o_custkey IN (SELECT c_custkey FROM cur_c WHERE c_mktsegment = {segment})
GROUP BY ALL"""


VIEW_SNAPSHOT_SQL = f"""
SELECT l_orderkey, CAST(o_orderdate AS DATE) AS o_orderdate, 0 AS o_shippriority,
       CAST(sum(round(CAST(l_extendedprice AS DECIMAL(15,2)) * (1 - CAST(l_discount AS DECIMAL(15,2))), 2))
            AS DECIMAL(38,2)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE CAST(l_shipdate AS DATE) > {CUTOFF} AND CAST(o_orderdate AS DATE) < {CUTOFF}
  AND o_custkey IN (SELECT c_custkey FROM customer WHERE c_mktsegment = {SEGMENT})
GROUP BY ALL"""

VIEW_AFTER_CHANGES_SQL = view()
VIEW_AS_OF_MIDDLE_SQL = view(MIDDLE_SEQ)

VIEW_ALL_SEGMENTS_SQL = f"""WITH {current()}
SELECT c_mktsegment, l_orderkey, o_orderdate, o_shippriority,
       CAST(sum(round(l_extendedprice * (1 - l_discount), 2)) AS DECIMAL(38,2)) AS revenue
FROM cur_l JOIN cur_o ON l_orderkey = o_orderkey JOIN cur_c ON o_custkey = c_custkey
WHERE l_shipdate > {CUTOFF} AND o_orderdate < {CUTOFF}
GROUP BY ALL"""

TOP_ORDERS_SQL = f"""SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, o_orderdate, l_orderkey, o_shippriority) AS INTEGER) AS rank
FROM ({VIEW_AFTER_CHANGES_SQL}) ORDER BY rank LIMIT 10"""

VIEW_DIFF_SQL = f"""WITH b AS ({view(MIDDLE_SEQ)}), a AS ({view(MAX_SEQ)})
SELECT coalesce(b.l_orderkey, a.l_orderkey) AS l_orderkey, coalesce(b.o_orderdate, a.o_orderdate) AS o_orderdate,
       coalesce(b.o_shippriority, a.o_shippriority) AS o_shippriority,
       b.revenue AS revenue_before, a.revenue AS revenue_after,
       CASE WHEN b.revenue IS NULL THEN 'added' WHEN a.revenue IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM b FULL OUTER JOIN a USING (l_orderkey, o_orderdate, o_shippriority)
WHERE b.revenue IS DISTINCT FROM a.revenue"""

LIVE_ORDERS_SQL = f"""WITH {current()}
SELECT {ORDER_ID} FROM cur_o
WHERE o_orderdate < {CUTOFF} AND o_custkey IN (SELECT c_custkey FROM cur_c WHERE c_mktsegment = {SEGMENT})"""

JOINED_LINES_SQL = f"""WITH {current()},
live AS (SELECT {ORDER_ID} FROM cur_o
         WHERE o_orderdate < {CUTOFF} AND o_custkey IN (SELECT c_custkey FROM cur_c WHERE c_mktsegment = {SEGMENT}))
SELECT {PAIR}, {REVENUE} AS revenue FROM cur_l JOIN live ON l_orderkey = o_orderkey WHERE l_shipdate > {CUTOFF}"""

WAITING_LINES_SQL = f"""WITH {current()},
live AS (SELECT {ORDER_ID} FROM cur_o
         WHERE o_orderdate < {CUTOFF} AND o_custkey IN (SELECT c_custkey FROM cur_c WHERE c_mktsegment = {SEGMENT}))
SELECT {LINE_ID} FROM cur_l WHERE l_shipdate > {CUTOFF} AND l_orderkey NOT IN (SELECT o_orderkey FROM live)"""

WAITING_ORDERS_SQL = f"""WITH {current()}
SELECT {ORDER_ID} FROM cur_o
WHERE o_orderdate < {CUTOFF} AND o_custkey NOT IN (SELECT c_custkey FROM cur_c WHERE c_mktsegment = {SEGMENT})"""

# ---------------------------------------------------------------- brute-force history

PAIR_STATES = f"""{EVENTS},
lev AS (SELECT * FROM ev_l WHERE l_shipdate > {CUTOFF}),
oev AS (SELECT * FROM ev_o WHERE o_orderdate < {CUTOFF}),
cev AS (SELECT * FROM ev_c WHERE c_mktsegment = {SEGMENT}),
pairs AS (SELECT DISTINCT l.l_orderkey, l.l_linenumber, l.l_extendedprice, l.l_discount, l.l_shipdate,
                 o.o_custkey, o.o_orderdate, o.o_shippriority
          FROM lev l JOIN oev o ON l.l_orderkey = o.o_orderkey),
cand AS (
  SELECT p.*, e.seq AS s FROM pairs p JOIN lev e USING ({LINE_ID})
  UNION SELECT p.*, e.seq FROM pairs p JOIN oev e
        ON e.o_orderkey = p.l_orderkey AND e.o_custkey = p.o_custkey AND e.o_orderdate = p.o_orderdate
       AND e.o_shippriority = p.o_shippriority
  UNION SELECT p.*, e.seq FROM pairs p JOIN cev e ON e.c_custkey = p.o_custkey),
states AS (
  SELECT c.*,
    coalesce((SELECT arg_max(e.ins, [e.seq, e.event_id]) FROM lev e
              WHERE e.l_orderkey = c.l_orderkey AND e.l_linenumber = c.l_linenumber
                AND e.l_extendedprice = c.l_extendedprice AND e.l_discount = c.l_discount
                AND e.l_shipdate = c.l_shipdate AND e.seq <= c.s), false) AS l_now,
    coalesce((SELECT arg_max(e.ins, [e.seq, e.event_id]) FROM lev e
              WHERE e.l_orderkey = c.l_orderkey AND e.l_linenumber = c.l_linenumber
                AND e.l_extendedprice = c.l_extendedprice AND e.l_discount = c.l_discount
                AND e.l_shipdate = c.l_shipdate AND e.seq < c.s), false) AS l_before,
    coalesce((SELECT arg_max(e.ins, [e.seq, e.event_id]) FROM oev e
              WHERE e.o_orderkey = c.l_orderkey AND e.o_custkey = c.o_custkey AND e.o_orderdate = c.o_orderdate
                AND e.o_shippriority = c.o_shippriority AND e.seq <= c.s), false) AS o_now,
    coalesce((SELECT arg_max(e.ins, [e.seq, e.event_id]) FROM cev e
              WHERE e.c_custkey = c.o_custkey AND e.seq <= c.s), false) AS c_now
  FROM cand c),
joined AS (
  SELECT *, l_now AND o_now AND c_now AS now,
         coalesce(lag(l_now AND o_now AND c_now) OVER (PARTITION BY {PAIR} ORDER BY s), false) AS was
  FROM states),
deltas AS (
  SELECT s AS seq, {PAIR}, {REVENUE} AS revenue, CASE WHEN now THEN 1 ELSE -1 END AS w, l_now, l_before
  FROM joined WHERE now <> was)"""

REVENUE_DELTAS_SQL = f"WITH {PAIR_STATES} SELECT seq, {PAIR}, revenue, w FROM deltas"

RETRACTABLE_SUM_SQL = f"""WITH {PAIR_STATES}
SELECT l_orderkey, o_orderdate, o_shippriority, CAST(sum(w * revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(w) AS BIGINT) AS lines
FROM deltas GROUP BY ALL"""

RUNNING_UPDATES_SQL = f"""WITH {PAIR_STATES}
SELECT seq, {LINE_ID}, o_custkey, o_orderdate, o_shippriority, w,
  CAST(sum(w * revenue) OVER g AS DECIMAL(38,2)) AS revenue,
  CAST(sum(w) OVER g AS BIGINT) AS lines,
  sum(w) OVER g > 0 AS is_valid
FROM deltas
WINDOW g AS (PARTITION BY l_orderkey, o_orderdate, o_shippriority
             ORDER BY seq, w, l_linenumber, l_extendedprice, l_discount, l_shipdate, o_custkey
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TOMBSTONES_SQL = f"""WITH {PAIR_STATES},
per_seq AS (SELECT l_orderkey, o_orderdate, o_shippriority, seq, sum(w) AS d FROM deltas GROUP BY ALL),
run AS (SELECT *, sum(d) OVER (PARTITION BY l_orderkey, o_orderdate, o_shippriority ORDER BY seq) AS lines FROM per_seq)
SELECT seq, l_orderkey, o_orderdate, o_shippriority, false AS is_valid, CAST(0 AS DECIMAL(38,2)) AS revenue
FROM run WHERE lines = 0 AND lines - d > 0"""

PAIR_INTERVALS_SQL = f"""WITH {PAIR_STATES},
edges AS (SELECT *, lead(seq) OVER (PARTITION BY {PAIR} ORDER BY seq) AS nxt FROM deltas)
SELECT {PAIR}, revenue, seq AS valid_from, nxt AS valid_to FROM edges WHERE w = 1"""

LATE_PARENT_RELEASE_SQL = f"WITH {PAIR_STATES} SELECT seq, {PAIR}, revenue FROM deltas WHERE w = 1 AND l_before"
CASCADE_RETRACTION_SQL = f"WITH {PAIR_STATES} SELECT seq, {PAIR}, revenue FROM deltas WHERE w = -1 AND l_now"

VIEW_SUMMARY_SQL = f"""WITH {PAIR_STATES},
seqs AS (SELECT DISTINCT seq FROM (SELECT seq FROM cust_log UNION ALL SELECT seq FROM order_log UNION ALL SELECT seq FROM line_log)),
per_group AS (SELECT l_orderkey, o_orderdate, o_shippriority, seq, sum(w) AS d FROM deltas GROUP BY ALL),
group_run AS (SELECT *, sum(d) OVER (PARTITION BY l_orderkey, o_orderdate, o_shippriority ORDER BY seq) AS lines FROM per_group),
group_edges AS (SELECT seq, sum(CASE WHEN lines > 0 AND lines - d = 0 THEN 1 WHEN lines = 0 AND lines - d > 0 THEN -1 ELSE 0 END) AS dg
                FROM group_run GROUP BY seq),
line_edges AS (SELECT seq, sum(w) AS dl, sum(w * revenue) AS dr FROM deltas GROUP BY seq)
SELECT seq,
  CAST(sum(coalesce(dl, 0)) OVER o AS BIGINT) AS joined_lines,
  CAST(sum(coalesce(dg, 0)) OVER o AS BIGINT) AS group_count,
  CAST(sum(coalesce(dr, 0)) OVER o AS DECIMAL(38,2)) AS total_revenue
FROM seqs LEFT JOIN line_edges USING (seq) LEFT JOIN group_edges USING (seq)
WINDOW o AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RESULT_TEXT_SQL = f"""WITH sums AS ({RETRACTABLE_SUM_SQL})
SELECT printf('RealTimeResult(isValid=%s, l_orderkey=%d, o_orderdate=%s, o_shippriority=%d, revenue=%s)',
              CASE WHEN lines > 0 THEN 'true' ELSE 'false' END, l_orderkey, strftime(o_orderdate, '%Y-%m-%d'),
              o_shippriority, CAST(CASE WHEN lines > 0 THEN revenue ELSE 0 END AS DECIMAL(38,2))::VARCHAR) AS line
FROM sums"""

# ---------------------------------------------------------------- logs

CURRENT_CUSTOMERS_SQL = """SELECT c_custkey, c_mktsegment, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_comment, seq
FROM cust_log QUALIFY row_number() OVER (PARTITION BY c_custkey, c_mktsegment ORDER BY seq DESC, event_id DESC) = 1
                      AND coalesce(op, 'INSERT') <> 'DELETE'"""

CURRENT_ORDERS_SQL = f"""SELECT {ORDER_ID}, o_orderstatus, o_totalprice, o_orderpriority, o_clerk, o_comment, seq
FROM order_log QUALIFY row_number() OVER (PARTITION BY {ORDER_ID} ORDER BY seq DESC, event_id DESC) = 1
                       AND coalesce(op, 'INSERT') <> 'DELETE'"""

CURRENT_LINES_SQL = f"""SELECT {LINE_ID}, seq, l_partkey, l_suppkey, l_quantity, l_tax, l_returnflag, l_linestatus,
       l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment
FROM line_log QUALIFY row_number() OVER (PARTITION BY {LINE_ID} ORDER BY seq DESC, event_id DESC) = 1
                      AND coalesce(op, 'INSERT') <> 'DELETE'"""

RETURNED_ITEMS_SQL = f"""WITH cur_c AS ({CURRENT_CUSTOMERS_SQL}), cur_o AS ({CURRENT_ORDERS_SQL}), cur_l AS ({CURRENT_LINES_SQL}),
counting AS (
  SELECT DISTINCT o_custkey, {LINE_ID} FROM cur_l JOIN cur_o ON l_orderkey = o_orderkey
  WHERE l_returnflag = 'R' AND o_orderdate BETWEEN DATE '1993-10-01' AND DATE '1993-12-31'),
lost AS (SELECT o_custkey, CAST(sum({REVENUE}) AS DECIMAL(38,2)) AS revenue FROM counting GROUP BY o_custkey),
named AS (SELECT * FROM cur_c QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY seq DESC, c_mktsegment) = 1)
SELECT c_custkey, c_name, revenue, c_acctbal, n_name, c_address, c_phone, c_comment
FROM lost JOIN named ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey"""


def _verdicts(log: str, identity: str) -> str:
    return f"""SELECT '{log}' AS log, event_id, seq, ins, {identity},
  coalesce(lag(ins) OVER (PARTITION BY {identity} ORDER BY seq, event_id), false) AS was
FROM (SELECT DISTINCT event_id, seq, coalesce(op, 'INSERT') <> 'DELETE' AS ins, {identity} FROM {log})"""


ALL_VERDICTS = (
    f"(SELECT log, event_id, seq, ins, was FROM ({_verdicts('cust_log', 'c_custkey, c_mktsegment')}) UNION ALL "
    f"SELECT log, event_id, seq, ins, was FROM ({_verdicts('order_log', ORDER_ID)}) UNION ALL "
    f"SELECT log, event_id, seq, ins, was FROM ({_verdicts('line_log', LINE_ID)}))"
)

NORMALIZED_LOG_SQL = f"""SELECT log, event_id, seq, CASE WHEN ins THEN 'INSERT' ELSE 'DELETE' END AS op
FROM {ALL_VERDICTS} WHERE ins <> was"""

ANOMALIES_SQL = f"""SELECT log, event_id, seq, CASE WHEN ins THEN 'insert_present' ELSE 'delete_absent' END AS kind
FROM {ALL_VERDICTS} WHERE ins = was"""

ORDER_PERIODS_SQL = f"""WITH v AS ({_verdicts('order_log', ORDER_ID)}),
k AS (SELECT *, lead(seq) OVER (PARTITION BY {ORDER_ID} ORDER BY seq) AS nxt FROM v WHERE ins <> was)
SELECT {ORDER_ID}, seq AS valid_from, nxt AS valid_to FROM k WHERE ins"""

KEY_PRESENCE_SQL = f"""WITH v AS ({_verdicts('order_log', ORDER_ID)}),
d AS (SELECT o_orderkey, seq, sum(CASE WHEN ins THEN 1 ELSE -1 END) AS d FROM v WHERE ins <> was GROUP BY ALL HAVING sum(CASE WHEN ins THEN 1 ELSE -1 END) <> 0),
r AS (SELECT *, sum(d) OVER (PARTITION BY o_orderkey ORDER BY seq) AS rows_after FROM d)
SELECT o_orderkey, seq, CAST(rows_after AS BIGINT) AS rows_after, rows_after > 0 AS present FROM r"""

CUSTOMER_PRESENCE_SQL = f"""SELECT c_custkey, seq, ins AS present FROM (
  SELECT c_custkey, seq, ins, coalesce(lag(ins) OVER (PARTITION BY c_custkey ORDER BY seq, event_id), false) AS was
  FROM (SELECT DISTINCT event_id, seq, coalesce(op, 'INSERT') <> 'DELETE' AS ins, c_custkey FROM cust_log
        WHERE c_mktsegment = {SEGMENT})) WHERE ins <> was"""

ORDER_ATTRIBUTES_SQL = f"""WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT o_orderkey, o_custkey, o_orderdate, o_shippriority, seq FROM cur
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY seq DESC, o_custkey, o_orderdate, o_shippriority) = 1"""

DUPLICATE_KEY_SQL = f"""WITH {EVENTS},
ins AS (SELECT * FROM ev_o WHERE ins),
ids AS (SELECT DISTINCT {ORDER_ID} FROM ev_o)
SELECT i.event_id, i.seq, i.o_orderkey,
  printf('{{"o_orderkey":%d,"o_custkey":%d,"o_orderdate":"%s","o_shippriority":%d}}',
         i.o_orderkey, i.o_custkey, strftime(i.o_orderdate, '%Y-%m-%d'), i.o_shippriority) AS report
FROM ins i
WHERE EXISTS (
  SELECT 1 FROM ids d WHERE d.o_orderkey = i.o_orderkey AND coalesce((
    SELECT arg_max(e.ins, [e.seq, e.event_id]) FROM ev_o e
    WHERE e.o_orderkey = d.o_orderkey AND e.o_custkey = d.o_custkey AND e.o_orderdate = d.o_orderdate
      AND e.o_shippriority = d.o_shippriority AND e.seq < i.seq), false))"""

COMPACT_LINE_LOG_SQL = f"""WITH m AS (SELECT {MIDDLE_SEQ} AS s),
v AS (SELECT *, coalesce(lag(coalesce(op, 'INSERT') <> 'DELETE') OVER (PARTITION BY {LINE_ID} ORDER BY seq, event_id), false) AS was
      FROM (SELECT DISTINCT * FROM line_log)),
snap AS (SELECT * FROM line_log WHERE seq <= (SELECT s FROM m)
         QUALIFY row_number() OVER (PARTITION BY {LINE_ID} ORDER BY seq DESC, event_id DESC) = 1
                 AND coalesce(op, 'INSERT') <> 'DELETE')
SELECT {LINE_ID}, (SELECT s FROM m) AS seq, 'INSERT' AS op, l_partkey, l_suppkey, l_quantity, l_tax, l_returnflag,
       l_linestatus, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment FROM snap
UNION ALL
SELECT {LINE_ID}, seq, CASE WHEN coalesce(op, 'INSERT') <> 'DELETE' THEN 'INSERT' ELSE 'DELETE' END, l_partkey, l_suppkey,
       l_quantity, l_tax, l_returnflag, l_linestatus, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment
FROM v WHERE seq > (SELECT s FROM m) AND (coalesce(op, 'INSERT') <> 'DELETE') <> was"""

SNAPSHOT_SUMMARY_SQL = f"""SELECT 'customer' AS snapshot, (SELECT count(*) FROM ({CURRENT_CUSTOMERS_SQL})) AS live_rows,
       (SELECT max(seq) FROM cust_log) AS last_seq
UNION ALL SELECT 'orders', (SELECT count(*) FROM ({CURRENT_ORDERS_SQL})), (SELECT max(seq) FROM order_log)
UNION ALL SELECT 'lineitem', (SELECT count(*) FROM ({CURRENT_LINES_SQL})), (SELECT max(seq) FROM line_log)"""

FILTER_SEGMENT_SQL = f"SELECT * FROM cust_log WHERE c_mktsegment = {SEGMENT}"
FILTER_ORDER_DATE_SQL = f"SELECT * FROM order_log WHERE o_orderdate < {CUTOFF}"
FILTER_SHIP_DATE_SQL = f"SELECT * FROM line_log WHERE l_shipdate > {CUTOFF}"
LINE_REVENUE_SQL = f"SELECT DISTINCT event_id, l_orderkey, l_linenumber, {REVENUE} AS revenue FROM line_log"
DEDUP_LINE_EVENTS_SQL = "SELECT DISTINCT * FROM line_log"


def _profile(log: str) -> str:
    return f"""SELECT '{log}' AS log, seq, count(DISTINCT event_id) AS events,
  count(DISTINCT CASE WHEN op IS NULL OR op = 'INSERT' THEN event_id END) AS inserts,
  count(DISTINCT CASE WHEN op = 'DELETE' THEN event_id END) AS deletes FROM {log} GROUP BY seq"""


CHANGELOG_PROFILE_SQL = f"{_profile('cust_log')} UNION ALL {_profile('order_log')} UNION ALL {_profile('line_log')}"

HEAVY_CHURN_SQL = """SELECT l_orderkey, count(*) AS events,
  count(*) FILTER (WHERE op IS NULL OR op = 'INSERT') AS inserts, count(*) FILTER (WHERE op = 'DELETE') AS deletes,
  CAST(row_number() OVER (ORDER BY count(*) DESC, l_orderkey) AS INTEGER) AS rank
FROM (SELECT DISTINCT event_id, l_orderkey, op FROM line_log) GROUP BY l_orderkey ORDER BY rank LIMIT 10"""

LOOKALIKE_LINES_SQL = f"""WITH cur AS ({CURRENT_LINES_SQL})
SELECT {LINE_ID}, count(*) OVER (PARTITION BY l_orderkey, l_extendedprice, l_discount, l_shipdate) AS copies FROM cur
QUALIFY copies >= 2"""

# ---------------------------------------------------------------- text feeds

_FIELDS = "CASE WHEN regexp_replace(line, '\\|+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, '\\|+$', ''), '|') END"


def _int(expr: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {type_name}) END"


def _dec(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\\.[0-9]{{0,2}})?') THEN TRY_CAST({expr} AS DECIMAL(15,2)) END"


def _date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"


CUSTOMER_DECODED = f"""(SELECT file_name, line_no, line, {_int('f[1]', 'BIGINT')} AS c_custkey, f[7] AS c_mktsegment,
   CASE WHEN len(f) = 9 THEN f[9] ELSE 'INSERT' END AS op,
   coalesce(len(f) >= 7 AND {_int('f[1]', 'BIGINT')} IS NOT NULL AND (len(f) <> 9 OR f[9] IN ('INSERT', 'DELETE')), false) AS ok
 FROM (SELECT *, {_FIELDS} AS f FROM cust_text))"""

ORDERS_DECODED = f"""(SELECT file_name, line_no, line, {_int('f[1]', 'BIGINT')} AS o_orderkey, {_int('f[2]', 'BIGINT')} AS o_custkey,
   {_date('f[5]')} AS o_orderdate, {_int('f[8]', 'INTEGER')} AS o_shippriority,
   CASE WHEN f[-1] = 'DELETE' THEN 'DELETE' ELSE 'INSERT' END AS op,
   coalesce(len(f) >= 8 AND {_int('f[1]', 'BIGINT')} IS NOT NULL AND {_int('f[2]', 'BIGINT')} IS NOT NULL
            AND {_date('f[5]')} IS NOT NULL AND {_int('f[8]', 'INTEGER')} IS NOT NULL, false) AS ok
 FROM (SELECT *, {_FIELDS} AS f FROM order_text))"""

LINES_DECODED = f"""(SELECT file_name, line_no, line, {_int('f[1]', 'BIGINT')} AS l_orderkey, {_int('f[4]', 'INTEGER')} AS l_linenumber,
   {_dec('f[6]')} AS l_extendedprice, {_dec('f[7]')} AS l_discount, {_date('f[11]')} AS l_shipdate,
   CASE WHEN f[-1] = 'DELETE' THEN 'DELETE' ELSE 'INSERT' END AS op,
   coalesce(len(f) >= 11 AND {_int('f[1]', 'BIGINT')} IS NOT NULL AND {_int('f[4]', 'INTEGER')} IS NOT NULL
            AND {_dec('f[6]')} IS NOT NULL AND {_dec('f[7]')} IS NOT NULL AND {_date('f[11]')} IS NOT NULL, false) AS ok
 FROM (SELECT *, {_FIELDS} AS f FROM line_text))"""

SCAN_CUSTOMER_TEXT_SQL = f"SELECT file_name, line_no, c_custkey, c_mktsegment, op FROM {CUSTOMER_DECODED} WHERE ok"
SCAN_ORDERS_TEXT_SQL = f"SELECT file_name, line_no, {ORDER_ID}, op FROM {ORDERS_DECODED} WHERE ok"
SCAN_LINEITEM_TEXT_SQL = f"SELECT file_name, line_no, {LINE_ID}, op FROM {LINES_DECODED} WHERE ok"

QUARANTINE_SQL = f"""SELECT 'customer' AS feed, file_name, line_no, line FROM {CUSTOMER_DECODED} WHERE NOT ok
UNION ALL SELECT 'orders', file_name, line_no, line FROM {ORDERS_DECODED} WHERE NOT ok
UNION ALL SELECT 'lineitem', file_name, line_no, line FROM {LINES_DECODED} WHERE NOT ok"""

EVENT_ORDER_SQL = f"""SELECT feed, file_name, line_no, row_number() OVER (PARTITION BY feed ORDER BY file_name, line_no) AS arrival FROM (
  SELECT 'customer' AS feed, file_name, line_no FROM {CUSTOMER_DECODED} WHERE ok
  UNION ALL SELECT 'orders', file_name, line_no FROM {ORDERS_DECODED} WHERE ok
  UNION ALL SELECT 'lineitem', file_name, line_no FROM {LINES_DECODED} WHERE ok)"""

INGEST_COUNTS_SQL = f"""SELECT feed, count(*) AS lines, count(*) FILTER (WHERE ok) AS decoded, count(*) FILTER (WHERE NOT ok) AS quarantined,
  count(*) FILTER (WHERE ok AND op = 'INSERT') AS inserts, count(*) FILTER (WHERE ok AND op = 'DELETE') AS deletes FROM (
  SELECT 'customer' AS feed, ok, op FROM {CUSTOMER_DECODED}
  UNION ALL SELECT 'orders', ok, op FROM {ORDERS_DECODED}
  UNION ALL SELECT 'lineitem', ok, op FROM {LINES_DECODED}) GROUP BY feed"""

TEXT_JOB_VIEW_SQL = f"""WITH
cc AS (SELECT c_custkey FROM {CUSTOMER_DECODED} WHERE ok AND c_mktsegment = {SEGMENT}
       GROUP BY c_custkey, c_mktsegment HAVING arg_max(op, [file_name, CAST(line_no AS VARCHAR)]) IS NOT NULL
          AND arg_max(op, (file_name, line_no)) <> 'DELETE'),
co AS (SELECT {ORDER_ID} FROM {ORDERS_DECODED} WHERE ok AND o_orderdate < {CUTOFF}
       GROUP BY ALL HAVING arg_max(op, (file_name, line_no)) <> 'DELETE'),
cl AS (SELECT {LINE_ID} FROM {LINES_DECODED} WHERE ok AND l_shipdate > {CUTOFF}
       GROUP BY ALL HAVING arg_max(op, (file_name, line_no)) <> 'DELETE')
SELECT l_orderkey, o_orderdate, o_shippriority,
       CAST(sum(round(l_extendedprice * (1 - l_discount), 2)) AS DECIMAL(38,2)) AS revenue
FROM cl JOIN co ON l_orderkey = o_orderkey WHERE o_custkey IN (SELECT c_custkey FROM cc) GROUP BY ALL"""

STREAM_TOTALS_SQL = f"SELECT *, lines > 0 AS is_valid FROM ({RETRACTABLE_SUM_SQL})"

RESULT_LINES_IN_ORDER_SQL = f"""WITH u AS ({RUNNING_UPDATES_SQL}),
n AS (SELECT *, row_number() OVER (ORDER BY seq, w, l_linenumber, l_extendedprice, l_discount, l_shipdate, o_custkey,
                                            l_orderkey, o_orderdate, o_shippriority) AS ordinal FROM u)
SELECT ordinal, seq,
  printf('RealTimeResult(isValid=%s, l_orderkey=%d, o_orderdate=%s, o_shippriority=%d, revenue=%s)',
         CASE WHEN is_valid THEN 'true' ELSE 'false' END, l_orderkey, strftime(o_orderdate, '%Y-%m-%d'),
         o_shippriority, revenue::VARCHAR) AS line
FROM n"""
