"""The standing service over delivered text files, on small made-up deliveries."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerview.plans.stored_rows import StoredRows
from ledgerview.streaming import deliveries
from ledgerview.streaming.deliveries import DeliveryService

from helpers import rows

DAYS = {
    date(2026, 1, 5): {
        "customer/a.tbl": ["1|n|a|1|p|0.00|BUILDING|c|", "x1|n|a|1|p|0.00|BUILDING|c|"],
        "orders/a.tbl": ["10|1|O|1.00|1995-03-01|p|k|0|c|", "11|2|O|1.00|1995-03-01|p|k|0|c|"],
        "lineitem/a.tbl": ["10|1|1|1|5|100|0.1|0|R|O|1995-03-20|d|d|i|m|c|", "11|1|1|1|5|50|0|0|R|O|1995-03-20|d|d|i|m|c|"],
    },
    # Only one feed: the parent of order 11 comes late.
    date(2026, 1, 14): {"customer/a.tbl": ["2|n|a|1|p|0.00|BUILDING|c|INSERT"]},
    # The later file deletes what the earlier one inserts; the last line lacks most fields.
    date(2026, 1, 23): {
        "lineitem/a.tbl": ["10|1|1|2|5|7.5|0|0|R|O|1995-03-20|d|d|i|m|c|", "10|1|1|1|5|100.00|0.10|0|R|O|1995-03-20|d|d|i|m|c|DELETE"],
        "lineitem/b.tbl": ["10|1|1|2|5|7.50|0.00|0|R|O|1995-03-20|d|d|i|m|c|DELETE", "", "10|1"],
    },
}
REPORT = [("2026-01-05", 1, "90.00", 1), ("2026-01-14", 2, "140.00", 1), ("2026-01-23", 1, "50.00", 1)]


@pytest.fixture
def landing(tmp_path):
    for day, files in DAYS.items():
        for name, lines in files.items():
            feed, file = name.split("/")
            path = tmp_path / "files" / f"delivered_on={day}" / f"feed={feed}" / file
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\n".join(lines) + "\n")
    (tmp_path / "notices").mkdir()
    return tmp_path


def _announce(landing, *days) -> None:
    ready = landing / f"{days[0]}.txt"
    ready.write_text("".join(f"{day}\n" for day in days))
    ready.rename(landing / "notices" / ready.name)


def _report(service) -> list[tuple]:
    return rows(service.report(), ["delivered_on", "groups", "revenue", "changed"])


def test_service_runs_on_and_survives_stops(spark, landing, monkeypatch):
    """One delivery is seen without a restart; the next stops half way and is applied again by a new service."""
    first, second, third = DAYS
    service = DeliveryService(spark, str(landing / "files"), str(landing / "state"))
    query = service.start(str(landing / "notices"), every="1 second")
    _announce(landing, first)
    query.processAllAvailable()
    assert query.isActive and _report(service) == REPORT[:1]

    write = StoredRows.write
    monkeypatch.setattr(StoredRows, "write", lambda table, *a: write(table, *a) if table.path.endswith("lines") else 1 / 0)
    _announce(landing, second)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        query.processAllAvailable()
    monkeypatch.setattr(StoredRows, "write", write)
    assert _report(service) == REPORT[:1]

    service = DeliveryService(spark, str(landing / "files"), str(landing / "state"))
    _announce(landing, third)
    service.start(str(landing / "notices"), every=None).awaitTermination()
    assert _report(service) == REPORT
    assert rows(service.view()) == [(11, "1995-03-01", 0, "50.00")]
    assert len(rows(service.view(second))) == 2
    assert rows(service.quarantine(), ["delivered_on", "file_name", "line_no"]) == [
        ("2026-01-05", "a.tbl", 2), ("2026-01-23", "b.tbl", 2), ("2026-01-23", "b.tbl", 3)
    ]


def test_notices_out_of_order(spark, landing, monkeypatch):
    """A delivery announced late is applied in its place; stored rows are folded after every second delivery."""
    monkeypatch.setattr(deliveries, "COMPACT_EVERY", 2)
    first, second, third = DAYS
    service = DeliveryService(spark, str(landing / "files"), str(landing / "state"))
    for days in [(first, third), (second,)]:
        _announce(landing, *days)
        service.start(str(landing / "notices"), every=None).awaitTermination()
    assert _report(service) == REPORT


def test_lines_of_a_split_file_keep_their_numbers(spark, landing):
    day = next(iter(DAYS))
    big = landing / "files" / f"delivered_on={day}" / "feed=orders" / "big.tbl"
    big.write_text("".join(f"{n}|{'x' * (n % 50)}\n" for n in range(1, 20_001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        lines = deliveries.delivered_lines(spark, str(landing / "files"), day).where("file_name = 'big.tbl'")
        assert lines.where(F.col("line_no").cast("string") == F.substring_index("line", "|", 1)).count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
