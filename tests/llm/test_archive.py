"""Archives give back every record and store equal payloads once."""

from __future__ import annotations

import hashlib

from bidflow.llm.archive import read_archive, write_archive
from bidflow.storage import fresh_dir


def test_round_trip(spark):
    long, short = "é" * 600, "x" * 999
    rows = [(1, "http://a", long), (2, "http://b\r\nWARC-Type: x", long), (3, None, long), (4, "http://c", short), (5, "http://c", short), (6, "d", None), (None, "e", long)]
    path = fresh_dir(spark, "archive-test")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest"), path)
    got = {r.page_id: r for r in read_archive(spark, path).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert bytes(got[page_id].payload) == payload
        assert got[page_id].payload_sha1 == hashlib.sha1(payload).hexdigest()
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None),
        5: ("response", None), 6: ("response", None), None: ("revisit", 3),
    }
    assert spark.read.parquet(f"{path}/payloads").count() == 3
