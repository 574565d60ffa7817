"""Round trips of archives, exact vector search and preference formatting on small invented rows."""

from __future__ import annotations

import hashlib
import io
import random
import re

from pyspark.sql import functions as F

from lendspark.llm.nearest import top_scores
from lendspark.llm.page_archive import archive_pages, read_archive
from lendspark.llm.preferences import preference_pairs
from lendspark.llm.warc import format_record, read_records, register


def test_pages_come_back_and_copies_are_stored_once(spark, tmp_path):
    long, path = "é" * 700, str(tmp_path / "archive")
    pages = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in read_archive(spark, path).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].payload == (None if got[i].record_type == "revisit" else data)
    assert got[1].target_uri == "http://a/%0D%0AX: y"
    register(spark)
    records = spark.read.format("warc").option("payloads", "false").load(path)
    revisits = records.where("record_type = 'revisit'").collect()
    assert {r.record_id.rpartition(":")[2] for r in revisits} == {"1", "2"}
    assert records.where(F.col("target_uri").startswith("http")).count() == 1


def test_records_have_the_required_headers_and_bad_lengths_are_survived():
    row = {"record_id": "urn:a:1", "record_type": "response", "target_uri": None, "refers_to": None, "payload_digest": None, "payload_bytes": None, "payload": b"text"}
    data = format_record(row)
    head = data.partition(b"\r\n\r\n")[0].decode()
    assert re.search(r"^WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r?$", head, re.M) and "WARC-Record-ID: <urn:a:1>" in head
    bad = data.replace(b"Content-Length: 4\r", b"Content-Length: x\r")  # corrupted for the test
    found = [list(read_records(io.BytesIO(bad + data), payloads=p)) for p in (True, False)]
    assert [[r["payload"] for r in f] for f in found] == [[b"text"] * 2, [None] * 2]
    assert {r["payload_bytes"] for f in found for r in f} == {4}


def test_best_scores_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 330)] + [(400, None), (401, [float("nan")] * 6), (402, [None] * 6), (None, rows[1][1]), rows[5]]
    got = top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows if i is not None and i < 400}
    expected = []
    for q in range(0, 330, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == expected


def test_common_turns_are_rendered_once(spark):
    # Invented chats: the second answer differs; conversation 3 equals 1; 4 differs from the start.
    chats = {1: ["hi", "hello", "more?", "yes"], 2: ["hi", "hello", "more?", "no"], 3: ["hi", "hello", "more?", "yes"], 4: ["bye", None]}
    turns = [(c, i, ("user", "assistant")[i % 2], t) for c, ts in chats.items() for i, t in enumerate(ts)]
    pairs = spark.createDataFrame([(1, 1, 2), (2, 1, 3), (3, 1, 4), (4, 1, 99)], "pair_id long, chosen long, rejected long")
    got = {r.pair_id: r for r in preference_pairs(spark.createDataFrame(turns + turns[:1], "conv_id long, turn long, role string, text string"), pairs).collect()}
    assert [got[i].n_common for i in (1, 2, 3, 4)] == [3, 4, 0, 0]
    r = got[1]
    assert r.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\nmore?<|end|>\n"
    assert [r.chosen[s.start:s.end] for s in r.chosen_spans] == ["yes<|end|>\n"]
    assert [r.rejected[s.start:s.end] for s in r.rejected_spans] == ["no<|end|>\n"]
    assert got[2].chosen == got[2].rejected == "" and got[4].rejected == ""
