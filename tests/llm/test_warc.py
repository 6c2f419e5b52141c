"""Archives read back what was written, and other tools can read them."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from verdictflow.llm.warc import read_records, read_warc, record, write_warc


def test_round_trip_with_revisits(spark, tmp_path):
    page = "<p>é " * 40
    rows = [(3, "http://a/\r\nx", page), (1, "http://b/", page), (2, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", "x" * 300_000), (1, "http://b/", page), (None, "u", page)]
    files = write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"file://{tmp_path}/w")
    found = read_warc(files).collect()
    assert all(r.intact for r in found)
    size = len(page.encode())
    got = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in found), key=str)
    wanted = [(3, "revisit", 1, size), (1, "response", None, size), (2, "response", None, 5), (4, "response", None, 5), (5, "response", None, 0),
              (6, "response", None, 300_000), (1, "response", None, size), (0, "revisit", 1, size)]
    assert got == sorted(wanted, key=str)
    assert {r.payload_digest for r in found if r.page_id == 1} == {hashlib.sha256(page.encode()).hexdigest()}
    assert {bytes(r.payload).decode() for r in found if r.record_type == "response"} == {page, "short", "", "x" * 300_000}


def test_reader_takes_small_pieces_and_notices_damage():
    data = b"".join(record(i, "u", b"page %d" % i, "0", None) for i in range(5))
    assert len(gzip.decompress(data).split(b"WARC/1.1")) == 6
    assert [r.block.rpartition(b"\r\n\r\n")[2] for r in read_records(io.BytesIO(data), piece=7)] == [b"page %d" % i for i in range(5)]
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(data[:-4])))
