"""Archives: exact round trips, dictionaries, and damaged records."""

from __future__ import annotations

import hashlib
import io

import pytest
import zstandard

from collocate.llm import warc


def test_round_trip(spark):
    page = "<p>" + "é common text " * 20
    rows = [(i, f"http://h.example/{i % 7} x", f"{page}{i % 40}") for i in range(120)]
    rows += [(200, None, None), (201, "u", ""), (202, "u", "short"), (203, "u", "short"),
             (0, "u", page + "0"), (None, "u", page + "1"), (None, "u", "y" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest")
    archives = warc.write_archives(pages)
    records = warc.read_archives(archives).collect()
    assert len(records) == len(rows)
    stored = sorted(bytes(r.payload).decode() for r in records if r.record_type == "response")
    assert set(stored) == {h or "" for _, _, h in rows}

    first = {}
    for p, _, h in rows:
        if p is not None and len((h or "").encode()) >= 100:
            first[h] = min(p, first.get(h, p))
    want = []
    for p, _, h in rows:
        data = (h or "").encode()
        to = first.get(h) if first.get(h) != p else None
        want.append((p, len(data), hashlib.sha256(data).hexdigest(), "response" if to is None else "revisit", to))
    got = [tuple(r) for r in warc.archive_round_trip(pages).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_dictionary_is_read_from_the_leading_frame():
    digest = lambda b: hashlib.sha256(b).hexdigest()
    records = [warc.record_bytes(f"urn:page:{i}", "u", b"payload %d " % i * 40, digest(b"payload %d " % i * 40), "d")
               for i in range(60)]
    trained = zstandard.train_dictionary(4096, records * 4, k=128, d=8)
    packer = zstandard.ZstdCompressor(dict_data=trained)
    archive = warc.dictionary_frame(trained.as_bytes()) + b"".join(map(packer.compress, records))
    assert list(warc.read_frames(io.BytesIO(archive), chunk=37)) == records
    with pytest.raises(ValueError, match="inside a frame"):
        list(warc.read_frames(io.BytesIO(archive[:-3])))


@pytest.mark.parametrize("old, new", [(b"WARC/1.1", b"WARC/9"), (b"WARC-Date", b"X-Date"),
                                      (b"abc", b"abcd"), (b"abc", b"abd")])
def test_damaged_records_are_refused(old, new):
    record = warc.record_bytes("urn:page:1", "u", b"abc", hashlib.sha256(b"abc").hexdigest(), "d")
    assert warc.parse_record(record)["payload"] == b"abc"
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(old, new, 1))


def test_empty_table(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
