import gzip
import hashlib
import os

from pricelake.llm import warc

CLOSING = gzip.compress(b"\r\n\r\n", mtime=0)


def record(name: str, payload: bytes, length: int | None = None) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\n"
    digest = hashlib.sha1(payload).hexdigest()
    return f"{head}WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {length or len(payload)}\r\n\r\n".encode() + payload


def read(spark, folder) -> tuple[dict, list]:
    rows = warc.read_archives(spark, str(folder)).collect()
    gaps = [(r.offset, r.length) for r in sorted(rows, key=lambda r: r.offset) if r.gap]
    return {r.record_id: bytes(r.payload) for r in rows if not r.gap}, gaps


def test_pages_come_back_whole(spark, tmp_path):
    long, longer = "é" * 500, "<p>" * 400 + "WARC/1.1\r\n\r\n"
    pages = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short")]
    pages += [(7, "u", longer), (9, "u", longer), (8, "u", longer), (9, "u", longer), (None, "u", longer)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, f"{tmp_path}/out")
    rows = warc.read_archives(spark, f"{tmp_path}/out").collect()
    texts = {i: (html or "").encode() for i, _, html in pages}
    original = {1: 2, 7: 9, 8: 9}
    assert len(rows) == len(pages)
    for row in rows:
        named = row.record_id.startswith("<urn:page:")
        page = int(row.record_id[10:-1]) if named else None
        assert row.gap is None and row.payload_bytes == len(texts[page])
        assert row.payload_digest == hashlib.sha1(texts[page]).hexdigest()
        assert row.record_type == ("revisit" if page in original else "response")
        assert row.refers_to == (f"<urn:page:{original[page]}>" if page in original else None)
        assert page in original or bytes(row.payload) == texts[page]


def test_every_file_is_plain_gzip(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), f"{tmp_path}/out")
    data = b"".join(gzip.open(entry.path).read() for entry in os.scandir(tmp_path / "out") if entry.name.startswith("part"))
    assert data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\nx\r\n\r\n")


def damaged(members: list[bytes], broken: dict[int, bytes]) -> tuple[bytes, list]:
    """The members joined, some of them replaced, and where each replaced one lies."""
    data, gaps = b"", []
    for i, member in enumerate(members):
        if i in broken:
            gaps.append((len(data), len(broken[i]) + len(CLOSING)))
        data += broken.get(i, member) + CLOSING
    return data, gaps


def test_damaged_archives_lose_only_the_damaged_records(spark, tmp_path, monkeypatch):
    # The payloads and the damage to them are made up for this test.
    payloads = [os.urandom(3000 + i) for i in range(12)]
    members = [gzip.compress(record(f"r{i}", payload)) for i, payload in enumerate(payloads)]
    flipped = bytearray(members[3])
    flipped[1500] ^= 255
    broken = {0: b"no archive", 3: bytes(flipped), 7: members[7][:900], 9: gzip.compress(record("r9", payloads[9], 5))}
    data, gaps = damaged(members, broken)
    (tmp_path / "a.warc").write_bytes(data)
    expected = {f"<r{i}>": payload for i, payload in enumerate(payloads) if i not in broken}
    assert read(spark, tmp_path) == (expected, gaps)


def test_pieces_find_each_record_and_gap_once(tmp_path):
    payloads = [os.urandom(700) for _ in range(30)]
    members = [gzip.compress(record(f"r{i}", payload)) for i, payload in enumerate(payloads)]
    data, gaps = damaged(members, {4: members[4][:400], 5: b"x" * 3000, 29: members[29][:10]})
    (tmp_path / "a.warc").write_bytes(data)
    for size in (500, 1111, 5000):
        rows = [row for at in range(0, len(data), size) for row in warc.salvaged(warc.Source(str(tmp_path / "a.warc")), at, at + size)]
        assert [r["record_id"] for r in rows if "gap" not in r] == [f"<r{i}>" for i in range(30) if i not in (4, 5, 29)]
        first, last = (r for r in rows if "gap" in r)
        assert (first["offset"], first["length"]) == (gaps[0][0], gaps[0][1] + gaps[1][1])
        assert last["offset"] == gaps[2][0] and last["offset"] + last["length"] == len(data)


def test_plain_archives_may_quote_records(spark, tmp_path):
    quoting = b"see:\r\n\r\n" + record("quoted", b"z") + b"\r\n\r\n"
    plain = [record("a", quoting), record("b", b""), b"torn" * 9, record("c", b"end")]
    (tmp_path / "plain.warc").write_bytes(b"\r\n\r\n".join(plain) + b"\r\n\r\n")
    payloads, gaps = read(spark, tmp_path)
    assert payloads == {"<a>": quoting, "<b>": b"", "<c>": b"end"}
    assert gaps == [(len(plain[0]) + len(plain[1]) + 8, len(plain[2]) + 4)]


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/out")
    assert warc.read_archives(spark, f"{tmp_path}/out").collect() == []
