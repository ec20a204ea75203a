import gzip
import zlib

from tidings.llm.warc import derive_records, digest, read_record, write_record


def _response(name, head, body, kind="response"):
    block = head.encode() + b"\r\n\r\n" + body
    return write_record([("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Target-URI", "http://a.example/é"),
                         ("WARC-Date", "2024-05-06T07:08:09Z")], block)


def test_records_refer_to_their_response(spark):
    page = "<title>No</title><p>Caf&eacute; &amp;\n tea<p>two".encode()
    chunked = b"5\r\n" + page[:5] + b"\r\n" + f"{len(page) - 5:x}\r\n".encode() + page[5:] + b"\r\n0\r\n\r\n"
    inputs = {
        "<a>": ("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Odd: 1: 2", page),
        "<b>": ("HTTP/1.1 200 OK\r\ncontent-encoding: gzip\r\nContent-Type: text/html", gzip.compress(page)),
        "<c>": ("HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked", chunked),
        "<d>": ("HTTP/1.1 404 Not Found\r\nContent-Type: image/png", b"\x89PNG"),
    }
    rows = [(_response(name, *parts), "x") for name, parts in inputs.items()]
    rows += [(None, "x"), (b"", "x"), (b"junk\r\n\r\n", "x"), (rows[0][0][:-40], "x"), (_response("<e>", "GET / HTTP/1.1", b"", "request"), "x")]
    out = derive_records(spark.createDataFrame(rows, "record binary, text string")).collect()
    assert sorted((r.refers_to, r.warc_type) for r in out) == [
        (n, t) for n in ("<a>", "<b>", "<c>", "<d>") for t in ("conversion", "metadata") if (n, t) != ("<d>", "conversion")]
    assert len({r.record_id for r in out}) == len(out)
    for r in out:
        headers, block = read_record(bytes(r.record))
        own = dict(headers)
        assert own["WARC-Refers-To"] == r.refers_to and own["WARC-Record-ID"] == r.record_id
        assert own["WARC-Target-URI"] == "http://a.example/é" and own["WARC-Block-Digest"] == digest(block) == r.block_digest
        if r.warc_type == "conversion":
            assert block.decode() == r.text == "Café & tea\ntwo"
        else:
            source, sent = read_record(_response(r.refers_to, *inputs[r.refers_to]))
            assert f"source-block-digest: {digest(sent)}\r\n" in block.decode()
            for line in inputs[r.refers_to][0].split("\r\n")[1:]:
                assert f"response-header-{line}\r\n" in block.decode()


def test_every_member_of_a_gzip_body_is_read(spark):
    members = [gzip.compress(part) for part in (b"one ", b"", b"two ", b"three")]
    head = "HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Type: text/plain"
    bodies = {"<a>": b"".join(members), "<b>": b"\0\0".join(members), "<c>": b"".join(members) + b"no member"}
    rows = [(_response(name, head, body),) for name, body in bodies.items()]
    out = derive_records(spark.createDataFrame(rows, "record binary")).where("warc_type = 'conversion'").collect()
    assert {r.refers_to: r.text for r in out} == dict.fromkeys(bodies, "one two three")


def test_encodings(spark):
    plain, raw = "Café ".encode() * 30, zlib.compressobj(wbits=-15)
    bodies = {"<raw>": ("deflate", raw.compress(plain) + raw.flush()), "<zlib>": ("deflate", zlib.compress(plain)), "<twice>": ("deflate, gzip", gzip.compress(zlib.compress(plain))),
              "<decoded>": ("gzip", plain), "<none>": ("identity", plain), "<br>": ("br", b"\x1b\x2c\x00\xf8\x8d")}
    rows = [(_response(name, f"HTTP/1.1 200 OK\r\nContent-Encoding: {encoding}\r\nContent-Type: text/plain", body),) for name, (encoding, body) in bodies.items()]
    out = derive_records(spark.createDataFrame(rows, "record binary")).collect()
    assert {r.refers_to for r in out if r.warc_type == "metadata"} == set(bodies)
    assert {r.refers_to: r.text for r in out if r.warc_type == "conversion"} == dict.fromkeys(set(bodies) - {"<br>"}, plain.decode())


def test_empty_table(spark):
    assert derive_records(spark.createDataFrame([], "record binary")).count() == 0
