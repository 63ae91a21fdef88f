"""Filter audits, resampling and web archives against direct versions on small made-up rows."""

import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from orderlens.llm import audit, resampling, warc

WORD = r"[^\x20\x09-\x0D]+"


def texts():
    draw = random.Random(8)
    many = [f"w{i}" for i in range(400)]
    out = [" ".join(draw.choice(many[: draw.choice([20, 400])]) for _ in range(draw.randint(0, 120))) for _ in range(60)]
    out = [t.upper() if draw.random() < 0.2 else t + draw.choice(["", " 5%", " é|"]) for t in out]
    return out + out[:15] + ["", None, "", "ÄÖ" * 40, "x" * 5000]


def fails(text, earlier):
    words = re.findall(WORD, text)
    checks = [
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search(r"[#$%&*|]", text)), text in earlier,
    ]
    return {f for f, failed in zip("ABCDE", checks) if failed}


def test_filter_audit(spark):
    rows = [(i, t, [None, "web", "", "news"][i % 4], "extra") for i, t in enumerate(texts())]
    marks = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 60, 2)}
    labels = [(i, int(q), int(t)) for i, (q, t) in marks.items()] + [(0, None, 1), (999, 1, 1)]
    got = audit.audit_filters(
        spark.createDataFrame(rows, "doc_id long, text string, source string, fails string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()
    groups, earlier = {}, set()
    for i, t, source, _ in rows:
        groups.setdefault(source or "", []).append((fails(t or "", earlier), *marks.get(i, (False, False))))
        earlier.add(t or "")
    want, shares = {}, Counter()
    for part, docs in groups.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = [d for d in docs if f in d[0]]
                shares[part, f] += len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(d[0] == {f} for d in failing),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                )
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want and len(got) == len(want)
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in got)


def test_filter_audit_of_equal_ids_and_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = audit.failures(frame([(5, "a", "s"), (5, "a", "s"), (6, "a", "s"), (None, "b", "s"), (1, "b", "s")])).collect()
    assert sorted((r.doc, r.fails >= audit.COPY) for r in got) == [(-(1 << 63), False), (1, True), (5, False), (5, False), (6, True)]
    assert audit.audit_filters(frame([]), labels).count() == 0


def test_checksums_of_spans_of_any_length():
    draw = np.random.default_rng(2)
    data = draw.integers(0, 256, 5000, dtype=np.uint8)
    starts = draw.integers(0, 4000, 300)
    ends = starts + np.append(draw.integers(1, 1000, 200), draw.integers(1, 5, 100))
    ends[:4] = starts[:4] + [resampling.REACH, resampling.REACH + 1, 2 * resampling.REACH, 1]
    assert resampling.checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def features(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("n_target", [0, 3])
def test_resampling(spark, n_target):
    made = texts()
    target = made[:n_target]
    corpus = Counter(b for t in made for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    s_all, t_all = corpus.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    rows = {}
    for i, t in enumerate(made):
        words, buckets = features(t)
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(words), len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long_enough = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    drawn = {i: k for k, i in enumerate(long_enough[: 30 * len(long_enough) // 100], 1)}
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    assert {tuple(r) for r in got} == {(i, *rows[i][1:], drawn.get(i)) for i in rows} and len(got) == len(rows)


def test_resampling_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs).count() == 0
    odd = spark.createDataFrame([(None, "a " * 30), (1, None), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.rank) for r in resampling.resample(odd, docs, percent=100).collect()) == [(0, 1), (1, None), (1, None)]


PAGES = [
    (4, "http://a/?x=%0A", "<p>é</p>" + "x" * 100), (2, "http://b", "<p>é</p>" + "x" * 100), (9, None, "<p>é</p>" + "x" * 100),
    (1, "http://c", "small"), (3, "http://c", "small"), (5, "line\r\nWARC-Type: revisit", None), (6, "", ""),
    (7, "u", "WARC/1.1\r\n\r\n\r\n\r\n" + "y" * 90), (7, "u", "WARC/1.1\r\n\r\n\r\n\r\n" + "y" * 90), (None, "n", "z" * 99), (None, "n", "z" * 100), (8, "n", "z" * 100),
]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    got = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    assert Counter((r.page_id, r.url, r.payload) for r in got) == Counter((i, u or "", h or "") for i, u, h in PAGES)
    for r in got:
        data = r.payload.encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in got)
    assert kinds == Counter(
        [(2, "response", None), (4, "revisit", 2), (9, "revisit", 2), (8, "response", None), (None, "revisit", 8)]
        + [(i, "response", None) for i in (1, 3, 5, 6, 7, 7, None)]
    )
    stored = [r.payload for r in warc.read_payloads(spark, f"{tmp_path}/archive").collect()]
    assert sorted(stored) == sorted({h or "" for _, _, h in PAGES})

    warc.write_warc_files(spark, f"{tmp_path}/archive", f"{tmp_path}/files")
    found = []
    for name in os.listdir(f"{tmp_path}/files"):
        data = gzip.open(f"{tmp_path}/files/{name}").read() if name.endswith(".gz") and not name.startswith(".") else b""
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            found.append(rest[:size].decode())
            assert rest[size : size + 4] == b"\r\n\r\n"
            data = rest[size + 4 :]
    assert Counter(found) == Counter("" if r.record_type == "revisit" else r.payload for r in got)


def test_damaged_payload_is_refused(spark, tmp_path):
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{tmp_path}/archive")
    payloads = spark.read.parquet(f"{tmp_path}/archive/payloads").replace("small", "smart").collect()
    os.makedirs(f"{tmp_path}/other")
    spark.createDataFrame(payloads).write.parquet(f"{tmp_path}/other/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_payloads(spark, f"{tmp_path}/other").collect()


def test_archive_without_pages(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archive")
    assert warc.read_archive(spark, f"{tmp_path}/archive").count() == 0
