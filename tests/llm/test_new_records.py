"""Archives, vector codes and texts with a middle to fill, against plain versions; all rows are made up for these tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scdlake.llm import ball_kmeans, fill_in_middle, warc

LONG = "<p>" + "abc " * 300


def test_captures_read_back(spark, tmp_path):
    quoted = LONG + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n" + LONG
    rows = [
        (1, "http://a.example/x?q=1#top", LONG), (2, "http://a.example", LONG), (9, "http://b.example/é", LONG), (3, "http://c.example/a b\r\nc", "short"),
        (4, None, "short"), (5, "no address", None), (6, "", ""), (7, "http://d.example/", quoted), (8, "http://d.example/", LONG + "\r\n\r\n"),
        (-2, "http://e.example/", "é" * 500), (-3, "http://e.example/", "é" * 500), (10, "http://f.example/", quoted), (None, "http://g.example/", LONG), (11, "x", "\r\n"),
    ]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), str(tmp_path / "w"))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).select("response.*", "request", "metadata").collect()
    found = {}
    for r in captures:
        key = int(r.metadata.split()[1]) if r.metadata else None
        found[key] = (r.payload_bytes, r.payload_digest, r.type, int(r.refers_to.split(":")[2]) if r.refers_to else None)
        assert r.request.startswith("GET /")
        assert r.type == "revisit" or bytes(r.payload).decode() == (dict((k, h) for k, _, h in rows)[key] or "")
    expected = {}
    for key, _, html in rows:
        data = (html or "").encode()
        first = max(k for k, _, h in rows if (h or "") == (html or "") and k is not None)
        again = len(data) >= 1000 and key != first
        expected[key] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", first if again else None)
    assert found == expected and len(captures) == len(rows)


def test_pages_with_one_id_stay_apart(spark, tmp_path):
    rows = [(1, "u", "a"), (1, "u", "a"), (1, "v", LONG), (2, "w", LONG)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).select("response.type", "response.payload_bytes").collect()
    assert sorted(map(tuple, found)) == [("response", 1), ("response", 1), ("response", 1203), ("revisit", 1203)]


def test_no_pages_give_no_captures(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).count() == 0


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    ints = {k: [int(np.floor(1024 * x)) for x in v] for k, v in vectors.items()}
    width = len(next(iter(ints.values()))) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in ints.items()}
    books = [[list(cut[k][p]) for k in sorted(cut)[:entries]] for p in range(parts)]
    away = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    for last in [False] * rounds + [True]:
        near = {k: [min((away(v[p], e), i) for i, e in enumerate(books[p])) for p in range(parts)] for k, v in cut.items()}
        if last:
            return {k: (bytes(i for _, i in n), sum(d for d, _ in n)) for k, n in near.items()}, books
        for p in range(parts):
            for i in range(len(books[p])):
                own = [cut[k][p] for k in cut if near[k][p][1] == i]
                if own:
                    books[p][i] = [sum(column) // len(own) for column in zip(*own)]


@pytest.mark.parametrize("scale, entries", [(0.3, 16), (0.004, 16), (3000.0, 7), (0.3, 256)])
def test_codes_against_comparing_everything(spark, scale, entries):
    r = random.Random(5)
    centres = [[r.gauss(0, scale) for _ in range(8)] for _ in range(12)]
    vectors = {k: [x + r.gauss(0, scale / 9) for x in r.choice(centres)] for k in range(-20, 180)}
    vectors |= {k: vectors[0] for k in range(200, 260)}  # many copies of one vector
    odd = [(300, None), (301, [1.0, None] + [0.0] * 6), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (304, []), (305, [1.0] * 12)]
    df = spark.createDataFrame([(k, v, "x") for k, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, part string").repartition(4)
    coded, books = ball_kmeans.compress_vectors(df.withColumnRenamed("part", "note"), parts=4, entries=entries, rounds=3)
    expected, plain = plain_codes(vectors, 4, entries, 3)
    assert books.tolist() == plain
    assert {x.vec_id: (bytes(x.code), x.error) for x in coded.collect()} == expected
    assert coded.columns == ["vec_id", "note", "code", "error"]


def test_no_vectors(spark):
    coded, books = ball_kmeans.compress_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.count() == 0 and books.size == 0


def test_middles_by_slicing(frame):
    r = random.Random(2)
    rows = [(i, "".join(r.choice("ab é\n𝄞") for _ in range(r.randint(0, 40)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "a<P>b"), (503, "a<M>"), (None, "abc"), (1, "twice"), (504, "x" * 50_000)]
    made = fill_in_middle.fill_in_middle(frame(rows).withColumn("form", F.lit("other"))).withColumn(
        "again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    forms = []
    for x in made:
        text, digest = x.text or "", hashlib.sha256(f"1:{'' if x.doc_id is None else x.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected = ("plain", text, None, None)
        elif h[3] % 100 < 20:
            expected = ("spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", a, b - a)
        else:
            expected = ("psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", a, b - a)
        assert (x.form, x.output, x.prefix_chars, x.middle_chars, x.n, x.again) == (*expected, len(text), text)
        forms.append(x.form)
    assert len(made) == len(rows) and set(forms) == {"plain", "psm", "spm"}


def test_units_of_long_texts_are_matched_in_stretches():
    text = "ab  cde f\n" * 50
    words = r"\S+\s*"
    ends = fill_in_middle.unit_ends(text, words)
    assert len(ends) == 150 and ends[-1] == len(text)
    assert fill_in_middle.unit_ends(text, words, most=7).tolist() == ends.tolist()
    assert fill_in_middle.unit_ends(text, most=7).tolist() == list(range(1, len(text) + 1))
    assert fill_in_middle.unit_ends(" leading space", words).tolist() == [14]


def test_no_record_is_lost_where_the_reader_s_buffer_ends(spark, tmp_path):
    # Payloads of many lengths, so that every part of a separator falls on the edge of a buffer somewhere.
    ends = ["", "\r\n", "\r\n\r\n", "\n", "\r", "\nWARC/", "\r\n\r\nWARC/"]
    rows = [(i, f"http://a.example/{i}", f"{i}" + "x" * (i * 7919 % 4000) + ends[i % len(ends)]) for i in range(20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    warc.write_archives(pages, str(tmp_path / "w"))
    found = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "w"))).select(
        F.regexp_extract("metadata", r"(\d+)", 1).cast("long"), "response.payload_digest").collect()
    assert len(found) == len(rows)
    assert dict(map(tuple, found)) == {i: hashlib.sha1(html.encode()).hexdigest() for i, _, html in rows}
