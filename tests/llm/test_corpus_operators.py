"""Operators that compare documents with each other, against brute force on small tables made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from scdlake.llm import mixing, near_duplicates, passages, spotsigs, url_rules
from scdlake.llm.components import components


def corpus(seed: int = 1) -> list[tuple[int, str | None]]:
    """Texts with exact copies, edited copies, shared passages, short texts and nulls."""
    r = random.Random(seed)
    word = lambda: r.choice("abcdefgh") + r.choice("ijklmnop") + r.choice("qrstuvwx")
    text = lambda n: [word() for _ in range(n)]
    shared, base, out = text(70), text(200), []
    for _ in range(25):
        out += [text(r.randint(1, 150)), text(30) + shared + text(20)]
        edited = list(base)
        for _ in range(r.randint(0, 18)):
            edited[r.randrange(200)] = word()
        out.append(edited)
    rows = [(i, (" " if i % 2 else "\n").join(w)) for i, w in enumerate(out)]
    return rows + [(100, rows[1][1]), (101, rows[2][1].upper()), (102, None), (103, ""), (104, "aiq"), (105, "aiq"), (106, rows[1][1])]


def test_repeated_passages_against_brute_force(frame):
    rows = corpus()
    owner, expected = {}, {}
    for doc, text in rows:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 49):
            if owner.setdefault(tuple(words[i:i + 50]), doc) < doc:
                gone.update(range(i, i + 50))
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = passages.remove_repeated_passages(frame(rows).withColumn("shard", F.lit("other"))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected and len(found) == len(rows)
    assert sum(x[1] for x in expected.values()) > 1000


def sets(rows, n):
    out = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        out[doc] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    return out


@pytest.mark.parametrize("words, small, block", [(2, 48, 1 << 20), (5, 48, 1 << 20), (2, 1, 1 << 20), (2, 1, 900)])
def test_near_duplicates_against_brute_force(frame, monkeypatch, words, small, block):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rows = corpus(3)
    found = sets(rows, words)
    group = {doc: doc for doc in found}
    for _ in found:
        for a in found:
            for b in found:
                if found[a] and 100 * len(found[a] & found[b]) >= 80 * len(found[a] | found[b]):
                    group[a] = group[b] = min(group[a], group[b])
    result = near_duplicates.group_near_duplicates(frame(rows), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result} == {
        d: (len(s), group[d], group[d] == d) for d, s in found.items()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (300, 299), (299, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 299: 299, 300: 299}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_mix_meets_targets(frame):
    r = random.Random(8)
    rows = [(i, " ".join(["w"] * r.choice([1, 40, 300])), r.choice(["a", "b", "b", "c", None])) for i in range(2000)]
    rows += [(5000, None, "a"), (5001, "", "empty")]
    mix = mixing.mix_sources(frame(rows, ", source string")).collect()
    again = mixing.mix_sources(frame(rows[::-1], ", source string")).collect()
    assert sorted((x.doc_id, x.taken) for x in mix) == sorted((x.doc_id, x.taken) for x in again)
    assert len(mix) == len(rows) and all(0 <= x.taken <= 2 * x.size for x in mix)
    size, target, taken = {}, {}, {}
    for x in mix:
        size[x.source] = size.get(x.source, 0) + x.size
        target[x.source], taken[x.source] = x.target, taken.get(x.source, 0) + x.taken
    weights, left, open_ = dict(zip(["a", "b", "c", "empty", None], [5, 2, 1, 5, 2])), 1.5 * sum(size.values()), set(size)
    expected = {}
    while open_:  # fill up sources one after the other and share what they leave
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if 2 * size[s] <= unit * weights[s]} or None
        for s in full or set(open_):
            expected[s] = 2 * size[s] if full else unit * weights[s]
            left -= expected[s]
            open_.discard(s)
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] for s in target)


def test_next_document_and_likeness(frame):
    ids = [3, 4, 5000, 90_000, 90_001]
    rows = frame([(i, f"the cat number{i} of red houses") for i in ids])
    after = {r.doc_id: r._next.doc_id for r in spotsigs.with_next(rows, "doc_id", ["doc_id", "text"]).collect()}
    assert after == dict(zip(ids, ids[1:] + ids[:1]))
    texts = ["The cat sat on the red mat", "the cat sat  on the red mat", "", None, "the of and", "x"]
    found = frame(list(enumerate(texts))).select("doc_id", spotsigs.signatures(F.col("text")).alias("s")).collect()
    s = {r.doc_id: r.s for r in found}
    assert s[2] == s[3] == [] and s[4] and s[5] and s[4] != s[5] and set(s[0]) & set(s[1])


def test_classes_of_fingerprints_match_a_comparison_of_all(frame, monkeypatch):
    """Texts are made up: families of edited copies, chains of edits, and one phrase that most texts have."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 5)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    r = random.Random(6)
    word = lambda: r.choice(["the", "of", "and", f"w{r.randrange(900)}", f"v{r.randrange(900)}"])
    texts = [None, "", "the of and", "the of and", "the x"]
    for length in (8, 12, 60, 60, 200):
        text = "the common phrase of".split() + [word() for _ in range(length)]
        for _ in range(30):
            if r.random() < 0.7:
                text = list(text)
                text[r.randrange(len(text))] = word()
            texts.append(" ".join(text))
    texts += [" ".join(["the common phrase"] + [word() for _ in range(r.randrange(30))]) for _ in range(60)]
    r.shuffle(texts)
    rows = frame(list(enumerate(texts))).withColumn("signatures", spotsigs.signatures(F.col("text")))
    found = spotsigs.similarity_classes(rows)
    named = {x.doc_id: x.class_id for x in rows.withColumn("set", spotsigs.identity(F.col("signatures"))).join(found, "set", "left").collect()}
    sets = [set(x.signatures) for x in rows.orderBy("doc_id").collect()]
    classes = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and classes[i] != classes[j]:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    assert {i: i if c is None else c for i, c in named.items()} == dict(enumerate(classes))
    assert 20 < len(set(classes)) < len(sets) - 60


def test_classes_of_rows_without_keys(frame):
    text = "the red house of brick and the green door"
    rows = frame([(None, text), (7, text), (None, "the other text"), (9, None)]).withColumn("signatures", spotsigs.signatures(F.col("text")))
    assert [r.class_id for r in spotsigs.similarity_classes(rows).collect()] == [7]
    assert spotsigs.similarity_classes(rows.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [url_rules.Rule(*x) for x in (
        ("org/", "allow"), ("example.org/en/1", "block"), ("com/de/", "block"), ("*casino*", "block"))]
    expected = {
        "http://a.Example.ORG/en/17?x#y": ("a.example.org", "/en/17", "example.org/en/1", "block"),
        "http://badexample.org/en/17": ("badexample.org", "/en/17", "org/", "allow"),
        "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"), "https://x.com/de": ("x.com", "/de", None, "allow"),
        "https://my-casino.net": ("my-casino.net", "", "*casino*", "block"), "https://my-casino.org/": ("my-casino.org", "/", "org/", "allow"),
        "example.org/en/1": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    urls = [*expected, None, "https://x.com/de/"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == len(urls)
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == expected[row.url]


def test_empty_tables(frame):
    empty = frame([])
    assert passages.remove_repeated_passages(empty).count() == 0
    assert near_duplicates.group_near_duplicates(empty).count() == 0
    assert mixing.mix_sources(empty.withColumn("source", F.lit("a"))).count() == 0
    assert spotsigs.with_next(empty, "doc_id", ["text"]).count() == 0
    assert url_rules.judge_urls(empty.withColumn("url", F.lit("a")), [url_rules.Rule("org/", "allow")]).count() == 0


def test_passages_of_rows_that_repeat_a_key_and_without_phrases(frame, monkeypatch):
    words = [f"w{i}" for i in range(300)]
    first, other = " ".join(words[:100]), " ".join(["x"] * 7 + words[100:200])
    rows = [(5, first), (5, other), (6, "y " + first), (7, other + " z"), (None, first)]
    removed = lambda: sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(frame(rows)).collect())
    assert removed() == [(0, 100, 0), (5, 100, 0), (5, 107, 0), (6, 101, 100), (7, 108, 107)]
    # What no automaton finds is not removed; only exact copies of a whole text need none.
    monkeypatch.setattr(passages, "phrases_of", lambda text, window: passages.np.empty((0, 8), "uint32"))
    assert {r[2] for r in removed()} == {0}


def test_places_of_phrases_in_long_texts(monkeypatch):
    monkeypatch.setattr(passages, "STRETCH", 10)
    numbers = passages.np.arange(100, dtype="uint32") % 40
    machine = passages.compiled(numbers[[range(a, a + 8) for a in (3, 5, 30)]])
    assert sorted(passages.located(numbers, machine)) == [3, 5, 30, 43, 45, 70, 83, 85]
