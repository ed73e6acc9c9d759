"""Stages of the corpus pipeline on tables whose ids are missing or repeated; all texts are made up for these tests."""

import random
from collections import Counter

import corpus_pipeline


def text(seed: int) -> str:
    return " ".join(f"w{random.Random(seed * 1000 + i).randrange(10**6)}" for i in range(60))


def test_one_row_of_each_group_with_missing_and_repeated_ids(spark, frame):
    rows = [
        (None, text(1)), (None, text(2)),  # alone, without an id
        (5, text(3)), (5, text(3)), (5, text(3)),  # one row three times
        (6, text(4)), (6, text(5)),  # one id for two texts
        (None, text(6)), (9, text(6)), (8, text(6) + " more"),  # near copies: the smallest id stays
        (None, text(7)), (None, text(7)),
    ]
    kept = corpus_pipeline.one_of_each_group(spark, frame(rows), "").collect()
    expected = [(None, text(1)), (None, text(2)), (5, text(3)), (6, text(4)), (6, text(5)), (8, text(6) + " more"), (None, text(7))]
    assert Counter(map(tuple, kept)) == Counter(expected)


def test_mix_takes_rows_with_missing_and_repeated_ids(spark, frame):
    # A single source is taken one and a half times, so each text comes once or twice.
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, text(i), "a") for i in range(90)] + [(None, "", "a"), (7, None, "a")]
    mixed = Counter(map(tuple, corpus_pipeline.mixed(spark, frame(rows, ", source string"), "").collect()))
    assert set(mixed) == set(rows) and set(mixed.values()) == {1, 2}
    assert mixed[None, "", "a"] == mixed[7, None, "a"] == 1
    again = corpus_pipeline.mixed(spark, frame(rows[::-1], ", source string"), "").collect()
    assert Counter(map(tuple, again)) == mixed
