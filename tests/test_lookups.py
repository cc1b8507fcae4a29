"""First values of columns, the ordered fill and lexicon lookups, on small tables with known answers."""

import datetime as dt

import pytest

from sparkprep.functions.columns import col
from sparkprep.operators import clean, text


def test_only_the_first_values_decide_a_type(spark):
    # 41 of the first 50 values are numbers in `mostly`, 40 in `barely`; later values do not count.
    rows = [(i, str(i) if i < 41 else "x", str(i) if i < 40 else "x", "2024-02-03" if i < 50 else "later") for i in range(400)]
    df = spark.createDataFrame(rows, "id long, mostly string, barely string, day string")
    typed = clean.coerce_text_columns(df, ["mostly", "barely", "day"], ["id"], ["yyyy-MM-dd"])
    assert dict(typed.dtypes) == {"id": "bigint", "mostly": "double", "barely": "string", "day": "timestamp_ntz"}
    assert typed.where("mostly is not null").count() == 41
    assert typed.where("day is null").count() == 350


def test_fill_keeps_copies_ties_and_other_columns(spark):
    rows = [(None, None, None, "a"), (1, None, None, "b"), (2, 20, None, "c"), (3, None, None, "d"), (3, None, None, "d"),
            (4, 40, 4.0, "e"), (5, None, None, None)] + [(6, None, 6.0, "hot")] * 200
    df = spark.createDataFrame(rows, "k int, v int, w double, note string").repartition(7)
    got = sorted(map(tuple, clean.fill_forward(df, ["v", "w"], ["k"]).collect()), key=str)
    want = [(None, 20, 4.0, "a"), (1, 20, 4.0, "b"), (2, 20, 4.0, "c"), (3, 20, 4.0, "d"), (3, 20, 4.0, "d"),
            (4, 40, 4.0, "e"), (5, 40, 4.0, None)] + [(6, 40, 6.0, "hot")] * 200
    assert got == sorted(want, key=str)
    empty = clean.fill_forward(df.where("k > 99"), ["v"], ["k"])
    assert empty.columns == df.columns and empty.count() == 0
    blank = clean.fill_forward(df.where("k = 3"), ["v"], ["k"]).collect()
    assert [r["v"] for r in blank] == [None, None]


def test_lexicons_in_the_plan_and_joined_agree(spark):
    docs = [(1, ["ran", "the", "ran", "mice"]), (2, ["the"]), (3, []), (4, None), (5, ["ran", None, "mice"]), (5, ["ran", None, "mice"])]
    df = spark.createDataFrame(docs, "id long, t array<string>").repartition(3)
    lexicon = spark.createDataFrame([("ran", "run"), ("ran", "sprint"), ("mice", "mouse"), ("geese", "goose"), (None, "x"), ("the", None)],
                                    "form string, lemma string")
    want = [(1, ["run", "the", "run", "mouse"]), (2, ["the"]), (3, []), (4, None), (5, ["run", None, "mouse"]), (5, ["run", None, "mouse"])]
    for limit in (100, 3, 2, 0):
        found = text.lemmatize(df, "t", "o", lexicon, max_in_plan=limit)
        assert found.columns == ["id", "t", "o"]
        assert sorted(((r.id, r.o) for r in found.collect()), key=str) == sorted(want, key=str)
    stream = spark.readStream.format("rate").load().selectExpr("array('ran') t")
    with pytest.raises(ValueError, match="lexicons"):
        text.lemmatize(stream, "t", "o", lexicon, max_in_plan=2)
