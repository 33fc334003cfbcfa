"""The distributed numbered listing equals a plain sort, whatever the
partitioning, and the top-n preview equals the sort's head."""

import random

from ledgerflow.operators.order import number_rows, top_rows


def _data(spark, n=3000, parts=13):
    rnd = random.Random(5)
    hot = [(7, rnd.randint(1, 30), rnd.choice(["b", "a", "é", "B"])) for _ in range(n // 3)]
    rest = [(rnd.randint(1, 50), rnd.randint(1, 30), rnd.choice(["b", "a", "é", "B"])) for _ in range(n - n // 3)]
    return spark.createDataFrame(hot + rest, "owner bigint, day int, text string").repartition(parts)


def test_number_rows_matches_sorted_order(spark):
    df = _data(spark)
    listed = number_rows(df, ["owner", "day", "text"]).collect()
    got = [(r.owner, r.day, r.text) for r in sorted(listed, key=lambda r: r.pos)]
    assert [r.pos for r in sorted(listed, key=lambda r: r.pos)] == list(range(1, len(listed) + 1))
    expected = sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0], t[1], t[2].encode("utf-8")))
    assert got == expected


def test_top_rows(spark):
    df = _data(spark, n=500, parts=5)
    head = top_rows(df, ["owner", "day", "text"], 5).collect()
    expected = sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0], t[1], t[2].encode("utf-8")))[:5]
    assert [(r.owner, r.day, r.text) for r in sorted(head, key=lambda r: r.pos)] == expected
    assert sorted(r.pos for r in head) == [1, 2, 3, 4, 5]
