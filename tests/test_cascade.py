from lethe.operators import cascade as C


def test_semi_and_anti_split_child(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k1 int, k2 string")
    child = spark.createDataFrame(
        [(10, 1, "a"), (11, 1, "a"), (12, 2, "B"), (13, None, "a"), (14, 9, "z"), (15, 2, "b")],
        "id int, k1 int, k2 string",
    )
    on = [("k1", "k1"), ("k2", "k2")]
    exp = sorted(r.id for r in C.cascade_expired(child, parent, on).collect())
    kept = sorted(r.id for r in C.cascade_retained(child, parent, on).collect())
    assert exp == [10, 11, 15]  # case matters, null keys never match
    assert kept == [12, 13, 14]  # orphans and null keys stay


def test_duplicate_parent_keys_do_not_multiply(spark):
    parent = spark.createDataFrame([(1,), (1,), (1,)], "k int")
    child = spark.createDataFrame([(1, "x")], "k int, v string")
    assert C.cascade_expired(child, parent, [("k", "k")]).count() == 1
    flagged = C.flag_by_keys(child, C.link_keys(parent, [("k", "k")]), [("k", "k")], "hit")
    assert flagged.count() == 1 and flagged.first().hit is True
