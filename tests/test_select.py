from lethe.operators import select as S

PREDS = ["a = 1 AND b = 1", "c = 'x'"]


def _events(spark):
    rows = [
        (1, 1, "x", {"k": "1", "j": "2"}),
        (1, 1, "x", {"j": "2", "k": "1"}),  # same pairs, other order
        (1, 0, None, None),
        (None, 1, None, {}),
        (2, 2, "y", {"k": None}),
    ]
    return spark.createDataFrame(rows, "a int, b int, c string, m map<string,string>")


def test_predicates_split_input(spark):
    df = _events(spark)
    exp = S.expired_by_predicates(df, PREDS).count()
    kept = S.retained_by_predicates(df, PREDS).count()
    strict = S.retained_by_predicates(df, PREDS, strict=True).count()
    assert exp == 2
    assert kept == 3  # the whole OR is negated; null predicates keep the row
    assert strict == 1  # only rows where every predicate is false
    assert exp + kept == df.count()


def test_empty_predicate_list(spark):
    df = _events(spark)
    assert S.expired_by_predicates(df, []).count() == 0
    assert S.retained_by_predicates(df, []).count() == df.count()


def test_distinct_rows_with_maps(spark):
    df = _events(spark)
    assert S.distinct_rows(S.expired_by_predicates(df, PREDS)).count() == 1
    assert S.removed_rows_distinct(df, S.retained_by_predicates(df, PREDS)).count() == 1


def test_has_rows(spark):
    df = _events(spark)
    assert S.has_rows(df.where("a = 2")).first()[0] is True
    assert S.has_rows(df.where("a = 9")).first()[0] is False
