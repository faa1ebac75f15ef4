from pyspark.sql import types as T

from lethe.plans.policy import Policy, Rule


class Schemas:
    def __init__(self, tables):
        self.tables = tables

    def schema(self, database, table):
        return self.tables.get(table)


S = Schemas(
    {
        "a": T.StructType([T.StructField("id", T.LongType()), T.StructField("d", T.DateType()), T.StructField("m", T.MapType(T.StringType(), T.StringType()))]),
        "b": T.StructType([T.StructField("id", T.LongType()), T.StructField("site", T.StringType())]),
    }
)


def test_problems_and_valid_rules():
    rules = [
        Rule(1, "lake", "a", "parquet", expiration_column="d", expiration_days=5),
        Rule(2, "lake", "b", "Parquet", 1, ("id",), ("id",)),
        Rule(3, "lake", "x", "orc", expiration_column="d", expiration_days=5),
        Rule(4, "lake", "a", "kudu", expiration_column="m", expiration_days=5),
        Rule(5, "lake", "a", "avro", expiration_column="d", expiration_days=-1),
        Rule(6, "lake", "b", "parquet", 5, ("id",), ("id", "site")),
        Rule(7, "lake", "b", "parquet", 99, ("id",), ("id",)),
        Rule(8, "lake", "a", "parquet", expiration_column="d", expiration_days=1, filters=()),
        Rule(9, "lake", "b", "parquet", filters=()),
    ]
    p = Policy.from_rules(rules)
    probs = p.problems(S)
    assert 1 not in probs and 2 not in probs and 9 not in probs
    assert set(probs[3]) == {"unknown_storage", "missing_table"}
    assert probs[4] == ["bad_date_type"]
    assert probs[5] == ["bad_days"]
    assert set(probs[6]) == {"bad_join", "invalid_parent"}
    assert probs[7] == ["unknown_parent"]
    assert probs[8] == ["both_rule_kinds"]
    assert p.valid_ids(probs) == [1, 2, 9]
    assert p.path(2) == [1, 2] and p.depth(2) == 1 and p.root_of(2) == 1
