from pyspark.sql import functions as F

from lethe.operators import generate as G
from lethe.operators.identity import hops_from, undirected_edges


def test_exact_sizes_and_unique_keys(spark):
    for n in (0, 1, 1001):
        df = G.generate_fact(spark, G.TableSpec(n, 16, 7))
        s = G.summarize(df).first()
        assert s.row_count == n
        if n:
            assert s.distinct_ids == n and s.distinct_dimension_ids == n
            assert s.min_payload_len == 16 == s.max_payload_len


def test_same_seed_same_keys(spark):
    a = G.generate_fact(spark, G.TableSpec(50, 4, 3)).select("id").collect()
    b = G.generate_fact(spark, G.TableSpec(50, 4, 3)).select("id").collect()
    assert a == b


def test_child_links_and_top_up(spark):
    parent = G.TableSpec(30, 8, 1)
    child = G.generate_child(spark, parent, G.TableSpec(50, 8, 1, 1))
    s = G.summarize(child, G.generate_fact(spark, parent)).first()
    assert (s.row_count, s.linked_count, s.distinct_ids) == (50, 30, 50)


def test_hops_over_merge_chain(spark):
    # visitor 5 merged into 4, 4 into 3, ...; 9 points at an unknown visitor
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, None), (9, 99)]
    v = spark.createDataFrame(rows, "visitor_id bigint, merged_into bigint")
    start = spark.createDataFrame([(3,)], "visitor_id bigint")
    got = {r.visitor_id: r.hops for r in hops_from(start, undirected_edges(v, "visitor_id", "merged_into")).collect()}
    assert got == {3: 0, 2: 1, 4: 1, 1: 2, 5: 2}
