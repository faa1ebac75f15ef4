"""Which expired rows must stay because rows that stay link to them, directly or through others.

Mark and sweep over rows of several tables: rows linked from staying rows are marked, then whatever marked rows link to,
until nothing new is marked. Every round joins only the newest marks with the links between expired rows and writes
them once. Expired rows that only link to each other, in a ring or not, are never marked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

NODE = ["table_name", "row_id"]


def kept_by_links(expired: DataFrame, linked: DataFrame, links: DataFrame) -> DataFrame:
    """The expired rows that a link keeps.

    ``expired`` and ``linked`` (what staying rows link to) have columns table_name and row_id; ``links`` between expired rows
    also has from_table and from_id. Links to other rows are ignored, and so are nulls.
    """
    expired = expired.distinct().checkpoint()
    links = links.join(expired, NODE, "left_semi").distinct().checkpoint()
    marks = [linked.distinct().join(expired, NODE, "left_semi").checkpoint()]
    while not marks[-1].isEmpty():
        newest = marks[-1].toDF("from_table", "from_id")
        reached = links.join(newest, ["from_table", "from_id"], "left_semi").select(*NODE).distinct()
        marks.append(reached.join(reduce(DataFrame.union, marks), NODE, "left_anti").checkpoint())
    return reduce(DataFrame.union, marks)
