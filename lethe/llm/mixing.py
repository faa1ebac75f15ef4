"""Sampling a corpus to target shares of several labels at once.

Documents fall into cells by their labels, say source, language and topic. Iterative proportional fitting rakes the
cells' token weights to each label's target shares in turn until all fit; no cell may weigh more than the tokens it has,
so a share that the corpus can't fill comes as near as it can. A document then stays with the probability that its cell's
weight has of its tokens.

Raking goes on until the weights have settled, which takes thousands of rounds where sources write nearly all in one
language. Up to ONE_TASK_CELLS cells are raked in one task. More are a table like any other: each round sums it by one
label after the other, and every few rounds the weights are checkpointed. The draw depends on the document's key and the seed alone, so a task that runs again draws the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rounds after which raking fails, rounds between checkpoints, and the relative change of a cell's weight that counts as
#: settled.
ROUNDS, TOGETHER, SETTLED = 100_000, 3, 0.00001
ONE_TASK_CELLS = 1_000_000
UNSETTLED = f"The weights have not settled after {ROUNDS} rounds"
#: Up to so many cells go to the documents; with more, documents and cells are shuffled to each other.
BROADCAST_CELLS = 20_000


def tempered(cells: DataFrame, label: str, power: float) -> DataFrame:
    """Target shares of a label's values, as their tokens to a power below 1: small values gain, large ones lose."""
    return cells.groupBy(label).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def raked_at_once(batches: Iterator[pa.RecordBatch], labels: list[str]) -> Iterator[pa.RecordBatch]:
    """All cells with their settled weights."""
    batches = list(batches)
    if not batches:
        return
    cells = pa.Table.from_batches(batches).combine_chunks()
    tokens, weight = cells["tokens"].to_numpy(), cells["weight"].to_numpy()
    values = [np.asarray(cells[x].combine_chunks().dictionary_encode("encode").indices) for x in labels]
    goals = [np.nan_to_num(cells[f"goal {x}"].to_numpy()) for x in labels]
    for _ in range(ROUNDS):
        before = weight
        for value, goal in zip(values, goals):
            sums = np.bincount(value, weight)[value]
            weight = np.minimum(weight * np.divide(goal, sums, out=np.zeros(len(goal)), where=sums > 0), tokens)
        if (np.abs(weight - before) / np.maximum(before, 1.0)).max(initial=0.0) < SETTLED:
            yield from cells.set_column(cells.column_names.index("weight"), "weight", pa.array(weight)).to_batches()
            return
    raise RuntimeError(UNSETTLED)


def rake(cells: DataFrame, targets: dict[str, DataFrame], part: float) -> DataFrame:
    """The cells with `weight`, whose sum is at most `part` of all tokens and whose marginals follow the targets.

    `cells` has the labels and `tokens`; each target has its label and `share`, in any unit. Values without a target
    get weight 0. Labels may be null; null is a value like others.
    """
    total = (cells.agg(F.sum("tokens")).first()[0] or 0.0) * part
    weighted = cells.withColumn("weight", F.col("tokens") * part)
    for label, target in targets.items():
        shares = target.agg(F.sum("share")).first()[0] or 1.0
        goal = target.select(F.col(label).alias("value"), (F.col("share") * total / shares).alias(f"goal {label}"))
        weighted = weighted.join(goal, F.col(label).eqNullSafe(F.col("value")), "left").drop("value")
    weighted = weighted.checkpoint()
    if weighted.count() <= ONE_TASK_CELLS:
        names = list(targets)
        settled = weighted.repartition(1).mapInArrow(lambda batches: raked_at_once(batches, names), weighted.schema)
        return settled.select(*cells.columns, "weight").checkpoint()
    for _ in range(ROUNDS // TOGETHER):
        for _ in range(TOGETHER):
            weighted = weighted.withColumn("before", F.col("weight"))
            for label in targets:
                factor = F.try_divide(F.col(f"goal {label}"), F.sum("weight").over(Window.partitionBy(label)))
                weighted = weighted.withColumn("weight", F.least(F.col("weight") * F.coalesce(factor, F.lit(0.0)), "tokens"))
        weighted = weighted.checkpoint()
        change = weighted.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.greatest("before", F.lit(1.0)))).first()[0]
        if change is None or change < SETTLED:
            return weighted.select(*cells.columns, "weight")
    raise RuntimeError(UNSETTLED)


def mix(documents: DataFrame, key: Column, tokens: Column, labels: dict[str, Column], power: float = 0.5, part: float = 0.5, seed: int = 0) -> DataFrame:
    """The documents plus struct `mix`: its labels, `tokens`, `probability` (0 to 1) and `kept`.

    The target shares of every label's values are their tokens to `power`, and about `part` of all tokens stay. Null or
    negative token counts are 0; documents without tokens have the probability of their cell, or 0 if it has none. A
    column named mix is replaced.
    """
    weight = F.greatest(F.coalesce(tokens.cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "mix"]).alias("row"), F.struct(*[c.alias(name) for name, c in labels.items()]).alias("cell"), weight.alias("tokens"), F.xxhash64(key, F.lit(seed)).alias("draw"))
    # Rows are used twice, and counting tokens is dear.
    rows = rows.checkpoint()
    cells = rows.groupBy("cell").agg(F.sum("tokens").alias("tokens")).select("cell.*", "tokens").checkpoint()
    raked = rake(cells, {name: tempered(cells, name, power) for name in labels}, part)
    chances = raked.select(F.struct(*labels).alias("other"), F.coalesce(F.try_divide("weight", "tokens"), F.lit(0.0)).alias("probability"))
    drawn = F.pmod("draw", F.lit(2**40)) / float(2**40)
    if raked.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    found = rows.join(chances, F.col("cell").eqNullSafe(F.col("other")))
    return found.select("row.*", F.struct("cell.*", "tokens", "probability", (drawn < F.col("probability")).alias("kept")).alias("mix"))
