"""lethe: a Spark-native data-retention engine.

Given a retention policy, lethe finds the rows of a table that are past an age
limit or match SQL predicates, carries their removal through linked tables by
key, and rewrites Parquet, Avro and keyed tables without them. Runs support
legal holds, dry runs, undo, purging of old generations and an audit table.
A generator builds linked load-test tables of exact sizes.

All work is expressed with the DataFrame and Spark SQL APIs so that Catalyst
can push filters into scans, prune columns and pick join strategies.
"""

__version__ = "0.1.0"
