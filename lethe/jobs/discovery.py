"""Find what retention rules are needed for: date columns of unknown pattern, and columns that still hold e-mail addresses."""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.jobs import REPORT_DATE
from lethe.jobs.common import union_all
from lethe.plans import runs
from lethe.plans.policy import Policy
from lethe.sources.folder import FolderTables
from lethe.sources.lake import Lake

TABLES = ("web_events", "visitors", "visitor_traits", "accounts", "purchases", "support_tickets", "file_manifests")

#: A date, its two separators alike, alone or followed by a time of day.
DATE_TEXT = (
    r"^(?:[0-9]{2,4}([-/.])[0-9]{2,4}\1[0-9]{2,4}|[0-9]{6}|[0-9]{8})"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{3})?)?\z"
)
TIMES = {"": "", " 99:99:99": " HH:mm:ss", " 99:99:99.999": " HH:mm:ss.SSS", "T99:99:99": "'T'HH:mm:ss", "T99:99:99.999": "'T'HH:mm:ss.SSS"}
#: A text with an e-mail address, also where a URL encodes it.
ADDRESS = r"(?i)[a-z0-9](?:@|%40)[a-z0-9.-]+\.[a-z]{2}"


def date_layouts() -> dict[str, list[tuple[str, int, int, int, int]]]:
    """For each shape of a date, with 9 for every digit, the patterns it can have: pattern, where year, month and day start, and the year's length."""
    found: dict[str, list] = {}
    for separator in ("-", "/", ".", ""):
        for year in ("yyyy", "yy"):
            for parts in permutations((year, "MM", "dd")):
                pattern = separator.join(parts)
                shape = separator.join("9" * len(p) for p in parts)
                found.setdefault(shape, []).append((pattern, *[pattern.index(p) + 1 for p in (year, "MM", "dd")], len(year)))
    return found


def decoded(text: Column) -> Column:
    """The patterns that decode a text, each with the day it gives; none for other texts."""
    forms = {shape: ", ".join("named_struct('pattern', '{}', 'y', {}, 'm', {}, 'd', {}, 'n', {})".format(*x) for x in found) for shape, found in date_layouts().items()}
    by_shape = F.expr(f"map({', '.join(f"'{shape}', array({found})" for shape, found in forms.items())})")
    times = F.create_map(*[F.lit(x) for pair in TIMES.items() for x in pair])
    shape = F.regexp_replace(text, "[0-9]", "9")
    date = F.regexp_extract(shape, "^[^ T]+", 0)

    def read(form: Column) -> Column:
        year = F.when(form.n == 2, F.concat(F.lit("20"), text.substr(form.y, form.n))).otherwise(text.substr(form.y, form.n))
        day = F.when(year != "0000", F.try_to_date(F.concat_ws("-", year, text.substr(form.m, F.lit(2)), text.substr(form.d, F.lit(2))), "yyyy-MM-dd"))
        return F.struct(F.concat(form.pattern, times[shape.substr(F.length(date) + 1, F.lit(13))]).alias("pattern"), day.alias("day"))

    fitting = F.filter(F.transform(by_shape[date], read), lambda x: x.day.isNotNull())
    return F.when(text.rlike(DATE_TEXT), fitting)


def date_patterns(rows: DataFrame) -> DataFrame:
    """The pattern of each text column of `rows` that holds dates: column_name, pattern, value_count, decoded_count.

    It is the pattern that decodes most values. Where day and month could be swapped, the values decide: of equally good
    patterns, the one whose days lie closest together; all of them if that does not tell either. A column where no
    pattern decodes half of the non-null values is not listed. Needs one scan, and shuffles one row per column and pattern.
    """
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType)]
    empty = rows.sparkSession.createDataFrame([], "column_name string, pattern string, value_count bigint, decoded_count bigint")
    if not texts:
        return empty
    # Every value counts once without a pattern, and once for each pattern that decodes it.
    value = F.array(F.struct(F.lit(None).cast("string").alias("pattern"), F.lit(None).cast("date").alias("day")))
    none = F.filter(value, lambda x: F.lit(False))
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(f"`{c}`").isNotNull(), F.concat(value, F.coalesce(decoded(F.col(f"`{c}`")), none))).alias("found"))
        for c in texts
    ]
    each = rows.select(F.explode(F.array(*columns)).alias("c")).select("c.column_name", F.explode("c.found").alias("f"))
    counts = each.groupBy("column_name", "f.pattern").agg(
        F.count(F.lit(1)).alias("decoded_count"), F.date_diff(F.max("f.day"), F.min("f.day")).alias("span")
    )
    column = Window.partitionBy("column_name")
    known = counts.withColumn("value_count", F.max(F.when(F.col("pattern").isNull(), F.col("decoded_count"))).over(column))
    fits = known.where("pattern IS NOT NULL AND 2 * decoded_count >= value_count")
    best = fits.withColumn("place", F.rank().over(column.orderBy(F.desc("decoded_count"), "span"))).where("place = 1")
    return best.select("column_name", "pattern", "value_count", "decoded_count")


def propose_date_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date pattern of every text column that holds dates, for the tables of a folder."""
    tables = FolderTables(spark, tables_dir)
    found = [date_patterns(tables.table(t)).select(F.lit(t).alias("table_name"), "*") for t in TABLES]
    return union_all(found, None)


def holds_address(value: Column, kind: T.DataType) -> Column | None:
    """Whether any text in a value holds an e-mail address, however deep; None for types without text."""
    if isinstance(kind, T.StringType):
        return F.coalesce((value.contains("@") | value.contains("%40")) & value.rlike(ADDRESS), F.lit(False))
    if isinstance(kind, T.ArrayType):
        if holds_address(F.lit(None), kind.elementType) is None:
            return None
        return F.coalesce(F.exists(value, lambda x: holds_address(x, kind.elementType)), F.lit(False))
    if isinstance(kind, T.MapType):
        parts = [(F.map_keys(value), T.ArrayType(kind.keyType)), (F.map_values(value), T.ArrayType(kind.valueType))]
    elif isinstance(kind, T.StructType):
        parts = [(value.getField(f.name), f.dataType) for f in kind]
    else:
        return None
    found = [x for x in (holds_address(*part) for part in parts) if x is not None]
    return reduce(or_, found) if found else None


def address_counts(rows: DataFrame) -> dict[str, int]:
    """For each column that can hold text, the rows with an e-mail address in it; one scan."""
    found = {f.name: holds_address(F.col(f"`{f.name}`"), f.dataType) for f in rows.schema}
    counts = [F.count_if(x).alias(c) for c, x in found.items() if x is not None]
    return rows.agg(*counts).first().asDict() if counts else {}


def email_addresses_left_after_run(lake: Lake, policy: Policy, as_of=REPORT_DATE) -> DataFrame:
    """Run the policy; for each column with e-mail addresses, the rows that held one before the run and those that still do."""
    tables = {r.table_name: (r.database, r.table) for r in policy.rules.values() if lake.exists(r.database, r.table)}
    before = {t: address_counts(lake.read(*name)) for t, name in tables.items()}
    runs.run_policy(lake, policy, as_of)
    after = {t: address_counts(lake.read(*name)) for t, name in tables.items()}
    rows = [(t, c, n, after[t][c]) for t in tables for c, n in before[t].items() if n]
    return lake.spark.createDataFrame(rows, "table_name string, column_name string, original_count bigint, remaining_count bigint")
