"""Date patterns and e-mail addresses found in made-up rows."""

import datetime as dt
from itertools import permutations

from lethe.jobs import discovery
from lethe.plans.policy import Policy, Rule
from lethe.sources.lake import Lake

CODES = {"yyyy": "%Y", "yy": "%y", "MM": "%m", "dd": "%d"}
TIMES = {"": "", " HH:mm:ss": " %H:%M:%S", " HH:mm:ss.SSS": " %H:%M:%S.%f", "'T'HH:mm:ss": "T%H:%M:%S", "'T'HH:mm:ss.SSS": "T%H:%M:%S.%f"}
COLUMNS = {
    "iso": ["2024-01-31", "2024-02-30", "2024-03-01", None, "2024-03-01 "],
    "us": ["01/02/2024", "01/03/2024", "01/04/2024", "01/05/2024", "x"],
    "both": ["01.01.2024", "02.02.2024", None, None, None],
    "short": ["24-12-01 10:00:00.123", "24-12-02 23:59:59.999", "24-12-02 24:00:00.000", "2024-12-01 10:00:00.123", None],
    "plain": ["20240115", "20240116", "00000101", "20240117\n", "2024011"],
    "zoned": ["2024-01-15T10:00:00", "2024-01-16T10:00:00", "2024-01-16T10:00", "2024/01-16", "٢٠٢٤-01-01"],
    "six": ["240131", "240229", "241231", "230229", ""],
    "words": ["one", "two", "2024-01-01", None, None],
    "none": [None] * 5,
}


def _read(text, pattern):
    """The day by plain Python; strptime also takes single digits, so the length must fit too."""
    length = len(pattern.replace("'", ""))
    if not text.isascii() or len(text) != length:
        return None
    date = next(p for p in sorted(TIMES, key=len, reverse=True) if pattern.endswith(p))
    form = pattern.removesuffix(date) if date else pattern
    for letters, code in CODES.items():
        form = form.replace(letters, code)
    try:
        return dt.datetime.strptime(text, form + TIMES[date]).date()
    except ValueError:
        return None


def _brute_force(values):
    values = [v for v in values if v is not None]
    found = []
    for separator in ("-", "/", ".", ""):
        for year in ("yyyy", "yy"):
            for parts in permutations((year, "MM", "dd")):
                for time in TIMES:
                    days = [d for d in (_read(v, separator.join(parts) + time) for v in values) if d]
                    if days and 2 * len(days) >= len(values):
                        found.append((-len(days), (max(days) - min(days)).days, separator.join(parts) + time))
    return {(p, len(values), -n) for n, span, p in found if (n, span) == min(found)[:2]}


def test_date_patterns_equal_brute_force(spark):
    rows = spark.createDataFrame([*zip(*COLUMNS.values())], ", ".join(f"`{c}` string" for c in COLUMNS))
    found = discovery.date_patterns(rows).collect()
    want = {(c, *x) for c, values in COLUMNS.items() for x in _brute_force(values)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert {"dd.MM.yyyy", "MM.dd.yyyy"} == {r.pattern for r in found if r.column_name == "both"}
    assert discovery.date_patterns(rows.limit(0)).count() == 0
    assert discovery.date_patterns(spark.range(3)).count() == 0


def test_addresses_are_found_in_nested_values_before_and_after_a_run(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_addresses"})
    rows = [
        (1, "A.B@Example.ORG", ["x", None], {"k": "?mail=a%40b.de"}, ("a@b", [("q@r.st",)])),
        (2, "a@b.c", ["me@x-y.com", "me@x-y.com"], {"c@d.ef": None}, None),
        (3, "@b.com é@b.com", None, None, ("z@z.zz", None)),
    ]
    kinds = "id int, text string, list array<string>, pairs map<string,string>, deep struct<a:string,b:array<struct<c:string>>>"
    lake.create_file_table("lake", "people", spark.createDataFrame(rows, kinds))
    policy = Policy.from_rules([Rule(1, "lake", "people", "parquet", filters=("id = 2",))])
    found = discovery.email_addresses_left_after_run(lake, policy).collect()
    assert {tuple(r)[1:] for r in found} == {("text", 1, 1), ("list", 1, 0), ("pairs", 2, 1), ("deep", 2, 2)}
