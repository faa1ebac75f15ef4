"""Heterogeneous chat records as canonical turns, and turns as training text with a loss mask.

Records come as variants in any of several layouts: one row per turn, lists of messages, or prompt and instruction
pairs. The nested field paths that a record has, of all those that LAYOUTS mentions, are hashed to its schema
fingerprint, and the fingerprint selects the declarative mapping that reads the record. Fields that no layout mentions
change nothing. A record whose fingerprint belongs to no layout has null turns.

Formatted text marks a turn as `<turn ROLE>`, a line break, the text, `</turn>` and a line break. Where a text itself
holds `<turn` or `</turn`, one backslash more follows its `<`, so markers never occur inside texts and reading back is
exact. Roles are URL-encoded. Null roles and texts count as empty. Built-in SQL functions do all of the work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How to read turns from records that have all of `paths`, and none of the other paths that layouts mention.

    Either `messages` is the path of a list whose items hold `role` and `text`, or `turns` lists pairs of a role and
    the paths whose texts, one below the other, are that turn; a role that starts with $ is itself a path.
    """

    paths: tuple[str, ...]
    messages: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()


LAYOUTS = (
    Layout(("$.role", "$.text"), turns=(("$.role", ("$.text",)),)),
    Layout(("$.role", "$.content"), turns=(("$.role", ("$.content",)),)),
    Layout(("$.messages", "$.messages[0].role", "$.messages[0].content"), "$.messages", "role", "content"),
    Layout(("$.conversations", "$.conversations[0].from", "$.conversations[0].value"), "$.conversations", "from", "value"),
    Layout(("$.prompt", "$.completion"), turns=(("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    Layout(("$.prompt", "$.response"), turns=(("user", ("$.prompt",)), ("assistant", ("$.response",)))),
    Layout(("$.instruction", "$.output"), turns=(("user", ("$.instruction",)), ("assistant", ("$.output",)))),
    Layout(("$.instruction", "$.input", "$.output"), turns=(("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))),
)
#: Roles that mean the same in other layouts.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


def fingerprint(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Hash of those nested field paths of a variant that any layout mentions."""
    known = sorted({p for layout in layouts for p in layout.paths})
    return F.xxhash64(F.concat_ws(",", *[F.when(F.try_variant_get(record, p, "variant").isNotNull(), F.lit(p)) for p in known]))


def canonical_turns(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """The turns of a variant record: array<struct<role, text>>; null for layouts not known."""

    def string(path: str) -> Column:
        return F.coalesce(F.try_variant_get(record, path, "string"), F.lit(""))

    def role_name(role: Column) -> Column:
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        return F.coalesce(F.try_element_at(names, role), role)

    def turn(role: str, paths: tuple[str, ...]) -> Column:
        texts = F.filter(F.array(*map(string, paths)), lambda x: x != "") if len(paths) > 1 else F.array(string(paths[0]))
        return F.struct(role_name(string(role) if role[0] == "$" else F.lit(role)).alias("role"), F.array_join(texts, "\n").alias("text"))

    def read(layout: Layout) -> Column:
        if layout.turns:
            return F.array(*[turn(*t) for t in layout.turns])
        items = F.try_variant_get(record, layout.messages, f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
        return F.transform(items, lambda m: F.struct(role_name(F.coalesce(m[layout.role], F.lit(""))).alias("role"), F.coalesce(m[layout.text], F.lit("")).alias("text")))

    found, turns = fingerprint(record, layouts), F.lit(None).cast(TURNS)
    for layout in layouts:
        paths = F.xxhash64(F.lit(",".join(sorted(layout.paths))))
        turns = F.when(found == paths, read(layout).cast(TURNS)).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def format_chats(records: DataFrame, chat: str, order: str | None, record: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row per chat: `chat`, `formatted` (string) and `loss` (array<struct<start, length>>).

    `records` holds variants in column `record`. All records with the same value in column `chat` make one chat, in the
    order of column `order` (null for records that are whole chats); equal places go by role, then text. `loss` marks,
    in characters from 0, the assistants' texts. Chats without a turn have an empty text. Other columns are ignored.
    """
    place = F.col(order) if order else F.lit(0)
    rows = records.select(F.col(chat).alias("chat"), place.alias("place"), F.posexplode_outer(canonical_turns(F.col(record), layouts)).alias("n", "turn"))
    body = escape(F.col("turn.text"))
    head = F.concat(F.lit("<turn "), F.url_encode("turn.role"), F.lit(">\n"))
    turns = rows.select(
        "chat",
        F.struct("place", "n", "turn.role", "turn.text").alias("at"),
        F.when(F.col("turn").isNotNull(), F.struct(head.alias("head"), body.alias("body"), (F.col("turn.role") == "assistant").alias("loss"))).alias("piece"),
    )
    listed = turns.groupBy("chat").agg(F.sort_array(F.collect_list(F.when(F.col("piece").isNotNull(), F.struct("at", "piece")))).alias("turns"))
    formatted = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.piece.head, t.piece.body, F.lit("</turn>\n"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def measured(state: Column, t: Column) -> Column:
        begin, n = state.at + F.char_length(t.piece.head), F.char_length(t.piece.body)
        span = F.array(F.struct(begin.alias("start"), n.alias("length")))
        return F.struct((begin + n + len("</turn>\n")).alias("at"), F.when(t.piece.loss, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return listed.select(F.col("chat").alias(chat), formatted.alias("formatted"), F.aggregate("turns", start, measured, lambda s: s.spans).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns behind a formatted text: array<struct<role, text>>."""
    pieces = F.filter(F.split(formatted, "</turn>\n"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            F.url_decode(F.regexp_extract(p, r"^<turn ([^>]*)>", 1)).alias("role"),
            unescape(F.substring(p, F.locate(">\n", p) + 2, F.char_length(p))).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.concat_ws("", F.transform(loss, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))))
