"""Chat transcripts as marked-up training text with a loss mask."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, loss flags and turn order of a chat format.

    turns: role -> (opening marker, closing marker, whether its text is trained
    on). Other roles are marked with their name. control: regular expression of
    what follows the bracket in every marker. follows: role -> roles that may
    come next, with `start` before the first turn. ends: roles a complete
    conversation may end with.
    """

    turns: Mapping[str, tuple[str, str, bool]] = field(
        default_factory=lambda: {
            "system": ("[SYS] ", " [/SYS]", False),
            "user": ("[INST] ", " [/INST]", False),
            "assistant": ("<s>", "</s>", True),
        }
    )
    control: str = r"/?s>|/?INST\]|/?SYS\]|TURN:|/TURN\]"
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    ends: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        r"""Put one more backslash after the bracket of every control string in a text."""
        return F.regexp_replace(text, rf"([<\[])(\\*)({self.control})", r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        """Take away the backslash that escape() put in."""
        return F.regexp_replace(text, rf"([<\[])\\(\\*)({self.control})", "$1$2$3")

    def _choose(self, role: Column, part: int, other: Column) -> Column:
        value = other
        for name, marks in self.turns.items():
            value = F.when(role == name, F.lit(marks[part])).otherwise(value)
        return value

    def segments(self, turn: Column) -> Column:
        """Opening marker, text and closing marker of a turn, each with its loss flag."""
        role = turn["role"]
        opening = self._choose(role, 0, F.concat(F.lit("[TURN:"), F.url_encode(role), F.lit("] ")))
        closing = self._choose(role, 1, F.lit(" [/TURN]"))
        mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
        return F.array(mark(opening), F.struct(self.escape(turn["text"]).alias("text"), self._choose(role, 2, F.lit(False)).alias("loss")), mark(closing))

    def final_state(self, roles: Column) -> Column:
        """Run the turn-order machine over the roles; null once a turn is out of order."""
        moves = F.create_map(*[F.lit(x) for state, after in self.follows.items() for role in after for x in (f"{state}>{role}", role)])
        return F.aggregate(roles, F.lit("start"), lambda state, role: F.try_element_at(moves, F.concat(state, F.lit(">"), role)))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One marked-up text per conversation.

    turns: conv_id, turn, role, text. Returns conv_id, valid (the turn order
    obeys the template and the conversation ends where it may), segments (text
    and loss flag, in order) and formatted (the segments joined). Texts keep
    control strings in an escaped form that read_back() undoes.

    Rows are ordered by turn, null first; equal turns by role, then text. All
    rows count, repeated ones too. Null roles and texts are empty. Every
    conversation is returned, whether valid or not; an empty table gives no
    rows. A conversation becomes one row, so it must fit an executor's memory.
    """
    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns"))
    state = template.final_state(F.transform("turns", lambda x: x["role"]))
    segments = F.flatten(F.transform("turns", template.segments))
    marked = gathered.select("conv_id", F.coalesce(state.isin(*template.ends), F.lit(False)).alias("valid"), segments.alias("segments"))
    return marked.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Recover turns (role and text) and the trained text from format_conversations()."""
    quote = lambda marks, part: "|".join(rf"\Q{m[part]}\E" for m in marks)
    marks = list(template.turns.values())
    pattern = rf"(?s)({quote(marks, 0)}|\[TURN:[^\]]*\] )(.*?)(?:{quote(marks, 1)}| \[/TURN\])"
    group = lambda n: F.regexp_extract_all("formatted", F.lit(pattern), F.lit(n))

    def turn(opening: Column, text: Column) -> Column:
        role = F.url_decode(F.regexp_extract(opening, r"^\[TURN:([^\]]*)\] $", 1))
        for name, parts in template.turns.items():
            role = F.when(opening == parts[0], F.lit(name)).otherwise(role)
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return formatted.withColumns({"turns": F.zip_with(group(1), group(2), turn), "trained": F.array_join(trained, "")})


def transcript_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Counts and SHA-256 digests of what read_back() recovers, to audit a formatted corpus."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted, template).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
