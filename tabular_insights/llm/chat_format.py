"""Conversations as training text, from a declarative template.

A finite-state machine over the roles checks the order of turns. Each turn becomes
segments of text with a flag that says whether the training loss counts them. Control
strings inside a text are escaped so that only the template can open or close a turn, and the
original comes back when the output is read. Everything is a DataFrame expression."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, strings that texts must not contain as such, roles under the loss, and allowed successions."""

    turn_start: str = "<s>"
    role_end: str = "[INST]"
    text_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    #: For each state (the role that spoke last; empty at the start) the roles that may speak next.
    succession: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"), "tool": ("assistant",)}
    )
    may_end: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.text_end, self.turn_end, *self.reserved)


def escape(text: Column, template: ChatTemplate) -> Column:
    r"""The text without any control string: ``\`` becomes ``\-``, and a control string gets a ``\`` after its first character."""
    text = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "-"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c[0] + ESCAPE + c[1:])), template.controls, text)


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.regexp_replace(text, r"\\(?!-)", ""), F.lit(ESCAPE + "-"), F.lit(ESCAPE))


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (array of ``text`` and ``loss``), ``valid`` and ``first_fault``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are taken by
    ``turn``, nulls first, and equal ones by role and text; repeated rows are turns of their own. Null role or
    text is empty. Conversations that break the succession of roles are formatted too: ``valid`` is false and
    ``first_fault`` is the index of the first turn out of order (the number of turns if only the end is wrong).
    Texts are escaped before rows are gathered; a conversation must fit one row, as its output does."""
    template = template or ChatTemplate()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    succession = F.create_map(*[x for state, then in template.succession.items() for x in (F.lit(state), F.array(*map(F.lit, then)))])

    def step(state: Column, turn: Column) -> Column:
        allowed = F.coalesce(F.array_contains(F.try_element_at(succession, state["role"]), turn["role"]), F.lit(False))
        fault = F.when(state["fault"].isNull() & ~allowed, state["at"]).otherwise(state["fault"])
        return F.struct(turn["role"].alias("role"), (state["at"] + 1).alias("at"), fault.alias("fault"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("fault"))
    end = F.aggregate("turns", start, step)

    def segments(turn: Column) -> Column:
        opening = F.concat(F.lit(template.turn_start), escape(turn["role"], template), F.lit(template.role_end))
        learned = turn["role"].isin(*template.learned_roles)
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"], template).alias("text"), learned.alias("loss")),
            F.struct(F.lit(template.text_end + template.turn_end).alias("text"), F.lit(False).alias("loss")),
        )

    return chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), end.alias("end")).select(
        "conv_id",
        "segments",
        F.when(F.col("end.fault").isNotNull(), F.col("end.fault")).when(~F.col("end.role").isin(*template.may_end), F.col("end.at")).alias("first_fault"),
    ).withColumn("valid", F.col("first_fault").isNull())


def formatted(segments: Column) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made of."""
    template = template or ChatTemplate()
    pieces = F.filter(F.split(text, "\\Q" + template.turn_start + "\\E", -1), lambda p: p != "")
    body = lambda p: F.substring_index(F.substring_index(p, template.text_end + template.turn_end, 1), template.role_end, -1)
    return F.transform(pieces, lambda p: F.struct(unescape(F.substring_index(p, template.role_end, 1)).alias("role"), unescape(body(p)).alias("text")))


def chat_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format all conversations, read them back from the formatted text, and return digests of what was read.

    ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed of each turn; ``loss_chars`` and
    ``loss_sha256`` of the unescaped text under the loss; ``formatted_chars``; ``valid``; ``first_fault``."""
    chats = format_chats(turns, template).withColumn("formatted", formatted(F.col("segments")))
    read = chats.withColumn("turns", read_turns(F.col("formatted"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "first_fault",
    )
