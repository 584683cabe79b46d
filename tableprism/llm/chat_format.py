"""Format conversations for training from a declarative template, with a loss mask, and read them back.

A template gives each role its opening and closing mark and says whether its text is learnt. A
finite-state machine over the roles checks the order of turns. Control strings inside texts are
broken up by an escape character, so a text can neither fake a turn nor be lost when read back.
Everything runs in built-in expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """Marks around one role's text, and whether the text counts for the loss."""
    opening: str
    closing: str
    learnt: bool = False


@dataclass(frozen=True)
class Template:
    """Marks per role, marks for any other role (its name is written between them), and the legal turn order.

    ``controls`` are the strings that mean something to the reader of the output; every mark consists
    of them and white space. ``order`` maps a state (``start`` or the last role) to the roles that may follow.
    """
    roles: dict[str, Turn]
    other: tuple[str, str, str] = ("<<ROLE>>", "<</ROLE>>", "<<END>>")
    controls: tuple[str, ...] = ()
    order: dict[str, tuple[str, ...]] = field(default_factory=dict)
    escape: str = "\\"


INSTRUCTIONS = Template(
    roles={
        "system": Turn("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": Turn("[INST] ", " [/INST]"),
        "assistant": Turn("<s>", "</s>", learnt=True),
    },
    controls=("<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "<s>", "</s>", "<<ROLE>>", "<</ROLE>>", "<<END>>"),
    order={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
)


def escaped(text: Column, template: Template) -> Column:
    """Put the escape character after itself and after the first character of each control string."""
    heads = [re.escape(template.escape), *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in template.controls)]
    return F.regexp_replace(text, "|".join(heads), "$0" + re.escape(template.escape))


def unescaped(text: Column, template: Template) -> Column:
    e = re.escape(template.escape)
    return F.regexp_replace(text, f"{e}({e}?)", "$1")


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss), the joined ``formatted`` text, and ``valid_order``.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn`` (null first), then role
    and text; repeated rows stay. A null text is empty, a null role an empty name. Conversations whose
    order breaks the rules are formatted too and marked by ``valid_order = false``. Rows with a null
    ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    def pieces(t: Column) -> Column:
        own = escaped(t["text"], template)
        name = escaped(t["role"], template)
        start, middle, end = template.other
        parts = F.array(*(F.struct(x.alias("text"), F.lit(False).alias("loss")) for x in (F.concat(F.lit(start), name, F.lit(middle)), own, F.lit(end))))
        for known, marks in template.roles.items():
            parts = F.when(t["role"] == known, F.array(*(F.struct(x.alias("text"), F.lit(loss).alias("loss")) for x, loss in (
                (F.lit(marks.opening), False), (own, marks.learnt), (F.lit(marks.closing), False))))).otherwise(parts)
        return parts

    moves = F.array(*(F.lit(f"{a}\n{b}") for a, after in template.order.items() for b in after))
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.when(F.array_contains(moves, F.concat(s, F.lit("\n"), t["role"])), t["role"]).otherwise("refused"))
    return told.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"), (state != "refused").alias("valid_order")).select(
        "*", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))


def read_formatted(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Add ``turns`` (role, text, learnt), parsed from the ``formatted`` text alone."""
    start, middle, end = (re.escape(x) for x in template.other)
    kinds = [(re.escape(m.opening), re.escape(m.closing)) for m in template.roles.values()] + [(start, end)]
    each = "(?s)" + "|".join(f"{a}.*?{b}" for a, b in kinds)

    def parsed(t: Column) -> Column:
        def turn(name: Column, text: Column, learnt: bool) -> Column:
            return F.struct(name.alias("role"), unescaped(text, template).alias("text"), F.lit(learnt).alias("learnt"))
        body = F.regexp_replace(t, f"(?s)^{start}.*?{middle}|{end}$", "")
        out = turn(unescaped(F.regexp_extract(t, f"(?s)^{start}(.*?){middle}", 1), template), body, False)
        for name, m in template.roles.items():
            inner = F.substring(t, F.lit(len(m.opening) + 1), F.length(t) - len(m.opening) - len(m.closing))
            out = F.when(F.startswith(t, F.lit(m.opening)), turn(F.lit(name), inner, m.learnt)).otherwise(out)
        return out

    return formatted.withColumn("turns", F.transform(F.regexp_extract_all("formatted", F.lit(each), F.lit(0)), parsed))


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Per conversation: number of turns, hashes of what reads back and of what is learnt, and lengths in characters."""
    back = read_formatted(format_conversations(turns, template), template)
    all_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_text, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
