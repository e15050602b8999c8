"""Render conversations with typed content parts as training text.

A message is a list of parts. A visitor has one method per part type: text becomes
itself, and an image, a recording or a document becomes a placeholder at its place in
the text, an attachment reference, and the number of tokens it will expand to.

The template marks turns with control strings. Wherever a message contains one, of this
template or another well-known one, a backslash breaks it up; ``unescaped`` undoes this
exactly. So a text can never pass for a turn, and every turn can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: The first character of a control string, backslashes already there, and the rest.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>)"
_BROKEN = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>)"


def escaped(text: Column) -> Column:
    """A text in which no control string is left."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, _BROKEN, "$1$2$3")


@dataclass(frozen=True)
class PartVisitor:
    """Flattens one part (struct of ``type``, ``text``, ``uri``, ``units``) to text, reference and tokens.

    ``units`` counts an image's tiles, a recording's seconds or a document's pages; a
    missing count is 1. An unknown type is treated as a document.
    """

    image_tokens: int = 256
    audio_tokens: int = 25
    document_tokens: int = 800

    def text(self, part: Column) -> tuple[Column, Column]:
        return escaped(F.coalesce(part["text"], F.lit(""))), F.lit(0).cast("long")

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|image|>"), self._expanded(part, self.image_tokens)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), self._expanded(part, self.audio_tokens)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), self._expanded(part, self.document_tokens)

    @staticmethod
    def _expanded(part: Column, tokens: int) -> Column:
        return F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(0)).cast("long") * tokens

    def visit(self, part: Column) -> Column:
        """What the part's own method makes of it, as a struct."""
        rendered, tokens = self.document(part)
        for kind in ("audio", "image", "text"):
            own = part["type"] == kind
            text, count = getattr(self, kind)(part)
            rendered, tokens = F.when(own, text).otherwise(rendered), F.when(own, count).otherwise(tokens)
        return F.struct(rendered.alias("rendered"), part["type"].alias("type"), part["uri"].alias("uri"), tokens.alias("tokens"))


def text_part(text: Column) -> Column:
    """A message that is plain text, as its one part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("long").alias("units")))


def _joined_texts(parts: Column) -> Column:
    """Parts with neighbouring texts made one, so that no control string hides across two of them."""
    def add(done: Column, part: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        text = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        return F.when((last["type"] == "text") & (part["type"] == "text"), F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1), F.array(last.withField("text", text)))).otherwise(F.concat(done, F.array(part)))

    return F.aggregate(parts, F.filter(parts, lambda part: F.lit(False)), add)


def format_conversations(messages: DataFrame, visitor: PartVisitor = PartVisitor(), learned: str = "assistant") -> DataFrame:
    """One training text per conversation from rows of ``conv_id``, ``turn``, ``role``, ``parts``.

    Returns ``conv_id``, ``formatted``, ``loss`` (``start`` and ``length`` in code points of
    each text by the ``learned`` role) and ``attachments`` (``type``, ``uri``, ``tokens``, in
    the order of their placeholders). Messages go by turn, ties by role and text; repeated
    rows count as messages. Null roles and parts are empty. Rows with a null conv_id form
    one conversation. Other columns are ignored.
    """
    seen = F.transform(_joined_texts(F.coalesce("parts", F.array())), visitor.visit)
    head = F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(TEXT))
    turns = (messages.select("conv_id", "turn", "role", seen.alias("seen"))
             .select("conv_id", "turn", F.coalesce(F.col("role") == learned, F.lit(False)).alias("learned"), head.alias("head"),
                     F.array_join(F.transform("seen", lambda p: p["rendered"]), "").alias("body"),
                     F.transform(F.filter("seen", lambda p: ~p["type"].eqNullSafe(F.lit("text"))),
                                 lambda p: F.struct(p["type"], p["uri"], p["tokens"])).alias("attached")))
    order = Window.partitionBy("conv_id").orderBy("turn", "head", "body")
    size = F.length("head") + F.length("body") + len(END)
    placed = turns.select("conv_id", F.struct(
        F.row_number().over(order).alias("nth"), F.concat("head", "body", F.lit(END)).alias("turn"), "attached",
        F.when(F.col("learned"), F.struct(
            (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("body") - len(END)).alias("start"),
            F.length("body").cast("long").alias("length"))).alias("loss")).alias("message"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    return whole.select("conv_id", F.array_join("messages.turn", "").alias("formatted"),
                        F.filter("messages.loss", lambda s: s.isNotNull()).alias("loss"),
                        F.flatten("messages.attached").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    turns = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), lambda turn: F.struct(
        unescaped(F.substring_index(turn, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(turn, TEXT, -1), END, 1)).alias("text")))


@F.pandas_udf(ArrayType(StringType()))
def masked_texts(formatted: pd.Series, loss: pd.Series) -> pd.Series:
    """The pieces of each text under its loss mask.

    Python finds a code point at once, while ``substring`` counts from the start of the text each time.
    """
    return pd.Series([[text[s["start"]:s["start"] + s["length"]] for s in spans] for text, spans in zip(formatted, loss)])


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, end to end, as it was before escaping."""
    return F.array_join(F.transform(masked_texts(formatted, loss), unescaped), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations (``conv_id``, ``turn``, ``role``, ``text``) and read them back.

    Returns digests and sizes of what the formatted text holds, to compare with its source.
    """
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = (format_conversations(messages)
            .select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                    read_loss(F.col("formatted"), F.col("loss")).alias("learned"), F.length("formatted").alias("chars")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.col("chars").cast("long").alias("formatted_chars"))
