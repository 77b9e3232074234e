"""Chat formatting: conversations of typed parts become one training string with a loss mask.

A turn is a list of parts: text, or an attachment (image, audio, document).  Parts
are visited in order; text is escaped, and an attachment leaves a placeholder and an
entry in a list of attachments with its reference and the tokens it expands to.

    <|turn|>user<|text|>What is this?<|image|><|end|><|turn|>assistant<|text|>A cat.<|end|>

Control strings inside texts and roles, those of this template and of other common
ones, are escaped by a backslash behind their first character; one that has
backslashes there already gets one more, so :func:`unescape` restores every text.

Everything is a column expression; no rows leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that one attachment of each kind stands for, where the part does not say.
ATTACHMENT_TOKENS = {"image": 576, "audio": 750, "document": 1024}
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(\||/?s>|/?INST\]|/?SYS>>)"
PART = "struct<type:string,text:string,ref:string,tokens:int>"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def text_parts(text: Column) -> Column:
    """Plain text as a list with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("tokens")).cast(PART))


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         parts: str = "parts", trained: str = "assistant") -> DataFrame:
    """Format each conversation of ``turns`` (one row per turn; ``parts`` is an array of ``PART``).

    Returns one row per ``key``: ``formatted``, ``loss_mask`` (array of start and end,
    in code points, of every text of role ``trained``) and ``attachments`` (array of
    kind, ref, tokens and position, in the order of their placeholders).

    Turns go by number; null numbers come first, and turns with the same number go by
    role and then text, so repeated rows stay, side by side.  A null role or text is
    empty, a null or empty part list is a turn without content, and a part of an
    unknown type is an attachment of no tokens, named by its escaped type.  Rows with
    a null key form one conversation.  An empty table gives an empty result.
    """
    known = F.create_map(*[F.lit(x) for pair in ATTACHMENT_TOKENS.items() for x in pair])

    def visit(part: Column) -> Column:
        kind = F.coalesce(part["type"], F.lit("text"))
        is_text = kind == "text"
        mark = F.concat(F.lit("<|"), F.regexp_replace(kind, r"[^A-Za-z0-9_]", "_"), F.lit("|>"))
        body = F.when(is_text, F.concat(F.lit(TEXT), escape(F.coalesce(part["text"], F.lit(""))))).otherwise(mark)
        tokens = F.coalesce(part["tokens"], F.try_element_at(known, kind), F.lit(0))
        return F.struct(body.alias("body"), is_text.alias("is_text"), kind.alias("kind"), part["ref"].alias("ref"),
                        tokens.alias("tokens"), F.length(body).alias("size"))

    # a turn is a run of pieces: its head, one piece for each part, its end
    head = F.concat(F.lit(TURN), escape(F.coalesce(F.col(role), F.lit(""))))

    def fixed(text: Column) -> Column:
        return F.array(F.struct(text.alias("body"), F.lit(False).alias("is_text"), F.lit("").alias("kind"),
                                F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens"), F.length(text).alias("size")))

    pieces = F.concat(fixed(head), F.transform(F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>")), visit),
                      fixed(F.lit(END)))
    rows = turns.select(F.col(key).alias("key"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), pieces.alias("pieces")).alias("row"))
    whole = rows.groupBy("key").agg(F.array_sort(F.collect_list("row")).alias("rows")).select("key", F.flatten(F.transform(
        "rows", lambda r: F.transform(r["pieces"], lambda p: F.struct(
            p["body"].alias("body"), (p["is_text"] & (r["role"] == trained)).alias("learn"), p["kind"].alias("kind"),
            p["ref"].alias("ref"), p["tokens"].alias("tokens"), p["size"].alias("size"))))).alias("pieces"))

    def place(state: Column, piece: Column) -> Column:
        at = state["at"]
        span = F.struct((at + len(TEXT)).alias("start"), (at + piece["size"]).alias("end"))
        ref = F.struct(piece["kind"].alias("kind"), piece["ref"].alias("ref"), piece["tokens"].alias("tokens"), at.alias("position"))
        attached = (piece["kind"] != "") & (piece["kind"] != "text")
        return F.struct((at + piece["size"]).alias("at"),
                        F.when(piece["learn"], F.concat(state["mask"], F.array(span))).otherwise(state["mask"]).alias("mask"),
                        F.when(attached, F.concat(state["refs"], F.array(ref))).otherwise(state["refs"]).alias("refs"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"),
                     F.array().cast("array<struct<kind:string,ref:string,tokens:int,position:int>>").alias("refs"))
    return whole.select("key", F.array_join(F.transform("pieces", lambda p: p["body"]), "").alias("formatted"),
                        F.aggregate("pieces", start, place).alias("places")).select(
        F.col("key").alias(key), "formatted", F.col("places.mask").alias("loss_mask"), F.col("places.refs").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Read a formatted conversation back: array of (role, text), with attachments left out."""
    turns = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda t: t != "")

    def read(turn: Column) -> Column:
        pieces = F.split(F.substring(turn, len(TURN) + 1, 2 ** 31 - 1), r"(?=<\|[A-Za-z0-9_]+\|>)", -1)
        texts = F.filter(pieces, lambda p: p.startswith(TEXT))
        return F.struct(unescape(F.regexp_extract(turn, r"(?s)^<\|turn\|>(.*?)(<\|[A-Za-z0-9_]+\|>|$)", 1)).alias("role"),
                        F.array_join(F.transform(texts, lambda t: unescape(F.substring(t, len(TEXT) + 1, 2 ** 31 - 1))), "").alias("text"))

    return F.transform(turns, read)


def learned_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(mask, lambda m: unescape(
        F.substring(formatted, m["start"] + 1, m["end"] - m["start"]))), "")
