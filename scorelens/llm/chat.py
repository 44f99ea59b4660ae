"""Chat conversations as training text, from typed content parts, and back.

Every turn is a list of parts: text, or a reference to an image, an audio clip
or a document. Formatting visits the parts in order. Text is escaped, and each
attachment becomes a numbered placeholder with its expanded token count, while
its reference goes to a list beside the text. Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The marks of the template. "<|" starts every mark, so a "<" of a text that a bar could follow gets a backslash behind it.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ATTACHMENTS = ("image", "audio", "document")
PART = "struct<kind:string,text:string,reference:string,tokens:bigint>"
_SPANS = "array<struct<start:int,length:int>>"


def escaped(text: Column) -> Column:
    """Put a backslash after every "<" that a bar, a backslash or the end of the text follows.

    No mark can appear then, not even where texts are joined, and every text can be told from another.
    """
    return F.regexp_replace(text, r"<(?=[\\|]|\z)", r"<\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\", "<")


def text_part(text: Column) -> Column:
    """A turn's content when it is plain text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(0).cast("long").alias("tokens")))


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts",
                 trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: the formatted text, its loss mask, its attachments and their token count.

    ``parts`` is an array of PART. Turns are ordered by ``turn``, nulls first,
    then by role and content, so repeated rows stay and their order is defined. A
    null role is an empty one; a null conversation id is a conversation of its
    own. A part of an unknown kind is formatted as text. A placeholder reads
    <|image:2:576|>: kind, position among the conversation's attachments, tokens.
    ``loss`` lists the parts of the text that training learns from, the contents of
    ``trained_role``'s turns, as (start, length) in code points from 0.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(F.col(parts), F.array()).cast(f"array<{PART}>").alias("parts")).alias("row"))
    ordered = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    attached = F.filter(F.flatten(F.col("rows.parts")), lambda p: p["kind"].isin(*ATTACHMENTS))
    # How many attachments come before each turn numbers the placeholders across turns.
    counts = F.transform("rows", lambda r: F.size(F.filter(r["parts"], lambda p: p["kind"].isin(*ATTACHMENTS))))

    def visit(parts: Column, before: Column) -> Column:
        def one(part: Column, i: Column) -> Column:
            earlier = F.size(F.filter(F.slice(parts, F.lit(1), i), lambda p: p["kind"].isin(*ATTACHMENTS)))
            mark = F.concat(F.lit("<|"), part["kind"], F.lit(":"), (before + earlier).cast("string"), F.lit(":"), F.coalesce(part["tokens"], F.lit(0)).cast("string"), F.lit("|>"))
            return F.when(part["kind"].isin(*ATTACHMENTS), mark).otherwise(escaped(F.coalesce(part["text"], F.lit(""))))
        return F.array_join(F.transform(parts, one), "")

    def whole(row: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(F.col("counts"), F.lit(1), i), F.lit(0), lambda a, b: a + b)
        return F.struct(F.concat(F.lit(START), escaped(row["role"]), F.lit(MIDDLE)).alias("head"), visit(row["parts"], before).alias("body"), (row["role"] == trained_role).alias("trained"))

    def add_span(done: Column, turn_: Column) -> Column:
        start, length = done["at"] + F.char_length(turn_["head"]), F.char_length(turn_["body"])
        span = F.when(turn_["trained"], F.array(F.struct(start.alias("start"), length.alias("length")))).otherwise(F.array().cast(_SPANS))
        return F.struct((start + length + len(END)).alias("at"), F.concat(done["spans"], span).cast(_SPANS).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    formatted = ordered.withColumns({"counts": counts, "attachments": attached}).withColumn("turns", F.transform("rows", whole))
    return formatted.select(
        F.col("conversation").alias(conversation), F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", none, add_span, lambda done: done["spans"]).alias("loss"),
        F.transform("attachments", lambda p: F.struct(p["kind"].alias("kind"), p["reference"].alias("reference"), p["tokens"].alias("tokens"))).alias("attachments"),
        F.coalesce(F.aggregate("attachments", F.lit(0).cast("long"), lambda a, p: a + F.coalesce(p["tokens"], F.lit(0))), F.lit(0)).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), unescaped; placeholders stay in the text."""
    pieces = F.split(formatted, r"<\|im_end\|>", -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, len(START) + 1, 1 << 30), MIDDLE, 1)).alias("role"),
        unescaped(F.split(p, r"<\|im_sep\|>", 2)[1]).alias("text")))


def turn_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and report their turns and what the loss covers.

    Digests are SHA-256 of the UTF-8 text without escapes; lengths count code
    points, those of the formatted text with its marks.
    """
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substring("formatted", s["start"] + 1, s["length"]))), "")
    turns = formatted.select(conversation, learned.alias("trained"), F.char_length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and report each one from the formatted text."""
    return turn_digests(format_turns(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))

