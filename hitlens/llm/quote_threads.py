"""Conversations rebuilt from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, one more for each level.  Each level's
passage is normalised and hashed, and found again among the messages' own text.  Linked
replies form conversations in reply order, from which the quotes are left out.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small, spread_join
from ..session import Workspace

MARKS = r"^[ \t]*(?:>[ \t]?)+"
BLANK = hashlib.sha256(b"").digest()  # of a passage without words


def lines_of(text: Column) -> Column:
    """Array of (level, line): quote level and the line without its marks."""
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.regexp_replace(line, MARKS, "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), parsed)


def passage(lines: Column, level: int | Column) -> Column:
    """The text at one quote level, its line breaks kept."""
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"]), "\n")


def quotes(lines: Column) -> Column:
    """Array of (level, text) of all quoted passages, the nearest level first."""
    levels = F.array_sort(F.array_distinct(F.filter(lines["level"], lambda n: n > 0)))
    return F.transform(levels, lambda n: F.struct(n.alias("level"), passage(lines, n).alias("text")))


def fold(text: Column) -> Column:
    """Case, white space and the place of line breaks don't matter for a match."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _long_lines(text: Column, least: int) -> Column:
    """Digests of the different lines that have ``least`` characters or more."""
    folded = F.filter(F.transform(F.split(text, "\n"), fold), lambda x: F.length(x) >= least)
    return F.transform(F.array_distinct(folded), _digest)


def _whole_answers(work: Workspace, parsed: DataFrame, sent: DataFrame) -> DataFrame:
    """id, level and found: the nearest quote that is all an earlier message says."""
    def quoted(level: int | Column) -> Column:
        return F.coalesce(F.get(F.filter("_marks", lambda x: x["level"] == level), F.lit(0))["mark"], F.lit(BLANK))

    def keys(mark: Column, below: Column) -> list[Column]:
        """A passage with the one it quotes, and alone."""
        return [F.when(mark != F.lit(BLANK), key) for key in (_digest(F.concat(mark, below)), mark)]

    def asked(quote: Column) -> Column:
        return F.array(*[F.struct(quote["level"].alias("level"), F.lit(rank).alias("rank"), key.alias("key"))
                         for rank, key in enumerate(keys(quote["mark"], quoted(quote["level"] + 1)))])

    found = work.keep(parsed.select("place", F.explode(F.array(*keys(F.col("_own"), quoted(1)))).alias("key"))
                      .where("key is not null").groupBy("key").agg(F.min("place").alias("found")))
    asks = work.keep(parsed.select("place.id", F.explode(F.flatten(F.transform("_marks", asked))).alias("ask"))
                     .select("id", "ask.*").where("key is not null"))
    return work.keep(spread_join(asks, found, "key", asks.count()).join(sent, "id").where("found < place")
                     .groupBy("id").agg(F.min(F.struct("level", "rank", "found")).alias("answer"))
                     .select("id", "answer.level", "answer.found"))


def _trimmed_answers(work: Workspace, parsed: DataFrame, sent: DataFrame, whole: DataFrame, text_col: str,
                     least: int) -> DataFrame:
    """id, level and found by single lines, for quotes nearer than those in ``whole``.

    Of the earlier messages the one with the rarest quoted line is taken; among several, one
    that has the next rarest too, and so on.  A passage is looked up once, however many
    replies quote it, and only among the messages with its rarest line.
    """
    nearest = F.array_min(F.filter("_marks", lambda x: x["mark"] != F.lit(BLANK))["level"])
    unknown = (parsed.select("place.id", nearest.alias("nearest")).where("nearest is not null")
               .join(whole.select("id", F.col("level").alias("_known")), "id", "left")
               .where("_known is null or nearest < _known").select("id", "_known").distinct())
    asks = work.keep(parsed.select("place.id", text_col).join(unknown, "id")
                     .select("id", "_known", F.explode(quotes(lines_of(F.col(text_col)))).alias("quote"))
                     .where("_known is null or quote.level < _known")
                     .select("id", "quote.level", F.explode(_long_lines(F.col("quote.text"), least)).alias("line")))
    wanted = work.keep(asks.select("line").distinct())
    if wanted.isEmpty():
        return whole.limit(0)
    held = work.keep(parsed.select("place", F.explode(_long_lines(F.col("body"), least)).alias("line"))
                     .join(broadcast_if_small(wanted), "line", "left_semi"))
    lines = held.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    quoted = work.keep(spread_join(asks, lines, "line", asks.count()).join(sent, "id").where("first < place")
                       .groupBy("id", "place", "level").agg(F.sort_array(F.collect_set(F.struct("n", "line")))["line"].alias("passage")))

    rarest = quoted.select("passage").distinct().groupBy(F.col("passage")[0].alias("line")).agg(F.collect_list("passage").alias("passages"))
    pairs = (spread_join(held, rarest, "line", held.count()).select("place", F.explode("passages").alias("passage"))
             .select("place", "passage", F.posexplode("passage").alias("at", "line")))
    matches = (pairs.join(held, ["place", "line"], "left_semi").groupBy("passage", "place")
               .agg(F.sort_array(F.collect_set("at")).alias("at")).groupBy("passage", "at").agg(F.min("place").alias("found")))
    # The end mark puts a message that has more of the lines first.
    ranked = F.struct(F.concat("at", F.array(F.size("passage"))).alias("at"), "found")
    options = work.keep(matches.groupBy("passage").agg(F.collect_list(ranked).alias("options")))
    earlier = F.filter("options", lambda x: x["found"] < F.col("place"))
    return spread_join(quoted, options, "passage", quoted.count()).select("id", "level", F.array_min(earlier)["found"].alias("found"))


def _links(work: Workspace, parsed: DataFrame, text_col: str, least: int) -> DataFrame:
    """One row per message id: id, and reply_to, the message it answers."""
    sent = work.keep(parsed.groupBy("place.id").agg(F.min("place").alias("place")))
    whole = _whole_answers(work, parsed, sent)
    answers = whole.unionByName(_trimmed_answers(work, parsed, sent, whole, text_col, least))
    nearest = answers.groupBy("id").agg(F.min_by("found", "level")["id"].alias("reply_to"))
    return sent.select("id").join(nearest, "id", "left")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                  order_col: str = "sent", least: int = 20) -> DataFrame:
    """``messages`` as conversations: conversation_id (the id of the first message), turn (the
    number of replies that lead to a message), reply_to (the message answered, null if none
    is found) and body (the text without quotes), beside the given columns.

    A quote matches, in this order: a message with the same own text that itself quotes the
    same passage one level down; one with the same own text; for a trimmed quote, the one with
    the rarest of its lines of ``least`` characters or more, then with the next rarest, and so on.
    Where none matches, the next level of the quotes is tried, so a reply to a lost message joins
    what that one answered.  Among equal matches the earliest by ``order_col`` (null first), then
    id, is taken, and only one before the reply.

    Sorted by conversation_id, turn and ``order_col`` the rows read in reply order.  Null and
    empty texts link with nothing.  Rows that share an id count as one message; those without
    an id stay, with no conversation.  Columns already named like the new ones are replaced.
    Each round doubles the distance looked back, so a thread of a million replies takes twenty.
    """
    work = Workspace(messages.sparkSession, "quotes")
    parsed = (messages.drop("conversation_id", "turn", "reply_to", "body").withColumn("_lines", lines_of(F.col(text_col)))
              .withColumns({"body": passage(F.col("_lines"), 0), "_quotes": quotes(F.col("_lines"))}))
    mark = F.transform("_quotes", lambda x: F.struct(x["level"].alias("level"), _digest(fold(x["text"])).alias("mark")))
    parsed = work.keep(parsed.withColumns({"_marks": mark, "_own": _digest(fold(F.col("body")))}).drop("_lines", "_quotes"))
    known = parsed.where(F.col(id_col).isNotNull())
    place = F.struct(F.col(order_col).alias("sent"), F.col(id_col).alias("id")).alias("place")
    back = work.keep(_links(work, known.select(place, text_col, "body", "_marks", "_own"), text_col, least).select(
        "id", "reply_to", F.coalesce("reply_to", "id").alias("to"), F.col("reply_to").isNotNull().cast("long").alias("steps"),
        F.col("reply_to").isNull().alias("done")))
    while open_ends := back.where("not done").count():
        above = back.where("steps > 0").select(F.col("id").alias("to"), F.col("to").alias("_to"), F.col("steps").alias("_steps"))
        moved = spread_join(back.where("not done"), above, "to", open_ends, "left").select(
            "id", "reply_to", F.coalesce("_to", "to").alias("to"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.col("_to").isNull().alias("done"))
        back = work.keep(back.where("done").unionByName(moved))
    places = back.select(F.col("id").alias(id_col), F.col("to").alias("conversation_id"), F.col("steps").alias("turn"), "reply_to")
    return (known.join(places, id_col).unionByName(parsed.where(F.col(id_col).isNull()), allowMissingColumns=True)
            .drop("_marks", "_own"))
