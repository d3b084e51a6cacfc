"""Chats without quotations: quoted passages linked to the messages they come from, and threads of replies."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ridelens.llm.groups import stored
from ridelens.session import new_run_dir

QUOTE_MARKS = r"^(?:> ?)+"
PARAGRAPH_END = r"\n\s*\n"
SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"
#: Turns are put in order within stretches of this many, so that no task orders a whole chat.
STRETCH = 4096


def _digest(text: Column) -> Column:
    """A hash of a passage that line breaks, case and punctuation don't change."""
    return F.sha2(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), 256)


def _has_words(text: Column) -> Column:
    return text.rlike(r"[\p{L}\p{N}]")


def link_quotations(messages: DataFrame, chat_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                    text_col: str = "text") -> DataFrame:
    """Find for every message the one it answers, and take out what it quotes.

    Lines that start with marks (``>``) are quoted, once for each mark. Consecutive
    lines of one level form a passage. A message's own words can be quoted as a
    whole or by paragraph, line or sentence. A passage is linked if it is such a
    part, or if all of its lines or all of its sentences are, of earlier messages
    of its chat. Line breaks, case and punctuation don't matter. A part that was
    said repeatedly comes from the first message that says it. Linked passages are
    removed; others stay, marks included, as nothing else holds their words.

    Returns ``chat``, ``turn``, ``role``, ``text`` and ``reply_to``: the latest turn
    that a passage of the outermost level comes from, or null. Null texts count as
    empty. Repeated rows give one message. Messages without a turn or a chat answer
    nothing and aren't answered. An empty table gives an empty result. Other columns
    are ignored.
    """
    said = messages.select(F.col(chat_col).alias("chat"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                           F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).distinct()
    said = said.withColumn("message", F.xxhash64("chat", "turn", "role", "text"))
    quoting = F.col("text").rlike("(?m)^>")

    lines = said.where(quoting).select("message", "chat", "turn", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    marks = F.regexp_extract("line", QUOTE_MARKS, 0)
    lines = lines.select("message", "chat", "turn", "at", "line", F.regexp_replace("line", QUOTE_MARKS, "").alias("words"),
                         F.length(F.regexp_replace(marks, " ", "")).alias("level"))
    by_line = Window.partitionBy("message").orderBy("at")
    lines = lines.withColumn("starts", F.coalesce(F.col("level") != F.lag("level").over(by_line), F.lit(True)))
    lines = lines.withColumn("passage", F.sum(F.col("starts").cast("int")).over(by_line))
    ordered = F.array_sort(F.collect_list(F.struct("at", "line", "words")))
    passages = lines.groupBy("message", "chat", "turn", "passage", "level").agg(ordered.alias("lines")).select(
        "message", "chat", "turn", "passage", "level", F.array_join(F.col("lines.line"), "\n").alias("raw"),
        F.array_join(F.col("lines.words"), "\n").alias("words"))

    own = said.where(~quoting).select("chat", "turn", F.col("text").alias("words")).union(
        passages.where("level = 0").groupBy("message", "chat", "turn").agg(
            F.array_sort(F.collect_list(F.struct("passage", "words"))).alias("p"))
        .select("chat", "turn", F.array_join("p.words", "\n\n")))
    by_lines, by_sentences = F.split("words", "\n"), F.split("words", SENTENCE_END)
    units = F.array_distinct(F.concat(F.array("words"), F.split("words", PARAGRAPH_END), by_lines, by_sentences))
    originals = (own.where("turn is not null").select("chat", "turn", F.explode(units).alias("unit"))
                 .where(_has_words(F.col("unit")))
                 .groupBy("chat", _digest(F.col("unit")).alias("digest")).agg(F.min("turn").alias("source")))

    # A passage is looked up as a whole, by lines and by sentences; the coarsest way that finds all its parts counts.
    parts = passages.where("level > 0").select("message", "chat", "turn", "passage", F.posexplode(
        F.array(F.array("words"), by_lines, by_sentences)).alias("way", "parts"))
    parts = parts.select("message", "chat", "turn", "passage", "way", F.explode("parts").alias("part")).where(
        _has_words(F.col("part"))).withColumn("digest", _digest(F.col("part")))
    earlier = F.col("source") < F.col("turn")
    sources = (parts.join(originals, ["chat", "digest"], "left").groupBy("message", "passage", "way")
               .agg(F.bool_and(F.coalesce(earlier, F.lit(False))).alias("found"), F.max("source").alias("source"))
               .where("found").groupBy("message", "passage").agg(F.min_by("source", "way").alias("source")))
    rest = passages.join(sources, ["message", "passage"], "left").groupBy("message").agg(
        F.array_sort(F.collect_list(F.when(F.col("source").isNull(), F.struct("passage", "raw")))).alias("kept"),
        F.max(F.when(F.col("level") == 1, F.col("source"))).alias("reply_to"))
    answers = said.where(quoting).drop("text").join(rest, "message").select(
        "chat", "turn", "role", F.trim(F.array_join("kept.raw", "\n"), F.lit(" \n")).alias("text"), "reply_to")
    return said.where(~quoting).select("chat", "turn", "role", "text", F.lit(None).cast(
        said.schema["turn"].dataType).alias("reply_to")).union(answers)


def _next_in_thread(turns: DataFrame) -> DataFrame:
    """For each turn that continues a thread, the turn ``up`` right before it there."""
    turns = turns.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    ends = turns.groupBy("chat", "stretch").agg(F.max("turn").alias("end")).select("chat", "stretch", F.lag("end").over(
        Window.partitionBy("chat").orderBy("stretch")).alias("before"))
    within = F.lag("turn").over(Window.partitionBy("chat", "stretch").orderBy("turn"))
    placed = turns.withColumn("within", within).join(ends, ["chat", "stretch"]).select(
        "chat", "turn", F.col("reply_to").isNull().alias("implied"), F.coalesce("reply_to", "within", "before").alias("up"))
    return placed.where("up is not null").groupBy("chat", "up").agg(
        F.min(F.struct("implied", "turn"))["turn"].alias("turn"))


def threads(linked: DataFrame) -> DataFrame:
    """The thread of every turn of ``linked``, the result of :func:`link_quotations`, and its place there.

    A message follows the one it quotes, or the one before it if it quotes none. The
    first to quote a message continues its thread, or the next message if none quotes
    it; each further one starts a thread. So each thread is one line of replies.

    Returns ``chat``, ``turn``, ``thread`` (the turn it starts with) and ``place``,
    counted from 0. Messages that share a turn share its place; those without a turn
    or a chat are left out. Each step doubles the distance that turns look back, so
    a thread of a million messages takes twenty steps, and no task holds a chat.
    """
    folder = new_run_dir(linked.sparkSession, "threads")
    turns = linked.where("chat is not null and turn is not null").groupBy("chat", "turn").agg(
        F.max("reply_to").alias("reply_to"))
    back = stored(turns.join(_next_in_thread(turns), ["chat", "turn"], "left").select(
        "chat", "turn", F.coalesce("up", "turn").alias("thread"), F.col("up").isNotNull().cast("long").alias("place")),
        folder, "step-0")
    step = 0
    while True:
        seen, step = Observation(), step + 1
        ahead = back.select("chat", F.col("turn").alias("thread"), F.col("thread").alias("start"), F.col("place").alias("more"))
        back = stored(back.join(ahead, ["chat", "thread"]).observe(seen, F.count_if(F.col("more") > 0).alias("moved")).select(
            "chat", "turn", F.col("start").alias("thread"), (F.col("place") + F.col("more")).alias("place")),
            folder, f"step-{step}")
        if not seen.get["moved"]:
            return back


def reply_ordered_chats(messages: DataFrame, **columns: str) -> DataFrame:
    """All messages without quotations, each with its thread of the chat and its place there.

    Takes what :func:`link_quotations` takes. Returns ``conv_id``, ``thread``,
    ``place``, ``turn``, ``reply_to``, ``role`` and ``text``. Sorted by the first
    three, threads that ran side by side come one after the other, each reply after
    what it answers; :func:`threads` says how they are told apart. Messages without
    a turn or a chat have neither thread nor place.
    """
    folder = new_run_dir(messages.sparkSession, "chats")
    linked = stored(link_quotations(messages, **columns), folder, "linked")
    return linked.join(threads(linked), ["chat", "turn"], "left").select(
        F.col("chat").alias("conv_id"), "thread", "place", "turn", "reply_to", "role", "text")
