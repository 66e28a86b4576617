"""Reply trees to training conversations, with DataFrame functions only.

Messages name the message they answer. The best root-to-leaf branches of each tree become one formatted
text each, with the spans a model should learn from. Ancestors are found by doubling: after n self-joins
each message knows its ancestor 2^n steps up, so a thread of a thousand turns takes ten joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates treat as control marks, after their first character.
_MARKS = r"(\|\w+\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Break every control string in ``text`` by a backslash after its first character.

    One that already holds backslashes there gets one more, so ``unescape`` always restores the text.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARKS, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARKS, "$1$2$3")


def linked_turns(turns: DataFrame) -> DataFrame:
    """Conversations by turn (``conv_id, turn, role, text``) as trees of a single branch.

    Rows that repeat a turn all stay, ordered by role and text. Rows without a ``conv_id`` form one conversation of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("id"), "role", "text")
            .withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)).withColumn("score", F.lit(0.0)))


def format_branches(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """Format the best branches of each reply tree.

    Reads ``tree``, ``id``, ``parent`` (long), ``role``, ``text`` and ``score`` and ignores other columns.
    A null parent, or one that isn't in the tree, makes a root; null roles and texts are empty, null
    scores 0. Of rows that repeat an id the first by parent, role and text counts. Messages whose replies
    form a circle have no root and so no branch. A null ``tree`` is a tree like any other. Branches rank by mean score, then length, then the
    smaller leaf id.

    Returns ``tree``, ``branch`` (from 1), ``leaf``, ``score``, ``n_turns``, ``formatted`` and
    ``loss_spans``, an array of ``turn`` (from 0), ``start`` (code points after the turn's start mark)
    and ``length`` for each text of ``learned_role``.
    """
    whole = (messages.groupBy("tree", "id").agg(F.min(F.struct(
        "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"))).alias("m"))
        .where("id is not null").select(F.struct("tree").alias("tree"), "id", "m.*").checkpoint())  # joins match nulls within a struct
    steps, ends = _ancestors(whole)
    leaves = ends.join(whole.select("tree", F.col("parent").alias("id")), ["tree", "id"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("mean"), F.desc("depth"), "id")
    path = (leaves.withColumn("mean", F.col("total") / F.col("depth")).withColumn("branch", F.row_number().over(best))
            .where(F.col("branch") <= branches)
            .select("tree", "branch", F.col("id").alias("leaf"), "mean", "depth", "id", F.lit(0).alias("up")))
    for distance, step in reversed(steps):
        both = F.array(F.struct("id", "up"), F.struct(F.col("ancestor").alias("id"), (F.col("up") + distance).alias("up")))
        path = (path.join(step, ["tree", "id"], "left").withColumn("both", F.filter(both, lambda x: x.id.isNotNull()))
                .select("tree", "branch", "leaf", "mean", "depth", F.inline("both")))
    turns = path.join(whole.select("tree", "id", "role", "text"), ["tree", "id"])
    role, body = F.url_encode("role"), escape(F.col("text"))
    turn = F.struct((F.col("depth") - F.col("up") - 1).cast("int").alias("turn"),
                    F.concat(F.lit(START), role, F.lit("\n"), body, F.lit(END)).alias("line"),
                    (F.length(role) + 1).alias("start"), F.length(body).alias("length"),
                    (F.col("role") == learned_role).alias("learned"))
    return (turns.groupBy("tree", "branch", "leaf", F.col("mean").alias("score"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("tree.tree", "branch", "leaf", "score", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join("turns.line", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda t: t.learned),
                                lambda t: F.struct(t.turn.alias("turn"), t.start.alias("start"), t.length.alias("length")))
                    .alias("loss_spans")))


def _ancestors(whole: DataFrame) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """Ancestors at each power of two, and each message's depth and total score from its root."""
    known = whole.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    reach = (whole.join(known, ["tree", "parent"], "left")
             .select("tree", "id", F.when(F.col("known"), F.col("parent")).alias("ancestor"),
                     F.lit(1).alias("depth"), F.col("score").alias("total")).checkpoint())
    steps, distance = [], 1
    open_rows, most = reach.agg(F.count("ancestor"), F.count("*")).first()
    while open_rows and distance <= most:
        steps.append((distance, reach.where("ancestor is not null").select("tree", "id", "ancestor")))
        above = reach.select("tree", F.col("id").alias("ancestor"), F.col("ancestor").alias("next"),
                             F.col("depth").alias("more"), F.col("total").alias("added"))
        further = (reach.where("ancestor is not null").join(above, ["tree", "ancestor"])
                   .select("tree", "id", F.col("next").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"),
                           (F.col("total") + F.col("added")).alias("total")))
        reach = reach.where("ancestor is null").unionByName(further).checkpoint()
        distance *= 2
        open_rows = reach.agg(F.count("ancestor")).first()[0]
    return steps, reach.where("ancestor is null")


def _parts(formatted: Column) -> Column:
    return F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    return F.transform(_parts(formatted), lambda part: F.struct(
        F.url_decode(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(F.regexp_extract(part, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text")))


def read_learned(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    parts = F.array(_parts(formatted))
    return F.element_at(F.transform(parts, lambda part: F.transform(spans, lambda s: unescape(
        part[s.turn].substr(s.start + 1, s.length)))), 1)


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation says, read back from its text."""
    lines = F.transform(F.col("turns"), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return (formatted.select(F.col("tree").alias("conv_id"), "n_turns", "formatted",
                             read_turns(F.col("formatted")).alias("turns"),
                             F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
