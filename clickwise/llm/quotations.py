"""Rebuild conversations from messages that quote each other.

Quoted lines start with one `>` for each level. They are normalised, hashed and looked up among the
lines that messages of the same conversation wrote themselves. What a reply quotes directly is first
looked up as one passage, whose latest earlier writer is its parent. Only where nobody wrote the passage
as a whole are its lines looked up one by one, and whoever wrote most of them is the parent. Following
the parents gives each message its place in its thread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import new_work_dir

_MARKS = r"^(?:[ \\t]*>)*"


def parse_lines(messages: DataFrame) -> DataFrame:
    """The lines of each message with a word, as hashes: those it wrote itself (own) and quotes at level one (quoted).

    Case, white space and quote marks do not count in the hash.
    """
    level = f"length(regexp_replace(regexp_extract(line, '{_MARKS}', 0), '[^>]', ''))"
    words = f"lower(trim(regexp_replace(regexp_replace(line, '{_MARKS}', ''), '[ \\\\t-\\\\r]+', ' ')))"
    lines = messages.selectExpr("conv_id", "turn", rf"filter(transform(split(text, '\n'), line -> struct({level} as level, {words} as words)), line -> line.words <> '') as lines")
    hashes = lambda level: f"transform(filter(lines, line -> line.level = {level}), line -> xxhash64(line.words))"
    return lines.selectExpr("conv_id", "turn", f"{hashes(0)} as own", f"{hashes(1)} as quoted")


def find_parents(lines: DataFrame, folder: str) -> DataFrame:
    """conv_id, turn and parent_turn of each message that quotes an earlier one, from the result of `parse_lines`."""
    quotes = lines.filter("size(quoted) > 0").select("conv_id", "turn", "quoted", F.xxhash64("quoted").alias("passage"))
    lengths = quotes.groupBy("conv_id").agg(F.collect_set(F.size("quoted")).alias("lengths"))
    # Every passage that a message wrote, of the lengths that its conversation quotes.
    passages = "transform(filter(lengths, n -> n <= size(own)), n -> transform(sequence(1, size(own) - n + 1), at -> xxhash64(slice(own, at, n))))"
    written = lines.join(lengths, "conv_id").select("conv_id", "turn", F.explode(F.array_distinct(F.flatten(F.expr(passages)))).alias("passage"), F.col("turn").alias("wrote"))
    # Within a turn nulls come first, so no message is found as the writer of its own quotation.
    before = Window.partitionBy("conv_id", "passage").orderBy("turn", "wrote").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = quotes.unionByName(written, allowMissingColumns=True).withColumn("parent_turn", F.last("wrote", ignorenulls=True).over(before))
    latest.filter("quoted is not null").select("conv_id", "turn", "quoted", "parent_turn").write.parquet(f"{folder}/passages")
    found = lines.sparkSession.read.parquet(f"{folder}/passages")
    # A single line without a writer has none here either.
    rest = found.filter("parent_turn is null and size(quoted) > 1").select("conv_id", "turn", F.explode("quoted").alias("line"))
    writers = lines.select("conv_id", F.col("turn").alias("parent_turn"), F.explode("own").alias("line")).distinct()
    votes = rest.join(writers, ["conv_id", "line"]).filter("parent_turn < turn").groupBy("conv_id", "turn", "parent_turn").agg(F.count("*").alias("n"))
    whole = found.filter("parent_turn is not null").select("conv_id", "turn", "parent_turn", F.size("quoted").cast("long").alias("n"))
    return whole.union(votes).groupBy("conv_id", "turn").agg(F.max(F.struct("n", "parent_turn")).getField("parent_turn").alias("parent_turn"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Find each message's parent and order conversations by reply, without quotes.

    Returns conv_id, turn, role, text (the message's own lines), parent_turn (the latest earlier message
    of the conversation that wrote all lines it quotes at level one in a row, or else most of them; ties
    go to the later one; null if none did), root_turn and depth (replies between it and the root).
    Ordering a conversation by root_turn, depth and turn reads each thread from its start. A null text
    stays null; messages without a turn have no links; repeated rows each stay; other columns are ignored.
    """
    spark, folder = messages.sparkSession, new_work_dir(messages.sparkSession, "quotations")
    messages = messages.select("conv_id", "turn", "role", "text")
    parse_lines(messages.filter("turn is not null")).write.parquet(f"{folder}/lines")
    parents = find_parents(spark.read.parquet(f"{folder}/lines"), folder)
    known = messages.filter("turn is not null").select("conv_id", "turn").distinct()
    places = known.join(parents, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "parent_turn", F.coalesce("parent_turn", "turn").alias("root_turn"), F.expr("int(parent_turn is not null)").alias("depth"), F.col("parent_turn").isNotNull().alias("open")
    )
    places.write.parquet(f"{folder}/step=0")
    steps = [f"{folder}/step=0"]
    while True:
        # Only messages whose root is still open move on; the others stay in the step that settled them.
        settled, moving = spark.read.parquet(*steps).filter("not open"), spark.read.parquet(steps[-1]).filter("open")
        if moving.isEmpty():
            break
        above = settled.union(moving).select("conv_id", F.col("turn").alias("root_turn"), F.col("root_turn").alias("further"), F.col("depth").alias("more"), F.col("open").alias("still"))
        steps.append(f"{folder}/step={len(steps)}")
        moving.drop("open").join(above, ["conv_id", "root_turn"]).select(
            "conv_id", "turn", "parent_turn", F.col("further").alias("root_turn"), (F.col("depth") + F.col("more")).alias("depth"), F.col("still").alias("open")
        ).write.parquet(steps[-1])
    own = F.expr(r"array_join(filter(split(text, '\n'), line -> not line rlike '^[ \\t]*>'), '\n')")
    return messages.withColumn("text", own).join(settled.drop("open"), ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "text", "parent_turn", "root_turn", "depth"
    )
