"""Mixing sources to target weights along a low-discrepancy schedule."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewledger.llm.rows import WORD, count_passed, from_row, named, with_row, written
from brewledger.llm.totals import cell_offsets, cells_for, running_start

WEIGHTS = (5.0, 2.0, 1.0)
# The golden ratio's fractional part; products with slot numbers stay exact as decimals.
GOLDEN_STEP = Decimal("0.618033988749894848")


def share_targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Split share × the sum of sizes by weight, no part above most × its size.

    What a capped part cannot take goes to the others by weight, until none is above its cap.
    """
    left, targets = share * sum(sizes), [0.0] * len(sizes)
    open_parts = set(range(len(sizes)))
    while open_parts and left > 0:
        weight = sum(weights[i] for i in open_parts)
        full = [i for i in open_parts if left * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_parts:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            open_parts.remove(i)
        left = share * sum(sizes) - sum(targets)
    return targets


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    share: float = 1.5,
    most_repeats: int = 2,
    weights: tuple[float, ...] = WEIGHTS,
    block_words: int = 1024,
) -> DataFrame:
    """Plan a training mix: which words of each document it takes, and where in the stream.

    Sources in code point order (null last) weigh `weights`, repeating; share_targets
    turns that into words per source.  A source's documents, shuffled by a
    digest of id and text, form a line of words cut into blocks of
    `block_words`.  Slot i of the schedule belongs to the source where the
    fractional part of i × golden ratio falls in the cumulative weights; a source's
    k-th slot takes its k-th block, starting over after the last one.  The schedule
    runs until each source has reached its target, where its last block is cut.

    Returns the input rows with source_size, target, `size` (words), `pass_no`
    (0 for the first use of a document), `words` (taken in this pass, from
    the document's start) and `position` (slot of its first block).  Documents
    left out appear once with words 0 and no position.  Null texts have no
    words; repeated rows are mixed separately; equal input gives the same mix again.
    Input columns with these names are replaced.  The driver handles one row per source.
    """
    rows = with_row(docs, **_line_columns(id_column, text_column, source_column))
    lengths = written(rows.drop("row"), "mix-lengths")
    planned = _plan(rows, lengths, share, most_repeats, weights, block_words)
    return from_row(planned, "size", "source_size", "target", "pass_no", "words", "position")


def _line_columns(id_column: str, text_column: str, source_column: str) -> dict[str, Column]:
    """What decides a document's place in its source's line of words."""
    source = named(source_column).cast("string")
    return {
        "group": F.when(source.isNull(), "-").otherwise(F.concat(F.lit("+"), source)),
        "size": F.coalesce(F.regexp_count(named(text_column), F.lit(WORD)), F.lit(0)).cast("long"),
        "turn": F.xxhash64(named(id_column), named(text_column)),
    }


def _plan(
    rows: DataFrame,
    lengths: DataFrame,
    share: float = 1.5,
    most_repeats: int = 2,
    weights: tuple[float, ...] = WEIGHTS,
    block_words: int = 1024,
) -> DataFrame:
    """The use of each row of `rows` (group, size, turn and what else it carries); `lengths` has these three, written."""
    per_source = lengths.groupBy("group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    per_source.sort(key=lambda r: (r.group == "-", r.group))
    sizes = [r["size"] for r in per_source]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most_repeats)

    spark, plan, wanted = rows.sparkSession, [], []
    for r, s, t in zip(per_source, sizes, targets):
        blocks = -(-s // block_words)
        passes, rest = divmod(round(t), max(1, s))
        plan.append((r.group, s, t, blocks))
        wanted.append((r.group, passes * blocks - (-rest // block_words)))
    slots = written(schedule(spark, wanted), "mix-slots")
    reached = slots.groupBy("group").agg(F.count(F.lit(1)).alias("reached"))
    in_blocks = F.expr("reached div blocks") * F.col("source_size") + F.least(
        F.col("reached") % F.col("blocks") * block_words, F.col("source_size")
    )
    sources = F.broadcast(  # one row per source
        spark.createDataFrame(plan, "group string, source_size long, target double, blocks long")
        .join(reached, "group", "left")
        .withColumn("take", F.when(F.col("reached") > 0, F.least(in_blocks, F.rint("target").cast("long"))).otherwise(0))
        .drop("reached")
    )
    cells = cells_for(max((r.n for r in per_source), default=0))
    dealt = {"cell": F.pmod("turn", F.lit(cells))}
    offsets = cell_offsets(lengths.withColumns(dealt), ["group"], F.col("size"))
    lined_up = running_start(rows.withColumns(dealt), offsets, ["group"], ["turn"], F.col("size"), "start").join(
        sources, "group"
    )

    end = F.least(F.col("take") - F.col("pass_no") * F.col("source_size"), F.col("source_size"))
    used = lined_up.withColumn("pass_no", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))).withColumn(
        "words", F.greatest(F.lit(0), F.least(F.col("size"), end - F.col("start")))
    )
    used = used.where((F.col("words") > 0) | (F.col("pass_no") == 0)).withColumn(
        "turn_no",
        F.when(F.col("words") > 0, F.col("pass_no") * F.col("blocks") + F.floor(F.col("start") / block_words)),
    )
    return used.join(slots, ["group", "turn_no"], "left").withColumnRenamed("slot", "position")


def schedule(spark, slots_per_source: list[tuple[str, int]]) -> DataFrame:
    """Slots (group, turn_no, slot): golden-ratio points dealt to sources in proportion to their slots.

    A source's share of any stretch of the schedule stays within a few slots of its weight.
    Each source gets exactly its slots: points that fall to one already served stay unused, and
    as any 2n points lie at most 1/n apart, twice the slots are enough points for all.
    """
    wanted = [(g, n) for g, n in slots_per_source if n > 0]
    total = sum(n for _, n in wanted)
    turned = F.col("id").cast("decimal(19,0)") * F.lit(GOLDEN_STEP)
    point = (turned % F.lit(Decimal(1))).cast("double")
    reached, bounds = 0, []
    for _, n in wanted[:-1]:
        reached += n
        bounds.append(F.col("point") >= reached / total)
    names = F.array(*[F.lit(g) for g, _ in wanted]) if wanted else F.array(F.lit(""))
    points = spark.range(2 * total + 2 if total else 0).withColumn("point", point).select(
        "id", F.element_at(names, count_passed(bounds) + 1).alias("group"), F.floor(F.col("id") / 65536).alias("cell")
    )
    offsets = cell_offsets(points, ["group"], F.lit(1))
    ranked = running_start(points, offsets, ["group"], ["id"], F.lit(1), "turn_no")
    served = F.broadcast(spark.createDataFrame(slots_per_source, "group string, slots long"))  # one row per source
    return ranked.join(served, "group").where("turn_no < slots").select("group", "turn_no", F.col("id").alias("slot"))


def mixed_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    words_per_part: int = 4_000_000,
    **options,
) -> DataFrame:
    """The documents of the mix with the input's columns: repeated where the mix repeats them, absent where it takes none.

    The last document of a source's share is cut after the last word that fits.
    Rows come in the schedule's order, from partition to partition and within each, and are written so.
    The mix is planned on lengths and digests alone; each text joins its plan once, and
    moves once more, to its place in the order.
    """
    columns = _line_columns(id_column, text_column, source_column)
    rows = with_row(docs, **columns)
    lengths = written(rows.drop("row"), "mix-lengths")
    keys = ["turn"]
    if not lengths.groupBy("turn").count().where("count > 1").isEmpty():
        # Rows that repeat id and text need a number to tell them apart; ids that occur once never get here.
        again = F.row_number().over(Window.partitionBy("turn").orderBy("group", "size"))
        rows, lengths, keys = rows.withColumn("copy", again), written(lengths.withColumn("copy", again), "mix-copies"), ["turn", "copy"]
    plan = written(_plan(lengths, lengths, **options).where("words > 0").select(*keys, "words", "position", "start"), "mix-plan")
    last, words = plan.agg(F.max("position"), F.sum("words")).first()
    parts = (words or 0) // words_per_part + 1
    used = rows.select("row", "size", *keys).join(plan.hint("shuffle_hash"), keys)
    used = used.repartitionById(parts, F.floor(F.col("position") * parts / ((last or 0) + 1)).cast("int"))
    text = F.col("row").getField(text_column)
    runs = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = text.rlike(r"\A[\x20\x09-\x0D]").cast("int")
    cut = F.array_join(F.slice(runs, F.lit(1), (F.col("words") + leading).cast("int")), "")
    return (
        used.sortWithinPartitions("position", "start")
        .withColumn("row", F.col("row").withField(f"`{text_column}`", F.when(F.col("words") < F.col("size"), cut).otherwise(text)))
        .transform(from_row)
    )
