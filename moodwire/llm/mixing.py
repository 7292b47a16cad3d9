"""Mixing sources to target weights along a curriculum, with built-in Spark
functions only.

Each source gets a share of the training words. Its demand varies over the
training run by a schedule of phases, which are balanced against each other so
that all hold as many words. The schedule's integral, read backwards, turns "so
many words of this source have been used" into a position in the run; documents
sorted by position follow all schedules at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import lcm

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodwire.llm.shared import ROW_KEY, stored
from moodwire.sources.tables import read_table

#: Demand of a source in each quarter of training, against that of the others, for the first, second and
#: third weight of the cycle: heavy sources come in late, light ones early, the middle ones in between.
PHASES = ((0.5, 0.75, 1.25, 1.5), (1.0, 1.0, 1.0, 1.0), (1.5, 1.25, 0.75, 0.5))

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source whose running totals one task computes, on average.
RUN_LENGTH = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Adds weight_class and target to (source, source_size), a row per source.

    Sources in code-point order, null last, take the weights in turn and share
    `share` times all words by weight. No target exceeds `repeats` times its
    source; the excess goes to the others by weight. In order of size per
    weight, the sources that are cut come first, so running totals find them."""
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    classed = sizes.withColumn("weight_class", F.pmod(rank, F.lit(len(weights))))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("weight_class") + 1)
    cap = F.col("source_size") * repeats
    whole = Window.partitionBy()
    upto = Window.orderBy(F.col("source_size") / F.col("weight"), "weight_class", "source").rowsBetween(Window.unboundedPreceding, -1)
    levels = classed.withColumn("weight", weight).withColumns({
        "total": F.sum("source_size").over(whole) * share,
        "level": (F.sum("source_size").over(whole) * share - F.coalesce(F.sum(cap).over(upto), F.lit(0.0)))
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0)))})
    # The level is right at the first source that it does not fill; later levels are no higher.
    filled = F.when(cap >= F.col("level") * F.col("weight"), F.col("level"))
    level = F.max(filled).over(whole)
    return levels.withColumn("target", F.least(cap, F.coalesce(level * F.col("weight"), cap))).select(
        "source", "source_size", "weight_class", "target")


def even_phases(phases: Sequence[Sequence[float]], words: Sequence[float]) -> list[list[float]]:
    """The schedules of weight classes that take `words` words each, changed so
    that every phase is an equal part of the training words.

    A phase's demand is scaled by one factor for all classes, so their proportions
    to each other change over time as the schedules say, and each class keeps its
    words (iterative proportional fitting). Demands of zero stay zero, even if phases
    then can't be equal."""
    steps = lcm(*map(len, phases))
    rates = [[float(r) for r in row for _ in range(steps // len(row))] for row in phases]
    for _ in range(100):
        rates = [[r / sum(row) for r in row] for row in rates]
        filled = [sum(w * r for w, r in zip(words, column)) or 1.0 for column in zip(*rates)]
        rates = [[r / f for r, f in zip(row, filled)] for row in rates]
    return rates


def _position(used: Column, phases: Sequence[Sequence[float]]) -> Column:
    """Where in training (0 to 1) the fraction `used` of a source's demand is
    reached: its schedule's integral, inverted phase by phase."""
    by_class = None
    for k, rates in enumerate(phases):
        ends = [0.0, *(x / sum(rates) for x in accumulate(rates))]
        found = F.lit(1.0)
        for i in reversed(range(len(rates))):
            if ends[i + 1] > ends[i]:
                inside = (i + (used - ends[i]) / (ends[i + 1] - ends[i])) / len(rates)
                found = F.when(used < ends[i + 1], inside).otherwise(found)
        by_class = F.when(F.col("weight_class") == k, found) if by_class is None else by_class.when(F.col("weight_class") == k, found)
    return by_class


def word_count(text: Column) -> Column:
    """The number of words in a text. One letter stands for each word, so
    long texts need no list of their words in memory."""
    return F.length(F.translate(F.regexp_replace(text, WORD, "x"), " \t\n\v\f\r", ""))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
        phases: Sequence[Sequence[float]] = PHASES) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, positions, places.

    A document is taken whole: as often as its source's target holds the
    source, plus once more for a part of the documents that a hash of their id
    picks. `positions` has the position in training (0 to 1) of each time, `places` its
    place (from 0) in the one sequence that all sources make in that order. The row
    that brings its source closest to the target is switched at the end. A
    null text has size 0. Repeated rows are documents of their own. If `docs` has
    row keys, the result has them, too."""
    key = [ROW_KEY] if ROW_KEY in docs.columns else []
    sized = stored(docs.select("doc_id", F.col("source").cast("string"),
                               F.coalesce(word_count(F.col("text").cast("string")), F.lit(0)).cast("long").alias("size"),
                               (F.col(ROW_KEY) if key else F.monotonically_increasing_id()).alias("_row")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(totals.drop("n"), weights, share, repeats)
    # Decimal sums don't depend on the order of rows.
    classes = dict(targets.groupBy("weight_class").agg(F.sum(F.col("target").cast("decimal(28,3)"))).collect())
    phases = even_phases(phases, [float(classes.get(k, 0)) for k in range(len(phases))])
    runs = totals.select(F.col("source").alias("_s"), F.ceil(F.col("n") / RUN_LENGTH).alias("runs"))
    known = targets.join(runs, F.col("source").eqNullSafe(F.col("_s"))).drop("_s").withColumnRenamed("source", "_s")

    # A source's documents in order of a hash, cut into runs: totals of whole runs first, then inside each.
    hashed = F.xxhash64("doc_id", F.lit("mix"))
    place = F.pmod(hashed, F.lit(1 << 40)) / float(1 << 40)
    rows = (sized.join(known, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .withColumns({"place": place, "run": F.floor(place * F.col("runs"))}))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "run").agg(F.sum("size").alias("_n")).select(
        F.col("source").alias("_s"), F.col("run").alias("_r"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("source", "run").orderBy("place", "doc_id", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_upto", F.sum("size").over(inside)).join(
        offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("run") == F.col("_r")))

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    middle = F.col("_before") + F.col("_upto") - F.col("size") / 2
    whole = F.floor(ratio)
    chosen = rows.withColumns({
        "middle": middle, "whole": whole,
        "times": whole + (middle < (ratio - whole) * F.col("source_size")).cast("long")})
    chosen = stored(chosen.select("doc_id", "source", "size", "source_size", "weight_class", "target", "middle", "whole", "times", "_row"), "mix")

    # One document per source may be taken once more or less if that comes closer to the target.
    gap = chosen.groupBy("source").agg((F.first("target") - F.sum(F.col("times") * F.col("size"))).alias("gap"))
    gap = gap.select(F.col("source").alias("_s"), "gap")
    step = F.when(F.col("gap") > 0, 1).otherwise(-1)
    left = F.abs(F.col("gap") - step * F.col("size"))
    fits = (F.col("times") + step).between(F.col("whole"), F.least(F.col("whole") + 1, F.lit(repeats)))
    switch = (chosen.join(gap, F.col("source").eqNullSafe(F.col("_s"))).where(fits & (left < F.abs("gap")))
              .groupBy("_s").agg(F.min(F.struct(left.alias("left"), "doc_id", "_row", step.alias("step"))).alias("best"))
              .select(F.col("best._row").alias("_switched"), "best.step"))
    final = chosen.join(switch, F.col("_row") == F.col("_switched"), "left").withColumn(
        "times", F.col("times") + F.coalesce("step", F.lit(0)))
    # A document's n-th time comes after its source has been gone through n - 1 times.
    used = lambda n: ((n - 1) * F.col("source_size") + F.col("middle")) / F.greatest("target", F.lit(1.0))
    positions = F.transform(F.sequence(F.lit(1), F.col("times").cast("int")), lambda n: _position(used(n), phases))
    placed = final.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"),
                          F.when(F.col("times") > 0, positions).otherwise(F.array().cast("array<double>")).alias("positions"), "_row")
    return placed.join(_places(placed), "_row", "left").select(
        "doc_id", "size", "source_size", "target", "taken", "positions",
        F.coalesce("places", F.array().cast("array<bigint>")).alias("places"), *[F.col("_row").alias(k) for k in key])


def _places(placed: DataFrame) -> DataFrame:
    """(_row, places): where each time of each document stands when all sources are
    sorted by position. Numbers are counted in short stretches of the training run."""
    times = placed.select("_row", "doc_id", F.explode("positions").alias("position"))
    runs = times.agg(F.ceil(F.count("*") / RUN_LENGTH).alias("runs"))
    times = times.join(F.broadcast(runs), F.lit(True)).withColumn("run", F.floor(F.col("position") * F.col("runs")))
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = times.groupBy(F.col("run").alias("_r")).agg(F.count("*").alias("n")).select(
        "_r", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("run").orderBy("position", "doc_id", "_row"))
    return (times.withColumn("inside", inside).join(offsets, F.col("run") == F.col("_r"))
            .groupBy("_row").agg(F.sort_array(F.collect_list(F.col("before") + F.col("inside") - 1)).alias("places")))


def in_training_order(docs: DataFrame, mixed: DataFrame, position: str | None = None) -> DataFrame:
    """The documents as the mix takes them: repeated or left out, and sorted by
    position, which is added as a column if `position` names one. Without row keys, rows that share an id are taken at the same positions."""
    key = ROW_KEY if ROW_KEY in mixed.columns else "doc_id"
    taken = mixed.groupBy(F.col(key).alias("_taken_id")).agg(F.max("positions").alias("_positions"))
    placed = docs.join(taken, F.col(key).eqNullSafe(F.col("_taken_id"))).withColumn("_position", F.explode("_positions"))
    return placed.orderBy("_position", "doc_id").select(
        *[c for c in docs.columns if c != position], *([F.col("_position").alias(position)] if position else []))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters the mix of sources, and where."""
    return mix(read_table(spark, tables_dir, "documents"))
