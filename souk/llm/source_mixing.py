"""Mix sources to target weights, in DataFrame operations alone.

Targets come from capped water-filling: every source gets words in proportion
to its weight, sources that would be read more than ``max_epochs`` times are
clamped there, and their excess is shared by weight among the others until no
source is above its cap. A source is then read in whole repetitions plus one
fractional one. The fractional one goes through the source's documents in a
seeded order of ``BINS`` bins: earlier bins are taken whole, and one border bin
gives the missing share of each of its documents. So totals meet the targets
without sorting the documents of a source, however large it is. Where texts must
stay whole, the border bin's documents are taken in a finer seeded order instead,
until the missing words are met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BINS = 1024
#: Up to so many sources, their plans go to every task; a very large source then moves no rows.
FEW_SOURCES = 100_000
_INPUT, _SIZE, _SOURCE, _BIN, _ORDER = "_input", "_size", "_source", "_bin", "_order"


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (_source, source_size), one row per source.

    ``weights`` repeat over the sources in code-point order, null last. The
    targets add up to ``share`` of all sizes, or to all caps where those are less.
    """
    by_name = Window.orderBy(F.col(_SOURCE).asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(max_epochs))
    ranked = sizes.select(
        "*", cap.alias("_cap"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
        .alias("_weight"))
    # Sources clamp in the order of cap / weight. With those before a row clamped,
    # the others get _level per unit of weight; the first row that this leaves
    # below its cap, which is the highest such level, settles the level for all.
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col(_SOURCE).asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(float(share))
            - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
    weight_left = (F.sum("_weight").over(everything)
                   - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    levels = ranked.withColumn("_level", left / weight_left)
    settled = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"),
                           F.col("_level"))).over(everything)
    return levels.select(_SOURCE, "source_size", F.coalesce(
        F.least("_cap", settled * F.col("_weight")), F.col("_cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0,
                max_epochs: float = 4.0, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text",
                whole_texts: bool = False) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Adds ``size`` (words of the text; null has none), ``source_size``,
    ``target`` (words wanted of its source) and ``taken`` (words taken,
    repetitions counted; at most ``max_epochs`` times the size). With
    ``whole_texts``, ``taken`` is a multiple of the size: a source then exceeds its
    target by less than its last document, and a document is read at most
    ``max_epochs`` times, rounded up. Input columns of these names are replaced. Documents without words take part with size 0,
    documents without a source form one. Rows with equal ids are treated alike,
    and reruns with one seed agree. An empty table gives an empty result.
    """
    order = F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_col))
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BINS)).cast("int")
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias(_INPUT),
                        size.alias(_SIZE), docs[source_col].alias(_SOURCE), place.alias(_BIN),
                        order.alias(_ORDER))
    bins = keyed.groupBy(_SOURCE, _BIN).agg(F.sum(_SIZE).alias("_words"))
    targets = source_targets(
        bins.groupBy(_SOURCE).agg(F.sum("_words").alias("source_size")),
        weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plans = targets.select("*", F.floor(epochs).alias("_whole"),
                           ((epochs - F.floor(epochs)) * F.col("source_size")).alias("_goal"))
    running = Window.partitionBy(_SOURCE).orderBy(_BIN).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("_words").over(running), F.lit(0))
    border = (_same_source(bins.withColumn("_ahead", ahead), plans)
              .where((F.col("_ahead") < F.col("_goal"))
                     & (F.col("_goal") <= F.col("_ahead") + F.col("_words")))
              .select(_SOURCE, F.col(_BIN).alias("_border"),
                      (F.col("_goal") - F.col("_ahead")).alias("_missing"),
                      ((F.col("_goal") - F.col("_ahead")) / F.col("_words")).alias("_part")))
    few = docs.select(source_col).distinct().count() <= FEW_SOURCES
    if whole_texts:
        border = _same_source(border, _last_taken(keyed, F.broadcast(border) if few else border), "left")
    plans = _same_source(plans, border, "left")
    if few:
        plans = F.broadcast(plans)  # otherwise adaptive execution splits large sources
    at_border = (F.when(F.col(_ORDER) <= F.col("_last"), F.col(_SIZE)).otherwise(0) if whole_texts
                 else F.round(F.col("_part") * F.col(_SIZE)))
    extra = (F.when(F.col(_BIN) < F.col("_border"), F.col(_SIZE))
             .when(F.col(_BIN) == F.col("_border"), at_border)
             .otherwise(0))
    added = {"size": F.col(_SIZE), "source_size": F.col("source_size"), "target": F.col("target"),
             "taken": (F.col("_whole") * F.col(_SIZE) + extra).cast("long")}
    kept = [F.col(_INPUT)[c].alias(c) for c in docs.columns if c.lower() not in added]
    return _same_source(keyed, plans).select(*kept, *[c.alias(n) for n, c in added.items()])


def _last_taken(keyed: DataFrame, border: DataFrame) -> DataFrame:
    """Per source, the place of the border bin's last document that the missing words need."""
    inside = (_same_source(keyed.select(_SOURCE, _BIN, _ORDER, _SIZE), border)
              .where(F.col(_BIN) == F.col("_border"))
              .groupBy(_SOURCE, _ORDER).agg(F.sum(_SIZE).alias("_words"), F.first("_missing").alias("_missing")))
    running = Window.partitionBy(_SOURCE).orderBy(_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    return (inside.withColumn("_ahead", F.coalesce(F.sum("_words").over(running), F.lit(0)))
            .where(F.col("_ahead") < F.round("_missing"))  # less than half a word is a rounding error
            .groupBy(_SOURCE).agg(F.max(_ORDER).alias("_last")))


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null matching null."""
    other = right.withColumnRenamed(_SOURCE, "_same")
    return left.join(other, left[_SOURCE].eqNullSafe(other["_same"]), how).drop("_same")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per repetition that a mix takes, numbered in ``repetition`` from 1.

    Texts stay as they are: a repetition that the mix takes in part, which it does
    only without ``whole_texts``, is written whole. Documents that the mix leaves
    out, or without words, go.
    """
    return mixed.where("taken > 0").withColumn("repetition", F.explode(F.sequence(
        F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
