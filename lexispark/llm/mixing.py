"""Mixing sources to target weights by apportioning blocks of words.

Sources get shares of a word budget by weight; none may be repeated more than twice, and
what it can't use goes to the others. The budget is cut into equal blocks, which the
Sainte-Laguë rule allots: the next block goes to the highest quotient weight / (2k + 1) of
a source that has k. Each source's blocks are allotted to its shards by the same rule.

A shard lays its texts end to end in a seeded order and takes its blocks from the start,
going round a second time when it is allotted more than it holds. The run ends within a
text. Where documents are written out, that text is taken whole or not at all, whichever is
nearer; it is cut only if it alone is longer than all that its shard is allotted.

All steps are DataFrame expressions. The highest quotients are found without dealing
block by block: two divisors bound every party's share, and only the few seats between
are ranked. Shards follow from the ids, so a source with a third of all texts is spread
over many tasks, and reruns agree.

Null and empty texts have size 0 and are never taken. A null source is a source, the
last. Repeated rows count each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexispark.llm.storage import stored, table

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE_BEFORE = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)  # for the first, second and third source, and so on again
BUDGET = 1.5  # words to take, as a multiple of all words
MAX_REPEATS = 2
BLOCK_WORDS = 32
SHARD_TEXTS = 4096
MIN_SHARD_WORDS = 16_384
SEED = 5


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], name: list[Column], weight: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: each group's seats by highest quotients, ties by name.

    ``name`` tells the parties of a group apart. Parties without weight get no seat.
    """
    everyone = Window.partitionBy(*group)
    total, n = F.sum(weight).over(everyone), F.count_if(F.col(weight) > 0).over(everyone)
    at = lambda these: F.floor(F.greatest(F.lit(0.0), F.col(weight) * these / F.col("_total")) + 0.5).cast("long")
    ranged = (
        parties.withColumn("_total", total)
        .withColumn("_n", n)
        .withColumn("_low", F.when(F.col("_total") > 0, at(F.col(seats) - F.col("_n") / 2)).otherwise(0))
        .withColumn("_high", F.when(F.col("_total") > 0, at(F.col(seats) + F.col("_n") / 2) + 1).otherwise(0))
        .withColumn("_left", F.col(seats) - F.sum("_low").over(everyone))
        .withColumn("_party", F.struct(*name))
    )
    contested = F.when(F.col(weight) > 0, F.sequence(F.col("_low"), F.col("_high")))
    by_quotient = Window.partitionBy(*group).orderBy(F.desc("_quotient"), "_party")
    won = (
        ranged.select("*", F.explode_outer(contested).alias("_seat"))
        .withColumn("_quotient", F.col(weight) / (2 * F.col("_seat") + 1))
        .withColumn("_won", F.col("_seat").isNotNull() & (F.row_number().over(by_quotient) <= F.col("_left")))
    )
    kept = [c for c in parties.columns if c not in group]
    return won.groupBy(*group, "_party").agg(
        *[F.first(c).alias(c) for c in kept], (F.first("_low") + F.count_if("_won")).alias("quota")
    ).drop("_party")


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, the words each should give.

    Sources fill up in the order in which they reach their limit; the others share what
    is left by weight. One row per source.
    """
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    shared = F.sum("source_size").over(everyone) * BUDGET - F.coalesce(F.sum("limit").over(before), F.lit(0))
    sharing = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    per_weight = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("fill", "level")))
    return (
        sources.withColumn("weight", F.get(weights, place))
        .withColumn("limit", MAX_REPEATS * F.col("source_size"))
        .withColumn("fill", F.row_number().over(fills))
        .withColumn("level", shared / sharing)
        .withColumn("level", per_weight.over(everyone)["level"])
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with ``mix``: size, source_size, target, and the words taken in each round.

    ``mix.first`` and ``mix.second`` count words from the start of the text; ``mix.allotted``
    is what all texts of its shard give together.
    """
    # A power of two, so that coarser shards are whole unions of these.
    pieces = 1 << max(0, (docs.count() // SHARD_TEXTS).bit_length())
    piece = F.pmod(F.xxhash64(F.col(id_col), F.lit(SEED)), F.lit(pieces))
    sized = docs.withColumns({"_size": word_count(F.col(text_col)), "_piece": piece})
    sizes = stored(
        sized.groupBy(F.col(source_col).alias("source"), F.col("_piece").alias("piece")).agg(F.sum("_size").alias("size")),
        "source-sizes",
    )
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    sources = apportion(targets.withColumn("blocks", blocks), [], [F.col("source")], "target", "blocks")
    wanted = F.greatest(F.lit(1.0), F.least(F.lit(float(pieces)), F.col("source_size") / MIN_SHARD_WORDS))
    sources = sources.select(
        "source", "source_size", "target", F.col("quota").alias("blocks"),
        F.pow(F.lit(2), F.floor(F.log2(wanted))).cast("long").alias("shards"),
    )
    pieces_of = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    pieces_of = pieces_of.withColumn("shard", F.col("piece") % F.col("shards"))
    shards = pieces_of.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks")
    )
    shards = apportion(shards, ["source"], [F.col("shard")], "shard_size", "blocks")
    plan = stored(
        pieces_of.alias("p")
        .join(shards.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.shard") == F.col("s.shard")))
        .select(
            F.col("p.source").alias("_source"), "p.piece", "p.shard", "source_size", "target", "shard_size",
            F.least(F.col("quota") * BLOCK_WORDS, MAX_REPEATS * F.col("shard_size")).alias("words"),
        ),
        "mixing-plan",
    )
    plan = plan.select(F.col("_source"), F.col("piece").alias("_piece"), F.struct(*plan.columns[2:]).alias("_plan"))
    joined = sized.join(plan, sized[source_col].eqNullSafe(plan["_source"]) & (sized["_piece"] == plan["_piece"])).drop(plan["_piece"])
    line = (
        # Texts without words need no place in the line, and are spread over all pieces.
        Window.partitionBy("_source", "_plan.shard", F.when(F.col("_size") == 0, F.col("_piece")))
        .orderBy(F.xxhash64(F.lit(SEED), F.col(id_col)), F.col(id_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.coalesce(F.sum("_size").over(line), F.lit(0))
    taken = lambda words: F.least(F.col("_size"), F.greatest(F.lit(0), words - F.col("_start")))
    return joined.withColumn("_start", start).select(
        *[docs[c] for c in docs.columns],
        F.struct(
            F.col("_size").alias("size"),
            F.col("_plan.source_size").alias("source_size"),
            F.col("_plan.target").alias("target"),
            taken(F.col("_plan.words")).alias("first"),
            taken(F.col("_plan.words") - F.col("_plan.shard_size")).alias("second"),
            F.col("_plan.words").alias("allotted"),
        ).alias("mix"),
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``documents``."""
    mixed = mix(table(spark, base_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.first") + F.col("mix.second")).alias("taken")
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to its n-th word, white space kept."""
    words = F.regexp_extract_all(text, F.lit(WORD_AND_SPACE_BEFORE), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """A documents table as mixed: a whole row for each time a text is taken.

    Only a text longer than its shard's whole allotment is cut.
    """
    used = ["doc_id", "text", "source", "n_chars"]
    others = F.struct(F.lit(0), *[c for c in docs.columns if c not in used]).alias("others")
    size, words = F.col("mix.size"), F.col("words")
    taken = mix(docs.select(*used, others)).select("*", F.explode(F.array("mix.first", "mix.second")).alias("words"))
    cut = size > F.col("mix.allotted")
    taken = taken.where(F.when(cut, words > 0).otherwise(2 * words >= size) & (size > 0))
    text = F.when(cut & (words < size), first_words(F.col("text"), words)).otherwise(F.col("text"))
    # The length of a cut text is that of the new one.
    length = F.when(cut & (words < size), F.char_length("text")).otherwise(F.col("n_chars"))
    taken = taken.withColumn("text", text).withColumn("n_chars", length)
    return taken.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in docs.columns])
