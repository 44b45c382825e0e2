"""Mixing of text sources to target weights.

Each source's documents are laid end to end and packed into blocks of a fixed
number of words (the last block of a source holds the rest).  The mix is a
list of slots.  Every slot draws its output shard at random, so the counts of
a source over the shards are multinomial while its total stays exact.  A
pseudorandom permutation of the source's block indexes tells which block a
slot takes; after a full pass over the source the next pass uses another
permutation.  Blocks and slots meet in a join on source and block index.  A
source's last slot takes only the first words of its block, so that the words
taken equal the target to the word.

Everything is column expressions over distributed rows; only counts for each
source are gathered.  Positions within a source are prefix sums in two steps
(chunks of documents, then documents within a chunk), so one source may hold
most of the rows.  All draws are hashes of positions and a seed: a rerun gives
the same mix.

Defined cases: a null or blank text has no words and takes no part; a null
source is a source of its own, ordered last; repeated rows are documents of
their own; without any words the mix is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripkit.llm.tables import read_corpus_table
from tripkit.sources.workspace import saved

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space after it; a text's first word also has what is before it.
TOKEN = rf"[\x20\x09-\x0D]*{WORD}[\x20\x09-\x0D]*"
BLOCK_WORDS = 1024
SHARD_BLOCKS = 1024
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input, and the most passes over a source.
MIX_RATIO, MAX_PASSES = 1.5, 2
CHUNKS = 4096
#: Rounds of the block permutation.
ROUNDS = 32
SEED = 42


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, ratio: float = MIX_RATIO) -> DataFrame:
    """The number, size and target of each source in ``sizes`` (source, words).

    Targets share ``ratio`` times all words by weight.  A source whose share
    exceeds ``MAX_PASSES`` times its size gets that much, and the others share
    the excess by weight, until no target is too high.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn(
        "source_no", F.row_number().over(by_name) - 1
    )
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    cap = MAX_PASSES * F.col("source_size")
    # In order of cap over weight, a source is capped if its share exceeds its
    # cap once all sources before it are capped.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = ratio * F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = left / weight_left
    capped = sources.withColumns({"weight": weight, "cap": cap}).withColumns(
        {"level": level, "capped": level * F.col("weight") >= F.col("cap")}
    )
    # The first source that is not capped has the level that holds for the rest.
    shared = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level"))).over(everything)
    return capped.select(
        "source_no",
        "source",
        "source_size",
        F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(shared["level"] * F.col("weight")).alias("target"),
    )


def permuted(at: Column, size: Column, *key: Column, inverse: bool = False) -> Column:
    """The place of ``at`` in a pseudorandom permutation of 0 to ``size`` - 1.

    Each round pairs every index with a mirror image and swaps the pair or
    not, by a hash that both members share; so each round is its own inverse.
    """
    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if inverse else F.sequence(F.lit(1), F.lit(ROUNDS))

    def swap_or_not(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, r), size) - x, size)
        swap = F.xxhash64(*key, r, F.greatest(x, mirror)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, mirror).otherwise(x)

    return F.aggregate(rounds, at.cast("long"), swap_or_not)


def draw_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> DataFrame:
    """The slots of the mix: (source_no, slot, shard, block, slot_words)."""
    taken = F.least(F.round("target").cast("long"), MAX_PASSES * F.col("source_size"))
    plan = sources.where("source_size > 0").withColumns(
        {
            "blocks": F.ceil(F.col("source_size") / block_words),
            "passes": F.floor(taken / F.col("source_size")),
            "shards": F.greatest(F.ceil(F.sum("target").over(Window.partitionBy()) / (block_words * shard_blocks)), F.lit(1)),
        }
    )
    key = (F.lit(seed), F.col("source_no"))
    plan = plan.withColumns(
        {
            "rest": taken - F.col("passes") * F.col("source_size"),
            "missing": F.col("blocks") * block_words - F.col("source_size"),
            "short_at": permuted(F.col("blocks") - 1, F.col("blocks"), *key, F.col("passes"), inverse=True),
        }
    ).withColumn("slots", F.col("passes") * F.col("blocks") + F.least("blocks", F.ceil((F.col("rest") + F.col("missing")) / block_words)))
    stretch = 4096  # slots made from one row, so that a large source's slots come from many tasks
    stretches = plan.where("slots > 0").withColumn(
        "stretch", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / stretch)))
    )
    first = F.col("stretch") * stretch
    slots = (
        stretches.repartition("source_no", "stretch")
        .withColumn("slot", F.explode(F.sequence(first, F.least(first + stretch, F.col("slots")) - 1)))
        .withColumns({"pass": F.floor(F.col("slot") / F.col("blocks")), "at": F.col("slot") % F.col("blocks")})
        .withColumn("block", permuted(F.col("at"), F.col("blocks"), *key, F.col("pass")))
    )
    full = block_words - F.when(F.col("block") == F.col("blocks") - 1, F.col("missing")).otherwise(0)
    before = F.col("at") * block_words - F.when(F.col("short_at") < F.col("at"), F.col("missing")).otherwise(0)
    words = F.when(F.col("pass") < F.col("passes"), full).otherwise(F.least(full, F.col("rest") - before))
    shard = F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source_no", "slot"), F.col("shards"))
    return slots.select("source_no", "slot", shard.alias("shard"), "block", words.alias("slot_words")).where("slot_words > 0")


def lay_out(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` (id, source, words, ...) with the source's number and each one's first position in it."""
    numbered = docs.join(
        sources.select("source_no", F.col("source").alias("of"), "source_size", "target"),
        F.col("source").eqNullSafe(F.col("of")),
    ).drop("of").withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(CHUNKS)))
    chunks = numbered.groupBy("source_no", "chunk").agg(F.sum("words").alias("chunk_words"))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select("source_no", "chunk", F.coalesce(F.sum("chunk_words").over(earlier), F.lit(0)).alias("offset"))
    order = [c for c in ("id", "words", "check") if c in docs.columns]
    within = Window.partitionBy("source_no", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.join(offsets, ["source_no", "chunk"])
        .withColumn("start", F.col("offset") + F.coalesce(F.sum("words").over(within), F.lit(0)))
        .drop("chunk", "offset")
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def _blocks_met(block_words: int) -> Column:
    first, last = F.col("start"), F.col("start") + F.col("words") - 1
    return F.sequence(F.floor(first / block_words), F.floor(last / block_words))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix without its texts: documents and the pieces of them that slots take.

    Documents: (id, source, words, source_no, source_size, target, start), one
    for each row.  Pieces: (shard, source_no, slot, start, first_word,
    piece_words); ``source_no`` and ``start`` name a document with words.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("words")), "mix-sizes")
    sources = saved(source_targets(sized), "mix-sources")
    laid = saved(lay_out(sized, sources), "mix-layout")
    pieces = laid.where("words > 0").select(
        "source_no", "start", "words", F.explode(_blocks_met(block_words)).alias("block")
    )
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("words"), F.col("block") * block_words + F.col("slot_words"))
    taken = draw_slots(sources, block_words).join(pieces, ["source_no", "block"]).select(
        "shard", "source_no", "slot", "start", (begin - F.col("start")).alias("first_word"), (end - begin).alias("piece_words")
    )
    return laid, taken.where("piece_words > 0")


def mix_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mixed training blocks: (shard, slot, source, n_words, doc_ids, doc_chars, text).

    ``doc_ids`` are the ids of the documents in the block, in order, and
    ``doc_chars`` the lengths of their parts of ``text``.  The parts keep their
    white space; one line break is put between two documents, so that their
    words stay apart.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("words"),
        F.xxhash64(text_col).alias("check"), F.col(text_col).alias("text"),
    )
    sources = saved(source_targets(rows.select("source", "words")), "mix-sources")
    laid = lay_out(rows, sources).where("words > 0").withColumn("tokens", _tokens(F.col("text")))

    def piece(block: Column) -> Column:
        begin = F.greatest(F.col("start"), block * block_words)
        end = F.least(F.col("start") + F.col("words"), (block + 1) * block_words)
        own = F.slice("tokens", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int"))
        return F.struct(block.alias("block"), begin.alias("begin"), (end - begin).alias("words"), F.array_join(own, "").alias("text"))

    blocks = (
        laid.select("source_no", "source", "id", F.inline(F.transform(_blocks_met(block_words), piece)))
        .groupBy("source_no", "block")
        # A block has a piece for each of its words at most.
        .agg(F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("begin", "id", "words", "text"))).alias("pieces"))
    )
    slots = draw_slots(sources, block_words).join(blocks, ["source_no", "block"])
    end = F.col("block") * block_words + F.col("slot_words")

    def part(piece: Column) -> Column:
        left = end - piece["begin"]
        cut = F.array_join(F.slice(_tokens(piece["text"]), F.lit(1), left.cast("int")), "")
        return F.when(piece["words"] <= left, piece["text"]).otherwise(cut)

    used = slots.withColumn("used", F.filter("pieces", lambda piece: piece["begin"] < end)).withColumn("parts", F.transform("used", part))
    return used.select(
        "shard", "slot", "source", F.col("slot_words").alias("n_words"), F.col("used.id").alias("doc_ids"),
        F.transform("parts", F.length).alias("doc_chars"), F.array_join("parts", "\n").alias("text"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and what its source should give."""
    laid, pieces = plan_mix(read_corpus_table(spark, data_dir, "documents"))
    taken = pieces.groupBy("source_no", "start").agg(F.sum("piece_words").alias("taken"))
    # Documents without words share their position with the next one and take nothing.
    place = F.when(F.col("words") > 0, F.col("start")).alias("start")
    return laid.select("id", "words", "source_size", "target", "source_no", place).join(
        taken, ["source_no", "start"], "left"
    ).select(
        F.col("id").alias("doc_id"),
        F.col("words").alias("size"),
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )
