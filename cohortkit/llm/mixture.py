"""Mix sources to target weights by Pareto order sampling.

Every source gets a number of words: its share of the mix by weight, but no more
than a set number of passes over it. Whole passes are certain: each document is
taken that often. The rest of the target is a sample. Each document draws a
random number; its odds, divided by the odds of being included, rank it (Pareto
order sampling), and a source takes documents in that order until its words are
met. The last gap is closed by the document whose length comes nearest to it.

The order is a sort by range with running totals, so a source with a third of
all documents is spread over many tasks. Random numbers come from hashes of the
documents, so a second run, or a lost executor, draws the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import Scratch, read
from cohortkit.operators import skew
from cohortkit.operators.running import row_numbers, running_totals, sorted_parts

WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words of the mix for each word of the documents
PASSES = 2.0
SEED = 11


def word_count(text: str) -> Column:
    """Runs of characters other than space and \\t \\n \\v \\f \\r; null for null."""
    return F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, scratch: Scratch, weights: Sequence[float] = WEIGHTS, share: float = SHARE, passes: float = PASSES) -> DataFrame:
    """source, source_size and target for sizes (source, source_size), one row for each source.

    Sources take the weights in turn, by name and null last. A target above
    passes times the source's size stops there, and the others share what is left
    over by weight, until none is above.
    """
    names = row_numbers(sizes.withColumn("unnamed", F.col("source").isNull()), [], ["unnamed", "source"])
    place = F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int")
    rows = names.select("source", "source_size", (F.col("source_size") * passes).alias("most"), F.array(*map(F.lit, weights))[place].cast("double").alias("weight"))
    rows = scratch.write(rows, "sources")
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        stops = F.col("most") <= F.col("weight") * per_weight
        taken, left, now = rows.agg(F.sum(F.when(stops, F.col("most"))), F.sum(F.when(~stops, F.col("weight"))), F.count_if(stops)).first()
        if now == full or not left:
            return rows.select("source", "source_size", F.least("most", F.col("weight") * per_weight).alias("target"))
        full, per_weight = now, max(share * total - (taken or 0.0), 0.0) / left


def draw(seed: int, *columns: str) -> Column:
    """A number above 0 and below 1 from a hash of the columns."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(2**52)


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """rows with the columns of their source. One source may hold a third of all rows, so the join is salted."""
    d, s = skew.salt_rows(rows, ["doc_id", "u"]).alias("d"), skew.repeat_per_salt(sources).alias("s")
    about = [f"s.{c}" for c in sources.columns if c != "source"]
    return d.join(s, F.expr("d.source <=> s.source") & skew.same_salt("d", "s"), how).select(*[f"d.{c}" for c in rows.columns], *about)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, passes: float = PASSES, seed: int = SEED, preference: str | None = None
) -> DataFrame:
    """How often the mix takes every row of docs (doc_id, source, text).

    Returns doc_id, source, size (words), source_size, target (the source's words
    in the mix), copies, and taken (copies times size). share: words of the mix
    for each word of docs. passes: most copies of a document. preference names a
    column of positive numbers: a document with 2 has twice the odds of one with 1
    to be in the sample; null counts as 1.

    Null and blank texts have size 0 and only whole passes. A null source is a
    source of its own. Repeated rows are documents of their own. Other columns are
    ignored. Without words all targets are 0.
    """
    scratch = Scratch(docs.sparkSession, "mixture")
    liked = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.coalesce(word_count("text"), F.lit(0)).alias("size"),
        liked.alias("liked"),
        draw(seed, "doc_id", "text").alias("u"),
    )
    rows = scratch.write(rows, "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), scratch, weights, share, passes)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", copies).withColumn("sampled", F.col("target") - F.col("whole") * F.col("source_size"))
    rows = _with_source(rows, targets)
    chance = F.col("sampled") / F.nullif("source_size", F.lit(0))
    odds = F.nullif(chance / (1 - chance) * F.col("liked"), F.lit(0.0))
    rows = rows.withColumn("rank", F.col("u") / (1 - F.col("u")) / odds)
    ranked = running_totals(sorted_parts(rows, ["source", "rank", "doc_id"]), ["source"], ["rank", "doc_id"], {"so_far": F.col("size")})
    ranked = scratch.write(ranked.withColumn("chosen", F.col("so_far") <= F.col("sampled")), "ranked")
    # Totals grow with every document that has words, so they tell documents of a source apart.
    left = ranked.groupBy("source").agg((F.first("sampled") - F.coalesce(F.sum(F.when(F.col("chosen"), F.col("size"))), F.lit(0))).alias("gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    nearest = _with_source(ranked.where("NOT chosen AND size > 0"), left).where(miss < F.col("gap"))
    nearest = nearest.groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "so_far")).alias("best")).select("source", F.col("best.so_far").alias("last"))
    sampled = (F.col("size") > 0) & (F.col("chosen") | F.coalesce(F.col("so_far") == F.col("last"), F.lit(False)))
    out = _with_source(ranked, nearest, "left")
    out = out.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + sampled.cast("long")).alias("copies"))
    return out.withColumn("taken", F.col("copies") * F.col("size"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: 1.5 times their words, at most two passes over each source."""
    return mix_sources(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
