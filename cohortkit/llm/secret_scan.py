"""Find credentials in texts: fixed patterns, and strings that look random.

Two Markov models of neighbouring characters, one of random strings and one of
ordinary identifiers, give each long unbroken string a log-likelihood ratio.
Training counts character pairs of labelled samples; what reaches the driver is
a table of one number for each pair of the alphabet.

Everything is Spark's own functions. Spark's regular expressions return matches
but not where they are, so positions come from the lengths of what lies between
matches.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read

# What a match must look like, and how many characters of which group it needs.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_RATIO = 15.0  # nats by which a string must be likelier random than an identifier
PRIOR = 5.0  # pairs that a character's overall frequency counts for
SAMPLE_TEXTS = 5_000  # texts that the query's samples are taken from
MARK = "[SECRET]"


def spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Array of (start, end, kind) of the pattern's matches, in characters, end exclusive."""
    p = F.lit(pattern)
    lengths = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(
        lengths.alias("gap"),
        F.transform(F.regexp_extract_all(text, p, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, p, F.lit(group)), F.length).alias("own"),
    )
    empty = F.lit(None).cast("array<struct<start:int,end:int,kind:string>>")
    none = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array()).cast("array<struct<start:int,end:int,kind:string>>").alias("out"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(m["own"] >= least, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    return F.when(text.rlike(pattern), F.aggregate(found, none, step)["out"]).otherwise(none["out"])


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ALPHABET characters, from samples (text, is_random).

    Characters outside the alphabet and null texts are left out. Pairs that no sample has weigh almost nothing.
    """
    n = len(ALPHABET)
    codes = F.filter(F.transform(F.split("text", ""), lambda c: F.instr(F.lit(ALPHABET), c)), lambda i: i > 0)
    pairs = samples.where("text IS NOT NULL").select("is_random", codes.alias("c")).where(F.size("c") > 1)
    pairs = pairs.select("is_random", F.explode(F.arrays_zip(F.expr("slice(c, 1, size(c) - 1)").alias("a"), F.expr("slice(c, 2, size(c) - 1)").alias("b"))).alias("p"))
    counts = {(r.is_random, r.a, r.b): r["count"] for r in pairs.groupBy("is_random", "p.a", "p.b").count().collect()}
    signs = range(1, n + 1)
    chance = {}
    for kind in (True, False):
        after = {a: sum(counts.get((kind, a, b), 0) for b in signs) for a in signs}
        alone = {b: sum(counts.get((kind, a, b), 0) for a in signs) + 0.5 for b in signs}
        total = sum(alone.values())
        for a in signs:  # a pair seen seldom is about as likely as its second character alone
            for b in signs:
                chance[kind, a, b] = (counts.get((kind, a, b), 0) + PRIOR * alone[b] / total) / (after[a] + PRIOR)
    return [math.log(chance[True, a, b] / chance[False, a, b]) for a in signs for b in signs]


def random_ratio(text: Column, ratios: list[float]) -> Column:
    """How much likelier random than ordinary a string of ALPHABET characters is, in nats."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    n = len(ALPHABET)
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, c: Column) -> Column:
        code = F.instr(F.lit(ALPHABET), c)
        ratio = F.when(state["last"] > 0, F.get(table, (state["last"] - 1) * n + code - 1)).otherwise(0.0)
        return F.struct(code.alias("last"), (state["sum"] + ratio).alias("sum"))

    return F.aggregate(F.split(text, ""), start, step)["sum"]


def with_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """docs with a column secrets: (start, end, kind) of all finds, by start, then kind in the order of KINDS, then random."""
    text = F.coalesce("text", F.lit(""))
    fixed = F.concat(*(spans(text, kind, *rule) for kind, rule in KINDS.items()))
    free = F.filter(
        F.col("_free"),
        lambda s: ~F.exists("_fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
        & (random_ratio(F.substring(F.coalesce("text", F.lit("")), s["start"] + 1, s["end"] - s["start"]), ratios) >= LEAST_RATIO),
    )
    order = F.array(*(F.lit(k) for k in [*KINDS, "random"]))

    def earlier(x: Column, y: Column) -> Column:
        rank = F.array_position(order, x["kind"]) - F.array_position(order, y["kind"])
        return F.when(x["start"] != y["start"], x["start"] - y["start"]).otherwise(rank).cast("int")

    docs = docs.withColumn("_fixed", fixed).withColumn("_free", spans(text, "random", CANDIDATE))
    return docs.withColumn("secrets", F.array_sort(F.concat("_fixed", free), earlier)).drop("_fixed", "_free")


def samples_from(docs: DataFrame) -> DataFrame:
    """Labelled samples from SAMPLE_TEXTS documents, chosen by a hash of doc_id.

    Ordinary: their words, joined where an identifier would join them. Random: hashes of these words, in
    the ways that keys are usually written. Values that follow a credential's name are left out of both.
    """
    chosen = docs.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    plain = F.regexp_replace("text", KINDS["assign"][0], " ")
    words = F.regexp_extract_all(plain, F.lit(r"[A-Za-z_-]{3,}"), F.lit(0))
    # SAMPLE_TEXTS rows of one number at most.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.explode(words).alias("w"))
    found = found.distinct()
    digest = F.sha2("w", 256)
    kinds = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.substring(F.base64(F.unhex(digest)), 1, 20)))
    random = found.select(F.explode(kinds).alias("text"), F.lit(True).alias("is_random"))
    ordinary = F.array(F.col("w"), F.concat(F.lower("w"), F.lit("_"), F.lower("w")), F.concat(F.lower("w"), F.initcap("w")))
    return random.union(found.select(F.explode(ordinary), F.lit(False)))


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Counts and places of secrets in every row of docs (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, n_random, base_sha256 (of the fixed
    patterns' kind:start:end, comma-joined) and spans (all of them). Null and
    empty texts have none. Repeated rows and null doc_ids each return a row;
    other columns are ignored.
    """
    found = with_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ratios)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(number, [*KINDS, "random"]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def redact(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """docs with every secret in text replaced by MARK; overlapping ones by a single one.

    Clean texts stay as they are. A column n_chars follows the changed texts.
    """
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        between = F.substring("text", state["end"] + 1, s["start"] - state["end"])
        out = F.when(s["start"] >= state["end"], F.concat(state["out"], between, F.lit(MARK))).otherwise(state["out"])
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), out.alias("out"))

    # Whole rows are carried along in one column, so that none of theirs has a name used here.
    found = with_spans(docs.select(F.struct("*").alias("row"), "text"), ratios)
    has_any = F.size("secrets") > 0
    found = found.withColumn("cut", F.when(has_any, F.aggregate("secrets", start, step)))
    text = F.when(has_any, F.concat("cut.out", F.expr("substring(text, cut.end + 1)"))).otherwise(F.col("text"))
    found = found.select("row", has_any.alias("changed"), text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.col("changed"), F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return found.select(row.alias("row")).select("row.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    docs = read(spark, data_dir, "documents")
    return scan(docs, train_ratios(samples_from(docs)))
