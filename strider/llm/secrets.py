"""Secrets in texts: patterns that are known, and strings that look random.

Passwords next to their name, access keys and long hexadecimal numbers have patterns. Any other
secret is a string whose letters follow each other as in random strings rather than as in words and
identifiers. Two Markov models of character pairs say which, by the ratio of their likelihoods.

All of it is column functions: Spark compiles them, and no text leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Patterns by kind, in the order in which kinds are listed. Of an assignment, the second group is
# the secret and has at least six characters.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
LEAST_ASSIGNED = 6
RANDOM = "random"
ALPHABET = "+-/0123456789=ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"
_RUN = "[A-Za-z0-9+/_=-]"
_LOW, _WIDE = ord("+"), ord("z") - ord("+") + 1
_START = ","  # stands before a string's first character; isn't in the alphabet
_CHUNK = 256


def _running_sums(sizes: Column) -> Column:
    """Inclusive running sums of an array that isn't empty. It is taken in chunks, so that the cost
    stays nearly proportional to its length."""
    zero = F.lit(0).cast("long")
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _CHUNK).cast("int")),
                         lambda c: F.slice(sizes, c * _CHUNK + 1, _CHUNK))

    def within(chunk: Column, before: Column) -> Column:
        return F.transform(chunk, lambda _, i: F.aggregate(F.slice(chunk, F.lit(1), i + 1), before,
                                                           lambda a, x: a + x))

    state = F.struct(zero.alias("sum"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(
        chunks, state,
        lambda s, chunk: F.struct(F.aggregate(chunk, s["sum"], lambda a, x: a + x).alias("sum"),
                                  F.concat(s["out"], within(chunk, s["sum"])).alias("out")),
        lambda s: s["out"])


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right as structs (start, end, value), in characters. ``value`` is
    that of ``group``."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.slice(F.zip_with(F.split(text, pattern, -1), whole,
                               lambda gap, m: (F.length(gap) + F.length(m)).cast("long")),
                    F.lit(1), F.size(whole))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.zip_with(F.arrays_zip(whole.alias("m"), value.alias("v")), _running_sums(steps), lambda z, end: F.struct(
        (end - F.length(z["m"])).alias("start"), end.alias("end"), z["v"].alias("value")))
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(text.rlike(pattern), found).otherwise(none)


def labelled_strings(docs: DataFrame, most_texts: int = 1000) -> DataFrame:
    """Samples to fit on: text, random. Ordinary strings are the words and identifiers of at most
    about ``most_texts`` texts, those with the smallest hashes. Each one's digest, written in
    letters and digits, is a random string."""
    hashed = docs.where("text is not null").select("text", F.xxhash64("text").alias("h"))
    last = hashed.select("h").distinct().orderBy("h").limit(most_texts).agg(F.max("h")).first()[0]
    words = (hashed.where(F.col("h") <= F.lit(last)).dropDuplicates(["h"])
             .select(F.explode(F.regexp_extract_all("text", F.lit(f"{_RUN}{{6,}}"), F.lit(0))).alias("text"))
             .where("text rlike '[A-Za-z]'").distinct())
    digest = F.unhex(F.sha2("text", 256))
    return words.select(F.explode(F.array(
        F.struct("text", F.lit(False).alias("random")),
        F.struct(F.base64(digest).alias("text"), F.lit(True).alias("random")))).alias("s")).select("s.*")


def fit(samples: DataFrame) -> list[float]:
    """For each pair of characters, how much likelier the second follows the first in random strings
    than in ordinary ones, as a logarithm. ``samples`` holds text and random. Only the counts of
    pairs, whose number the alphabet fixes, reach the driver. A pair that no sample has counts as
    seen once in both kinds."""
    chars = F.filter(F.split("text", ""), lambda c: c != "")
    pairs = F.zip_with(F.concat(F.array(F.lit(_START)), chars), chars, lambda a, b: F.concat(a, b))
    seen = {(r.pair, r.random): r.n for r in samples.where(F.col("text").rlike(f"^{_RUN}+$")).select(
        "random", F.explode(pairs).alias("pair")).where("pair is not null").groupBy("pair", "random")
        .agg(F.count("*").alias("n")).collect()}
    ratios = [0.0] * (_WIDE * _WIDE)
    for a in _START + ALPHABET:
        total = {kind: sum(seen.get((a + b, kind), 0) + 1 for b in ALPHABET) for kind in (True, False)}
        for b in ALPHABET:
            likely = {kind: (seen.get((a + b, kind), 0) + 1) / total[kind] for kind in (True, False)}
            ratios[(ord(a) - _LOW) * _WIDE + ord(b) - _LOW] = math.log(likely[True] / likely[False])
    return ratios


def randomness(string: Column, ratios: list[float]) -> Column:
    """The logarithm of how much likelier a string of the alphabet's characters is a random one."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def step(state: Column, c: Column) -> Column:
        at = (F.ascii(state["last"]) - _LOW) * _WIDE + F.ascii(c) - _LOW
        return F.struct(c.alias("last"), (state["sum"] + F.get(table, at)).alias("sum"))

    return F.aggregate(F.filter(F.split(string, ""), lambda c: c != ""),
                       F.struct(F.lit(_START).alias("last"), F.lit(0.0).alias("sum")), step, lambda s: s["sum"])


def find_secrets(docs: DataFrame, ratios: list[float], least_random: int = 20) -> DataFrame:
    """The secrets of every whole ``text``: ``docs``' doc_id, the number of each kind of pattern,
    and ``found``, an array of (start, rank, end, kind) in order of place. Starts and ends count
    characters; the end is exclusive.

    Matches of one kind don't overlap; those of different kinds may. Kind ``random`` are runs of at
    least ``least_random`` letters, digits and ``+/_=-``, letters and digits both among them, that
    are likelier random than ordinary by ``ratios`` (see ``fit``). A null text is empty and has
    none. Every row gets its row, also with a null or repeated doc_id; other columns play no part.
    """
    text = F.col("text")
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matches = {kind: _matches(text, pattern, 2 if kind == "assign" else 0) for kind, pattern in PATTERNS.items()}
    matches["assign"] = F.filter(matches["assign"], lambda m: F.length(m["value"]) >= LEAST_ASSIGNED)
    runs = _matches(text, f"(?<!{_RUN}){_RUN}{{{least_random},}}+")
    known = f"^({PATTERNS['hex']}|{PATTERNS['access']})$"
    matches[RANDOM] = F.filter(runs, lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]")
                               & ~m["value"].rlike(known) & (randomness(m["value"], ratios) > 0))

    def ranked(kind: str, rank: int) -> Column:
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                    m["end"].alias("end"), F.lit(kind).alias("kind")))

    found = own.select("doc_id", *[m.alias(kind) for kind, m in matches.items()])
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in matches],
                        F.array_sort(F.concat(*[ranked(kind, k) for k, kind in enumerate(matches)])).alias("found"))


def listed(found: Column) -> Column:
    """Found secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents hold secrets, with a digest of those that have a known pattern."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_secrets(docs, fit(labelled_strings(docs)))
    return found.select(
        "doc_id", *[f"n_{kind}" for kind in PATTERNS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
