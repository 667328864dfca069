"""Quality rules as a ledger of failure bits.

``measure`` evaluates every rule once for each text and stores the measurements
with one bit for each failed rule.  Policies are versioned sets of rules: they
only compare bits, so a new policy or an ablation reads no text again.

Everything here is Spark's own functions, and no step needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Each rule with the condition under which a text fails it.  The position is the rule's bit: only append.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 20 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 25 * n_words",
    "marks": "100 * n_marks > 20 * word_chars",
    "symbols_to_words": "10 * n_symbols > n_words",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words", "marks"),
    # A text with a symbol between most words has few symbols for its characters, but many for its words.
    "3": ("few_words", "repeated_words", "symbols_to_words", "repeated_lines", "long_words", "marks"),
}


def mask(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of every whole text, and ``failures``, the bits of the rules that it fails.

    Words are runs without ASCII white space.  A null text has no words, like
    an empty one.  Columns of ``docs`` with the name of a measurement are
    replaced.  Repeated word triples are found by 64-bit hashes.
    """
    added = "n_words word_chars n_symbols n_marks n_lines n_dup_lines n_repeat_words failures".split()
    docs = docs.drop(*(x for x in added if x != text))
    own = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    whole = F.coalesce(F.col(text), F.lit(""))
    split = F.filter(F.split(whole, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    rows = docs.select(own, split.alias("words"), lines.alias("lines")).select(
        "row",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.array_join("words", "").alias("joined"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    triples = F.when(
        F.col("n_words") >= 3,
        F.transform(
            F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int")),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select(
        "row",
        "n_words",
        F.length("joined").cast("long").alias("word_chars"),
        _occurrences("joined", SYMBOLS).alias("n_symbols"),
        _occurrences("joined", "!?").alias("n_marks"),
        "n_lines",
        "n_dup_lines",
        triples.alias("triples"),
    )
    # Only texts with a repeated triple pay for sorting theirs.
    in_order = F.when(
        F.size("triples") > F.size(F.array_distinct("triples")),
        F.array_sort(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    rows = rows.withColumn("triples", in_order)
    neighbours = F.zip_with(
        "triples",
        F.slice("triples", F.lit(2), F.size("triples")),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    covered = F.flatten(F.transform(F.flatten(neighbours), lambda i: F.array(i, i + 1, i + 2)))
    repeated = F.when(F.col("triples").isNull(), 0).otherwise(F.size(F.array_distinct(covered)))
    rows = rows.withColumn("n_repeat_words", repeated.cast("long")).drop("triples")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    # An expression that depends on the task keeps Spark from copying all measurements into filters on the bits.
    nothing = F.when(F.spark_partition_id() < 0, 1).otherwise(0)
    failures = sum(bits, nothing).cast("long")
    return rows.withColumn("failures", failures).select("row.*", *added)


def _occurrences(column: str, characters: str) -> Column:
    return (F.length(column) - F.length(F.translate(column, characters, ""))).cast("long")


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that the policy would keep without it.

    The ledger is first reduced to one row for each pattern of failures.
    """
    patterns = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    chosen = [(rule, mask([rule])) for rule in POLICIES[policy]]
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(b).cast("long").alias("bit")) for r, b in chosen]))
    failed = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long"))
    return (
        patterns.select(failed.alias("failed"), "n", rules.alias("at"))
        .groupBy("at.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("at.bit")) != 0, F.col("n"))), F.lit(0)).alias("fail"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("at.bit"), F.col("n"))), F.lit(0)).alias("fail_alone"),
        )
    )
