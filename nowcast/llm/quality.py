"""Document quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document. The ledger stores which rules failed (one bit
each) beside the measurements they used, so a policy - a named set of rules - is applied
later with one bitwise test, and the effect of adding or dropping a rule is read from
counts per bit pattern instead of another pass over the texts.

Defined results: a null text counts as an empty one and fails ``few_words``; repeated rows
give repeated rows; an empty table gives an empty ledger; other columns are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
WINDOW = 5

#: Each rule's failure condition over the measurements. A rule's bit is its place here, so
#: new rules go to the end and stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "word_length": "word_chars > 15 * n_words OR word_chars < 2 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": list(RULES),
}


def rule_mask(rules) -> int:
    """The bits of some rules, as one number."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def _repeated_words(sorted_windows: Column, width: Column) -> Column:
    """Number of words covered by windows whose hash occurs more than once.

    Each element holds a window's hash above its position; equal hashes are neighbours.
    """
    def hash_of(value):
        return F.call_function("shiftright", value, width)

    def repeated(value, place):
        return F.coalesce(hash_of(value) == hash_of(F.get(sorted_windows, place - 1)), F.lit(False)) | F.coalesce(
            hash_of(value) == hash_of(F.get(sorted_windows, place + 1)), F.lit(False)
        )

    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1
    return F.sort_array(F.transform(F.filter(sorted_windows, repeated), lambda value: value.bitwiseAND(low_bits)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every whole text.

    Repeats are found inside the row: a document's five-word windows are hashed, sorted and
    compared with their neighbours, so nothing is shuffled and cost is n log n in its words.
    A window's hash keeps 64 bits less those its position needs (44 for a million words).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = docs.select(
        F.col(id_col),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    )
    counted = words.select(
        id_col,
        "n_symbols",
        "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("words"))).alias("width"),
        "words",
    )
    windows = F.transform(
        F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(
            F.array().cast("array<int>")
        ),
        lambda i: F.call_function("shiftleft", F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]), F.col("width"))
        .bitwiseOR(i.cast("long")),
    )
    sorted_windows = counted.withColumn("windows", F.sort_array(windows)).drop("words")
    places = sorted_windows.withColumn("places", _repeated_words(F.col("windows"), F.col("width"))).drop("windows")
    covered = F.transform(
        "places", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - at, F.lit(WINDOW))).cast("long")
    )
    return places.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_capitals",
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"),
    )


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements plus ``failed_bits``: one bit for each rule of ``RULES`` that failed.

    Rows are counted on the way, which keeps the optimiser from repeating every measurement
    inside the filters that callers apply to the ledger.
    """
    bits = F.lit(0).cast("long")
    for place, condition in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(condition), F.lit(1 << place)).otherwise(F.lit(0)).cast("long")
    entries = measure(docs, id_col, text_col).withColumn("failed_bits", bits)
    return entries.observe(f"judged_documents_{uuid.uuid4().hex}", F.count("*").alias("rows"))


def passes(policy: str, bits: str = "failed_bits") -> Column:
    """True where none of the policy's rules failed."""
    return F.col(bits).bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("long")) == 0


def keep(docs: DataFrame, policies: list[str], text_col: str = "text") -> DataFrame:
    """The rows that pass every policy, in place: nothing is shuffled or joined."""
    entries = ledger(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), id_col="row")
    for policy in policies:
        entries = entries.where(passes(policy))
    return entries.select("row.*")


def ablations(entries: DataFrame) -> DataFrame:
    """Per policy and rule: documents the rule fails, and those only it rejects.

    Documents are first counted per bit pattern, so the report works on at most two to the
    number of rules rows, whatever the ledger's size.
    """
    cases = F.array(*[
        F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                 F.lit(rule_mask(rules)).cast("long").alias("mask"), F.lit(rule_mask([rule])).cast("long").alias("bit"))
        for policy, rules in POLICIES.items() for rule in rules
    ])
    patterns = entries.groupBy("failed_bits").agg(F.count("*").alias("n"))
    failed = F.col("failed_bits").bitwiseAND(F.col("case.mask"))
    return (
        patterns.select("failed_bits", "n", F.explode(cases).alias("case"))
        .groupBy("case.policy", "case.rule")
        .agg(
            F.sum(F.when(failed.bitwiseAND(F.col("case.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(failed == F.col("case.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
            F.sum(F.when(failed != 0, F.col("n")).otherwise(0)).alias("n_rejected"),
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality ledger of all documents with the verdicts of the base and current policies."""
    return ledger(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes("v1")).alias("kept"),
        "failed_bits",
    )
