"""Quality rules kept as a ledger: measurements and one bit per failed rule.

Every rule is evaluated once per document. Which failures reject a document is
decided later by a versioned policy, a mask over the bits, so policies can be
changed, compared and ablated without reading a text again. Everything is a
DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Rules in the order of their bits; each is true when a document fails it.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 2 * n_dup_lines > n_lines",
}
BASE = ("too_few_words", "repeated_phrases")
#: Versions of the policy: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "1": BASE,
    "2": (*BASE, "symbols", "long_words", "short_words", "repeated_lines"),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``."""
    return sum(1 << [*RULES].index(r) for r in rules)


def _bind(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words that lie in a ``size``-word window found twice or more in the array ``words``.

    Each window becomes one long: its hash, with the low bits replaced by its
    position (as many bits as the number of words needs). Sorting these puts
    equal windows side by side in n log n steps, whatever repeats. Those that
    match are then held against each other by their whole hashes.
    """

    def window(h: Column, i: Column) -> Column:
        return F.xxhash64(*[F.get(h, i + k) for k in range(size)])

    def windows(h: Column, n: Column) -> Column:
        bits = F.ceil(F.log2(n + F.lit(1))).cast("int")
        at = F.sequence(F.lit(0), n - size)
        keyed = F.transform(at, lambda i: F.call_function("shiftleft", F.call_function("shiftright", window(h, i), bits), bits).bitwiseOR(i.cast("long")))
        return _bind(F.sort_array(keyed), lambda s: _bind(confirmed(h, s, bits), covered))

    def confirmed(h: Column, s: Column, bits: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            return F.coalesce(F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0, F.lit(False))

        again = F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1)))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        whole = F.transform(again, lambda x: _bind(x.bitwiseAND(low), lambda at: F.struct(window(h, at.cast("int")).alias("hash"), at.alias("at"))))

        def equal(x: Column, y: Column) -> Column:
            return F.coalesce(x["hash"] == y["hash"], F.lit(False))

        return _bind(F.sort_array(whole), lambda w: F.sort_array(F.transform(F.filter(w, lambda x, i: equal(x, F.get(w, i + 1)) | equal(x, F.get(w, i - 1))), lambda x: x["at"])))

    def covered(starts: Column) -> Column:
        # Each window adds the words that the windows before it don't cover.
        return F.aggregate(
            starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
            lambda acc, x: F.struct((acc["n"] + x + size - F.greatest(acc["end"], x)).alias("n"), (x + size).alias("end")),
            lambda acc: acc["n"],
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > size, _bind(hashes, lambda h: windows(h, F.size(h)))).otherwise(F.lit(0)).cast("long")


def measure(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Return each document's ``doc_id``, measurements and ``failed``, the bits of the rules it fails.

    The columns named in ``keep`` come along as the struct ``kept_columns``. A
    null or empty text has no words. Repeated rows are measured one by one.
    """
    carried = [F.struct(*keep).alias("kept_columns")] if keep else []
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    measured = (
        documents.select("doc_id", text.alias("_text"), words.alias("_words"), lines.alias("_lines"), *carried)
        .select(
            "doc_id",
            F.size("_words").cast("long").alias("n_words"),
            F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("_words")).alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            *(["kept_columns"] if keep else []),
        )
    )
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(failed: Column, policy: str) -> Column:
    """Whether the bits ``failed`` hold no failure that ``policy`` rejects."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that it alone rejects.

    The ledger is first counted by its bits, so at most one row per
    combination of failures is shuffled.
    """
    whole = mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(whole)).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return (
        patterns.select("failed", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )


def apply_quality_rules(spark: SparkSession, data_dir: str, policy: str = "2") -> DataFrame:
    """Measure all documents and say which ones ``policy`` keeps."""
    ledger = measure(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failed"), "1")).alias("base_failed"), passes(F.col("failed"), policy).alias("kept"), "failed",
    )
