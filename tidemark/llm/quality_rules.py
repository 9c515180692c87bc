"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit
per failed rule, so that policies can be changed, compared and ablated without reading
the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import computed_once, read_table, text_of

WORD = r"[^\x20\x09-\x0D]+"

#: Rule name to the condition under which a document fails it. The order gives the bits.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "shouting": "10 * n_shouts > 3 * n_words",
}
BIT = {name: 1 << k for k, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BIT[r] for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(RULES))


def _words(body: Column) -> Column:
    """The words of a text. Plain replacement and splitting cost half of a pattern search."""
    for c in "\t\n\x0b\x0c\r":
        body = F.replace(body, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(body, " "), "")


def _repeated_words(words: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows that occur again in the text.

    Each window becomes one long: part of a hash of its words above, its position in the low
    ``bits`` bits. Sorting brings equal windows together in n log n steps, so that very
    long texts stay cheap. Of the windows that meet there, whole hashes tell which are equal.
    """
    none = "cast(array() AS array<int>)"
    windows = words.withColumn("bits", F.length(F.bin("n_words"))).withColumn(
        "windows",
        computed_once(F.expr(f"""sort_array(transform(if(n_words > 2, sequence(0, n_words - 3), {none}),
                   i -> shiftleft(xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]), bits) | i))""")),
    )
    met = windows.withColumn(
        "met",
        computed_once(F.expr(f"""array_sort(array_distinct(flatten(transform(
                   filter(if(n_words > 3, sequence(1, n_words - 3), {none}),
                          k -> shiftright(windows[k], bits) = shiftright(windows[k - 1], bits)),
                   k -> array(windows[k - 1] & (shiftleft(1L, bits) - 1), windows[k] & (shiftleft(1L, bits) - 1))))))""")),
    ).drop("windows", "bits").withColumn(
        "met",
        computed_once(F.expr("""array_sort(transform(met, i -> struct(
                   xxhash64(hashes[cast(i AS int)], hashes[cast(i AS int) + 1], hashes[cast(i AS int) + 2]) AS hash, i AS at)))""")),
    ).drop("hashes")
    again = met.withColumn(
        "again",
        computed_once(F.expr("""array_sort(transform(filter(met, (m, k) ->
                   (k > 0 AND met[greatest(k - 1, 0)].hash = m.hash) OR (k < size(met) - 1 AND met[least(k + 1, size(met) - 1)].hash = m.hash)), m -> m.at))""")),
    ).drop("met")
    return again.withColumn(
        "n_repeat_words",
        F.expr(f"""if(size(again) = 0, 0L, 3L + aggregate(if(size(again) > 1, sequence(1, size(again) - 1), {none}),
                   0L, (sum, k) -> sum + least(3L, again[k] - again[k - 1])))"""),
    ).drop("again")


def measure(docs: DataFrame, id_col: str = "doc_id", text: str = "text", with_row: bool = False) -> DataFrame:
    """Per document its id and the counts that the rules use; null and empty texts count 0.
    ``with_row`` adds the whole document as ``row``.

    Words are runs of characters other than ASCII white space. A line counts as repeated
    if it has a word and equals an earlier line.
    """
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] * with_row
    body = docs.select(F.col(id_col).alias("doc_id"), text_of(text).alias("body"), *row)
    row = ["row"] * with_row
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(WORD))
    counted = body.select(
        "doc_id", *row,
        computed_once(_words(F.col("body"))).alias("words"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit(r"!!")).cast("long").alias("n_shouts"),
        computed_once(lines).alias("lines"),
    ).select(
        "doc_id", *row, "n_symbols", "n_shouts",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("words").alias("n_words"),
        computed_once(F.transform("words", lambda w: F.xxhash64(w))).alias("hashes"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    return _repeated_words(counted).withColumn("n_words", F.col("n_words").cast("long"))


def ledger(docs: DataFrame, id_col: str = "doc_id", text: str = "text", with_row: bool = False) -> DataFrame:
    """The measurements of every document and ``failed_rules``, a bit for each failed rule."""
    bits = [F.when(F.expr(rule), F.lit(BIT[name])).otherwise(F.lit(0)) for name, rule in RULES.items()]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return measure(docs, id_col, text, with_row).withColumn("failed_rules", failed.cast("long"))


def fails(policy: Policy) -> Column:
    """Whether a row of the ledger fails any rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) != 0


def kept_documents(docs: DataFrame, policy: Policy = STANDARD, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that fail no rule of the policy, with all their columns."""
    return ledger(docs, id_col, text, with_row=True).where(~fails(policy)).select("row.*")


def ablation(rows: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger is first counted per distinct bitmask, of which there are at most two to
    the power of the number of rules.
    """
    masks = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("mask")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BIT[r]).alias("bit")) for r in policy.rules]))
    hit = F.col("mask").bitwiseAND(F.col("r.bit")) != 0
    return masks.select("mask", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_by_this"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and the standard policy's verdict."""
    rows = ledger(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE).alias("base_failed"), (~fails(BASE) & ~fails(STANDARD)).alias("kept"),
        "failed_rules", F.lit(STANDARD.version).alias("policy"),
    )
