"""Document quality rules with verdicts per host.

Each document gets a few counts over its whole text and fails the base rules
when it is short or mostly repeats itself.  Failures are then added up by host
(``source``), and each host's failure rate is shrunk towards the rate of all
hosts by a beta prior whose strength comes from how much hosts really differ.
Documents of hosts above ``max_host_rate`` are dropped as well, so a host with
few documents isn't judged by chance.

Everything is native column expressions.  Repeated three-word windows are found
inside the row: one sorted array of longs holds a hash in the high bits and the
position in the low bits, so equal windows stand side by side; the cost is
n log n for a text of n words, and nothing but the counts is ever shuffled.

Odd input: a null or empty text has no words and fails; documents without a host
share one; an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.5

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def _repeated_words(words: str, n_words: str) -> Column:
    """Words inside three-word windows that stand in the text twice or more; ``words`` is a column name."""
    bits = f"cast(ceil(log2({n_words} + 1)) as int)"
    keys = f"""sort_array(transform(sequence(0, {n_words} - 3),
        i -> shiftleft(xxhash64({words}[i], {words}[i + 1], {words}[i + 2]), {bits}) | i))"""
    same = "shiftrightunsigned(k, b) = shiftrightunsigned(get(x.keys, {}), b)"
    # Each transform over a one-element array binds a value that is used many times.
    places = f"""transform(array(named_struct('keys', {keys}, 'bits', {bits})), x -> sort_array(transform(
        filter(x.keys, (k, j) -> coalesce({same.format("j - 1")}, false) or coalesce({same.format("j + 1")}, false)),
        k -> k & (shiftleft(1L, x.bits) - 1))))""".replace(", b)", ", x.bits)")
    covered = f"""transform({places}, p -> aggregate(transform(p, (at, j) -> least(3L, coalesce(get(p, j + 1) - at, 3L))),
        0L, (total, n) -> total + n))[0]"""
    return F.expr(f"case when {n_words} < 3 then 0L else {covered} end")


def document_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    split = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        F.length(_without(text, _SPACES)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, _SYMBOLS))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        words.alias("words"),
    )
    sized = split.withColumn("n", F.size("words"))
    return sized.select(
        "doc_id",
        "host",
        F.col("n").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("words", "n").alias("n_repeat_words"),
    )


def host_verdicts(counts: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(host, n_docs, failure_rate, host_kept), the rate shrunk by a beta prior fitted to all hosts."""
    hosts = counts.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
    ).first()
    mean = total.failed / total.docs if total.docs else 0.0
    noise = mean * (1 - mean)
    # Variance between hosts, beyond what drawing documents explains (method of moments).
    between = (total.squares / total.docs - mean**2 - noise * total.hosts / total.docs) if total.docs else 0.0
    strength = min(1e6, max(1.0, noise / between - 1)) if between > 0 else 1e6
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select("host", "n_docs", shrunk.alias("failure_rate"), (shrunk <= max_host_rate).alias("host_kept"))


def judge_documents(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The counts of every document with ``base_failed``, its host's failure rate and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = materialize(document_counts(docs).withColumn("base_failed", failed), "quality-counts")
    hosts = host_verdicts(counts, max_host_rate).select("host", "failure_rate", "host_kept")
    return counts.join(hosts, "host").withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).drop("host_kept")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host", "failure_rate"]
    return judge_documents(read_table(spark, tables_dir, "documents")).select(columns)
