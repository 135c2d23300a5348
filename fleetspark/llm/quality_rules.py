"""Judge documents by simple rules and by the hosts they come from.

Every document is measured once. Failures of the rules are then counted per host, and each host's failure rate is
shrunk towards the common rate with a beta prior estimated from all hosts, so that a host with a handful of
documents is not judged by chance. The host's verdict goes back to its documents and decides how strictly the
softer rules are taken there. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.tables import materialize, read_table

MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of words inside repeated windows
WINDOW = 8
MAX_SYMBOLS = 10  # symbols per hundred words
MAX_DUPLICATE_LINES = 30  # per cent of lines
# Below the first shrunk failure rate a host is trusted, above the second it is distrusted.
TRUSTED, DISTRUSTED = 0.05, 0.5
PRIOR_LIMITS = (1.0, 1000.0)

#: Measures live in this struct column, so they cannot clash with a table's own columns.
MEASURES = "_quality_rules"
SPACES = " \t\n\x0b\x0c\r"


def _covered(starts: Column) -> Column:
    """Number of words that windows starting at these distinct, sorted word positions cover together."""
    gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                      lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each row's whole text. A NULL text has no words, lines or symbols.

    Every step is a column of its own, so that none is computed twice.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(F.translate(body, SPACES, " " * len(SPACES)), " "), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    steps = docs.withColumn("_words", words).withColumn("_lines", lines)
    # A window's identity is the hash of its words' hashes.
    steps = steps.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.transform(F.sequence(F.lit(1), F.size("_hashes") - WINDOW + 1),
                          lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))
    steps = steps.withColumn("_windows", F.when(F.size("_hashes") > WINDOW, windows))
    # Sorted by hash, equal windows are neighbours. Most texts repeat none and skip this.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    steps = steps.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    pairs = F.zip_with("_sorted", F.slice("_sorted", 2, F.size("_sorted")),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    steps = steps.withColumn("_starts", F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    n_lines = F.size("_lines")
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("_starts")), F.lit(0)).cast("long").alias("n_repeat_words"))
    return steps.withColumn(MEASURES, measures).drop("_words", "_lines", "_hashes", "_windows", "_sorted", "_starts")


def rules() -> dict[str, Column]:
    """The rules, each true for a document that breaks it."""
    m = F.col(MEASURES)
    return {
        "base": (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"]),
        "symbols": 100 * m["n_symbols"] > MAX_SYMBOLS * m["n_words"],
        "lines": 100 * m["n_dup_lines"] > MAX_DUPLICATE_LINES * m["n_lines"],
    }


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Each host's share of failing documents, shrunk by a beta prior that fits the spread of all hosts' shares.

    Columns: host, host_documents, host_rate. Documents without a host form one of their own.
    """
    broken = rules()
    counts = materialize(measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("host_documents"),
        F.count_if(broken["base"] | broken["symbols"] | broken["lines"]).alias("failures")), "hosts")
    share = F.col("failures") / F.col("host_documents")
    mean, spread = counts.agg(F.sum("failures") / F.sum("host_documents"), F.var_pop(share)).first()
    mean, (least, most) = mean or 0.0, PRIOR_LIMITS
    strength = min(max(mean * (1 - mean) / spread - 1, least), most) if spread else most
    return counts.select("host", "host_documents",
                         ((F.col("failures") + mean * strength) / (F.col("host_documents") + strength)).alias("host_rate"))


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """Add base_failed, host_rate and kept to measured rows.

    A row is dropped if it breaks a base rule; if it is full of symbols, unless its host is trusted; and if it repeats
    lines while its host is distrusted.
    """
    broken, rates = rules(), host_rates(measured, host)
    rate = F.col("host_rate")
    dropped = broken["base"] | (broken["symbols"] & (rate >= TRUSTED)) | (broken["lines"] & (rate > DISTRUSTED))
    return (measured.join(rates, F.col(host).eqNullSafe(rates["host"]), "left")
            .withColumn("base_failed", broken["base"]).withColumn("kept", ~dropped))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict for every document.

    One row per document, repeated rows included: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, host_rate.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    judged = judge(materialize(measure(docs).drop("text"), "measures"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(MEASURES)[n].alias(n) for n in names), "base_failed", "kept", "host_rate")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of a documents table that pass, with their columns as they were."""
    given = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_given")
    measured = materialize(measure(docs).select(given, "source", MEASURES), "measures")
    return judge(measured).where("kept").select("_given.*")
