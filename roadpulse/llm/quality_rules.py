"""Rule-based quality filter: text statistics, then an n-gram likelihood test.

A document first has to pass plain statistics (enough words, few repeated word
windows). It is then kept if its n-grams are likely enough under trusted text
compared with the raw corpus, per n-gram. Every step is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import ngram_ratio
from roadpulse.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SHORT_TEXT_NGRAMS = 100
LEAST_RATIO = -0.02


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur at least twice in the text.

    Window hashes are sorted together with their places; equal neighbours are
    repeats, and the places they cover are counted once. Texts without any
    repeat skip the sorting.
    """
    count = F.greatest(F.size(words) - (width - 1), F.lit(0))
    windows = F.transform(
        F.slice(words, F.lit(1), count), lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width)))
    )
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def repeated(ordered: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"])

    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        step = lambda a, p: F.struct((p + width).alias("end"), (a["n"] + p + width - F.greatest(a["end"], p)).alias("n"))
        return F.aggregate(places, start, step, lambda a: a["n"])

    # One-element arrays bind a value to a name, so it is computed once.
    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    counted = once(F.sort_array(placed), lambda ordered: covered(F.sort_array(repeated(ordered))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), counted).otherwise(0)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed (a null text has no words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, " \t\x0b\f\r", "") != "")
    return (
        ngram_ratio.with_words(docs)
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", repeated_window_words(F.col("_words")).cast("long"))
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
        .drop("_lines")
    )


def judge(docs: DataFrame, labels: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """All documents with their statistics, ``mean_log_ratio`` and ``kept``.

    The log-likelihood ratio is divided by the number of n-grams plus a
    constant, so a few odd words do not condemn a short text. The same text
    always gets the same verdict. Columns of the input named like an added one
    are replaced.
    """
    ratios = ngram_ratio.fit_log_ratios(docs, ngram_ratio.trusted_ids(labels))
    return (
        with_text_statistics(docs)
        .withColumn(
            "mean_log_ratio",
            ngram_ratio.log_ratio_sum(F.col("_words"), ratios) / (2 * F.col("n_words") + SHORT_TEXT_NGRAMS),
        )
        .drop("_words")
        .withColumn("kept", ~F.col("base_failed") & (F.col("mean_log_ratio") >= least_ratio))
    )


def keep_by_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the input's columns."""
    return judge(docs, labels).where("kept").select(*docs.columns)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, read_table(spark, folder, "labels")).drop("text")
