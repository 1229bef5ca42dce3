"""Quality rules for documents and for the hosts they come from.

A document fails by itself if it is very short or mostly repeats itself. Failures are then counted
per host. Host failure rates are shrunk towards the rate of all hosts, by a beta prior fitted to
the hosts, so that a few documents can't condemn a small host. A host whose shrunk rate is above
``most`` takes all its documents with it.

A null text has no words and fails. Documents without a host are judged by themselves alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import join_dimension
from airshed.session import checkpoint_root

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def measures(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and, for each text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Words are split at ASCII white space. A repeated word lies in a window of five words that
    stands at least twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _SPACES, "") != "")
    hashes = F.transform(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    found = documents.select(
        *keep,
        F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"), hashes.alias("_h"))
    h = F.col("_h")
    windows = F.transform(F.slice(h, 1, F.greatest(F.size(h) - 4, F.lit(0))),
                          lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, 5))))
    found = found.select(
        *keep, F.size(h).cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), windows.alias("_w"))
    w = F.col("_w")
    # windows in order of their hash, only where any stands twice
    ordered = F.when(F.size(F.array_distinct(w)) < F.size(w), F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i")))))
    found = found.withColumn("_s", ordered).drop("_w")
    return found.withColumn("n_repeat_words", F.coalesce(_covered(F.col("_s")), F.lit(0)).cast("long")).drop("_s")


def _covered(s: Column) -> Column:
    """Words under the windows of ``s`` whose hash also stands beside them."""
    twice = F.filter(s, lambda x, k: (x.w == F.get(s, k + 1).w) | ((k > 0) & (x.w == F.get(s, F.greatest(k - 1, F.lit(0))).w)))
    at = F.sort_array(F.transform(F.filter(twice, lambda x: x.isNotNull()), lambda x: x.i))
    start = F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last"))
    return F.aggregate(at, start, lambda a, i: F.struct((a.n + F.least(F.lit(5), i - a.last)).alias("n"), i.alias("last")), lambda a: a.n)


def host_rates(judged: DataFrame, host: str = "source", failed: str = "base_failed") -> DataFrame:
    """(host, n_docs, n_failed, failure_rate): the rate is shrunk by a beta prior.

    The prior has the mean of the hosts' own rates, and their variance less the part that chance adds to
    it: a host with few documents has a rate far from its true one. Where chance explains all of it, hosts
    count as alike. One row, that of the prior, comes to the driver.
    """
    hosts = (judged.where(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    chance = rate * (1 - rate) / (F.col("n_docs") - 1)
    prior = hosts.where("n_docs > 1").agg(F.avg(rate).alias("mean"), (F.var_samp(rate) - F.avg(chance)).alias("var")).first()
    mean = min(max(prior["mean"] or 0.0, 1e-3), 1 - 1e-3)
    strength = min(max(mean * (1 - mean) / max(prior["var"] or 0.0, 1e-9) - 1, 1.0), 1e6)
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(documents: DataFrame, most: float = 0.5, fewest_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """doc_id, the measures, ``base_failed`` and ``kept`` of every row."""
    checkpoint_root(documents.sparkSession)
    n = F.col("n_words")
    failed = (n < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * n)
    # the texts are read once; what they come down to is a few numbers a row
    judged = measures(documents, "doc_id", "source").withColumn("base_failed", failed).checkpoint()
    condemned = host_rates(judged).where(F.col("failure_rate") > most).select("source", F.lit(True).alias("_condemned"))
    kept = ~F.col("base_failed") & F.col("_condemned").isNull()
    return (join_dimension(judged, condemned, "source", "left").withColumn("kept", kept)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source"))
