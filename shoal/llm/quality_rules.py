"""Quality rules whose thresholds follow each language and source, by quantile sketches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.staging import staged
from shoal.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "[#*$%&|<>]"
SPACES = r"\x20\x09-\x0D"
SKETCH_K = 800
MIN_GROUP = 200  # documents from which a language and source have thresholds wholly of their own


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ``share`` lies above what is usual in their group.

    The threshold is the upper quartile plus ``width`` times the distance from
    the median to it, that distance counting as ``least`` at least: a group of
    nearly equal documents doesn't reject ordinary variation.
    """

    share: str
    width: float
    least: float


RULES = (
    Rule("symbol_share", 6.0, 0.01),
    Rule("upper_share", 6.0, 0.05),
    Rule("dup_line_share", 6.0, 0.1),
)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW_WORDS words that the text has twice or more."""

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= WINDOW_WORDS, F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda i: F.xxhash64(*[w[i + k] for k in range(WINDOW_WORDS)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = _bound(placed, lambda p: F.filter(
            p, lambda e, i: (e["h"] == F.get(p, i - 1)["h"]) | (e["h"] == F.get(p, i + 1)["h"])))
        starts = F.sort_array(F.transform(repeated, lambda e: e["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n")),
            lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(WINDOW_WORDS), at - seen["last"]))
                                      .alias("n")),
            lambda seen: seen["n"])

    return _bound(windows(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def text_measures(docs: DataFrame) -> DataFrame:
    """One row of counts per document: words, their characters, symbols, upper-case letters, lines, repeats.

    Words are runs of characters other than ASCII white space; a null text has
    none. Repeated lines and word windows are counted within a text, the first
    occurrence of a window included.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    line_counts = _bound(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    word_counts = _bound(words, lambda x: F.struct(
        F.size(x).alias("n_words"), F.length(F.array_join(x, "")).alias("word_chars"),
        _repeat_words(x).alias("n_repeat_words")))
    counted = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_upper"),
        line_counts.alias("_l"), word_counts.alias("_w"))
    return counted.select(
        "doc_id", "lang", "source", "n_symbols", "n_upper",
        *[F.col(c).cast("long").alias(c.partition(".")[2])
          for c in ("_w.n_words", "_w.word_chars", "_w.n_repeat_words", "_l.n_lines", "_l.n_dup_lines")])


def _with_shares(measures: DataFrame) -> DataFrame:
    """Measures with the shares that rules look at, and the fixed base rule."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return measures.withColumns({
        "symbol_share": F.col("n_symbols") / chars, "upper_share": F.col("n_upper") / chars,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))})


def thresholds(shares: DataFrame, rules: tuple[Rule, ...] = RULES, min_group: int = MIN_GROUP) -> DataFrame:
    """(lang, source, max_<share> ...): the largest usual value of each share per language and source.

    Each group's values go into a quantile sketch while they are read; a large
    group only sends sketches. Sketches merge, so those of a language and of all
    documents need no other pass. A group of under ``min_group`` documents lies
    between its language's thresholds and its own, and a small language between
    those of all documents and its own: the more documents, the nearer to its
    own, by the root of their number, as the error of a quantile falls with it.
    """
    names = [r.share for r in rules]
    groups = staged(shares.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(s, F.lit(SKETCH_K)).alias(s) for s in names]),
        "quality-sketches")

    def limits(sketches: DataFrame, *keys: str, prefix: str) -> DataFrame:
        found = []
        for rule in rules:
            middle = F.kll_sketch_get_quantile_double(rule.share, F.lit(0.5))
            upper = F.kll_sketch_get_quantile_double(rule.share, F.lit(0.75))
            found.append((upper + rule.width * F.greatest(upper - middle, F.lit(rule.least))).alias(prefix + rule.share))
        trust = F.least(F.lit(1.0), F.sqrt(F.col("n") / max(min_group, 1)))
        return sketches.where("n > 0").select(*keys, trust.alias(prefix + "trust"), *found)

    def between(share: str) -> Column:
        value = F.col("all_" + share)
        for prefix in ("lang_", "own_"):
            value = value + F.col(prefix + "trust") * (F.col(prefix + share) - value)
        return value

    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in names]]
    own = limits(groups, "lang", "source", prefix="own_")
    of_lang = limits(groups.groupBy("lang").agg(*merged), "lang", prefix="lang_")
    of_all = limits(groups.agg(*merged), prefix="all_").withColumn("_one", F.lit(1))
    joined = own.withColumn("_one", F.lit(1)).join(of_lang, "lang").join(of_all, "_one")
    return joined.select("lang", "source", *[between(s).alias("max_" + s) for s in names])


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_group: int = MIN_GROUP) -> DataFrame:
    """Counts and the verdict ``kept`` for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` holds for fewer than MIN_WORDS words, or if over
    MAX_REPEAT_PERCENT of them lie in repeated windows. Thresholds are learned
    from the documents that pass this, per language and source, and a document
    is kept if it passes and no share exceeds its group's threshold. A null
    language or source is a group of its own; a null or empty text fails.
    ``failed_rules`` names what a document failed.
    """
    measured = staged(_with_shares(text_measures(docs)), "quality-measures")
    limits = thresholds(measured.where("NOT base_failed"), rules, min_group)
    judged = measured.join(limits, ["lang", "source"], "left")
    broken = F.array_compact(F.array(
        F.when(F.col("base_failed"), F.lit("base")),
        *[F.when(F.col(r.share) > F.col("max_" + r.share), F.lit(r.share)) for r in rules]))
    return judged.withColumn("failed_rules", broken).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (F.size("failed_rules") == 0).alias("kept"), "failed_rules")


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject; each row is judged by its own text, whatever its doc_id."""
    rows = docs.select(F.struct("*").alias("doc_id"), "text", "lang", "source")  # the row itself stands for its id
    return judge_quality(rows).where("kept").select("doc_id.*")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts over the whole documents table."""
    return judge_quality(read_table(spark, root, "documents"))
