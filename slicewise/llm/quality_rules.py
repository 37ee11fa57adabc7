"""Document quality rules kept in a table and compiled into Spark expressions.

Everything runs inside the JVM on built-in functions: word, line and symbol
counts are array and string expressions, and the rule table becomes one
projection with a verdict per rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.llm.batches import read_documents

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Very common short words of English, German, French and Spanish: running prose always holds some.
STOP_WORDS = (
    "the of and to in is that for it with as was on by this "
    "der die das und von zu den mit ist ein eine im sich des "
    "le la les et un une des du que dans est pour pas "
    "el los las y en de se por con una del es su al"
)


class Rule(NamedTuple):
    """A document passes when ``least <= top / bottom <= most`` (no bound: None); 0 / 0 counts as 0."""

    name: str
    top: str
    bottom: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.35),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\t-\\r]+"), "")


def _repeated_words(words: Column, width: int = 3) -> Column:
    """Number of words inside ``width``-word windows that occur twice or more.

    Windows are sorted with their positions, so equal ones are neighbours and
    long texts cost n log n.
    """
    count = F.size(words) - width + 1

    def covered(windows: Column) -> Column:
        same = lambda x, i: F.get(windows, i)["h"].eqNullSafe(x["h"])
        repeated = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(*[x["at"] + k for k in range(width)])))))

    def windows(w: Column) -> Column:
        hashed = lambda x, i: F.struct(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]).alias("h"), i.alias("at"))
        return F.sort_array(F.transform(F.slice(w, F.lit(1), count), hashed))

    return F.when(count > 1, _let(words, lambda w: _let(windows(w), covered))).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """Counts per document that the rules are built from (null text: no words), beside the document as ``row``."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text"), _split_words(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    stop = "|".join(STOP_WORDS.split())
    long = lambda c: c.cast("long")
    return split.select(
        "row",
        long(F.size("words")).alias("n_words"),
        long(F.length(F.array_join("words", ""))).alias("word_chars"),
        long(F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", ""))).alias("n_symbols"),
        long(F.regexp_count("text", F.lit(f"(?i)(?<![^ \\t-\\r])(?:{stop})(?![^ \\t-\\r.,;:!?])"))).alias("n_stop_words"),
        long(_repeated_words(F.col("words"))).alias("n_repeat_words"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
    ).select(
        "*", long(F.col("lines.all")).alias("n_lines"), long(F.col("lines.all") - F.col("lines.distinct")).alias("n_dup_lines")
    ).drop("lines")


def _passes(rule: Rule) -> Column:
    top, bottom = F.col(rule.top), F.col(rule.bottom)
    tests = [top >= rule.least * bottom] if rule.least is not None else []
    tests += [top <= rule.most * bottom] if rule.most is not None else []
    verdict = F.lit(True)
    for test in tests:
        verdict = verdict & test
    return verdict


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Apply a rule table to every row of ``docs``, of which only ``text`` is read.

    Returns one row per input row: ``row`` (all its columns), the measures, ``base_failed`` (fewer than
    ``min_words`` words, or more than ``max_repeated`` percent of them in
    repeated three-word windows), ``failed_rules`` (names of the rules it
    breaks) and ``kept``. A null or empty text has no words and fails.
    Repeated rows are judged like any other.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    broken = F.filter(F.array(*[F.when(~_passes(r), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    return (
        measures(docs)
        .select("*", base.alias("base_failed"), broken.alias("failed_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts for the whole ``documents`` table."""
    return judge(read_documents(spark, data_dir)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_stop_words", "failed_rules",
    )
