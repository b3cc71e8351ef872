"""Quality rules for texts: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a window whose repetition counts.
WINDOW = 5
#: Frequent short words of running text in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it with as was on are by this be at from or an not have",
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "de la le et les des en un du une que est pour qui dans par sur au plus ne se ce pas",
    "de la que el en y a los se del las un por con no una su para es al lo como",
)


@dataclass(frozen=True)
class Rule:
    """A text passes if `ratio`, an expression over the measures, lies between `least` and `most`."""

    name: str
    ratio: str
    least: float | None = None
    most: float | None = None

    def passes(self) -> Column:
        value = F.expr(self.ratio)
        low = F.lit(True) if self.least is None else value >= self.least
        return low & (F.lit(True) if self.most is None else value <= self.most)


#: Measures: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_stop_words.
RULES = (
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    Rule("repeated_lines", "if(n_lines < 5, 0, n_dup_lines / n_lines)", most=0.3),
    Rule("stop_words", "if(n_words < 50, 1, n_stop_words / n_words)", 0.01),
)


def _let(value: Column, body) -> Column:
    """body(value) with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _covered(places: Column) -> Column:
    """Words that windows at the given places, in ascending order, cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(places, start, lambda done, at: F.struct(
        (at + WINDOW).alias("end"), (done["n"] + at + WINDOW - F.greatest(done["end"], at)).alias("n")),
        lambda done: done["n"])


def _repeated_words(words: Column) -> Column:
    """Words in WINDOW-word windows that occur twice or more, the first occurrence included."""
    def in_windows(hashes: Column) -> Column:
        repeats = lambda rows: F.filter(rows, lambda row, i: (
            F.coalesce(F.get(rows, i - 1)["hash"] == row["hash"], F.lit(False))
            | F.coalesce(F.get(rows, i + 1)["hash"] == row["hash"], F.lit(False))))
        numbered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        places = _let(numbered, lambda rows: F.array_sort(F.transform(repeats(rows), lambda row: row["at"])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_covered(places))

    def in_words(hashed: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashed) - WINDOW),
                              lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(WINDOW))))
        return F.when(F.size(hashed) < WINDOW, 0).otherwise(_let(windows, in_windows))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), in_words).cast("long")


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, least_words: int = 10,
                     most_repeated_percent: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every whole text and apply the rules to it, in one projection without a shuffle.

    Returns doc_id, the measures n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, then
    base_failed (too short or too repetitive), kept (no base failure and no rule broken), broken_rules and
    n_lines, n_stop_words. A NULL text counts as empty and fails. Windows are compared by 64-bit hashes.
    """
    stop_words = F.array(*(F.lit(w) for w in sorted({w for line in STOP_WORDS for w in line.split()})))
    text = F.coalesce(F.col(text_column), F.lit(""))
    worded = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"),
                         F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)).alias("words"),
                         F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\v\f\r", "")) > 0).alias("lines"))
    measured = worded.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.array_contains(stop_words, F.lower(w)))).cast("long").alias("n_stop_words"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    broken = F.array_compact(F.array(*(F.when(~rule.passes(), F.lit(rule.name)) for rule in rules)))
    judged = measured.withColumn("base_failed", failed).withColumn(
        "broken_rules", F.when(F.col("n_words") > 0, broken).otherwise(F.array().cast("array<string>")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"),
                         "broken_rules", "n_lines", "n_stop_words")
