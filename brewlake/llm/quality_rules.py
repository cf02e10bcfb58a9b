"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule bounds one measure of a text: its length, or a ratio of symbols,
stop words, letters or lines.  All measures and all bounds become a single
column built from Spark's own functions, so judging a corpus is one scan
without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.text import WHITE_SPACE, let, words
from brewlake.session import read_input

NOT_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is in it was for on are as by this from at or an "
    "der die das und ist nicht ein eine von mit zu den auf sich des dem für "
    "le la les et est une des dans que pour qui pas du un de en au sur "
    "el los las que y en por con para una del se no su al"
).split()


class Rule(NamedTuple):
    """Texts whose ``measure`` lies outside ``[lowest, highest]`` are rejected."""

    name: str
    measure: str
    lowest: float | None = None
    highest: float | None = None


RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 20.0),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "words_per_stop_word", None, 20.0),
    Rule("words_with_letters", "letter_word_share", 0.6, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
    Rule("unfinished_lines", "ellipsis_line_share", None, 0.3),
)

MIN_WORDS = 10
MAX_REPEATED_WORDS_PERCENT = 20


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Words covered by windows of five words that occur twice or more.

    Windows are compared by a 64-bit hash.  A repeated window holds a repeated
    run of four words, so only texts with such a run pay for the last word and
    for the sort that finds the covered positions.
    """

    def joined(runs: Column, others: Column, distance: int) -> Column:
        """Hash of the run at each position with the one ``distance`` on."""
        pairs = F.transform(runs, lambda h, i: F.xxhash64(h, F.get(others, i + distance)))
        return F.slice(pairs, F.lit(1), F.greatest(F.size(others) - distance, F.lit(0)))

    def repeated_starts(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda e, i: (F.get(ordered, i - 1)["h"].eqNullSafe(e["h"])) | (F.get(ordered, i + 1)["h"].eqNullSafe(e["h"])),
        )
        return F.sort_array(F.transform(twice, lambda e: e["at"]))

    def covered(hashed: Column) -> Column:
        ordered = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        total = F.aggregate(
            let(ordered, repeated_starts),
            start,
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"), at.alias("last")),
        )["n"]
        return F.when(_all_different(hashed), F.lit(0)).otherwise(total)

    def of_hashes(one: Column) -> Column:
        fours = let(joined(one, one, 1), lambda two: joined(two, two, 2))
        return let(
            fours,
            lambda four: F.when(_all_different(four), F.lit(0)).otherwise(let(joined(four, one, 4), covered)),
        )

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), of_hashes)


def _all_different(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def _counts(text: Column) -> Column:
    """Struct of the whole-number counts that all measures derive from."""
    text = F.coalesce(text, F.lit(""))

    def of(tokens: Column, lines: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _words_in_repeated_windows(tokens).cast("long").alias("n_repeat_words"),
            F.size(F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
            F.size(F.filter(tokens, lambda w: w.rlike(r"\p{L}"))).alias("n_letter_words"),
            F.size(lines).alias("n_lines"),
            F.size(F.filter(lines, lambda s: s.endswith("...") | s.endswith("…"))).alias("n_ellipsis_lines"),
        )

    filled_lines = F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(WHITE_SPACE)) != "")
    return let(words(text), lambda tokens: let(filled_lines, lambda lines: of(tokens, lines)))


def _measures(counts: Column) -> dict[str, Column]:
    n_words = F.greatest(counts["n_words"], F.lit(1))
    n_lines = F.greatest(counts["n_lines"], F.lit(1))
    return {
        "mean_word_chars": counts["word_chars"] / n_words,
        "symbols_per_word": counts["n_symbols"] / n_words,
        "words_per_stop_word": counts["n_words"] / (counts["n_stop_words"] + 1),
        "letter_word_share": counts["n_letter_words"] / n_words,
        "repeated_line_share": counts["n_dup_lines"] / n_lines,
        "ellipsis_line_share": counts["n_ellipsis_lines"] / n_lines,
    }


def verdict(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Counts, broken rules and decision for one text, as a struct.

    ``base_failed`` is true for texts of under ten words or with more than a
    fifth of their words in repeated five-word windows.  ``broken`` names the
    threshold rules that the text breaks, in the table's order; ``kept`` is
    true when neither applies.  NULL and blank texts have zero words and are
    rejected.
    """

    def judge(counts: Column) -> Column:
        measures = _measures(counts)
        checks = []
        for rule in rules:
            value = measures[rule.measure]
            outside = F.lit(False)
            if rule.lowest is not None:
                outside = outside | (value < rule.lowest)
            if rule.highest is not None:
                outside = outside | (value > rule.highest)
            checks.append(F.when(outside, F.lit(rule.name)))
        too_short = counts["n_words"] < MIN_WORDS
        repetitive = 100 * counts["n_repeat_words"] > MAX_REPEATED_WORDS_PERCENT * counts["n_words"]
        broken = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
        fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return let(
            broken,
            lambda names: F.struct(
                *[counts[f].alias(f) for f in fields],
                (too_short | repetitive).alias("base_failed"),
                (~(too_short | repetitive) & (F.size(names) == 0)).alias("kept"),
                names.alias("broken"),
            ),
        )

    return let(_counts(text), judge)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes, with all their columns."""
    return docs.where(verdict(docs["text"], rules)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, one row per document."""
    docs = read_input(spark, data_dir, "documents")
    return docs.select("doc_id", verdict(F.col("text")).alias("v")).select("doc_id", "v.*")
