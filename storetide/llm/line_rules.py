"""Rule-based line filtering that also rejects documents with too little content left.

All logic runs per row using built-in Spark functions, so no shuffle is needed.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetide.functions.columns import evaluate_once
from storetide.llm.columns import WORD_PATTERN, sanitize_text, extract_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
MENU_SEPARATOR_PATTERN = r"[|»›·•]| [>/] "
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
# A sentence terminator followed by at most three trailing words, such as a link or a signature.
SENTENCE_END_PATTERN = (
    r"""[.!?…؟।。！？](?:(?<=[。！？])|["'”’»)\]]{0,3}(?!\S))(?:\s*+\S++){0,3}+\s*+\z"""
)

# Common web page boilerplate, in lowercase.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")
START_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A line is *navigation* if it has two or more menu separators and at most ``menu_entry_words``
    words per entry. It is *boilerplate* if it contains a ``boilerplate`` phrase and has at most
    ``boilerplate_words`` words. It fails the *punctuation* rule if it does not end a sentence, or
    has more than ``marks_per_word`` symbols and runs of repeated punctuation per word.
    """

    menu_entry_words: int = 4
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_words: int = 25
    marks_per_word: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule a line fails, or null if it passes."""
    n_separators = _count_matches(line, MENU_SEPARATOR_PATTERN)
    is_navigation = (n_separators >= 2) & (
        n_words - n_separators <= rules.menu_entry_words * (n_separators + 1)
    )
    phrases = F.lit(list(rules.boilerplate)).cast("array<string>")
    has_boilerplate = F.exists(phrases, lambda phrase: F.lower(line).contains(phrase))
    is_noisy = (
        _count_matches(line, f"{SYMBOL_PATTERN}|{REPEATED_PUNCTUATION_PATTERN}")
        > rules.marks_per_word * n_words
    )
    return (
        F.when(n_words == 0, None)
        .when(is_navigation, "navigation")
        .when((n_words <= rules.boilerplate_words) & has_boilerplate, "boilerplate")
        .when(is_noisy | ~line.rlike(SENTENCE_END_PATTERN), "punctuation")
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    """Return a struct of ``text``, ``n_words`` and ``fault`` (the failed rule) for each line."""
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("text"), _count_matches(line, WORD_PATTERN).alias("n_words")
        ),
    )
    return F.transform(
        lines,
        lambda line: line.withField(
            "fault", _first_failed_rule(line["text"], line["n_words"], rules)
        ),
    )


def _hash_trigrams(words: Column) -> Column:
    """Pack each trigram into a long (hash in the high bits, start in the low bits) and sort."""

    def encode_trigram(first_word: Column, start: Column) -> Column:
        trigram_hash = F.hash(first_word, words[start + 1], words[start + 2]).cast(
            "long"
        )
        return F.shiftleft(trigram_hash, START_BITS) + start

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, encode_trigram))


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    def matches_neighbor(element: Column, index: Column) -> Column:
        return key(element).isin(
            key(F.get(sorted_array, index - 1)), key(F.get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, matches_neighbor)


def _find_repeat_candidates(words: Column, hashed_trigrams: Column) -> Column:
    """Return the ``text`` and ``start`` of the few trigrams that share a hash, sorted by text."""

    def decode_trigram(trigram: Column) -> Column:
        start = F.pmod(trigram, F.lit(1 << START_BITS)).cast("int")
        text = F.array_join(F.slice(words, start + 1, 3), " ")
        return F.struct(text.alias("text"), start.alias("start"))

    candidates = _filter_adjacent_duplicates(
        hashed_trigrams, lambda trigram: F.shiftright(trigram, START_BITS)
    )
    return F.sort_array(F.transform(candidates, decode_trigram))


def _count_words_in_repeats(candidates: Column) -> Column:
    starts = _filter_adjacent_duplicates(candidates, lambda trigram: trigram["text"])[
        "start"
    ]
    word_positions = F.transform(
        starts, lambda start: F.array(start, start + 1, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _count_characters(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def clean_lines(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that fail the rules and flag which documents to keep, one row per input row.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words covered by repeated
    trigrams). ``base_failed`` flags texts that are too short or too repetitive. A document is
    ``kept`` unless that flag is set or ``lost_share``, the fraction of characters removed, is too
    high. ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines`` count removed
    lines by their first failed rule. ``clean_text`` contains the rest, including blank lines.

    Null text is treated as empty: its metrics are zero and it fails the minimum length. Values equal
    to a threshold pass. Null or duplicate ids are passed through, and other columns are ignored.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    non_blank_lines = F.filter(lines, lambda line: line["n_words"] > 0)["text"]
    failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
    passed_lines = F.filter(lines, lambda line: line["fault"].isNull())

    def count_failed_lines(reason: str) -> Column:
        return F.size(F.filter(lines, lambda line: line["fault"] == reason))

    text_counts = {
        "n_words": F.size(words),
        "word_chars": _count_characters(words),
        "n_symbols": _count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("suspects")),
    }
    failure_counts = {
        f"n_{reason}_lines": count_failed_lines(reason) for reason in FAILURE_REASONS
    }
    steps = (
        {"words": extract_words(text), "lines": _evaluate_lines(text, rules)},
        {"hashed": _hash_trigrams(words)},
        {"suspects": _find_repeat_candidates(words, F.col("hashed"))},
        {
            name: count.cast("long")
            for name, count in (text_counts | failure_counts).items()
        }
        | {
            "lost_share": _count_characters(failed_lines["text"])
            / F.greatest(_count_characters(non_blank_lines), F.lit(1))
        },
    )
    metrics_df = functools.reduce(
        lambda df, step: df.select("*", evaluate_once(**step)),
        steps,
        documents.select("doc_id", sanitize_text("text").alias("text")),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    return metrics_df.select(
        "doc_id",
        *text_counts,
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("lost_share") <= rules.max_lost_share)).alias("kept"),
        *failure_counts,
        "lost_share",
        F.array_join(passed_lines["text"], "\n").alias("clean_text"),
    )
