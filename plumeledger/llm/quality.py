"""Threshold-based quality rules, compiled into a single projection of native Spark expressions.

There is no shuffle and no Python runs on the executors. Every metric takes roughly linear time in the
length of the text.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.llm.documents import (
    WORD_PATTERN,
    let,
    text_or_empty,
    unique_column_name,
)
from plumeledger.operators.projection import with_pushdown_barrier

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from or an have not
    le la les de des du un une et en est que qui dans pour pas au avec sur par
    der die das und ist von zu den mit nicht ein eine einer dem im für auf sich
    el los las y del por con no una su para al es se lo
    """.split())
SYMBOLS = "#*$%&|<>"
BULLETS = "-*•‣◦"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """Requires ``measure``, divided by ``per`` if set, to be in [``least``, ``most``]. A zero denominator passes."""

    name: str
    measure: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")

    def is_broken(self, metrics: Column) -> Column:
        value = (
            F.try_divide(metrics[self.measure], metrics[self.per])
            if self.per
            else metrics[self.measure]
        )
        return ~value.between(self.least, self.most)


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("few_letters", "n_letters", per="word_chars", least=0.6),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("stuttering", "n_echoed_words", per="n_words", most=0.2),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.5),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``broken_rules`` names, and ``kept`` (true if no rule failed).

    Each row is evaluated independently, so duplicate rows get the same result. Null or empty text has 0 for
    every metric and fails as too short. Thresholds are inclusive. Languages other than the four covered by
    ``STOP_WORDS`` need their own lowercase ``stop_words``. Long texts are not truncated, null IDs are
    preserved, other columns are ignored regardless of name, and empty input returns no rows.
    """
    return docs.select("doc_id", F.inline(F.array(_evaluate_rules(rules, stop_words))))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    kept_col = unique_column_name(docs, "kept")
    return (
        with_pushdown_barrier(
            docs, kept_col, _evaluate_rules(rules, stop_words)["kept"]
        )
        .filter(F.col(kept_col))
        .drop(kept_col)
    )


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def apply_rules(metrics: Column) -> Column:
        names = F.array(
            *[F.when(rule.is_broken(metrics), rule.name) for rule in rules]
        ).cast("array<string>")
        failed_rules = F.filter(names, lambda name: name.isNotNull())
        return metrics.withField("broken_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    text = text_or_empty()
    tokenized = F.struct(
        F.array_remove(
            F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
        ).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        let(
            tokenized,
            lambda doc: _compute_metrics(text, doc["words"], doc["lines"], stop_words),
        ),
        apply_rules,
    )


def _compute_metrics(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(lines, lambda line: predicate(F.trim(line))))

    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    joined_words = F.array_join(words, "")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(joined_words),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": F.length(F.regexp_replace(joined_words, r"[^\p{L}\p{M}]", "")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_forms))
        ),
        "n_echoed_words": F.size(
            F.filter(words, lambda word, pos: word == F.get(words, pos - 1))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_lines(
            lambda line: F.substring(line, 1, 1).isin(*BULLETS)
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: F.substring(line, -4, 4).rlike(r"(\.\.\.|…)$")
        ),
    }
    return F.struct(
        *[value.cast("bigint").alias(name) for name, value in metrics.items()]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so the n-grams are first sorted by hash, with their
    position packed into the low bits. Only those that share a hash are sorted again by their words.
    """

    def ngram_at(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("words"), pos.alias("place")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    hashed = F.transform(
        start_words, lambda _, pos: F.shiftleft(F.xxhash64(*ngram_at(pos)), 31) + pos
    )
    candidates = _filter_to_duplicates(hashed, lambda packed: F.shiftright(packed, 31))
    duplicates = _filter_to_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram["place"], ngram["place"] + (REPEAT_WINDOW - 1)),
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. The key must be a prefix of the items' sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_adjacent_duplicates)
