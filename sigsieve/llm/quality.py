"""Score text quality with weak supervision, using only Spark SQL expressions.

Each rule is a labelling function that votes good or bad, or abstains. Expectation-maximisation
estimates each rule's accuracy from the agreement between rules, without labels. A text's score is
the posterior probability that it is good, so a single unreliable rule does not reject it outright.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sigsieve.errors import InvalidOptionError
from sigsieve.functions.sql import sum_terms, array, double, string
from sigsieve.llm.support.execution import text_column
from sigsieve.llm.support.tables import (
    reliable_checkpoint,
    join_row_keys,
    row_key,
    scratch_tables,
)
from sigsieve.operators.frames import with_expressions

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The model is fitted on counts per vote pattern, and there can be up to 3 ** n_rules patterns.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with a in is it for
    der die das und den von zu mit ist nicht
    le la les de des et un une du que
    el los las y en es por con del se""".split()

_WORD = string(r"[^\x20\x09-\x0D]+")
_SYMBOL = string(r"[#*$%&|<>]")
_NO_LETTER = string(r"[^\pL\pM\x20\x09-\x0D]")
_IN_CAPITALS = string(r"^\p{Lu}{2}")
_ENDS_SENTENCE = string(r"""[.?!…。]["')»”]?\s*$""")

# Prior pseudo-counts: each rule is correct in 8 of 10 votes. Estimates are clamped to the bounds.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_MIN_ACCURACY, _MAX_ACCURACY = 0.5, 0.999


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates on signals. Abstains if neither holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule("length", bad=f"n_words < {MIN_WORDS}"),
    Rule("word_length", bad="word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule("symbols", bad="n_symbols > 0.2 * n_words"),
    Rule("capitals", bad="n_capital_words > 0.5 * n_distinct_words"),
    Rule("exclamations", bad="n_exclamations > 0.2 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
    Rule("vocabulary", bad="n_distinct_words < pow(n_words, 0.75)"),
    Rule(
        "letters",
        bad="n_letters < 0.75 * word_chars",
        good="""n_letters > 0.85 * word_chars AND n_symbols < 0.1 * n_words
                AND n_distinct_words > pow(n_words, 0.8)""",
    ),
    Rule(
        "stop_words",
        bad="n_words >= 50 AND n_stop_words < 0.02 * n_words",
        good="n_stop_words > 0.1 * n_words",
    ),
    Rule("sentence_ends", bad="n_sentence_lines < 0.2 * n_lines"),
)


def _let(value: str, name: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by any window occurring more than once.

    A hash check rules out repeats in most texts. Otherwise, sorting makes equal windows adjacent.
    """
    starts = f"sequence(1, size({words}) - {REPEAT_WINDOW - 1})"
    window_at = f"slice({words}, {{}}, {REPEAT_WINDOW})".format
    hashes = f"transform({starts}, start -> xxhash64({window_at('start')}))"
    sorted_windows = f"""sort_array(transform(hashes, (hash, i) ->
        struct(hash, array_join({window_at('i + 1')}, ' ') AS words, i AS start)))"""
    repeat_starts = """sort_array(filter(windows, (w, i) ->
        w.words = get(windows, i - 1).words OR w.words = get(windows, i + 1).words).start)"""
    covered_count = f"""aggregate(
        transform(repeated, (start, i) -> least({REPEAT_WINDOW}, get(repeated, i + 1) - start)),
        0, (total, n) -> total + n)"""
    exact_count = _let(
        sorted_windows, "windows", _let(repeat_starts, "repeated", covered_count)
    )
    repeat_count = f"if(size(array_distinct(hashes)) = size(hashes), 0, {exact_count})"
    return f"if(size({words}) > {REPEAT_WINDOW}, {_let(hashes, 'hashes', repeat_count)}, 0)"


# Signals available to rules, in addition to ``n_letters``. Blank lines are not counted, and
# ``n_capital_words`` counts distinct words.
SIGNALS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": f"regexp_count(text, {_SYMBOL})",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _count_repeated_words("words"),
    "n_lines": "size(lines)",
    "n_sentence_lines": f"size(filter(lines, x -> right(rtrim(x), 4) RLIKE {_ENDS_SENTENCE}))",
    "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
    "n_other_chars": f"regexp_count(text, {_NO_LETTER})",
    "n_distinct_words": "size(vocabulary)",
    "n_stop_words": f"size(filter(words, word -> word IN ({', '.join(map(string, STOP_WORDS))})))",
    "n_capital_words": f"size(filter(vocabulary, word -> word RLIKE {_IN_CAPITALS}))",
}


def compute_signals(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the ``row_key`` and the signals used by the rules for each input row."""
    parsed = docs.select(
        row_key(key, text).alias("row_key"), text_column(text).alias("text")
    )
    words_expr = f"regexp_extract_all(text, {_WORD}, 0)"
    lines_expr = f"filter(split(text, '\\n'), line -> line RLIKE {_WORD})"
    parsed = with_expressions(parsed, {"words": words_expr, "lines": lines_expr})
    parsed = with_expressions(parsed, {"vocabulary": "array_distinct(words)"})
    signal_exprs = [f"bigint({expr}) AS {name}" for name, expr in SIGNALS.items()]
    signals = parsed.selectExpr("row_key", *signal_exprs)
    return with_expressions(signals, {"n_letters": "word_chars - n_other_chars"})


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each rule's accuracy when not abstaining."""

    good_share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: Sequence[int]) -> float:
        evidence = sum(
            vote * _logit(a) for vote, a in zip(votes, self.accuracies) if vote
        )
        return 1 / (1 + math.exp(-_logit(self.good_share) - evidence))

    def posterior_sql(self, votes: str) -> str:
        evidence = [
            f"{votes}[{i}] * {double(_logit(a))}" for i, a in enumerate(self.accuracies)
        ]
        return (
            f"1 / (1 + exp(-{sum_terms([double(_logit(self.good_share)), *evidence])}))"
        )

    def improved(
        self, pattern_counts: Sequence[tuple[Sequence[int], int]]
    ) -> "LabelModel":
        """Return the model after one expectation-maximisation step over the vote pattern counts."""
        n_good, n_total = _PRIOR_VOTES / 2, _PRIOR_VOTES
        n_correct = [_PRIOR_RIGHT] * len(self.accuracies)
        n_votes = [_PRIOR_VOTES] * len(self.accuracies)
        for votes, count in pattern_counts:
            expected_good = count * self.posterior(votes)
            n_good = n_good + expected_good
            n_total = n_total + count
            for rule_index, vote in enumerate(votes):
                if vote:
                    n_correct[rule_index] += (
                        expected_good if vote > 0 else count - expected_good
                    )
                    n_votes[rule_index] += count
        accuracies = (
            min(max(c / n, _MIN_ACCURACY), _MAX_ACCURACY)
            for c, n in zip(n_correct, n_votes)
        )
        return LabelModel(n_good / n_total, tuple(accuracies))


def fit_label_model(
    votes_df: DataFrame, n_rules: int, max_iter: int = 200
) -> LabelModel:
    """Fit the label model on the ``votes`` column, collecting only pattern counts to the driver."""
    if n_rules > MAX_RULES:
        raise InvalidOptionError(f"The label model takes at most {MAX_RULES} rules")
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    model = LabelModel(0.5, (_PRIOR_RIGHT / _PRIOR_VOTES,) * n_rules)
    for _ in range(max_iter):
        prev_model, model = model, model.improved(pattern_counts)
        params = [(m.good_share, *m.accuracies) for m in (prev_model, model)]
        if math.dist(*params) < 1e-7:
            break
    return model


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, signals, ``votes``, ``quality``, ``base_failed`` and ``kept`` for each row.

    A text fails regardless of the rules if it has fewer than 20 words (including null or empty
    texts) or more than 30% of its words are in repeated passages. Any other text is kept if its
    ``quality`` is at least ``threshold``. Rule accuracies are fitted on distinct texts so that
    duplicates cannot bias them; duplicate texts and rows get identical results. Other input columns
    are ignored.
    """
    votes_expr = f"CAST({array(rule.vote for rule in rules)} AS ARRAY<TINYINT>)"
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    with scratch_tables(docs.sparkSession, "quality") as scratch:
        signals = scratch.store(compute_signals(docs, key, text), "signals")
        votes_df = with_expressions(
            signals, {"votes": votes_expr, "base_failed": base_failed}
        )
        model = fit_label_model(
            votes_df.select("row_key.text_hash", "votes").distinct(), len(rules)
        )
        scored = with_expressions(votes_df, {"quality": model.posterior_sql("votes")})
        is_kept = ~col("base_failed") & (col("quality") >= threshold)
        return reliable_checkpoint(
            scored.select(col("row_key.id").alias(key), "*", is_kept.alias("kept"))
        )


def drop_low_quality(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the unmodified rows that pass ``score_quality``. Null ids are scored as usual."""
    rejected = score_quality(docs, key=key, text=text).where("NOT kept")
    return join_row_keys(docs, rejected, key, text, "anti")
