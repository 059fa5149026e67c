"""Document quality scoring with weak supervision, using built-in Spark functions.

Each rule votes to keep or reject a document, or abstains. Expectation-maximisation estimates each rule's accuracy on
good and bad documents from the votes across the unlabelled corpus (Dawid and Skene, 1979). Documents are then scored
by their posterior probability of being good, so a single reject vote does not necessarily drop a document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_zip,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from closebook.llm.frames import materialise, text_or_empty, row_struct

KEEP, ABSTAIN, REJECT = 1, 0, -1
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_WORDS = 50
# The most common function words in English, French, German and Spanish.
_FUNCTION_WORDS = """the of and to in is that it for with  le la les de des et un une est dans
der die das und ist den von zu mit nicht  el los las que y en del por con para""".split()

# The model is fitted on the driver from counts per vote pattern, and there can be up to 3 ** len(rules) patterns.
_MAX_RULES = 12
# Priors and their weight as a document pseudo-count. They assume a rule rarely rejects a good document and detects
# only some kinds of bad document.
_PRIOR_GOOD = 0.8
_PRIOR_RIGHT = {KEEP: 0.97, REJECT: 0.35}
_PRIOR_DOCUMENTS = 10
# Rule errors are more correlated than the model assumes, so cap the estimated accuracy regardless of corpus size.
_MAX_ACCURACY = 0.99
_MOST_STEPS, _SETTLED = 10_000, 1e-7


@dataclass(frozen=True)
class Rule:
    """A labelling rule that votes using the SQL predicates `keep` and `reject`, and abstains if neither holds."""

    name: str
    keep: str
    reject: str

    def vote(self) -> Column:
        """Compute the vote from the `with_text_signals` columns, abstaining on documents without words."""
        vote = (
            when(col("n_words") == 0, ABSTAIN)
            .when(expr(self.reject), REJECT)
            .when(expr(self.keep), KEEP)
        )
        return vote.otherwise(ABSTAIN)


RULES = (
    Rule(
        "symbols", keep="n_symbols < 0.02 * n_words", reject="n_symbols > 0.1 * n_words"
    ),
    Rule(
        "marks", keep="n_marks < 0.07 * word_chars", reject="n_marks > 0.1 * word_chars"
    ),
    Rule(
        "spelled_words",
        keep="n_letterless < 0.1 * n_words",
        reject="n_letterless > 0.2 * n_words",
    ),
    Rule(
        "capitals",
        keep="n_capital_runs < 0.1 * n_words",
        reject="n_capital_runs > 0.3 * n_words",
    ),
    Rule(
        "mark_runs",
        keep="n_mark_runs < 0.05 * n_words",
        reject="n_mark_runs > 0.2 * n_words",
    ),
    Rule(
        "word_size",
        keep="word_chars / n_words BETWEEN 4 AND 8",
        reject="word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    Rule(
        "repeated_lines", keep="n_dup_lines = 0", reject="n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        keep="n_repeat_words < 0.2 * n_words",
        reject="n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "vocabulary",
        keep="n_distinct_words > 4 * sqrt(n_words)",
        reject="n_distinct_words < 2 * sqrt(n_words)",
    ),
    Rule("function_words", keep="n_function_words >= 4", reject="n_function_words < 2"),
    Rule(
        "sentences",
        keep="n_sentences >= 0.03 * n_words",
        reject="n_sentences < 0.01 * n_words",
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """Dawid-Skene parameters: the fraction of `good` documents and each rule's accuracy on good and bad documents."""

    good: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, each vote's contribution to the log odds that a document is good.

        Weights are clamped so that a keep vote never lowers the odds and a reject vote never raises them.
        """
        return [
            {
                KEEP: max(math.log(tpr / (1 - tnr)), 0.0),
                ABSTAIN: 0.0,
                REJECT: min(math.log((1 - tpr) / tnr), 0.0),
            }
            for tpr, tnr in zip(self.right_on_good, self.right_on_bad)
        ]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(_log_odds(self.good))
        for rule_index, weights in enumerate(self.evidence()):
            log_odds += lit([weights[REJECT], weights[ABSTAIN], weights[KEEP]])[
                votes[rule_index] - REJECT
            ]
        return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept`, `quality` (the posterior) and `votes` for each row.

    `base_failed` flags text with fewer than 50 words, or with more than half of its words in repeated phrases. A
    document is kept if it is not flagged and its quality is at least `threshold`. Null or empty text has zero counts
    and is not kept. Duplicate rows get the same score, and each contributes to the model fit.
    """
    scored = _with_quality_scores(
        docs.select(struct("doc_id").alias("row"), text_or_empty()), rules, threshold
    )
    return scored.select(
        "row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality", "votes"
    )


def drop_poor_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, without shuffling any text."""
    return (
        _with_quality_scores(
            docs.select(row_struct(), text_or_empty()), rules, threshold
        )
        .filter("kept")
        .select("row.*")
    )


def with_text_signals(texts: DataFrame) -> DataFrame:
    """Add the columns available to rules: `COUNT_COLUMNS` and the other counts below. `text` must be non-null.

    `word_chars` counts code points in words. `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    """
    words, lines = col("words"), col("lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_marks": count_matches(r"\p{Punct}"),
        "n_mark_runs": count_matches(r"\p{Punct}{2,}"),
        "n_letterless": count_matches(r"\s[\p{Punct}0-9]++(?!\S)"),
        "n_capital_runs": count_matches(r"\p{Lu}{2,}"),
        "n_sentences": count_matches(r"[.?](?!\S)"),
        "n_distinct_words": size(array_distinct(words)),
        "n_function_words": size(array_intersect(words, lit(_FUNCTION_WORDS))),
    }
    token_columns = {
        "words": regexp_extract_all("text", lit(_WORD_PATTERN), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    }
    return (
        texts.withColumns(token_columns)
        .withColumn("windows", _sorted_trigrams(words))
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .drop("words", "lines", "windows")
    )


def fit_vote_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> VoteModel:
    """Fit a `VoteModel` by expectation-maximisation, given the document count for each vote pattern."""
    model = VoteModel(
        _PRIOR_GOOD, (_PRIOR_RIGHT[KEEP],) * n_rules, (_PRIOR_RIGHT[REJECT],) * n_rules
    )
    pattern_counts = dict(sorted(pattern_counts.items()))
    for _ in range(_MOST_STEPS):
        evidence, good_counts, bad_counts = model.evidence(), {}, {}
        for votes, count in pattern_counts.items():
            log_odds = _log_odds(model.good) + sum(
                weights[vote] for weights, vote in zip(evidence, votes)
            )
            good_counts[votes], bad_counts[votes] = count / (
                1 + math.exp(-log_odds)
            ), count / (1 + math.exp(log_odds))
        previous_model = model
        model = VoteModel(
            _smoothed_ratio(
                sum(good_counts.values()), sum(pattern_counts.values()), _PRIOR_GOOD
            ),
            tuple(
                _estimate_accuracy(good_counts, rule_index, KEEP)
                for rule_index in range(n_rules)
            ),
            tuple(
                _estimate_accuracy(bad_counts, rule_index, REJECT)
                for rule_index in range(n_rules)
            ),
        )
        if (
            math.dist(_flatten_parameters(previous_model), _flatten_parameters(model))
            < _SETTLED
        ):
            return model
    raise ArithmeticError(
        f"the rules' accuracies did not settle in {_MOST_STEPS} steps"
    )


def _with_quality_scores(
    texts: DataFrame, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"give 1 to {_MAX_RULES} rules")
    base_failed = (col("n_words") < _MIN_WORDS) | (
        2 * col("n_repeat_words") > col("n_words")
    )
    votes = array(*(rule.vote() for rule in rules))
    doc_votes = with_text_signals(texts).select(
        "row", *COUNT_COLUMNS, base_failed.alias("base_failed"), votes.alias("votes")
    )
    doc_votes = materialise(doc_votes, "votes")
    pattern_counts = doc_votes.groupBy("votes").count().take(3 ** len(rules))
    model = fit_vote_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    scored = doc_votes.withColumn("quality", model.probability(col("votes")))
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    count = greatest(size(words) - 2, lit(0))
    shifted = (
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(("a", "b", "c"), 1)
    )
    return sort_array(
        arrays_zip(*shifted, F.slice(sequence(lit(0), count), 1, count).alias("place"))
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_same_trigram(left: Column, right: Column) -> Column:
        return reduce(and_, (left[name] == right[name] for name in ("c", "b", "a")))

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                trigrams[index + neighbour]["place"] + offset
                for neighbour in (0, 1)
                for offset in range(3)
            )
        )

    duplicate_indices = F.filter(
        sequence(lit(0), size(trigrams)),
        lambda i: is_same_trigram(get(trigrams, i), get(trigrams, i + 1)),
    )
    return size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )


def _estimate_accuracy(
    weights: Mapping[tuple[int, ...], float], rule_index: int, correct_vote: int
) -> float:
    correct_weight = sum(
        weight for votes, weight in weights.items() if votes[rule_index] == correct_vote
    )
    non_abstain_weight = sum(
        weight for votes, weight in weights.items() if votes[rule_index] != ABSTAIN
    )
    return min(
        _smoothed_ratio(correct_weight, non_abstain_weight, _PRIOR_RIGHT[correct_vote]),
        _MAX_ACCURACY,
    )


def _smoothed_ratio(count: float, total: float, prior: float) -> float:
    return (count + prior * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _flatten_parameters(model: VoteModel) -> tuple[float, ...]:
    return model.good, *model.right_on_good, *model.right_on_bad
