"""Document quality by weak supervision, in DataFrame and SQL functions only.

Rules look at simple measures of a text and vote good or bad, or abstain. No rule decides alone:
expectation-maximisation estimates from the votes on all documents how often each rule is right, and
a document is kept if its votes make good quality more probable than not.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import new_work_dir

#: Each rule: a condition for the vote bad, then one for the vote good; it abstains otherwise.
RULES = {
    "symbols": ("n_symbols > 0.15 * n_words", "n_symbols <= 0.03 * n_words"),
    "shouting": ("n_upper > 0.5 * n_letters", "n_upper <= 0.2 * n_letters"),
    "exclamation": ("n_exclamations > 0.3 * n_words", "n_exclamations <= 0.1 * n_words"),
    "word_length": ("word_chars < 2 * n_words or word_chars > 15 * n_words", "word_chars between 3 * n_words and 12 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.4 * n_lines", "n_dup_lines <= 0.1 * n_lines"),
    "repeated_words": ("n_repeat_words > 0.4 * n_words", "n_repeat_words <= 0.1 * n_words"),
    "letters": ("n_letters < 0.9 * word_chars", "n_letters >= 0.93 * word_chars"),
    "marks": ("word_chars - n_letters > 0.4 * n_words", "word_chars - n_letters <= 0.3 * n_words"),
}

_BLANKS = r"translate(text, '\t\n\u000b\u000c\r', '     ')"


def measures(docs: DataFrame) -> DataFrame:
    """Counts that the rules use, for each whole text (null: empty)."""
    words = docs.selectExpr("doc_id", "coalesce(text, '') text").selectExpr(
        "doc_id", "text", f"filter(split({_BLANKS}, ' '), w -> w <> '') words"
    )
    counted = words.selectExpr(
        "doc_id",
        "cast(size(words) as long) n_words",
        r"cast(length(translate(text, ' \t\n\u000b\u000c\r', '')) as long) word_chars",
        "cast(length(text) - length(translate(text, '#*$%&|<>', '')) as long) n_symbols",
        "length(text) - length(translate(text, '!', '')) n_exclamations",
        r"length(regexp_replace(text, '[^\\p{L}]+', '')) n_letters",
        r"length(regexp_replace(text, '[^\\p{Lu}]+', '')) n_upper",
        f"filter(split(text, '\n'), line -> trim({_BLANKS.replace('text', 'line')}) <> '') lines",
        "transform(words, w -> xxhash64(w)) hashes",
    )
    windows = counted.withColumn(
        "windows",
        F.expr("slice(transform(hashes, (w, i) -> xxhash64(w, get(hashes, i + 1), get(hashes, i + 2))), 1, greatest(size(hashes) - 2, 0))"),
    )
    ordered = windows.withColumn(
        "ordered",
        F.expr(
            "if(size(array_distinct(windows)) = size(windows), null,"
            " sort_array(transform(windows, (v, i) -> struct(v as v, i as i))))"
        ),
    )
    found = ordered.withColumn(
        "found",
        F.expr(
            "sort_array(transform(filter(ordered, (w, i) -> w.v = get(ordered, i - 1).v or w.v = get(ordered, i + 1).v), w -> w.i))"
        ),
    )
    covered = "aggregate(transform(found, (at, i) -> least(3, coalesce(get(found, i + 1) - at, 3))), 0L, (n, x) -> n + x)"
    return found.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_exclamations", "n_letters", "n_upper",
        "size(lines) n_lines",
        "cast(size(lines) - size(array_distinct(lines)) as long) n_dup_lines",
        f"coalesce({covered}, 0L) n_repeat_words",
    )


def _odds(good: float, bad: float, vote: int) -> float:
    """What a rule's vote adds to the log odds of good quality."""
    return math.log(good / (1 - bad)) if vote > 0 else math.log((1 - good) / bad)


def estimate(patterns: list[tuple[dict[str, int | None], int]], turns: int = 100) -> tuple[dict[str, tuple[float, float]], float]:
    """Expectation-maximisation over vote patterns and their numbers of documents.

    Returns for each rule how often it is right on good and on bad documents, and the share of good
    ones. A rule that always votes the same tells nothing and ends with no weight; none can end with
    its meaning reversed.
    """
    accuracy, prior = dict.fromkeys(RULES, (0.95, 0.3)), 0.8
    for _ in range(turns):
        seen = {r: [[19.0, 1.0], [1.0, 1.0]] for r in RULES}
        good, total = 8.0, 10.0
        for votes, n in patterns:
            odds = math.log(prior / (1 - prior)) + sum(_odds(*accuracy[r], v) for r, v in votes.items() if v)
            p = 1 / (1 + math.exp(-odds))
            good, total = good + n * p, total + n
            for r, v in votes.items():
                if v:
                    seen[r][0][v < 0] += n * p
                    seen[r][1][v < 0] += n * (1 - p)
        for r, ((g_good, g_bad), (b_good, b_bad)) in seen.items():
            right = g_good / (g_good + g_bad)
            accuracy[r] = right, max(b_bad / (b_good + b_bad), 1 - right)
        prior = good / total
    return accuracy, prior


def learn(votes: DataFrame) -> str:
    """SQL for the probability of good quality given the votes, estimated from the votes on all documents.

    Documents with the same votes count as one pattern, of which there are at most 3 to the number of rules.
    """
    rows = votes.groupBy(*RULES).count().collect()
    accuracy, prior = estimate([({r: row[r] for r in RULES}, row["count"]) for row in rows])
    odds = [f"{math.log(prior / (1 - prior))!r}D"]
    odds += [f"case {r} when 1 then {_odds(*a, 1)!r}D when -1 then {_odds(*a, -1)!r}D else 0D end" for r, a in accuracy.items()]
    return f"1 / (1 + exp(-({' + '.join(odds)})))"


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer
    than 50 words, or more than half of them in repeated three-word windows), kept and quality (the
    posterior probability). A null or empty text has no words and fails. Repeated rows each give a
    row; other columns are ignored. The measures are written once to the shared work folder.
    """
    path = new_work_dir(docs.sparkSession, "quality")
    measures(docs).write.parquet(path)
    votes = [f"case when {bad} then -1 when {good} then 1 end as {rule}" for rule, (bad, good) in RULES.items()]
    voted = docs.sparkSession.read.parquet(path).selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed", *votes,
    )
    quality = learn(voted)
    return voted.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        f"not base_failed and {quality} >= 0.5 as kept", f"{quality} as quality",
    )
