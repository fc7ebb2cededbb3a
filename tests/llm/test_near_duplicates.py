"""Large groups of near copies against all pairs, on texts made up for the test."""

import itertools
import random

import pytest

from clickwise.llm import near_duplicates


@pytest.mark.parametrize("percent", [80, 60])
def test_group_of_many_near_copies(spark, percent):
    """Copies with few to many changed words lie on both sides of the limit to each other and to any centre."""
    rng = random.Random(percent)
    words = [f"w{i}" for i in range(60)]
    base = [rng.choice(words) + str(i) for i in range(120)]
    texts = []
    for _ in range(170):
        copy = list(base)
        for at in rng.sample(range(0, 120, 6), rng.randint(0, 9)):
            copy[at] = rng.choice(words[:3])  # changes are often shared
        texts.append(" ".join(copy[: rng.choice((120, 120, 110))]))
    second = [w + "x" for w in base[:60]] + base[60:]  # half like the first group
    texts += [" ".join([*second[:k], *(f"q{k}{i}" for i in range(4)), *second[k:]]) for k in range(0, 100, 5)]
    sets = [{" ".join(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group.copy(), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert 3 < len(set(group)) < len(texts)
