"""The suffix order of line sequences against brute force, on sequences made up for the test."""

import random

from clickwise.llm import line_runs


def _sequences() -> dict[int, list[int]]:
    rng = random.Random(11)
    copied = [rng.randrange(40) for _ in range(70)]
    found = [[rng.randrange(6) for _ in range(rng.randint(0, 12))] for _ in range(30)]
    found += [copied, copied, copied[:50] + [99], [7] * 40, [7] * 33, [1000], [], [5, 2000, 5]]
    return dict(enumerate(found))


def test_suffixes_with_a_common_prefix_stand_together(spark, scratch):
    sequences = _sequences()
    rows = [(i, at, line, False) for i, lines in sequences.items() for at, line in enumerate(lines)]
    ranks = line_runs.rank_suffixes(spark.createDataFrame(rows, "doc_id long, at int, line long, long boolean"), f"{scratch}/ranks").collect()
    alone = [r for r in ranks if not r.shared and r.length]
    seen = [line for lines in sequences.values() for line in lines]
    assert len(alone) == sum(seen.count(line) > 1 for line in seen)
    order = [tuple(sequences[r.doc_id][r.at :]) for r in sorted(alone, key=lambda r: r.rank)]
    assert sorted(r.rank for r in alone) == list(range(len(order)))
    for length in range(1, 71):
        prefixes = [suffix[:length] if len(suffix) >= length else None for suffix in order]
        blocks = [p for before, p in zip([None, *prefixes], prefixes) if p and p != before]
        assert len(blocks) == len(set(blocks))


def test_later_suffixes_are_all_but_the_first_of_their_interval(spark, scratch):
    sequences = _sequences()
    rows = [(i, at, line, False) for i, lines in sequences.items() for at, line in enumerate(lines)]
    ranks = line_runs.rank_suffixes(spark.createDataFrame(rows, "doc_id long, at int, line long, long boolean"), f"{scratch}/ranks")
    seen, expected = set(), set()
    for i, lines in sequences.items():
        for length in (2, 4, 8, 16, 32, 64):
            for at in range(len(lines) - length + 1):
                run = tuple(lines[at : at + length])
                expected |= {(i, at, length)} if run in seen else set()
                seen.add(run)
    assert {(r.doc_id, r.at, r.length) for r in ranks.filter("later").collect()} == expected


def test_long_copies_and_repeated_rows(spark):
    lines = [f"Line {k} of a text." for k in range(300)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["New.", *lines[20:290], "Other."])), (3, "\n".join(["Same."] * 500)), (4, "\n".join(lines))]
    found = {r.doc_id: r for r in line_runs.delete_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: (r.n_lines, r.n_deleted, r.n_runs) for i, r in found.items()} == {1: (300, 0, 0), 2: (272, 270, 1), 3: (500, 499, 1), 4: (300, 300, 1)}
    assert found[2].kept_text == "New.\nOther." and found[3].kept_text == "Same."
