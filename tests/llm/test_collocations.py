import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from citysnap.llm.collocations import Extensions, collocations


def by_hand(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        held = {q[i : i + k] for q, a in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * a >= 80 * n[q[i : i + k]]}
        scored = []
        for p, a in found.items():
            if p not in held:
                score, k = min((2000000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for i, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_equals_counting_by_hand(spark):
    pick = random.Random(1)
    words = ["a", "B", "ß", "É", "é", "c\x00", "d-d", "new", "york", "."]
    rows = [(pick.choice(["x", "y", None]), " ".join(pick.choices(words, k=60)) + " New York\tcity, of the a") for _ in range(60)]
    rows += [("x", None), ("x", ""), ("z", "once"), ("x", "in so far " * 400), *rows[:5]]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for least, top in ((5, 2000), (12, 7)):
        assert sorted(map(tuple, collocations(docs, least, top).collect())) == by_hand(rows, least, top)


def test_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([("x", "a b c"), (None, None)], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize(("phrases", "width", "moves"), [(50, 200, 3000), (9, 70_000, 5000), (4000, 3, 5000), (1, 1, 0)])
def test_a_trie_holds_exactly_its_moves(phrases, width, moves):
    random_numbers = np.random.default_rng(2)
    codes = np.unique(random_numbers.integers(0, phrases * width, moves))
    trie = Extensions(codes, width, phrases)
    every = np.arange(phrases * width)
    expected = np.where(np.isin(every, codes), np.searchsorted(codes, every), -1)
    assert (trie.step(every // width, every % width) == expected).all()
    assert (trie.step(np.full(3, -1), np.zeros(3, int)) == -1).all()
