"""Passage removal against a plain loop over all windows."""

import random
import re

from citysnap.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.setdefault(doc_id, []).append((len(words), len(gone), kept))
    return {k: sorted(v) for k, v in out.items()}


def check(spark, rows, window, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)
    got = {}
    for r in remove_repeated_passages(docs, window=window, **options).collect():
        got.setdefault(r.doc_id, []).append((r.n_words, r.n_removed, r.kept_text))
    assert {k: sorted(v) for k, v in got.items()} == brute([r[:2] for r in rows], window)


def test_equals_a_loop_over_all_windows(spark):
    rng = random.Random(1)
    shared = [[f"s{k}_{i}" for i in range(rng.randint(3, 30))] for k in range(4)]
    rows = []
    for i in range(60):
        words = [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randint(0, 40))]
        at = rng.randint(0, len(words))
        words[at:at] = rng.choice(shared)
        rows.append((i * 7, rng.choice([" ", "\n", "\t ", "\x0b"]).join(words), "extra"))
    for block_bytes in (500, 1 << 20):
        check(spark, rows, 5, block_bytes=block_bytes)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [
        (1, passage, None), (1, passage, None), (2, None, None), (3, "", None), (4, "  \n ", None), (None, passage, None), (None, None, None),
        (5, "a b\x1fc 　 " + passage, None), (6, "na " * 3000, None), (7, "\U0001f600 é " * 15, None),
    ]
    check(spark, [(a, b, c) for a, b, c in rows], 20)


def test_long_words_of_one_pattern_differ(spark):
    """Words whose polynomial hashes modulo 2**64 are equal for every base."""
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    rest = " ".join(f"w{i}" for i in range(19))
    check(spark, [(1, f"{one} {rest}", None), (2, f"{other} {rest}", None), (3, f"x {other} {rest}", None)], 20)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    out = remove_repeated_passages(empty)
    assert out.columns == ["doc_id", "text", "lang", "n_words", "n_removed", "kept_text"] and out.count() == 0
