import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from citysnap.llm.prefix_trie import conversations, prefix_trie, with_borrowed_openings


def by_hand(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    rebuilt = {}
    for c, turns in convs.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = convs.get(c - c % 100, [])[:h] + turns[h:]
    nodes = defaultdict(list)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    children, leaves, saved = Counter(p[:-1] for p in nodes if p), Counter(), Counter()
    for path, members in nodes.items():
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(members) - 1) * (len(path[-1][1]) if path else 0)
            leaves[path[:d]] += not children[path]
    out = []
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(rebuilt[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        out.append((min(members), len(path), parent, len(members), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture
def many_ranges(spark):
    """Ranges stay apart however small they are."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "9"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def made_up_turns():
    """Made-up chat turns: common openings, copies, very long conversations, nulls and repeated rows."""
    pick = random.Random(3)
    rows = []
    for conv in range(400):
        n = pick.choice([1, 2, 3, 5, 8, 17, 33])
        rows += [(conv, k, pick.choice(["user", None]), pick.choice(["hi", "hi", "ö", "", None])) for k in range(n)]
    rows += [(1000 + conv, k, "user", f"turn {k}") for conv in range(300) for k in range(7)]
    rows += [(2000 + conv, k, "user", "again") for conv in range(3) for k in range(70 + conv)]
    return rows + [(2100, None, "user", "no number"), (2100, 0, "user", "first"), *rows[:20]]


def test_equals_building_the_trie_by_hand(spark, many_ranges):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = prefix_trie(with_borrowed_openings(conversations(turns)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(by_hand(rows), key=str)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(with_borrowed_openings(conversations(turns))).count() == 0
