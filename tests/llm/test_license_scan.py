import re
from itertools import groupby

from pyspark.sql import functions as F

from citysnap.llm.license_scan import PHRASES, Template, license_spans, scan_licenses

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def places(text, phrases=PHRASES):
    """Every place of the exact phrases, found by trying each word."""
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [(i, p.label) for i in range(len(words)) for p in phrases if words[i : i + len(p.text.split())] == p.text.split()]


def test_exact_phrases_equal_brute_force(spark):
    texts = [
        None, "", "cc", "CC BY", "cc-by cc by", "x CC\tby\nCC BY", "All rights reserved. all RIGHTS reserved", "all rights", "İK cc by É",
        "the GNU General Public License, cc by all rights reserved", "general public licence", "cc by" * 3, "wörd 4cc by", "CC BY",
        "word " * 5000 + "all rights reserved",
    ]
    docs = spark.createDataFrame([(i if i % 5 else None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    rows = scan_licenses(docs).collect()
    assert len(rows) == len(texts)
    expected = []
    for i, text in enumerate(texts):
        n, found = places(text)
        at = [p for p, _ in found]
        expected.append((i if i % 5 else None, n, len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))))
    got = [(r.doc_id, r.n_words, r.n_exact, r.first_word, r.last_word, r.exact_labels) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r._own_labels for r in rows} == {"own"}


def test_a_notice_is_found_with_a_word_more_or_less(spark):
    notice = "you may copy and change this work as long as you name its author and pass on the same terms to everyone who gets a copy"
    words = notice.split()
    given = {
        "whole": "before " + notice + " after",
        "more": "before " + " ".join([*words[:12], "always", *words[12:]]),
        "less": " ".join(words[:8] + words[9:]),
        "part": " ".join(words[:9]),
        "twice": f"{notice} {notice}",
    }
    docs = spark.createDataFrame(list(given.items()), "name string, text string")
    spans = license_spans(docs, templates=[Template("own", notice)]).where("label = 'own'")
    keyed = docs.select("name", F.unhex(F.sha2("text", 256)).alias("text_key")).join(spans, "text_key").orderBy("name", "first").collect()
    found = {name: [(r["first"], r["last"]) for r in rows] for name, rows in groupby(keyed, lambda r: r["name"])}
    n = len(words)
    assert found == {"whole": [(1, n)], "more": [(1, n + 1)], "less": [(0, n - 2)], "twice": [(0, n - 1), (n, 2 * n - 1)]}


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
