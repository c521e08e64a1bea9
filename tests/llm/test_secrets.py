"""Secret scans against a plain search; every credential here is made up for the tests."""

import re

import pytest

from opticart.llm import secret_scan
from opticart.llm.secret_scan import RULES, Rule, matching, postings, query_trigrams, scan_secrets, trigram_query

TEXTS = [
    None, "", "ab", "nothing to see here, but deadbeef",
    "password = 'abcdefghijkl' and Token: short, API_KEY=QUJDREVGR0hJSktM==",
    "token: secret: abcdefghijklmnop",  # the first match takes the second keyword and is too short
    "pass" + "word=" + "x" * 12 + " AKIA" + "Z9" * 7 + " AKIASHORT AKIAAKIA" + "B" * 20,
    "é" * 7 + " apikey:\"0123456789abcdef0123\" ß ſecret=abcdefghijklmnop",
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1" * 18 + " xoxb-1234567890-x https://me:hunter22@example.org/",
    "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl " + "AIza" + "q" * 35, "w=" + "f" * 16 + "g" + "0" * 15,
    ("filler words " * 90000) + "secret:" + "k" * 40 + (" more filler" * 10000),
]
STANDING = [  # kind, expression, group, least length
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16),
]


def plain(text: str | None) -> list[tuple]:
    found = [(m.start(), order, kind, m.end()) for order, (kind, search, group, least) in enumerate(STANDING)
             for m in search.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_spans_equal_a_plain_search(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, TEXTS[4]), (4, TEXTS[4])], "doc_id long, text string")
    got = scan_secrets(docs.selectExpr("*", "'x' AS spans", "1 AS kind")).collect()
    assert len(got) == len(TEXTS) + 2
    for row in got:
        text = TEXTS[4 if row.doc_id is None else row.doc_id]
        assert [tuple(s) for s in row.spans if s.kind in ("assign", "access", "hex")] == plain(text)
    others = {s.kind for row in got for s in row.spans} - {"assign", "access", "hex"}
    assert others == {"private-key", "hub-token", "chat-token", "web-token", "cloud-key", "url-login"}
    assert scan_secrets(docs.limit(0)).count() == 0


def test_small_slices_change_nothing(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    whole, cut = ({r.doc_id: r.spans for r in scan_secrets(docs, slice_bytes=n).collect()} for n in (8 << 20, 10))
    assert whole == cut


@pytest.mark.parametrize("pattern, hits, misses", [
    ("abcd", ["xABCDx"], ["abc bcd"[:5]]), ("(foo|bar)baz?", ["foobaz", "barba"], ["foo ba"]), ("ab+c*defg", ["abbdefg"], ["defh"]),
    ("x[ab]yz", ["xayz", "xbyz"], ["xcyz"]), ("(?:long)+er", ["longlonger"], ["lon"]), ("(one|tw.)xyz", ["onexyz", "twoxyz"], ["one"]),
    ("ÄÖ", ["ÄÖ"], ["Ä Ö"]),
])
def test_queries_keep_every_text_with_a_match(pattern, hits, misses):
    import numpy as np
    import pyarrow as pa

    query = trigram_query(pattern)
    wanted = np.zeros(1 << 24, bool)
    wanted[list(query_trigrams(query))] = True
    texts = [*hits, *misses]
    assert matching(query, postings(pa.array(texts), wanted)).tolist() == list(range(len(hits)))


def test_rules_without_fixed_trigrams_search_every_text():
    assert trigram_query(r"[0-9a-f]{16,}") is None and trigram_query("a?bc") is None and trigram_query("(abc|.)x") is None
    assert all(trigram_query(r.pattern) is not None for r in RULES if r.kind != "hex")
    assert secret_scan.Rule("k", "a").expression().search("xA") is None and Rule("k", "a", any_case=True).expression().search("xA")


def test_digests_of_sample_documents_equal_a_plain_search(spark, sf001):
    import hashlib

    from opticart.llm.jobs import secrets_in_documents, table

    texts = dict(table(spark, sf001, "documents").select("doc_id", "text").collect())
    got = secrets_in_documents(spark, sf001).collect()
    assert len(got) == len(texts) and any(r.n_assign for r in got)
    for row in got:
        found = plain(texts[row.doc_id])
        kinds = [kind for kind, _, _ in found]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()
