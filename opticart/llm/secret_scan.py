"""Secret scans with a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over the trigrams that any match must hold.  Every
slice of texts gets an inverted index from those trigrams to the texts that hold them; a rule's query intersects
and unites these postings, and only the texts left are searched with the expression itself.  Rules whose matches
need no fixed trigram search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as kind
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opticart.llm.flat import by_slices, text_bytes

#: Alternatives that a query spells out before it settles for less.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """What one kind of secret looks like; a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    def expression(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: The first three are the standing rules; the others name well-known token formats.  A run of the characters of
#: ``hex`` and ``access`` matches whole or not at all, so their least lengths stand in the expression.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private-key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY(?: BLOCK)?-----"),
    Rule("hub-token", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{40,})"),
    Rule("chat-token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("web-token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("cloud-key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("url-login", r"://[^\s/:@]{1,64}:[^\s/:@]{6,64}@[A-Za-z0-9]"),
)


# Trigram queries -----------------------------------------------------------------------------------------
# A query is a trigram (its three bytes as one number), ("and", queries), ("or", queries) or None, which asks nothing.

def all_of(queries: Iterable) -> tuple | int | None:
    queries = sorted({q for q in queries if q is not None}, key=str)
    return None if not queries else queries[0] if len(queries) == 1 else ("and", tuple(queries))


def any_of(queries: Iterable) -> tuple | int | None:
    queries = sorted(set(queries), key=str)
    return None if None in queries or not queries else queries[0] if len(queries) == 1 else ("or", tuple(queries))


def trigrams(text: bytes) -> tuple | int | None:
    """All trigrams of one string; a shorter string asks nothing."""
    return all_of(int.from_bytes(text[i:i + 3], "big") for i in range(len(text) - 2))


def _needs(items: Iterable) -> tuple[set[bytes] | None, tuple | int | None]:
    """All strings that a sequence can match, if they are few, or else a query that holds for each of its matches."""
    asked, spelled, whole = [], {b""}, True
    for item in items:
        strings, query = _item_needs(*item)
        asked.append(query)
        if strings is not None and len(spelled) * len(strings) <= MOST_STRINGS:
            spelled = {a + b for a in spelled for b in strings}
        else:
            asked.append(any_of(map(trigrams, spelled)))
            spelled, whole = strings or {b""}, False
    if whole:
        return spelled, None
    return None, all_of([*asked, any_of(map(trigrams, spelled))])


def _item_needs(op, value) -> tuple[set[bytes] | None, tuple | int | None]:
    if op is kind.LITERAL:
        return {chr(value).encode("utf-8", "surrogatepass").lower()}, None
    if op is kind.IN and all(o is kind.LITERAL or o is kind.RANGE for o, _ in value):
        spans = [(v, v) if o is kind.LITERAL else v for o, v in value]
        if sum(b - a + 1 for a, b in spans) <= MOST_STRINGS // 4:
            return {chr(c).encode("utf-8", "surrogatepass").lower() for a, b in spans for c in range(a, b + 1)}, None
    elif op is kind.AT:
        return {b""}, None
    elif op is kind.SUBPATTERN:
        return _needs(value[-1])
    elif op is kind.BRANCH:
        found = [_needs(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in found):
            return set().union(*(strings for strings, _ in found)), None
        return None, any_of(query if strings is None else any_of(map(trigrams, strings)) for strings, query in found)
    elif op in (kind.MAX_REPEAT, kind.MIN_REPEAT):
        low, high, part = value
        strings, query = _needs(part)
        if strings is not None and high == 1:
            return strings | ({b""} if low == 0 else set()), None
        if low > 0:
            return None, query if strings is None else any_of(map(trigrams, strings))
    return None, None


def trigram_query(pattern: str) -> tuple | int | None:
    """The trigrams that any text with a match holds once A-Z are lower-cased; None if every text may match."""
    strings, query = _needs(parser.parse(pattern))
    return query if strings is None else any_of(map(trigrams, strings))


def query_trigrams(query) -> set[int]:
    if isinstance(query, tuple):
        return set().union(*map(query_trigrams, query[1]))
    return set() if query is None else {query}


# Postings ------------------------------------------------------------------------------------------------

def postings(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """For each wanted trigram the texts that hold it, in order; ``wanted`` flags trigrams by number."""
    data, borders = text_bytes(texts, lower=True)
    if len(data) < 3:
        return {}
    grams = data[:-2].astype(np.uint32) << 16 | data[1:-1].astype(np.uint32) << 8 | data[2:]
    at = np.flatnonzero(wanted[grams])
    text = np.searchsorted(borders, at, "right") - 1
    inside = at + 3 <= borders[text + 1]
    keys = np.unique(grams[at[inside]].astype(np.int64) << 32 | text[inside])
    found, starts = np.unique(keys >> 32, return_index=True)
    return dict(zip(found.tolist(), np.split(keys & 0xFFFFFFFF, starts[1:])))


def matching(query, lists: dict[int, np.ndarray]) -> np.ndarray:
    """Texts that satisfy a query that asks something."""
    if isinstance(query, int):
        return lists.get(query, np.zeros(0, np.int64))
    joined = np.intersect1d if query[0] == "and" else np.union1d
    return reduce(joined, (matching(q, lists) for q in query[1]))


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = 8 << 20,
) -> DataFrame:
    """Find all matches of all rules in whole texts: the id column and ``spans``, one row per row of ``docs``.

    A span has its rule's ``kind``, ``start`` and ``end`` (code points, end exclusive); spans go by start, then by
    the order of the rules.  Matches of one rule never overlap and are taken from the left; those of different
    rules may overlap.  Null and empty texts have no spans; repeated rows and null ids stay; other columns are
    ignored.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        wanted = np.zeros(1 << 24, bool)
        wanted[list(set().union(*map(query_trigrams, queries)))] = True

        def scan_slice(part: pa.Array) -> pa.Array:
            lists, plain = postings(part, wanted), part.to_pylist()
            found = [[] for _ in plain]
            for order, (rule, query) in enumerate(zip(rules, queries)):
                search = rule.expression().finditer
                for i in range(len(plain)) if query is None else matching(query, lists).tolist():
                    found[i] += [(m.start(), order, m.end()) for m in search(plain[i] or "") if len(m[rule.group]) >= rule.least]
            return pa.array([[{"kind": rules[o].kind, "start": a, "end": b} for a, o, b in sorted(spans)] for spans in found], spans_type)

        return by_slices(texts, slice_bytes, scan_slice)

    spans = F.arrow_udf(scan, "array<struct<kind: string, start: long, end: long>>")
    return docs.select(F.col(id_col), spans(F.col(text_col).cast("string")).alias("spans"))
