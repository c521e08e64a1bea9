"""Plain versions of the conversation operators, by brute force."""

import re

WORDS = re.compile("[^\x20\x09-\x0D]+")


def plain_trie(turns: dict[int, list[tuple]], plan: dict[int, tuple[int, int]]) -> dict:
    built = {c: (turns.get(base, [])[:head] + turns.get(c, [])[head:]) for c, (base, head) in plan.items()}
    members = {}
    for conv, seq in built.items():
        for d in range(len(seq) + 1):
            members.setdefault(tuple(seq[:d]), []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaf = lambda m: not any(len(x) == len(m) + 1 and x[:-1] == m for x in members)
        saved = sum((len(members[m]) - 1) * len(WORDS.findall(m[-1][1])) for m in below if m)
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below), sum(map(leaf, below)), saved,
            sorted(c for c in convs if built[c] == list(node)))
    return out


FAULTS, SPACE = "blank duplicate truncated".split(), "\x20\x09\x0a\x0b\x0c\x0d"


def plain_faults(rows: list[tuple]) -> list[str | None]:
    found = []
    for n, (_, role, text) in enumerate(rows):
        end = text.rstrip(SPACE)
        found.append("blank" if not end else "duplicate" if any(r[1:] == (role, text) for r in rows[:n]) else None if end[-1] in ".!?" else "truncated")
    return found


def plain_repair(rows: list[tuple], faults: list) -> tuple[int, str, list[str]]:
    """The cheapest edits by trying all with at most two insertions in a row."""
    best = [(0, "", [])] if not rows else []

    def go(n: int, cost: int, audit: str, out: list[str]) -> None:
        roles = "".join(line[0] for line in out)
        if not re.fullmatch("(s?(ua)*u?)?", roles) or best and cost > best[0][0]:
            return
        if n == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best.append((cost, audit, out))
            best.sort(key=lambda b: b[:2])
        if not audit.endswith("II"):
            for role in ("user", "assistant"):
                go(n, cost + 2, audit + "I", [*out, role + ":"])
        if n < len(rows):
            _, role, text = rows[n]
            go(n + 1, cost + 3, audit + "D", out)
            if faults[n] in (None, "truncated"):
                extra = cost + (faults[n] == "truncated")
                go(n + 1, extra, audit + "K", [*out, f"{role or ' '}:{text}"])
                for new in ("user", "assistant"):
                    go(n + 1, extra + 2, audit + "R", [*out, f"{new}:{text}"])

    go(0, 0, "", [])
    return best[0]
