"""Secret scans: all rules in one automaton, one pass over the bytes of each text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerpulse.llm.automaton import compile_patterns, linked_rows, parse
from tickerpulse.llm.rows import flat_map


@dataclass(frozen=True)
class Rule:
    """Secrets that are a ``head`` and then a run of characters from ``run``, at least ``least`` long.

    Matches are leftmost, as long as can be, and do not overlap others of their kind; those
    with too short a run are dropped afterwards.  The automaton reports a match after ``seen``
    characters of the run.  More than one keeps ordinary words from being reported, and is
    right where a short match cannot hide a long one.
    """

    kind: str
    head: str
    run: str
    least: int
    seen: int = 1
    ignore_case: bool = False


#: Assigned passwords and tokens, cloud access keys and long hexadecimal strings.
BASE = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", 8, ignore_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", 12, seen=12),
    Rule("hex", "", "[0-9a-f]", 32, seen=32),
)
#: Formats that services publish for their tokens, and private keys in PEM files.
MORE = (
    Rule("github", "gh[opsur]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("private_key", "-----BEGIN ([A-Z]+ )?PRIVATE KEY", "-", 5),
)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE + MORE) -> DataFrame:
    """Per document its ``spans``: ``kind``, ``start`` and ``end`` in characters, end exclusive.

    Spans are sorted by start, then by the order of ``rules``.  Needs ``doc_id`` and ``text``;
    other columns are ignored.  A null or empty text has none.
    """
    triggers = [parse(f"{r.head}{r.run}{{{r.seen}}}", r.ignore_case) for r in rules]
    search = compile_patterns(triggers)
    back = [compile_patterns([t], search=False, backwards=True) for t in triggers]
    runs = [parse(r.run, r.ignore_case)[1][0][1] for r in rules]

    def prepare():
        first, starts = linked_rows(*search), [linked_rows(*b) for b in back]

        def begin(rule: int, data: bytes, last: int, lowest: int) -> int:
            """The leftmost start, from ``lowest`` on, of a match that ends with byte ``last``; -1 if none."""
            row, found = starts[rule], -1
            for i in range(last, lowest - 1, -1):
                row = row[data[i]]
                if row[256]:
                    found = i
                elif row is row[0] is row[255]:  # nothing leads out of it
                    break
            return found

        def scan(doc_id, text):
            data = (text or "").encode()
            row, until, found = first, [0] * len(rules), []
            for i, b in enumerate(data):
                row = row[b]
                if row[256]:
                    for k, rule in enumerate(rules):
                        if row[256] >> k & 1 and i >= until[k] and (start := begin(k, data, i, until[k])) >= 0:
                            end, run = i + 1, runs[k]
                            while end < len(data) and data[end] in run:
                                end += 1
                            until[k] = end
                            if end - (i + 1 - rule.seen) >= rule.least:
                                found.append((start, k, end))
            spans, at, chars = [], 0, 0
            for start, k, end in sorted(found):
                chars, at = chars + len(data[at:start].decode()), start
                spans.append({"kind": rules[k].kind, "start": chars, "end": chars + end - start})
            return [(doc_id, spans)]

        return scan

    return flat_map(docs.select("doc_id", "text"), prepare, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
