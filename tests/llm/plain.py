"""Plain statements of what the corpus operators return, for small inputs: (doc_id, text) rows in, rows out."""

import hashlib
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANK = " \t\n\v\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def benchmark_overlap(docs, items, size=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i:i + size])].add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, of = word.findall(lower(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    of |= windows[w]
        of = sorted(str(x) for x in of if x is not None)
        out.append((doc_id, len(words), len(hit), len(of), sha(",".join(of)), bool(hit)))
    return out


def near_duplicates(docs, size, percent):
    sets = {}
    for doc_id, text in docs:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return [(i, len(s), root(i)) for i, s in sets.items()]


def secrets(docs):
    rules = {"assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
             "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile("[0-9a-f]+"), 0, 32)}
    out = []
    for doc_id, text in docs:
        spans = sorted((m.start(), k, m.end(), name) for k, (name, (rule, part, least)) in enumerate(rules.items())
                       for m in rule.finditer(text or "") if len(m[part]) >= least)
        count = [sum(s[3] == name for s in spans) for name in rules]
        out.append((doc_id, *count, sha(",".join(f"{name}:{a}:{b}" for a, _, b, name in spans))))
    return out


def repeated_passages(docs, size=50):
    first, out = {}, []
    cut = {doc_id: WORD.findall(text or "") for doc_id, text in docs}
    for doc_id in sorted(cut):
        for i in range(len(cut[doc_id]) - size + 1):
            first.setdefault(tuple(cut[doc_id][i:i + size]), doc_id)
    for doc_id, words in cut.items():
        gone = set()
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < doc_id:
                gone |= set(range(i, i + size))
        out.append((doc_id, len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    return out


def common_lines(docs, least=40, documents=5):
    holders, out = defaultdict(set), []
    key = lambda line: lower(line.strip(BLANK))
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    for doc_id, text in docs:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < least or len(holders[key(x)]) < documents or doc_id == max(holders[key(x)])]
        out.append((doc_id, len(own), len(own) - len(kept), sha("\n".join(kept))))
    return out


def top_vectors(vectors, queries, k):
    out = []
    for q, own in queries:
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return out


def archived_pages(pages):
    first = {}
    for page_id, html in sorted((p, h or "") for p, h in pages):
        if len(html.encode()) >= 100:
            first.setdefault(html, page_id)
    return [(p, len((h or "").encode()), sha(h or ""), *(("revisit", first[h]) if first.get(h, p) != p else ("response", None))) for p, h in pages]


def prefix_trie(conversations):
    """Nodes of the trie over {conv_id: [(role, text), ...]}."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children.get(node)
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return [(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children.get(node, 0), leaves[node], saved[node],
             sha(",".join(str(c) for c in own if len(conversations[c]) == len(node)))) for node, own in members.items()]
