"""Whitening, the conversation trie and page text against plain versions, on rows made up for the tests."""

import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
import plain

from tickerpulse.llm import markup, page_text, prefix_trie, whitening

draw = random.Random(8)


def vector_rows(n, dimensions, rank=None):
    numbers = np.random.default_rng(3)
    spread = numbers.standard_normal((rank or dimensions, dimensions)) * np.linspace(3, 1, rank or dimensions)[:, None]
    return [(i, row.tolist()) for i, row in enumerate(numbers.standard_normal((n, rank or dimensions)) @ spread)]


@pytest.mark.parametrize("dimensions,rank", [(40, None), (6, None), (40, 3), (1, None)])
def test_whitening_equals_a_dense_solution(spark, scratch, dimensions, rank):
    rows = vector_rows(400, dimensions)
    if rank:  # whole numbers keep the rank
        basis = np.random.default_rng(4).integers(-3, 4, (rank, dimensions))
        rows = [(i, (np.array(v[:rank]).round() @ basis).tolist()) for i, v in rows]
    rows += [(i + 1000, v) for i, v in rows[:150]]  # copies carry no extra weight
    odd = [(5000, None), (5001, [1.0, None]), (5002, [float("nan")] * dimensions), (5003, [float("-inf")] * dimensions)]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").withColumn("x", F.lit("clash")).withColumn("n", F.lit(7))
    found = whitening.whiten(df.repartition(3), scratch).toPandas().sort_values(["component", "vec_id"])
    whole = np.floor(256 * np.array([v for _, v in sorted(rows)]))
    fit = np.unique(whole, axis=0)
    covariance = np.atleast_2d(np.cov(fit.T, bias=True))
    values, vectors = (x[..., ::-1] for x in np.linalg.eigh(covariance))
    assert sorted(set(found.component)) == list(range(1, min(4, rank or dimensions) + 1)) and set(found.n) == {len(fit)}
    assert found.identity_error.max() < 1e-10
    for component, own in found.groupby("component"):
        want = (whole - fit.mean(0)) @ vectors[:, component - 1] / np.sqrt(values[component - 1])
        assert own.vec_id.tolist() == [i for i, _ in sorted(rows)]
        assert min(np.abs(own.whitened - want).max(), np.abs(own.whitened + want).max()) < 1e-7
        assert own.explained.iloc[0] == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
        assert own.deviation.tolist() == ((len(fit) * whole - fit.sum(0)) ** 2).sum(1).astype(int).tolist()


def test_whitening_without_variance_or_rows(spark, scratch):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, vector array<double>")
    assert whitening.whiten(df, f"{scratch}/equal").count() == 0
    assert whitening.whiten(df.limit(0), f"{scratch}/none").count() == 0
    short = spark.createDataFrame([(1, [1.0]), (1, [1.0, 2.0]), (None, []), (3, [3.0, 1.0])], "vec_id long, vector array<double>")
    filled = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 2.0]), (None, [0.0, 0.0]), (3, [3.0, 1.0])], "vec_id long, vector array<double>")
    first, second = (sorted(((r.vec_id or 0, r.component, round(abs(r.whitened), 9)) for r in whitening.whiten(d, f"{scratch}/{i}").collect()))
                     for i, d in enumerate((short, filled)))
    assert len(first) == 8 and first == second


def conversations():
    """Chat turns made up for the test: few different ones, so that openings repeat; one is very long."""
    made = {i: [(draw.choice(["user", "assistant", ""]), draw.choice(["hi", "é", "", "no\nyes"])) for _ in range(draw.randint(1, 12))] for i in range(-20, 300)}
    return made | {i: made[5] for i in range(400, 500)} | {i: [("user", "same")] * 60 + [("user", str(i))] for i in (600, 601)} | {602: [("user", "long" * 50_000)]}


@pytest.mark.parametrize("height", [5, 100])
def test_prefix_trie(spark, scratch, height):
    made = conversations()
    rows = [(c, t if t else None, role or None, text or None) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "of no conversation")], "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({c: F.lit(1) for c in ("node", "depth", "ends", "path")}).repartition(3)
    ids = spark.createDataFrame([(i,) for i in (-30, 5, 700, 700, None)], "conv_id long")
    found = prefix_trie.prefix_trie(turns, scratch, ids, height).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain.prefix_trie(made | {-30: [], 700: []}), key=repr)


def test_prefix_trie_of_nothing_and_of_repeated_rows(spark, scratch):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns.limit(0), f"{scratch}/none").count() == 0
    found = prefix_trie.prefix_trie(turns, f"{scratch}/two").orderBy("depth").select("depth", "n_convs", "saved_tokens").collect()
    assert [tuple(r) for r in found] == [(0, 2, 1), (1, 2, 1), (2, 1, 0)]


def article(i):
    return [f"Heading {i} &amp; more", *(f"Paragraph {i}.{j}: " + " ".join(draw.choice(["one", "caf&eacute;", "2 &lt; 3", "<i>in</i>line"]) for _ in range(30)) for j in range(i % 4 + 2))]


def clean(parts):
    return " ".join(p.replace("<i>", "").replace("</i>", "").replace("&amp;", "&").replace("&eacute;", "é").replace("&lt;", "<") for p in parts)


def test_page_text_follows_the_hosts_template(spark, scratch):
    rows, want = [], {}
    for i in range(40):  # neither names nor elements tell the article; the notice and the buttons repeat
        parts = article(i)
        rows.append((i, f"https://div.example.org/{i}", "<body><div id=top><a href=/>Home</a> <a href=/x>About us</a></div><div id=text>"
                     f"<div>{parts[0]}</div>{''.join(f'<p>{p}' for p in parts[1:])}<div class=x1>Tell others about this page, or print it.</div></div>"
                     f"<div class=legal>All words are made up for the test and belong to nobody at all, whoever may read them.</div>"))
        want[i] = clean(parts)
    found = {r["page_id"]: r["text"] for r in page_text.page_text(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch).collect()}
    assert found == want


def test_page_text_of_odd_pages(spark, scratch):
    parts = article(3)
    body = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{p}</p>" for p in parts[1:])
    pages = {
        "<header><h1>Site</h1></header><nav><p>Menu</nav><main><article><header><p>By A</p><h1>{0}</h1></header>{1}<section class='reader-comments'><p>First!</p></section>"
        "</article></main><footer>Bye</footer>".format(parts[0], body.partition("</h1>")[2]): clean(parts),
        f"<ARTICLE>{body}<form><input value='>'>Sign up</form><script>if (a<b) '</p>'</script><!-- <p>no</p> --><aside>More</aside>": clean(parts),
        f"<div class='with-sidebar'>{body}</div><div class='main-sidebar'><p>{'Elsewhere ' * 300}</p></div>": clean(parts),
        "<p>a\n\t b&nbsp;c<br>d<b>e</b>f": "a b c d ef".replace("d ef", "def"),
        "<article>1 < 2 & <a title=it's href='x>y'>3</a></article>": "1 < 2 & 3",
        "<nav><article><p>unclosed menu": "unclosed menu",
        "no markup": "no markup", "": "", None: "", "<": "<", "<p": "", "<!--": "", "</div></p>x": "x",
        "<div>" * 3000 + "deep": "deep",
        "<article>" + "<p>word " * 50_000: ("word " * 50_000).strip(),
    }
    rows = [(i % 9, None if i % 2 else f"http://{i}.example.org", html) for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash")).withColumn("main", F.lit(1))
    found = page_text.page_text(table, scratch)
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in found.collect()) == sorted((i % 9, t, len(t)) for i, t in enumerate(pages.values()))
    assert page_text.page_text(table.limit(0), f"{scratch}/none").count() == 0


def test_articles_that_a_whole_host_repeats_stay(spark, scratch):
    parts = article(2)
    html = f"<nav>Menu</nav><article><h1>{parts[0]}</h1>{''.join(f'<p>{p}</p>' for p in parts[1:])}</article>"
    found = page_text.page_text(spark.createDataFrame([(i, "https://copies.example.org/", html) for i in range(9)], "page_id long, url string, html string"), scratch)
    assert {r["text"] for r in found.collect()} == {clean(parts)} and found.count() == 9


def test_places_do_not_depend_on_numbers_in_names():
    first, second = (markup.read_page(f"<div id=post-{i}><p>x</p></div>").places for i in (1, 22))
    assert first == second
