"""Operators on pages, embeddings and conversations against brute force, odd rows included."""

import base64
import gzip
import hashlib
import io
import json
import time

import numpy as np
import pandas as pd
import pytest

from ledgerflow.llm import chat, html_text, vectors, warc
from ledgerflow.llm.graph import connected_components
from ledgerflow.session import shared_output_dir


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (5, None)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert roots == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}


def test_archives_round_trip(spark):
    pages = [(1, "http://a/\r\nX: y", "same"), (5, None, "same"), (3, "u", "same"), (2, "u", None), (4, "u", ""), (6, "u", "é" * 5000)]
    folder = shared_output_dir(spark, "test-warc")
    archives = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{folder}/a")
    index = warc.normalise_archives(archives, f"{folder}/b")
    rows = {row.page_id: tuple(row)[1:] for row in warc.page_records(index).collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert rows == {
        1: (4, digest("same"), "revisit", 5), 3: (4, digest("same"), "revisit", 5), 5: (4, digest("same"), "response", None),
        2: (0, digest(""), "revisit", 4), 4: (0, digest(""), "response", None), 6: (10000, digest("é" * 5000), "response", None),
    }
    assert index.count() == 6 and warc.page_records(index.limit(0)).isEmpty()


def test_cut_archive_is_an_error():
    record = warc.warc_record({"WARC-Type": "resource"}, b"12345")
    stream = gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(record + record[:-6])))
    assert warc.read_record(stream)[1] == b"12345"
    with pytest.raises(EOFError):
        warc.read_record(stream)


def test_main_text():
    page = """<!doctype html><html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav>Menu</nav>
    <div class="cookie-notice">We use cookies</div><div class="post-12 content"><h1>A &amp;  title</h1><p>One &lt;two&gt;<br>three <a href=x>link</a><span class="ad">buy</span>
    end</p><script>var a="</div>"</script><ul><li>a<li>b</ul><form>Send</form><section id="comments"><p>first comment</p></section></div><aside>More</aside><footer>F</footer>"""
    assert html_text.main_text(page, None) == "A & title\nOne <two> three link end\na\nb"
    assert html_text.main_text("<p>a<p>b &am", None) == "a\nb &am" and html_text.main_text("", None) == ""


def test_hosts_agree_on_a_path(spark):
    long, short = "<p>" + "many words of text " * 20 + "</p>", "<p>brief</p>"
    page = lambda body, extra: f"<body><div class='text{len(extra)}'>{body}</div><div class='x'>{extra}</div></body>"
    rows = [(i, "http://h.example/a", page(long, short)) for i in range(3)] + [(9, "http://h.example/b", page("<p>equal text</p>", "<p>equal text</p>")), (10, None, None)]
    texts = {row.page_id: row.text for row in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[9] == "equal text" and texts[10] == "" and texts[0].startswith("many words") and "brief" not in texts[0]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    points = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.02, np.tile(base[0], (30, 1)) + rng.normal(size=(30, 16)) * 0.05, base[:2]])
    rows = [(i, i % 2 if i >= 40 and i < 45 else 1, [float(x) for x in np.float32(point)]) for i, point in enumerate(points)]
    odd = [(900, 1, None), (901, None, rows[0][2]), (902, 1, [0.0] * 16), (903, 1, [float("nan")] * 16), (904, 1, [None] * 16), (905, 1, []), (906, 1, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>")
    unit = np.array([row[2] for row in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([row[1] for row in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    reach = np.linalg.matrix_power(linked.astype(float), 1) > 0
    for _ in range(8):
        reach = reach.astype(float) @ reach > 0
    expected = {i: (int(linked[i].sum()) - 1, int(reach[i].argmax())) for i in range(len(rows))} | {i: (0, i) for i, *_ in odd}
    for settings in (vectors.GraphSettings(), vectors.GraphSettings(shard_rows=8, overlap=4)):  # one shard, and many in pieces
        found = {row.vec_id: (row.n_links, row.component_id) for row in vectors.link_vectors(frame, settings=settings).collect()}
        wanted, got = sum(n for n, _ in expected.values()), sum(n for n, _ in found.values())
        assert got >= 0.95 * wanted and all(found[i][0] <= n for i, (n, _) in expected.items())
        if settings == vectors.GraphSettings():
            assert found == expected
    assert vectors.link_vectors(frame.limit(0)).isEmpty()


def test_links_across_many_clusters_are_found_from_both_ends(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(1500, 16))
    base /= np.linalg.norm(base, axis=1)[:, None]
    points = np.concatenate([base, base + rng.normal(size=base.shape) * 0.04])
    points /= np.linalg.norm(points, axis=1)[:, None]
    frame = spark.createDataFrame([(i, 1, point.tolist()) for i, point in enumerate(points)], "vec_id long, label int, embedding array<double>")
    expected = (points @ points.T >= 0.98).sum(axis=1) - 1
    found = {row.vec_id: row.n_links for row in vectors.link_vectors(frame, settings=vectors.GraphSettings(shard_rows=20, overlap=2)).collect()}
    missed = sum(int(n) - found[i] for i, n in enumerate(expected))
    assert expected.sum() > 1000 and 0 <= missed <= 0.02 * expected.sum()
    assert all(found[i] == found[i + 1500] for i in range(1500) if expected[i] == expected[i + 1500] == 1)


def test_tool_calls_are_linked(spark):
    # An invented conversation.
    call = lambda i, arguments, name="find": {"id": i, "name": name, "arguments": arguments}
    rows = [
        (1, 0, "user", "hi", None, None), (1, 2, "assistant", None, [call("a", '{"n": 1, "q": "x"}'), call("b", '{"q": 5}')], None),
        (1, 1, "tool", "early", None, "a"), (1, 3, "tool", "late", None, "b"), (1, 4, "tool", "stray", None, "z"), (1, 4, "tool", "stray", None, "z"),
        (2, 0, "assistant", "t", [call("a", "no json"), call("a", '{"q": "x", "more": 1}'), call(None, "{}", "other")], None), (None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {chat.CALLS}, tool_call_id string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "tool string, parameter string, type string, required boolean")
    found = chat.link_tool_calls(messages, tools)
    first = found.where("conv_id = 1").orderBy("after_turn", "place", "turn").collect()
    assert [json.loads(row.message).get("content") for row in first] == ["hi", None, "early", "late", "stray"]
    assert first[1].message == '{"role":"assistant","tool_calls":[{"arguments":{"n":1,"q":"x"},"id":"a","name":"find"},{"arguments":{"q":5},"id":"b","name":"find"}]}'
    assert [row.problem for row in first] == [None, "an argument has the wrong type", None, None, "a result has no call"]
    assert first[1].n_calls == first[1].n_answered == 2
    assert found.where("conv_id = 2").first().problem == "arguments are no JSON object" and found.count() == 7
    assert chat.link_tool_calls(messages.limit(0), tools).isEmpty()


def test_articles_in_several_sections_come_out_whole():
    source = """<body><div class=top-nav><a href=/>Home</a> <a href=/b>All about us.</a></div><div class=content>
    <div class=title><h1>Old roots</h1></div><div class=lead>They grow in the dark.</div>
    <div class=text><p>Seven wizards mix a potion of many rare herbs and old roots.<p>Then they wait for a long and quiet night to pass.</div>
    <div class=more><p>Nobody knows why &amp; how.</div><div><a href=/1>Read this next.</a></div><div class=comments>Well said, all of it.</div></div></body>"""
    assert html_text.main_text(source, None).split("\n") == [
        "Old roots", "They grow in the dark.", "Seven wizards mix a potion of many rare herbs and old roots.", "Then they wait for a long and quiet night to pass.", "Nobody knows why & how.",
    ]


def test_unclosed_items_stand_side_by_side():
    page = html_text.parse_page("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table>")
    assert [text for _, text, _ in page.blocks] == list("abcdefg")
    depths = [0]
    for node in page.nodes[1:]:
        depths.append(depths[node.parent] + 1)
    assert [depths[node] for node, _, _ in page.blocks] == [2, 2, 4, 2, 3, 3, 3]


@pytest.mark.parametrize("part", ["<b ", "<li>a", "<td>x", "<div>a", "<p><b>", "<pre>a", "<!a ", '<a href="', "<title></title", "<ul><li>a", "<p title='x\">a "])
def test_extraction_takes_time_in_proportion_to_the_page(part):
    start = time.process_time()
    html_text.main_text(part * (1_000_000 // len(part)), None)
    assert time.process_time() - start < 30


def test_no_pages_give_no_texts(spark):
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_vectors_are_compared_in_full_if_more_clusters_find_no_more_links(spark, monkeypatch):
    angles = np.random.default_rng(2).uniform(0, 6.28, 120)
    frame = spark.createDataFrame([(i, i % 2, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(angles)], "vec_id long, label int, embedding array<double>")
    monkeypatch.setattr(vectors, "_audited_recall", lambda *_: 0.5)
    found = {row.vec_id: row.n_links for row in vectors.link_vectors(frame, settings=vectors.GraphSettings(shard_rows=8, overlap=1, pool=4, degree=2)).collect()}
    linked = (np.cos(angles[:, None] - angles) >= 0.98) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    assert found == {i: int(linked[i].sum()) - 1 for i in range(120)}


def test_a_vector_finds_its_links_in_the_graph_from_itself():
    random = np.random.default_rng(5)
    centres = np.repeat(random.normal(size=(40, 16)), 15, axis=0)
    units = centres + random.normal(size=centres.shape) * 0.12
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    graph = vectors._shard_graph(vectors.GraphSettings())(pd.DataFrame({"node": range(len(units)), "unit": list(units)}))
    neighbours = np.full((len(units), max(map(len, graph["near"]))), len(units))
    for place, near in enumerate(graph["near"]):
        neighbours[place, : len(near)] = near
    q, v = vectors.search_from(units, neighbours, np.arange(len(units)), 0.98, 1.2)
    found, there = set(zip(q.tolist(), v.tolist())), set(zip(*map(np.ndarray.tolist, np.nonzero(units @ units.T >= 0.98))))
    assert len(there) > 2 * len(units) and found <= there and len(found) == len(q)
    assert len(found) >= 0.98 * len(there)
