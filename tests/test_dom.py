"""The page tree: implied elements, closing rules and lookups."""

from safra.operators import dom
from stdlib_tree import parse_with_stdlib


def texts(nodes):
    return [n.text().strip() for n in nodes]


def test_implied_tbody_and_sections():
    doc = dom.parse(
        "<table><caption> Cap </caption><thead><tr><th>h</th></tr></thead>"
        "<tr><td>a<td>b</tr><tr><td>c</table>"
    )
    table = next(n for n in doc.iter() if n.tag == "table")
    rec = dom.table_record(table, 1, False)
    assert rec["caption"] == "Cap"
    assert [(r["section"], r["row_pos"]) for r in rec["rows"]] == [("thead", 1), ("tbody", 1), ("tbody", 2)]
    assert [c["text"] for c in rec["rows"][1]["cells"]] == ["a", "b"]
    tbody = [n for n in table.elements() if n.tag == "tbody"]
    assert len(tbody) == 1


def test_paragraph_closed_by_block_and_stray_end_tag():
    doc = dom.parse("<body><p>one<div>two</div></p><p>three")
    ps = [n for n in doc.iter() if n.tag == "p"]
    assert texts(ps) == ["one", "", "three"]


def test_script_text_is_not_markup_and_entities_decode():
    doc = dom.parse('<head><script>if (a < b) { document.write("</p>"); }</script></head><body><p>R&amp;D&nbsp;</p>')
    ps = [n for n in doc.iter() if n.tag == "p"]
    assert len(ps) == 1
    assert ps[0].text() == "R&D\xa0"
    assert ps[0].text().strip() == "R&D"


def test_unclosed_formatting_inside_cell_is_bold():
    doc = dom.parse("<table><tr><td><strong>x</td><td>y</td></tr></table>")
    rec = dom.table_record(next(n for n in doc.iter() if n.tag == "table"), 1, False)
    assert [c["is_bold"] for c in rec["rows"][0]["cells"]] == [True, False]


def test_path_steps_and_anchor():
    html = (
        '<div id="root"><div><p>a</p></div><div><p>b</p><p>c</p></div></div>'
        '<div id="root"><div><p>other</p></div></div>'
    )
    doc = dom.parse(html)
    assert texts(dom.by_path(doc, dom.compile_path("#root/div/p"))) == ["a", "b", "c"]
    assert texts(dom.by_path(doc, dom.compile_path("#root/div[2]/p[2]"))) == ["c"]
    assert dom.by_path(doc, dom.compile_path("#root/div[3]/p")) == []
    assert texts(dom.by_path(doc, dom.compile_path("/html/body/div/div[1]/p"))) == ["a", "other"]


def test_class_matching_modes():
    doc = dom.parse('<a class="btn download">x</a><a class="downloads">y</a><a class="download">z</a>')
    assert texts(dom.by_tag_class(doc, "a", "download", "token")) == ["x", "z"]
    assert texts(dom.by_tag_class(doc, "a", "btn download", "auto")) == ["x"]
    assert texts(dom.by_tag_class(doc, "a", "download", "exact")) == ["z"]


def test_truncated_page_still_parses():
    doc = dom.parse("<html><body><table><tr><td>1</td><td>2")
    rec = dom.table_record(next(n for n in doc.iter() if n.tag == "table"), 1, False)
    assert [c["text"] for c in rec["rows"][0]["cells"]] == ["1", "2"]


def test_resolve_references():
    base = "https://host.test/a/b/page?x=1"
    assert dom.resolve(base, "/f.xlsx") == "https://host.test/f.xlsx"
    assert dom.resolve(base, "../f.pdf") == "https://host.test/a/f.pdf"
    assert dom.resolve(base, "https://other.test/x") == "https://other.test/x"
    assert dom.resolve(base, "f.png") == "https://host.test/a/b/f.png"


def _elements(doc):
    return [(n.tag, sorted(n.attrs.items()), "" if n.tag in ("script", "style") else n.text()) for n in doc.iter()]


def test_fast_tokenizer_builds_the_stdlib_tree_on_real_pages(data_dir):
    import pyarrow.parquet as pq

    for folder in ("sf0.01", "odd"):
        rows = pq.read_table(f"{data_dir}/{folder}/snapshots.parquet", columns=["source", "content", "body"]).to_pylist()
        for r in rows:
            if r["content"] is None or r["source"] in ("pmi", "reservoir_levels"):
                continue
            text = r["body"] if r["body"] is not None else r["content"].decode("latin-1")
            assert _elements(dom.parse(text)) == _elements(parse_with_stdlib(text))


def test_fast_tokenizer_edge_cases():
    html = (
        "<!DOCTYPE html><HTML><Body><!-- <p>hidden</p> --><p class=a id='b' data-x=\"1 > 2\">x &lt; y &amp; z</p>"
        "<script>if (a<b) { x = '</p>'; }</script><p>1 < 2</p><br/><img src=a.png alt>"
    )
    doc = dom.parse(html)
    ps = [n for n in doc.iter() if n.tag == "p"]
    assert [p.text() for p in ps] == ["x < y & z", "1 < 2"]
    assert ps[0].attrs == {"class": "a", "id": "b", "data-x": "1 > 2"}
    img = next(n for n in doc.iter() if n.tag == "img")
    assert img.attrs == {"src": "a.png", "alt": ""}
    assert _elements(doc) == _elements(parse_with_stdlib(html))


def test_drawings_close_and_text_areas_hold_text():
    doc = dom.parse("<body><div><svg/><p>a</p></div><svg><path d='x'/><g/></svg><div/><p>b</p><textarea><p>&amp;</p></textarea><p>c</p>")
    assert texts(n for n in doc.iter() if n.tag == "p") == ["a", "b", "c"]
    assert texts(dom.by_path(doc, dom.compile_path("/html/body/div[1]/p"))) == ["a"]
    assert [n.tag for n in next(n for n in doc.iter() if n.tag == "path").parent.elements()] == ["path", "g"]
    assert texts(n for n in doc.iter() if n.tag == "textarea") == ["<p>&</p>"]
