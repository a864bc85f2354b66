"""Plain-Python versions of some queries, for checking the Spark jobs on the real tables.

They read the Parquet files with pyarrow and use `json`, `re` and `datetime`
only, so they share no code with the library.
"""

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

EPOCH = dt.date(1970, 1, 1)


def distinct_snapshots(root):
    rows = pq.read_table(f"{root}/snapshots.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault(r["snapshot_id"], r)
    return list(seen.values())


def usable(rows, source):
    return [r for r in rows if r["source"] == source and r["status"] == 200 and r["content"] is not None]


def page_text(r):
    return r["body"] if r["body"] is not None else r["content"].decode("latin-1")


def _json(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _string(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def reservoir_records(root):
    out = []
    for r in usable(distinct_snapshots(root), "reservoir_levels"):
        arr = _json(r["body"])
        if not isinstance(arr, list):
            continue
        for i, rec in enumerate(arr, 1):
            rec = rec if isinstance(rec, dict) else {}
            out.append((r["snapshot_id"], i, _string(rec.get("Data")), _string(rec.get("Subsistema")), _number(rec.get("SubsistemaValorUtil"))))
    return out


TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$")


def _local_date(text):
    m = TS.match(text or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def reservoir_levels(root):
    out = []
    for r in usable(distinct_snapshots(root), "reservoir_levels"):
        arr = _json(r["body"])
        if not isinstance(arr, list) or len(arr) < 20:
            continue

        def rec(i):
            return arr[i] if isinstance(arr[i], dict) else {}

        out.append(
            (
                r["snapshot_id"],
                _local_date(_string(rec(0).get("Data"))),
                _number(rec(19).get("SubsistemaValorUtil")),
                _number(rec(7).get("SubsistemaValorUtil")),
                _number(rec(3).get("SubsistemaValorUtil")),
                _number(rec(1).get("SubsistemaValorUtil")),
            )
        )
    return out


def pmi_series(root):
    names = {"829": "pmi_industrial", "1062": "pmi_servicos", "173": "pmi_industrial_ism",
             "176": "pmi_ism_nao_manufatura", "594": "china_pmi_industrial", "831": "china_pmi_nao_manufatura"}
    out = []
    for r in usable(distinct_snapshots(root), "pmi"):
        doc = _json(r["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("attr"), list):
            continue
        code = re.sub(r"\.json$", "", re.sub(r"[?#].*$", "", r["url"]).rsplit("/", 1)[-1])
        for i, e in enumerate(doc["attr"], 1):
            e = e if isinstance(e, dict) else {}
            ms = e.get("timestamp")
            day = EPOCH + dt.timedelta(days=math.floor(ms / 86_400_000)) if isinstance(ms, int) else None
            out.append((r["snapshot_id"], i, code, names.get(code, "tipo_pmi_desconhecido"), day, _number(e.get("actual"))))
    return out


_SKIP = re.compile(r"(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>")


def markup(text):
    """Page text without comments, scripts and styles."""
    return _SKIP.sub("", text)


def count_per_page(root, sources, pattern, exclude=False):
    rx = re.compile(pattern)
    rows = distinct_snapshots(root)
    keep = [r for r in rows if r["status"] == 200 and r["content"] is not None
            and ((r["source"] not in sources) if exclude else (r["source"] in sources))]
    return {r["snapshot_id"]: len(rx.findall(markup(page_text(r)))) for r in keep}


def _texts(markup_text, pattern):
    import html as _html

    return [_html.unescape(re.sub(r"<[^>]+>", "", t)).strip() for t in re.findall(pattern, markup_text, re.S)]


def fiscal_projections(root):
    out = []
    for r in usable(distinct_snapshots(root), "fiscal_projections"):
        t = markup(page_text(r))
        topics = [x for x in _texts(t, r'<div class="col-xs-8 linha-simples-titulo">(.*?)</div>') if x]
        values = [x for x in _texts(t, r'<div class="col-xs-1 linha-simples-dado">(.*?)</div>') if x]
        uls = [x for x in _texts(t, r'<ul class="projecoes-ul-linha">(.*?)</ul>') if x]
        if not uls or len(values) < 2:
            continue
        m = re.search(r"\d{2}/\d{2}/\d{4}", uls[0])
        try:
            day = dt.datetime.strptime(m.group(0), "%d/%m/%Y").date() if m else None
        except ValueError:
            day = None
        if day is None or not values[0].isdigit() or not values[1].isdigit() or len(values) - 2 != 2 * len(topics):
            continue
        y1, y2 = int(values[0]), int(values[1])
        for k, topic in enumerate(topics, 1):
            out.append((r["snapshot_id"], day, k, topic, y1, values[2 * k]))
            out.append((r["snapshot_id"], day, k, topic, y2, values[2 * k + 1]))
    return out


def treasury_workbooks(root):
    out = []
    for r in usable(distinct_snapshots(root), "treasury"):
        hrefs = re.findall(r'<a class="td-download-docs-card anual" href="([^"]*)"', markup(page_text(r)))
        for k, href in enumerate(hrefs[2:], 1):
            import html as _html
            from urllib.parse import urljoin

            url = _html.unescape(href)
            url = url if re.match(r"(?i)https?://", url) else urljoin(r["url"], url)
            out.append((r["snapshot_id"], k, url, re.sub(r"[?#].*$", "", url).rsplit("/", 1)[-1]))
    return out


MONTHS = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]


def employment_workbooks(root, template):
    out = []
    for r in usable(distinct_snapshots(root), "employment"):
        titles = _texts(markup(page_text(r)), r'<h2 class="[^"]*\boutstanding-title\b[^"]*">(.*?)</h2>')
        if not titles:
            continue
        m = re.search(r"[^\W_]+ - (.*)$", titles[0], re.S)
        if not m:
            continue
        words = re.findall(r"[^\W_]+", m.group(1))
        if len(words) < 3 or words[0] not in MONTHS or not re.fullmatch(r"[0-9]{4}", words[2]):
            continue
        yyyy, mm = words[2], f"{MONTHS.index(words[0]) + 1:02d}"
        out.append((r["snapshot_id"], 1, template % (yyyy, yyyy, mm), f"{yyyy}{mm}_caged.xlsx"))
    return out


def _cells(row_markup):
    import html as _html

    parts = re.split(r"(?i)<t[dh](?:\s[^>]*)?>", row_markup)[1:]
    return [_html.unescape(re.sub(r"<[^>]+>", "", re.split(r"(?i)</t[dh]>", p)[0])).strip() for p in parts]


def open_interest(root):
    """Participant rows and totals of each page, from a regex reading of its markup."""
    out = []
    for r in usable(distinct_snapshots(root), "open_interest"):
        t = markup(page_text(r))
        start = t.find('id="divContainerIframeBmf"')
        form = re.search(r"(?s)<form\b.*?</form>", t[start:]) if start >= 0 else None
        ps = _texts(form.group(0), r"<p>(.*?)</p>") if form else []
        m = re.search(r"\d{2}/\d{2}/\d{4}", ps[2]) if len(ps) >= 3 else None
        try:
            day = dt.datetime.strptime(m.group(0), "%d/%m/%Y").date() if m else None
        except ValueError:
            day = None
        target = None
        for chunk in re.findall(r"(?s)<table\b.*?(?:</table>|\Z)", t[start:] if start >= 0 else ""):
            cap = _texts(chunk, r"<caption>(.*?)</caption>")
            if cap and cap[0] == "MERCADO FUTURO DE DÓLAR":
                target = chunk
                break
        if target is None:
            continue
        body = re.sub(r"(?s)<thead>.*?</thead>", "", target)
        rows = [_cells(x) for x in re.split(r"(?i)<tr\b[^>]*>", body)[1:]]
        picks = {10: (2, 3, 4, 5, 7, 9, 10), 9: (2, 3, 4, 6, 8, 9)}.get(len(rows))
        if not picks:
            continue

        def num(cells, i):
            v = cells[i - 1].replace(".", "") if len(cells) >= i else ""
            return int(v) if re.fullmatch(r"[0-9]+", v) else None

        people = []
        for k, p in enumerate(picks, 1):
            cells = rows[p - 1]
            people.append((r["snapshot_id"], day, k, cells[0] if cells else None, num(cells, 2), num(cells, 4)))
        out.extend(people)
        buys = [x[4] for x in people if x[4] is not None]
        sells = [x[5] for x in people if x[5] is not None]
        out.append((r["snapshot_id"], day, len(people) + 1, "Total", sum(buys) if buys else None, sum(sells) if sells else None))
    return out


def read_projection_history(root):
    import csv

    lines = sorted(
        (r for r in pq.read_table(f"{root}/history_lines.parquet").to_pylist() if r["file_name"] == "projecoes_ifi.csv"),
        key=lambda r: r["line_no"],
    )
    out, years = [], None
    for r in lines:
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if not line.strip():
            continue
        fields = next(csv.reader([line], delimiter=";", quotechar='"'))
        if fields and fields[0] == "Data":
            years = fields[2:]
            continue
        if years is None:
            continue
        try:
            day = dt.datetime.strptime(fields[0].strip(), "%Y-%m-%d").date()
        except (ValueError, IndexError):
            day = None
        topic = fields[1].strip() if len(fields) > 1 else None
        for j, y in enumerate(years):
            value = fields[j + 2].strip() if len(fields) > j + 2 else ""
            if value:
                y = y.strip()
                out.append((r["line_no"], day, topic, int(y) if y.isdigit() else None, value))
    return out


def decode_bodies(root):
    out = []
    for r in distinct_snapshots(root):
        if r["content"] is None:
            continue
        text = page_text(r)
        out.append((r["snapshot_id"], r["source"], "utf-8" if r["body"] is not None else "iso-8859-1", len(text), text))
    return out


def find_dates(root):
    out = []
    for r in distinct_snapshots(root):
        if r["status"] != 200 or r["content"] is None or r["source"] in ("pmi", "reservoir_levels"):
            continue
        m = re.search(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", page_text(r))
        if not m:
            continue
        try:
            value = dt.datetime.strptime(m.group(0), "%d/%m/%Y").date()
        except ValueError:
            value = None
        out.append((r["snapshot_id"], m.group(0), value))
    return out


_A = re.compile(r"(?is)<a\b([^>]*)>(.*?)(?=</a>|<a\b|\Z)")
_HREF = re.compile(r'(?is)\bhref\s*=\s*"([^"]*)"')
_CLASS = re.compile(r'(?is)\bclass\s*=\s*"([^"]*)"')


def extract_links(root):
    import html as _html
    from urllib.parse import urljoin

    out = []
    for r in distinct_snapshots(root):
        if r["status"] != 200 or r["content"] is None or r["source"] in ("pmi", "reservoir_levels"):
            continue
        pos = 0
        for attrs, inner in _A.findall(markup(page_text(r))):
            h = _HREF.search(attrs)
            if not h:
                continue
            pos += 1
            href = _html.unescape(h.group(1))
            url = href if re.match(r"(?i)https?://", href) else urljoin(r["url"], href)
            c = _CLASS.search(attrs)
            text = _html.unescape(re.sub(r"<[^>]+>", "", inner)).strip()
            out.append((r["snapshot_id"], pos, href, url, _html.unescape(c.group(1)) if c else None, text))
    return out


def _inflation_rows(r):
    """Body rows of the inflation table as lists of p texts (empties kept), or None without a table."""
    import html as _html

    t = markup(page_text(r))
    m = re.search(r"(?s)<table\b.*?(?:</table>|\Z)", t)
    if not m:
        return None
    body = re.sub(r"(?s)<thead>.*?</thead>", "", m.group(0))
    rows = []
    for row in re.split(r"(?i)<tr\b[^>]*>", body)[1:]:
        ps = re.findall(r"(?s)<p>(.*?)(?=</p>|<p>|</td>|</tr>|</tbody>|</table>|\Z)", row)
        rows.append([_html.unescape(re.sub(r"<[^>]+>", "", p)).strip() for p in ps])
    return rows


def _year(text):
    y = re.sub(r"[\s*]", "", text or "")
    return dt.date(int(y), 1, 1) if re.fullmatch(r"[0-9]{4}", y) else None


def _width(text):
    if text is None:
        return None
    v = text.split(" e ")[-1].strip().replace(",", ".")
    return float(v) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) else None


def inflation_target_bands(root):
    out = []
    for r in usable(distinct_snapshots(root), "inflation_bands"):
        rows = _inflation_rows(r)
        if rows is None:
            continue
        kept = [[t for t in row if t] for row in rows]
        kept = [row for row in kept if row]
        for pos, tokens in enumerate(kept, 1):
            at = {5: 3, 6: 5, 7: 5, 12: 9, 13: 9}.get(len(tokens))
            out.append((r["snapshot_id"], pos, _year(tokens[0]), _width(tokens[at - 1]) if at else None))
    return out


def fill_down_resolutions(root):
    out = []
    for r in usable(distinct_snapshots(root), "inflation_bands"):
        rows = _inflation_rows(r)
        if rows is None:
            continue
        kept = [[t for t in "\n".join(row).split("\n") if t] for row in rows]
        kept = [row for row in kept if row]
        last = {"norma": None, "data": None}
        for pos, t in enumerate(kept, 1):
            n = len(t)
            if n == 7:
                c = t[:7]
            elif n == 6:
                c = t[:6] + [None]
            elif n == 5:
                c = [t[0], None, None, t[1], t[2], t[3], t[4]]
            elif n in (12, 13):
                c = [t[0]] + [f"{t[i]} e {t[i + 1]}" for i in (1, 3, 5, 7, 9)] + [t[11]]
            else:
                c = [t[0]] + [None] * 6
            for i, name in ((1, "norma"), (2, "data")):
                if c[i] is None:
                    c[i] = last[name]
                else:
                    last[name] = c[i]
            out.append((r["snapshot_id"], pos, *c))
    return out


def extract_cells(root):
    import html as _html

    out = []
    for r in usable(distinct_snapshots(root), "open_interest"):
        t = markup(page_text(r))
        for tpos, chunk in enumerate(re.findall(r"(?s)<table\b.*?(?:</table>|\Z)", t), 1):
            cap = _texts(chunk, r"<caption>(.*?)</caption>")
            caption = cap[0] if cap else None
            head = re.search(r"(?s)<thead>(.*?)(?:</thead>|\Z)", chunk)
            sections = [("thead", head.group(1) if head else ""), ("tbody", re.sub(r"(?s)<thead>.*?(?:</thead>|\Z)", "", chunk))]
            for section, part in sections:
                for rpos, row in enumerate(re.split(r"(?i)<tr\b[^>]*>", part)[1:], 1):
                    cells = re.findall(r"(?is)<t[dh]\b([^>]*)>(.*?)(?=<t[dh]\b|</tr>|<tr\b|</tbody>|</table>|\Z)", row)
                    for cpos, (attrs, inner) in enumerate(cells, 1):
                        span = re.search(r'colspan="(\d+)"', attrs)
                        text = _html.unescape(re.sub(r"<[^>]+>", "", inner)).strip()
                        bold = bool(re.search(r"(?i)<(b|strong)[\s>]", inner))
                        out.append((r["snapshot_id"], tpos, caption, section, rpos, cpos, int(span.group(1)) if span else 1, text, bold))
    return out


def updated_on_text(root):
    out = []
    for r in usable(distinct_snapshots(root), "open_interest"):
        t = markup(page_text(r))
        start = t.find('id="divContainerIframeBmf"')
        form = re.search(r"(?s)<form\b.*?</form>", t[start:]) if start >= 0 else None
        ps = _texts(form.group(0), r"<p>(.*?)</p>") if form else []
        out.append((r["snapshot_id"], ps[2] if len(ps) >= 3 else None))
    return out


def rendered_rows(root):
    out, shapes = [], []
    for r in usable(distinct_snapshots(root), "inflation_bands"):
        rows = _inflation_rows(r)
        if rows is None:
            continue
        for pos, row in enumerate(rows, 1):
            out.append((r["snapshot_id"], pos, "\n".join(row)))
        sizes = [len([t for t in row if t]) for row in rows]
        sizes = [n for n in sizes if n]
        shapes.append((r["snapshot_id"], len(sizes), max(sizes) if sizes else None))
    return out, shapes


def file_manifests(root):
    """(source, snapshot_id, pos, url, file_name) for the link-based manifests."""
    import html as _html
    from urllib.parse import urljoin

    def absolute(base, href):
        href = _html.unescape(href)
        return href if re.match(r"(?i)https?://", href) else urljoin(base, href)

    out = []
    for r in distinct_snapshots(root):
        if r["status"] != 200 or r["content"] is None:
            continue
        t = markup(page_text(r))
        src, base = r["source"], r["url"]
        if src == "household_debt":
            for attrs in re.findall(r"(?is)<a\b([^>]*)>", t):
                c = re.search(r'class="([^"]*)"', attrs)
                h = re.search(r'href="([^"]*)"', attrs)
                if c and h and "download" in c.group(1).split():
                    url = absolute(base, h.group(1))
                    name = re.sub(r"[?#].*$", "", url).rsplit("/", 1)[-1].replace("peic_link_download_", "peic_")
                    out.append((src, r["snapshot_id"], 1, url, name))
                    break
        elif src == "proxy_rate":
            for href in re.findall(r'(?is)<a\b[^>]*href="([^"]*)"', t):
                href = _html.unescape(href)
                if re.search(r"/wp-content/uploads/proxy-funds-rate-data\.xlsx\?[0-9]+", href):
                    origin = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", base).group(0)
                    url = href if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", href) else origin + "/" + href.lstrip("/")
                    out.append((src, r["snapshot_id"], 1, url, url.split("?", 1)[0].rsplit("/", 1)[-1]))
                    break
        elif src == "policy_minutes":
            m = re.search(r'(?s)<div id="publicacao">.*?<download>\s*<div>\s*<div>\s*<a\b[^>]*href="([^"]*)"', t)
            if m:
                url = absolute(base, m.group(1))
                out.append((src, r["snapshot_id"], 1, url, re.sub(r"[?#].*$", "", url).rsplit("/", 1)[-1]))
        elif src == "fuel_parity":
            m = re.search(r'(?s)<div class="cards">\s*<div>\s*<a\b[^>]*>\s*<img\b[^>]*src="([^"]*)"[^>]*>\s*<div>\s*<h5>(.*?)</h5>', t)
            if m:
                d = re.search(r"\d{2}/\d{2}/\d{4}", m.group(2))
                try:
                    day = dt.datetime.strptime(d.group(0), "%d/%m/%Y").date() if d else None
                except ValueError:
                    day = None
                if day:
                    out.append((src, r["snapshot_id"], 1, absolute(base, m.group(1)), day.strftime("%Y%m%d") + "_abicom.png"))
    return out


def all_manifests(root, employment_template):
    rows = list(file_manifests(root))
    rows += [("treasury", *r) for r in treasury_workbooks(root)]
    rows += [("employment", *r) for r in employment_workbooks(root, employment_template)]
    return rows


def collected_assets(root, employment_template):
    downloads = pq.read_table(f"{root}/downloads.parquet").to_pylist()
    last = {}
    for d in downloads:
        if d["snapshot_id"] is None:
            continue
        key = (d["snapshot_id"], d["url"])
        if key not in last or (d["requested_at"], d["download_id"]) > (last[key]["requested_at"], last[key]["download_id"]):
            last[key] = d
    out = []
    for source, sid, pos, url, name in all_manifests(root, employment_template):
        d = last.get((sid, url))
        out.append(
            (sid, source, pos, url, name, d and d["download_id"], d and d["requested_at"], d and d["status"],
             d["content"] if d and d["status"] == 200 else None)
        )
    return out


def latest_and_versions(root, employment_template):
    import hashlib

    ok = [a for a in collected_assets(root, employment_template) if a[7] == 200]
    latest = {}
    for a in ok:
        key = (a[1], a[4])
        if key not in latest or (a[6], a[5]) > (latest[key][6], latest[key][5]):
            latest[key] = a
    def size(c):
        return None if c is None else len(c)

    def digest(c):
        return None if c is None else hashlib.sha256(c).hexdigest()

    latest_rows = [(k[0], k[1], a[3], a[5], size(a[8]), a[8]) for k, a in latest.items()]
    groups = {}
    for a in ok:
        groups.setdefault((a[1], a[4], digest(a[8]), size(a[8])), []).append(a)
    per_name = {}
    for (src, name, _, n), items in groups.items():
        first = min(items, key=lambda a: (a[6], a[5]))
        per_name.setdefault((src, name), []).append(
            (min(a[6] for a in items), first[5], max(a[6] for a in items), len(items), n)
        )
    versions = []
    for (src, name), vs in per_name.items():
        for v, (first_at, _, last_at, count, n) in enumerate(sorted(vs), 1):
            versions.append((src, name, v, first_at, last_at, count, n))
    return latest_rows, versions


def projection_lists(root):
    """Per page: (snapshot_id, fetched_at, raw value texts, topics without blanks, values without blanks, Data)."""
    out = []
    for r in usable(distinct_snapshots(root), "fiscal_projections"):
        t = markup(page_text(r))
        raw_values = _texts(t, r'<div class="col-xs-1 linha-simples-dado">(.*?)</div>')
        topics = [x for x in _texts(t, r'<div class="col-xs-8 linha-simples-titulo">(.*?)</div>') if x]
        uls = [x for x in _texts(t, r'<ul class="projecoes-ul-linha">(.*?)</ul>') if x]
        m = re.search(r"\d{2}/\d{2}/\d{4}", uls[0]) if uls else None
        try:
            day = dt.datetime.strptime(m.group(0), "%d/%m/%Y").date() if m else None
        except ValueError:
            day = None
        out.append((r["snapshot_id"], r["fetched_at"], raw_values, topics, [v for v in raw_values if v], day))
    return out


def projection_parts(root):
    select, blanks, pairs, zipped = [], [], [], []
    for sid, _, raw, topics, values, _ in projection_lists(root):
        select += [(sid, i, v) for i, v in enumerate(raw, 1)]
        blanks += [(sid, i, t) for i, t in enumerate(topics, 1)]
        if len(values) > 2:
            y1 = int(values[0]) if values[0].isdigit() else None
            y2 = int(values[1]) if values[1].isdigit() else None
            page_pairs = []
            for k in range(1, (len(values) - 1) // 2 + 1):
                v2 = values[2 * k + 1] if 2 * k + 1 < len(values) else None
                page_pairs.append((sid, k, y1, y2, values[2 * k], v2))
            pairs += page_pairs
            zipped += [(sid, k, topics[k - 1], v1, v2) for (_, k, _, _, v1, v2) in page_pairs if k <= len(topics)]
    return select, blanks, pairs, zipped


def projections_by_publication(root):
    rows = fiscal_projections(root)
    fetched = {sid: f for sid, f, *_ in projection_lists(root)}
    best = {}
    for sid, day, *_ in rows:
        if day not in best or (fetched[sid], sid) > (fetched[best[day]], best[day]):
            best[day] = sid
    return [(day, k, y, topic, v, sid) for sid, day, k, topic, y, v in rows if best[day] == sid]


def projection_revisions(root):
    once = {}
    for day, k, y, topic, v, _ in projections_by_publication(root):
        key = (day, topic, y)
        if key not in once or k < once[key][0]:
            once[key] = (k, v)
    series = {}
    for (day, topic, y), (_, v) in once.items():
        series.setdefault((topic, y), []).append((day, v))
    out = []
    for (topic, y), items in series.items():
        prev = None
        for day, v in sorted(items, key=lambda x: x[0]):
            if prev is None or prev != v:
                out.append((topic, y, day, v, prev))
            prev = v
    return out


def projection_history(root):
    old = read_projection_history(root)
    stored = {day for _, day, *_ in old}
    new = [(day, topic, y, v, None, sid) for day, k, y, topic, v, sid in projections_by_publication(root) if day not in stored]
    return [(day, topic, y, v, line_no, None) for line_no, day, topic, y, v in old] + new


def inflation_parts(root):
    split, merged, short, years, latest = [], [], [], set(), []
    for r in usable(distinct_snapshots(root), "inflation_bands"):
        rows = _inflation_rows(r)
        if rows is None:
            continue
        kept = [[t for t in "\n".join(row).split("\n") if t] for row in rows]
        kept = [row for row in kept if row]
        width = max((len(k) for k in kept), default=0)
        for pos, t in enumerate(kept, 1):
            sid = r["snapshot_id"]
            split.append((sid, pos, len(t), tuple(t + [""] * (width - len(t)))))
            years.add(t[0])
            if len(t) in (12, 13):
                pairs = [f"{t[i]} e {t[i + 1]}" for i in (1, 3, 5, 7, 9)]
                merged.append((sid, pos, t[0], *pairs, t[11]))
                for name, text in zip(("norma", "data", "meta", "tamanho_intervalo", "intervalo_tolerancia"), pairs):
                    latest.append((sid, pos, name, text, text.split(" e ")[-1]))
            if len(t) == 5:
                short.append((sid, pos, t[0], None, None, t[1], t[2], t[3], t[4]))
    return split, merged, short, [(y, _year(y)) for y in years], latest


def inflation_band_table(root):
    patches = {}
    for p in pq.read_table(f"{root}/cell_patches.parquet").to_pylist():
        if p["source"] == "inflation_bands" and p["value"] is not None:
            key = (p["ano"], p["column_name"])
            if key not in patches or p["patch_id"] > patches[key][0]:
                patches[key] = (p["patch_id"], p["value"])
    names = ("norma", "data", "meta", "tamanho_intervalo", "intervalo_tolerancia", "inflacao_efetiva")
    out = []
    for sid, pos, ano, *rest in fill_down_resolutions(root):
        year = _year(ano)
        values = dict(zip(names, rest))
        values["tamanho_intervalo"] = _width(values["tamanho_intervalo"])
        for name in names:
            hit = patches.get((year.year if year else None, name))
            if hit:
                values[name] = _width(hit[1]) if name == "tamanho_intervalo" else hit[1]
        hit = patches.get((year.year if year else None, "ano"))
        out.append((sid, pos, _year(hit[1]) if hit else year, *[values[n] for n in names]))
    return out


def open_interest_parts(root):
    cells = extract_cells(root)
    tables = {}
    for sid, tpos, caption, section, rpos, cpos, span, text, bold in cells:
        tables.setdefault(sid, {}).setdefault(tpos, {"caption": caption, "rows": {}})
        if section == "tbody":
            tables[sid][tpos]["rows"].setdefault(rpos, {})[cpos] = (text, bold)
    n_tables = {}
    for r in usable(distinct_snapshots(root), "open_interest"):
        n_tables[r["snapshot_id"]] = len(re.findall(r"(?s)<table\b.*?(?:</table>|\Z)", markup(page_text(r))))
    by_caption, records = [], []
    for sid, ts in tables.items():
        hits = sorted(t for t, v in ts.items() if v["caption"] == "MERCADO FUTURO DE DÓLAR")
        if not hits:
            continue
        by_caption.append((sid, hits[0], len(hits), n_tables[sid]))
        rows = ts[hits[0]]["rows"]
        for rpos in sorted(rows):
            row = rows[rpos]
            records.append((sid, rpos, row.get(1, (None,))[0], row.get(2, (None,))[0], row.get(4, (None,))[0],
                            bool(row.get(1, (None, False))[1]), len(rows)))
    numbers = []
    for sid, tpos, caption, section, rpos, cpos, span, text, bold in cells:
        if section == "tbody" and cpos in (2, 4):
            v = text.strip().replace(".", "")
            numbers.append((sid, tpos, rpos, cpos, text, int(v) if re.fullmatch(r"[0-9]+", v) else None))
    return by_caption, records, numbers


def open_interest_derived(root):
    rows = open_interest(root)
    fetched = {r["snapshot_id"]: r["fetched_at"] for r in distinct_snapshots(root)}
    pages = {}
    for sid, day, pos, name, buy, sell in rows:
        pages.setdefault(sid, []).append((pos, name, buy, sell, day))
    totals, csv_lines, best = [], [], {}
    for sid, items in pages.items():
        items.sort()
        day = items[0][4]
        people = items[:-1]
        buys = [i[2] for i in people if i[2] is not None]
        sells = [i[3] for i in people if i[3] is not None]
        totals.append((sid, day, sum(buys) if buys else None, sum(sells) if sells else None, len(people),
                       sum(1 for i in people if i[2] is None or i[3] is None)))
        csv_lines.append((sid, 1, (day.isoformat() if day else "") + ";Compra;Venda"))
        for pos, name, buy, sell, _ in items:
            csv_lines.append((sid, pos + 1, ";".join([name or "", "" if buy is None else str(buy), "" if sell is None else str(sell)])))
        if day is not None and (day not in best or (fetched[sid], sid) > (fetched[best[day]], best[day])):
            best[day] = sid
    by_pub = [(day, pos, name, buy, sell, sid) for sid, day, pos, name, buy, sell in rows if day is not None and best.get(day) == sid]
    return totals, csv_lines, by_pub


def employment_titles(root):
    titles, periods = [], []
    for r in usable(distinct_snapshots(root), "employment"):
        found = _texts(markup(page_text(r)), r'<h2 class="[^"]*\boutstanding-title\b[^"]*">(.*?)</h2>')
        if not found:
            continue
        title = found[0]
        titles.append((r["snapshot_id"], title, len(found)))
        m = re.search(r"[^\W_]+ - (.*)$", title, re.S)
        words = re.findall(r"[^\W_]+", m.group(1)) if m else []
        month = MONTHS.index(words[0]) + 1 if words and words[0] in MONTHS else None
        year = int(words[2]) if len(words) >= 3 and re.fullmatch(r"[0-9]{4}", words[2]) else None
        periods.append((r["snapshot_id"], title, year if m else None, month if m else None))
    return titles, periods


def asset_names(root):
    out = []
    for sid, pos, href, url, cls, text in extract_links(root):
        path = re.sub(r"[?#].*$", "", url)
        if re.search(r"(?i)\.(xlsx|xls|pdf|png)$", path):
            out.append((sid, pos, url, path.rsplit("/", 1)[-1]))
    return out


def decimal_values(root):
    out = []
    for sid, day, k, topic, y, v in fiscal_projections(root):
        t = v.strip().replace(".", "").replace(",", ".")
        num = float(t) if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None
        out.append((sid, k, y, v, num))
    return out


def levels_by_label(root):
    labels = ("sudeste/centro-oeste", "sul", "nordeste", "norte")
    out = []
    for r in usable(distinct_snapshots(root), "reservoir_levels"):
        arr = _json(r["body"])
        recs = [x for x in arr if isinstance(x, dict)] if isinstance(arr, list) else []
        named = [((_string(x.get("Subsistema")) or "").replace(" ", "").lower(), _number(x.get("SubsistemaValorUtil"))) for x in recs]
        if not any(name in labels for name, _ in named):
            continue
        days = [d for d in (_local_date(_string(x.get("Data"))) for x in recs) if d]
        levels = [{v for name, v in named if name == label and v is not None} for label in labels]
        out.append((r["snapshot_id"], max(days, default=None), *[next(iter(v)) if len(v) == 1 else None for v in levels]))
    return out


def release_calendar(root):
    newest = {}
    for r in usable(distinct_snapshots(root), "pmi"):
        doc = _json(r["body"])
        if isinstance(doc, dict) and isinstance(doc.get("attr"), list) and doc["attr"]:
            code = re.sub(r"\.json$", "", re.sub(r"[?#].*$", "", r["url"]).rsplit("/", 1)[-1])
            if code not in newest or (r["fetched_at"], r["snapshot_id"]) > newest[code][:2]:
                newest[code] = (r["fetched_at"], r["snapshot_id"], doc["attr"])
    out = []
    for code, (_, sid, attr) in newest.items():
        dated = [e for e in attr if isinstance(e, dict) and isinstance(e.get("timestamp"), int)]
        last = max((e["timestamp"] for e in dated if _number(e.get("actual")) is not None), default=None)
        out += [(code, sid, ms) for ms in {e["timestamp"] for e in dated} if last is None or ms > last]
    return out


def collection_gaps(root):
    def page(url):
        return re.sub(r"/\Z", "", re.sub(r"(?s)[?#].*", "", url))

    snaps = distinct_snapshots(root)
    days = [r["fetched_at"].date() for r in snaps]
    covered = {
        (page(r["url"]), r["fetched_at"].date()) for r in snaps
        if r["status"] == 200 and r["content"] is not None and r["error"] is None
    }
    out = []
    for source, url in {(t["source"], page(t["url"])) for t in pq.read_table(f"{root}/targets.parquet").to_pylist()}:
        run = []
        for n in range((max(days) - min(days)).days + 2):
            day = min(days) + dt.timedelta(days=n)
            if day <= max(days) and (url, day) not in covered:
                run.append(day)
            elif run:
                out.append((source, url, run[0], run[-1], len(run)))
                run = []
    return out


def download_retries(root, employment_template):
    downloads = pq.read_table(f"{root}/downloads.parquet").to_pylist()
    out = []
    for source, sid, pos, url, name in all_manifests(root, employment_template):
        tries = sorted((d["requested_at"], d["download_id"], d["status"] or 0) for d in downloads if (d["snapshot_id"], d["url"]) == (sid, url))
        later = [d for d in downloads if d["url"] == url and d["status"] == 200 and tries and (d["requested_at"], d["download_id"]) > tries[-1][:2]]
        if tries and tries[-1][2] != 200 and not later:
            out.append((sid, source, pos, url, name, tries[-1][1], len(tries)))
    return out


def current_downloads(root, employment_template):
    """(source, file_name, url, status, content) of the current link of each name, from the last response of its url."""
    fetched = {r["snapshot_id"]: r["fetched_at"] for r in distinct_snapshots(root)}
    links, answers = {}, {}
    for source, sid, pos, url, name in all_manifests(root, employment_template):
        links[source, name] = max(links.get((source, name), ()), (fetched[sid], sid, pos, url))
    for d in sorted(pq.read_table(f"{root}/downloads.parquet").to_pylist(), key=lambda d: (d["requested_at"], d["download_id"])):
        answers[d["url"]] = (d["status"], d["content"] if d["status"] == 200 else None)
    return [(*key, link[3], *answers.get(link[3], (None, None))) for key, link in links.items()]
