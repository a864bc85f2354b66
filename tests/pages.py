"""Builders of small made-up snapshot rows for tests (invented pages and feeds)."""

import datetime as dt

from safra.sources.tables import SNAPSHOTS


def snapshot(sid, source, body, url="https://site.test/page", status=200, fetched_at=None, error=None, latin1=False):
    fetched_at = fetched_at or dt.datetime(2024, 1, 1, 12, 0) + dt.timedelta(hours=sid)
    if body is None:
        return (sid, source, url, fetched_at, status, None, None, error)
    if latin1:
        return (sid, source, url, fetched_at, status, body.encode("latin-1"), None, error)
    return (sid, source, url, fetched_at, status, body.encode("utf-8"), body, error)


def frame(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOTS)


def open_interest_page(date_text, rows, caption="MERCADO FUTURO DE DÓLAR", tbody=True, decoy=True):
    """A made-up open-interest page: date banner, a decoy table, then the target table."""
    body_rows = "".join(
        "<tr>" + "".join(f"<td>{'<strong>' + c + '</strong>' if i == 0 and bold else c}</td>" for i, c in enumerate(cells)) + "</tr>"
        for cells, bold in rows
    )
    if tbody:
        body_rows = f"<tbody>{body_rows}</tbody>"
    head = "<thead><tr><th>Tipo de Participante</th><th colspan=\"2\">Compra</th><th colspan=\"2\">Venda</th></tr></thead>"
    decoy_table = (
        "<table><caption>MERCADO FUTURO DE DÓLAR MINI</caption>" + head + "<tbody><tr><td>x</td><td>1</td><td></td><td>2</td><td></td></tr></tbody></table>"
        if decoy
        else ""
    )
    return (
        "<!DOCTYPE html><html><head><script>document.write('</p>')</script></head><body>"
        '<div id="divContainerIframeBmf"><div><div><form><div>'
        "<div><p>a</p></div><div><p>b</p></div><div><p>Atualizado em: " + date_text + "</p></div>"
        "</div></form></div></div><div><div>" + decoy_table
        + f"<table><caption> {caption} </caption>" + head + body_rows + "</table></div></div></div>"
        "<footer><p>x<br><b>unclosed</footer></body></html>"
    )
