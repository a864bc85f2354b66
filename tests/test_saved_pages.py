"""Pages saved as files land as snapshots, once each."""

import os

from safra.sources.saved_pages import import_pages


def _save(folder, place, content):
    path = f"{folder}/{place}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(content)


def test_saved_pages_land_once(spark, scratch):
    # Made-up pages; the bytes of the second are not valid UTF-8.
    base = f"{scratch}/saved"
    _save(f"{base}/files", "source=fuel/url=https~3A~2F~2Fa.example~2F~C3~A9/url=~3Fq~3D1~7E/1700000000000001-200-1.page", "﻿ é\r\n ".encode())
    _save(f"{base}/files", "source=fuel/url=u/-1-none-2.page", b"\xe9 old")
    _save(f"{base}/files", "source=fuel/url=u/5-404-3.page", b"")
    bad = ["notes.txt", "source=fuel/url=u/5-200.page", "source=fuel/url=~ZZ/5-200-4.page", "source=~FF/url=u/5-200-7.page", "source=fuel/url=u/5-99999999999-5.page", "source=fuel/url=u/5-200-99999999999999999999.page"]
    for place in bad:
        _save(f"{base}/files", place, b"x")
    run = lambda: import_pages(spark, f"{base}/files", f"{base}/table", f"{base}/unread")
    rows = {r.snapshot_id: r for r in run().collect()}
    assert sorted(rows) == [1, 2, 3]
    at = lambda micros: spark.sql(f"SELECT timestamp_micros({micros})").first()[0]
    assert tuple(rows[1]) == (1, "fuel", "https://a.example/é?q=1~", at(1700000000000001), 200, "﻿ é\r\n ".encode(), "﻿ é\r\n ", None)
    assert (rows[2].status, rows[2].body, bytes(rows[2].content), rows[2].fetched_at) == (None, None, b"\xe9 old", at(-1))
    assert (rows[3].status, rows[3].body, bytes(rows[3].content)) == (404, "", b"")
    unread = lambda: sorted(r.path.split("/files/")[1] for r in spark.read.parquet(f"{base}/unread").collect())
    assert unread() == sorted(bad)
    _save(f"{base}/files", "source=fuel/url=u/6-200-6.page", b"late")
    for _ in range(2):
        assert sorted(r.snapshot_id for r in run().collect()) == [1, 2, 3, 6]
    assert unread() == sorted(bad)
