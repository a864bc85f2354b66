"""HTML extraction as Spark jobs over a column of pages.

A pipeline describes what it needs from each page as a dict of *probes*
(elements by tag and class, elements at a child-step path, tables, token rows
of a table). `parse_pages` evaluates all of them in **one parse per page**,
in an Arrow-batched `mapInArrow` step, and adds a struct with one field per probe.
Everything after that (picking positions, filtering, numbering, exploding)
is ordinary Spark code over arrays, so it stays in the JVM.

Catalyst cannot look inside the UDF, so selectors are passed in as
arguments and source/status filters are applied before the parse, where they
reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from safra.operators import dom
from safra.shipping import ship_by_value

ELEMENT_TYPE = StructType(
    [
        StructField("text", StringType()),
        StructField("attrs", MapType(StringType(), StringType())),
        StructField("url", StringType()),
        StructField("fields", MapType(StringType(), StringType())),
        StructField("is_bold", BooleanType()),
    ]
)

CELL_TYPE = StructType(
    [
        StructField("cell_pos", IntegerType()),
        StructField("colspan", IntegerType()),
        StructField("rowspan", IntegerType()),
        StructField("text", StringType()),
        StructField("is_bold", BooleanType()),
    ]
)
ROW_TYPE = StructType(
    [
        StructField("section", StringType()),
        StructField("row_pos", IntegerType()),
        StructField("cells", ArrayType(CELL_TYPE)),
    ]
)
TABLE_TYPE = StructType(
    [
        StructField("table_pos", IntegerType()),
        StructField("caption", StringType()),
        StructField("in_scope", BooleanType()),
        StructField("rows", ArrayType(ROW_TYPE)),
    ]
)


@dataclass(frozen=True)
class Elements:
    """Elements in document order, chosen by tag and class or by a path.

    `class_mode`: `exact` (the class attribute equals `cls`), `token` (`cls`
    is one of its tokens) or `auto` (exact when `cls` has a space).
    `path`: `#id/step/step[n]` or `/html/body/...`; a step without `[n]`
    takes every same-name child, `[n]` the n-th (from 1).
    `resolve`: attribute whose value is resolved against the page URL into `url`.
    `mode`: `raw` (descendant text, trimmed) or `rendered` (line breaks at
    `<br>` and block elements, as a browser shows it).
    `fields`: (name, relative path, attribute or None for text) read from the
    first element at the relative path below each match; an attribute field
    `name` also gives `name_url`, its value resolved against the page URL.
    """

    tag: str | None = None
    cls: str | None = None
    class_mode: str = "auto"
    path: str | None = None
    require_attr: str | None = None
    resolve: str | None = None
    fields: tuple = ()
    mode: str = "raw"

    spark_type = ArrayType(ELEMENT_TYPE)

    def extract(self, doc, base_url):
        if self.path is not None:
            nodes = dom.by_path(doc, dom.compile_path(self.path))
            if self.tag is not None or self.cls is not None:
                nodes = [
                    n
                    for n in nodes
                    if (self.tag is None or n.tag == self.tag)
                    and (self.cls is None or dom.class_matches(n, self.cls, self.class_mode))
                ]
        else:
            nodes = dom.by_tag_class(doc, self.tag, self.cls, self.class_mode)
        if self.require_attr is not None:
            nodes = [n for n in nodes if self.require_attr in n.attrs]
        compiled = [(name, dom.compile_path("/" + rel)[1], attr) for name, rel, attr in self.fields]
        out = []
        for n in nodes:
            fields = None
            if compiled:
                fields = []
                for name, steps, attr in compiled:
                    hit = dom.walk_steps([n], steps)
                    if hit:
                        if attr is None:
                            fields.append((name, hit[0].text().strip()))
                        else:
                            value = hit[0].attrs.get(attr)
                            fields.append((name, value))
                            fields.append((name + "_url", dom.resolve(base_url, value)))
            out.append(
                {
                    "text": n.rendered_text() if self.mode == "rendered" else n.text().strip(),
                    "attrs": list(n.attrs.items()),
                    "url": dom.resolve(base_url, n.attrs.get(self.resolve)) if self.resolve else None,
                    "fields": fields,
                    "is_bold": n.has_descendant(dom.BOLD),
                }
            )
        return out


@dataclass(frozen=True)
class Tables:
    """Every table of the page in document order, with rows and cells.

    `in_scope` marks tables that lie below an element at the `within` path.
    Rows outside `thead` are body rows (`section` = `tbody`), as a browser
    puts them in an implied `tbody`.
    """

    within: str | None = None

    spark_type = ArrayType(TABLE_TYPE)

    def extract(self, doc, base_url):
        scope = set()
        if self.within is not None:
            scope = {id(n) for n in dom.by_path(doc, dom.compile_path(self.within))}
        out = []
        for pos, table in enumerate((n for n in doc.iter() if n.tag == "table"), 1):
            in_scope = False
            if scope:
                parent = table.parent
                while parent is not None:
                    if id(parent) in scope:
                        in_scope = True
                        break
                    parent = parent.parent
            out.append(dom.table_record(table, pos, in_scope))
        return out


@dataclass(frozen=True)
class RowTokens:
    """Body rows of the first table at `path`, each as the trimmed texts of its
    `token_tag` descendants in document order (empty texts kept). Null when no
    table is found."""

    path: str
    token_tag: str = "p"

    spark_type = ArrayType(ArrayType(StringType()))

    def extract(self, doc, base_url):
        tables = [n for n in dom.by_path(doc, dom.compile_path(self.path)) if n.tag == "table"]
        if not tables:
            return None
        rows = []
        for section, tr in dom.table_rows(tables[0]):
            if section == "tbody":
                rows.append([n.text().strip() for n in tr.iter() if n.tag == self.token_tag])
        return rows


_MAPPERS: dict = {}


def _mapper_for(probes: dict, probe_sources: dict | None, keep: tuple):
    """One batch function per distinct request, so equal requests give equal plans."""
    key = (
        tuple(probes.items()),
        None if probe_sources is None else tuple((k, tuple(v)) for k, v in sorted(probe_sources.items())),
        keep,
    )
    if key in _MAPPERS:
        return _MAPPERS[key]
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type

    ship_by_value()
    items = tuple(probes.items())
    for _, probe in items:
        if isinstance(probe, Elements) and probe.path is not None:
            dom.compile_path(probe.path)  # fail fast on a malformed path
    doc_type = StructType([StructField(name, p.spark_type) for name, p in items])
    arrow_doc = to_arrow_type(doc_type)
    wanted = {name: frozenset(srcs) for name, srcs in (probe_sources or {}).items()}

    def parse_batches(batches):
        for whole in batches:
            # Output batches of at most 256 pages, whatever size Spark sends in.
            for start in range(0, whole.num_rows, 256):
                yield parse_slice(whole.slice(start, 256))

    def parse_slice(batch):
        texts = batch.column("text").to_pylist()
        bases = batch.column("url").to_pylist()
        sources = batch.column("source").to_pylist() if wanted else [None] * len(texts)
        docs, errors = [], []
        for text, base, source in zip(texts, bases, sources):
            errors.append(None)
            if text is None:
                docs.append(None)
                continue
            try:
                tree = dom.parse(text)
                docs.append(
                    {
                        name: probe.extract(tree, base)
                        for name, probe in items
                        if name not in wanted or source in wanted[name]
                    }
                )
            except Exception as err:
                # One broken page never fails the job; its error is reported with it.
                docs.append(None)
                errors[-1] = f"{type(err).__name__}: {err}"
        columns = [batch.column(k) for k in keep] + [pa.array(docs, type=arrow_doc), pa.array(errors, type=pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=[*keep, "doc", "parse_error"])

    _MAPPERS[key] = (parse_batches, doc_type)
    return _MAPPERS[key]


def parse_pages(pages: DataFrame, probes: dict, keep=("snapshot_id",), probe_sources: dict | None = None) -> DataFrame:
    """(keep..., doc, parse_error): one parse per page in a `mapInArrow` step, one struct field per probe.

    A page that cannot be parsed has a null `doc` and says why in `parse_error`.

    `pages` has `text` and `url` (and `source` when `probe_sources` maps probe
    names to the sources they apply to). Being a plan step rather than an
    expression, the parse is never repeated by filters the optimizer pushes
    down, and equal requests give equal plans that can share a cache.
    """
    keep = tuple(keep)
    fn, doc_type = _mapper_for(probes, probe_sources, keep)
    needed = ["text", "url", *(["source"] if probe_sources else [])]
    inputs = [*keep, *[c for c in needed if c not in keep]]
    schema = StructType([pages.schema[c] for c in keep] + [StructField("doc", doc_type), StructField("parse_error", StringType())])
    return pages.select(*inputs).mapInArrow(fn, schema)


# ---------------------------------------------------------------------------
# DataFrame operators over parsed pages


def select_elements(pages: DataFrame, tag: str, cls: str | None = None, class_mode: str = "auto") -> DataFrame:
    """(snapshot_id, pos, text, attrs) for every element with `tag` and `cls`, in document order."""
    parsed = parse_pages(pages, {"e": Elements(tag=tag, cls=cls, class_mode=class_mode)})
    return parsed.select("snapshot_id", F.posexplode("doc.e").alias("pos", "el")).select(
        "snapshot_id", (F.col("pos") + 1).cast("int").alias("pos"), "el.text", "el.attrs"
    )


def select_path(pages: DataFrame, path: str, mode: str = "raw") -> DataFrame:
    """(snapshot_id, pos, text, attrs) for the elements at a child-step path."""
    parsed = parse_pages(pages, {"e": Elements(path=path, mode=mode)})
    return parsed.select("snapshot_id", F.posexplode("doc.e").alias("pos", "el")).select(
        "snapshot_id", (F.col("pos") + 1).cast("int").alias("pos"), "el.text", "el.attrs"
    )


def cells_of(df: DataFrame, tables_col: str, keep: tuple = ("snapshot_id",)) -> DataFrame:
    """Flatten an array of tables into the `cells` table."""
    t = df.select(*keep, F.explode(tables_col).alias("t"))
    r = t.select(*keep, "t.table_pos", "t.caption", "t.in_scope", F.explode("t.rows").alias("r"))
    c = r.select(*keep, "table_pos", "caption", "in_scope", "r.section", "r.row_pos", F.explode("r.cells").alias("c"))
    return c.select(
        *keep,
        "table_pos",
        "caption",
        "in_scope",
        "section",
        "row_pos",
        "c.cell_pos",
        "c.colspan",
        "c.rowspan",
        "c.text",
        "c.is_bold",
    )
