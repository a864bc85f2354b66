"""Secrets in texts: known forms, and strings that nothing around them explains.

Three patterns find assigned passwords and tokens, cloud access keys and long hex strings. Beyond those, strings that
stand in a sensitive context (after words such as "key" or "credential") are measured by novelty: the bytes that
zstandard needs for them when it already knows the text around them and a dictionary of common identifiers. Names,
paths and prose compress well there; random secrets don't.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.tasks import kept, map_batches

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"secret|token|passw|credential|auth|private|api|access|key|signature", re.ASCII | re.IGNORECASE)
# What could be a secret: a long string that starts within reach of the end of a sensitive word.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}", re.ASCII)
REACH = 48
AROUND = 400
# Compressed bits for each character of a string; random hex needs 4, random base 64 needs 6.
NOVEL_BITS = 3.6
# The same for strings without digits, which may be long words. How well letters compress depends on the
# text around them, so these must also be novel in a plain sentence.
NOVEL_LETTER_BITS = 4.5
SENTENCE = "the mail account credential:  is needed on the next page."
IDENTIFIERS = (
    "def class return import from self function const let var public private static void string int null true false "
    "username user_name email address config settings environment production development localhost database connection "
    "client server request response header authorization bearer content-type application/json https://www.example.com/ "
    "access_key_id secret_access_key api_key private_key public_key token_type expires_in refresh_token password_hash "
    "BEGIN RSA PRIVATE KEY END CERTIFICATE getElementById addEventListener toString valueOf constructor prototype "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0123456789abcdef 00000000000000000000000000000000"
).encode()
# Words and word parts that long words are made of, in several languages.
WORDS = (
    "ability able about above access account action active address administration after against agreement alternative "
    "analysis anti application approach approximately architecture argument arrangement association attention "
    "authentication authorization automatic available based because before behaviour between business calculation "
    "category centre change character chemical circumstances classification collection commercial communication "
    "community company comparison compatibility complete computer concentration condition configuration connection "
    "consequence consideration construction content control convention cooperation correspondence counter country "
    "creation customer decision default definition democratic department description destination determination "
    "development difference digital dimension direction discrimination distribution document economic education "
    "effective electronic element employment engineering entertainment environment equipment establishment european "
    "evaluation example exception experience experimental expression extraordinary feature financial following "
    "foundation framework function fundamental general generation geographical government graphical group guarantee "
    "handling historical however identification implementation important improvement independent individual "
    "industrial information infrastructure initialization input institution instruction insurance integration "
    "intelligence interest interface intermediate international interpretation introduction investigation knowledge "
    "language learning legislation library literature location logical machine maintenance management manufacturer "
    "material mathematical measurement mechanism medical message method microscopic minimum misunderstanding "
    "modification multiple national natural necessary negotiation neighbourhood network normalization number "
    "observation operation opportunity optimization option organization original output over package parameter "
    "parliament particular performance permission personal philosophical photograph physical political popular "
    "population position possible practical preparation presentation preservation previous principle procedure "
    "process production professional program project property protection psychological public publication quality "
    "question reader reasonable recognition recommendation reference registration relationship replacement "
    "representative requirement research resolution resource response responsibility restriction revolutionary "
    "satisfaction schedule scientific section selection sensitive separate sequence service session several "
    "significance simple situation social software solution something specification standard statement statistical "
    "storage straightforward strength structure subject substitution successful support surface symbol system "
    "technical technology telecommunication temperature template temporary themselves theoretical therefore thorough "
    "through together traditional transaction transformation translation transportation treatment under understanding "
    "unfortunately university unnecessary unprecedented update validation value variable verification version "
    "visualization warning whatever window without world writing yesterday -ness -less -fully -ically -istically "
    "-ation -ations -ization -izations -ibility -ously -ement -ments arbeit bedienung beschreibung bundes datenschutz "
    "einstellung entwicklung freundlich gemeinschaft geschichte geschwindigkeit gesellschaft gesundheit grundstück "
    "keit keiten lichkeit möglich schaft schaften sicherheit ungen verantwortung versicherung verwaltung wissenschaft "
    "wirtschaft zusammen amiento aciones administración características conocimiento desarrollo funcionamiento "
    "independencia mente responsabilidad idades desenvolvimento conhecimento relacionamento ment ments ement isation "
    "constitution développement fonctionnement gouvernement renseignement particulièrement zione zioni mente amento "
).encode() + IDENTIFIERS.lower()
# Where a capital starts a new word inside a name, as in "ProxyFactory".
HUMP = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
SEPARATORS = str.maketrans("_-+/=", "     ")


def novelty(candidate: str, around: str, common: bytes = IDENTIFIERS) -> float:
    """Bits for each character that the candidate adds to the compressed text around it, where `common` is known."""
    import zstandard

    pack = kept(f"zstandard {hash(common)}", lambda: zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
    known = around.encode("utf-8", "replace")
    added = len(pack.compress(known + candidate.encode())) - len(pack.compress(known))
    return 8 * added / max(1, len(candidate))


def _in_reach(text: str, start: int) -> bool:
    """Whether a sensitive word ends on the same line at most `REACH` characters before `start`."""
    before = text[max(0, start - REACH) : start]
    return bool(SENSITIVE.search(before, before.rfind("\n") + 1))


def _is_novel(string: str, around: str) -> bool:
    """Whether nothing explains the string. Letters without digits may be words, whatever their case."""
    if any(c.isdigit() for c in string):
        return novelty(string, around) >= NOVEL_BITS
    letters = HUMP.sub(" ", string).translate(SEPARATORS).lower()
    return all(novelty(letters, near, WORDS) >= NOVEL_LETTER_BITS for near in (SENTENCE, around.lower()))


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """`(start, end, kind)` of every secret, in code points, in order of start and then kind."""
    text = text or ""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known, at = sorted(s[:2] for s in spans), 0
    covered = 0  # the end of the known spans that start before the string
    for match in STRING.finditer(text):
        start, end = match.span()
        while at < len(known) and known[at][0] < end:
            covered = max(covered, known[at][1])
            at += 1
        if start < covered or not _in_reach(text, start):
            continue
        if _is_novel(match[0], text[max(0, start - AROUND) : start] + text[end : end + AROUND]):
            spans.append((start, end, "novel"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches):
    for batch in batches:
        found = [find_secrets(t) for t in batch["text"].to_pylist()]
        spans = pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in found], SPANS)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], spans], names=["doc_id", "spans"])


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def scan(documents: DataFrame) -> DataFrame:
    """The secrets in every whole text: `doc_id, spans`, a row for each row of `documents`, in code points.

    Null and empty texts have none. Columns other than `doc_id` and `text` are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<start: bigint, end: bigint, kind: string>>"
    return map_batches(documents.select("doc_id", "text"), _scan, schema)


def redact(text: str | None) -> str | None:
    """The text with each secret replaced by its kind in brackets; spans that overlap are replaced together."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end, kind in find_secrets(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(documents: DataFrame) -> DataFrame:
    """`documents` with the secrets in `text` replaced; all rows and other columns stay as they are."""

    def step(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            clean = pa.array([redact(t) for t in batch["text"].to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), clean)

    return map_batches(documents, step, documents.schema)


def query_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets in all `documents`."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
