"""Column functions for Brazilian dates and numbers, URLs and file names.

All are `Column -> Column` built from Spark's own expressions, so they run
inside whole-stage code generation with no Python in the loop. ANSI mode is
on by default, so every conversion uses a `try_` form or a regex guard and
turns bad text into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_BR = r"[0-9]{2}/[0-9]{2}/[0-9]{4}"

# Portuguese month names, in calendar order (January first).
MONTHS_PT = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# Purchasing managers' index series codes and their names.
PMI_SERIES = {
    "829": "pmi_industrial",
    "1062": "pmi_servicos",
    "173": "pmi_industrial_ism",
    "176": "pmi_ism_nao_manufatura",
    "594": "china_pmi_industrial",
    "831": "china_pmi_nao_manufatura",
}
PMI_UNKNOWN = "tipo_pmi_desconhecido"
# JSON reading options under which texts such as "NaN" are not numbers.
STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_space(x) -> Column:
    """Remove leading and trailing white space (not only the ' ' that `trim` removes)."""
    return F.regexp_replace(_c(x), r"(?U)^\s+|\s+$", "")


def find_date(text) -> Column:
    """The first `dd/mm/yyyy` substring, or null."""
    return F.nullif(F.regexp_extract(_c(text), f"({DATE_BR})", 1), F.lit(""))


def parse_date_br(text) -> Column:
    """Day-first `dd/MM/yyyy` text as a date; null when not a real date."""
    t = _c(text)
    return F.when(t.rlike(f"^{DATE_BR}$"), F.try_to_date(t, "dd/MM/yyyy"))


def first_date_br(text) -> Column:
    """The first `dd/mm/yyyy` in free text, as a date."""
    return parse_date_br(find_date(text))


def format_date(d, style: str) -> Column:
    """Render a date as `compact` (yyyyMMdd), `iso` (yyyy-MM-dd) or `br` (dd/MM/yyyy)."""
    pattern = {"compact": "yyyyMMdd", "iso": "yyyy-MM-dd", "br": "dd/MM/yyyy"}[style]
    return F.date_format(_c(d), pattern)


def month_pt(name) -> Column:
    """Month number of an exact Portuguese month name, else null."""
    pairs = []
    for i, m in enumerate(MONTHS_PT, 1):
        pairs += [F.lit(m), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _c(name))


def parse_period_pt(title) -> tuple[Column, Column]:
    """(year, month) from a headline like `Painel - Abril de 2023`.

    Takes what follows the first run of letters or digits followed by ' - ';
    its word 1 is the month and word 3 the year (words are runs of Unicode
    letters or digits, so `Março` is one word).
    """
    rest = F.regexp_extract(_c(title), r"(?s)[\p{L}\p{Nd}]+ - (.*)$", 1)
    has = _c(title).rlike(r"[\p{L}\p{Nd}]+ - ")
    words = F.regexp_extract_all(rest, F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    w1 = F.try_element_at(words, F.lit(1))
    w3 = F.try_element_at(words, F.lit(3))
    year = F.when(has & w3.rlike(r"^[0-9]{4}$"), w3.cast("int"))
    month = F.when(has, month_pt(w1))
    return year, month


def epoch_ms_to_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    m = _c(ms).cast("long")
    day = 86_400_000
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(day))) / F.lit(day)).cast("int"))


LOCAL_TS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?$"


def timestamp_to_date(text) -> Column:
    """Date of a local timestamp `yyyy-MM-ddTHH:mm:ss[.fff]` (or with a space), no zone shift.

    The wall-clock date is read directly, so no session time zone (or its
    daylight-saving gaps) can move it.
    """
    t = _c(text)
    return F.when(t.rlike(LOCAL_TS), F.try_to_date(F.regexp_extract(t, LOCAL_TS, 1), "yyyy-MM-dd"))


def year_to_date(text) -> Column:
    """`2003*` or ` 2010 ` as 1 January of that year; null unless four digits remain."""
    y = F.regexp_replace(_c(text), r"(?U)[\s*]", "")
    return F.when(y.rlike(r"^[0-9]{4}$"), F.make_date(y.cast("int"), F.lit(1), F.lit(1)))


def parse_int_br(text) -> Column:
    """Integer written with '.' thousands separators; null unless only digits remain."""
    t = F.replace(strip_space(text), F.lit("."), F.lit(""))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))


def parse_decimal_comma(text) -> Column:
    """Number with a decimal comma (`2,5`) as a double; null if not a number."""
    t = F.translate(strip_space(text), ",", ".")
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def parse_decimal_br(text) -> Column:
    """Number with '.' thousands separators and a decimal comma (`10.234,5`), optional '-'."""
    t = F.translate(F.replace(strip_space(text), F.lit("."), F.lit("")), ",", ".")
    return F.when(t.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def latest_revision(text) -> Column:
    """Of `a e b` keep `b` (text after the last ' e '); the whole text if none."""
    return F.substring_index(_c(text), " e ", -1)


def format_percent(x) -> Column:
    """Two decimals and '%', not multiplied by 100, no thousands separator.

    Rounds half up from the value's shortest decimal text (45.125 gives
    `45.13%`), which binary rounding of the double would not; null stays null.
    """
    d = F.round(_c(x).cast("string").try_cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return F.concat(d.cast("string"), F.lit("%"))


def plain_number(x) -> Column:
    """A double as its shortest decimal text without exponent, such as `50.0`; null gives an empty text."""
    text = _c(x).cast("string")
    long = F.regexp_replace(F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.coalesce(F.when(text.contains("E"), long), text, F.lit(""))


def csv_field(x) -> Column:
    """A text as a field of a `;` CSV line: quoted if it holds `;`, quotes or line breaks; null gives an empty field."""
    text = _c(x)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[;"\r\n]'), quoted).otherwise(text), F.lit(""))


def is_one_json_value(text) -> Column:
    """Whether the text is a single JSON value with nothing but white space around it."""
    return F.json_array_length(F.concat(F.lit("["), _c(text), F.lit("]"))) == 1


def fill_template(template: str, *cols) -> Column:
    """A URL or file name from a printf-style template."""
    return F.format_string(template, *[_c(c) for c in cols])


ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.-]*:"


def origin(url) -> Column:
    """`scheme://host[:port]` of a URL."""
    return F.regexp_extract(_c(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def join_origin(base, href) -> Column:
    """Absolute hrefs kept; anything else joined to the base URL's origin with one slash."""
    h = _c(href)
    return F.when(h.rlike(ABSOLUTE), h).otherwise(
        F.concat(origin(base), F.lit("/"), F.regexp_replace(h, r"^/+", ""))
    )


def url_path(url) -> Column:
    """The URL without query or fragment."""
    return F.regexp_replace(_c(url), r"[?#].*$", "")


def last_segment(url) -> Column:
    """Last path segment of a URL, without query or fragment."""
    return F.substring_index(url_path(url), "/", -1)


def pmi_code(url) -> Column:
    """Series code of a feed URL: its last path segment without `.json`."""
    return F.regexp_replace(last_segment(url), r"\.json$", "")


def pmi_series_name(code) -> Column:
    """Series name of a code; unknown codes share one default name."""
    pairs = []
    for k, v in PMI_SERIES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _c(code)), F.lit(PMI_UNKNOWN))


def normalize_name(label) -> Column:
    """Lowercased, with every space removed; other punctuation kept."""
    return F.lower(F.replace(_c(label), F.lit(" "), F.lit("")))
