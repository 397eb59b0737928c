"""Cell cleaners: each takes and returns a Column and runs inside whole-stage codegen.

Feeds are CSV exports kept cell for cell as text, so "missing" has several
spellings: SQL null, the empty string, a missing-value word such as ``NULL``,
and blank padding. These helpers turn cells into exactly the text a loader
sends, without Python UDFs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 cell texts the loaders' CSV reader treats as missing (pandas' read_csv defaults).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# White space as Python's str.strip() sees it: every code point with str.isspace() true (29 of them).
WHITESPACE: str = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# C0 control characters that the target's XML transport rejects: all but tab, LF and CR.
CONTROL_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """A cell equal to one of ``tokens`` (exactly: case and spaces count) becomes null."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)) | c.isNull(), c)


def to_text(c: Column | str) -> Column:
    """Null becomes ''; anything else becomes its string form, untrimmed."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def missing_to_empty(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null or a missing-value token becomes ''; all other cells stay unchanged."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit("")).otherwise(c)


def strip_control_chars(c: Column | str) -> Column:
    """Delete U+0000-U+0008, U+000B, U+000C and U+000E-U+001F; keep everything else. Null stays null."""
    return F.regexp_replace(_col(c), CONTROL_CHARS_PATTERN, "")


def has_control_chars(c: Column | str) -> Column:
    return _col(c).rlike(CONTROL_CHARS_PATTERN)


def count_control_chars(c: Column | str) -> Column:
    """Number of removable control characters in a cell (0 for null)."""
    c = _col(c)
    return F.coalesce(F.length(c) - F.length(strip_control_chars(c)), F.lit(0))


def trim_ws(c: Column | str) -> Column:
    """Trim Unicode white space (the 29 ``str.isspace`` characters) from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def trim_unicode(c: Column | str) -> Column:
    """Null becomes ''; Unicode white space is trimmed from both ends."""
    return trim_ws(F.coalesce(_col(c), F.lit("")))


def trim_or_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null or a token stays missing (null); any other cell is trimmed, so blanks give ''."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(trim_ws(c))


def is_blank_ws(c: Column | str) -> Column:
    """True for a non-empty cell made only of Unicode white space."""
    c = _col(c)
    return (F.length(c) > 0) & (trim_ws(c) == "")


def match_key(c: Column | str) -> Column:
    """The key a case-insensitive, trailing-space-insensitive database compares on."""
    return F.lower(F.rtrim(_col(c)))


def id_key(c: Column | str) -> Column:
    """Identifier key for cross-feed matching: trimmed of white space and upper-cased."""
    return F.upper(trim_ws(_col(c)))


def is_blank(c: Column | str) -> Column:
    """Null, or only U+0020 spaces (judged ignoring trailing spaces)."""
    c = _col(c)
    return c.isNull() | (F.rtrim(c) == "")


def first_non_blank(*cols: Column | str) -> Column:
    """The first value that is neither null nor only spaces, returned as stored; else null."""
    return F.coalesce(*[F.when(~is_blank(c), _col(c)) for c in cols])


def if_null(a: Column | str, b: Column | str) -> Column:
    """Replace null with ``b``; an empty string does not fall through."""
    return F.coalesce(_col(a), _col(b) if not isinstance(b, str) else F.lit(b))


def concat_text(*parts: Column | str, sep: str = " ") -> Column:
    """Join parts with ``sep``, taking each null part as ''; two nulls give one separator."""
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(sep))
        out.append(F.coalesce(_col(p), F.lit("")))
    return F.concat(*out)


def date_text(c: Column | str) -> Column:
    """A date or timestamp written as yyyy-MM-dd, without a zone shift; null gives ''."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit(""))


# Date spellings seen in the feeds, each with the exact shape it must have.
DATE_SHAPES: tuple[tuple[str, str], ...] = (
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{2}-\d{2}-\d{4}$", "MM-dd-yyyy"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
)


def parse_mixed_date(c: Column | str) -> Column:
    """Parse trimmed date text in one of the feed's date shapes to a DATE; anything else gives null."""
    t = trim_ws(_col(c))
    expr = None
    for pattern, fmt in DATE_SHAPES:
        parsed = F.to_date(F.try_to_timestamp(t, F.lit(fmt)))
        expr = F.when(t.rlike(pattern), parsed) if expr is None else expr.when(t.rlike(pattern), parsed)
    return expr


def clean_columns(df, fns, columns: Iterable[str] | None = None, skip_prefix: str = "_"):
    """Apply a chain of cleaners to every (or the given) column in one projection.

    ``fns`` are Column-to-Column functions applied left to right. Columns whose
    name starts with ``skip_prefix`` (row positions, batch ids) are left alone.
    """
    targets = set(columns) if columns is not None else {c for c in df.columns if not c.startswith(skip_prefix)}
    out = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        if name in targets:
            for fn in fns:
                col = fn(col)
            col = col.alias(name)
        out.append(col)
    return df.select(*out)
