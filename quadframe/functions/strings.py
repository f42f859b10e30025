"""String functions on the text of literal terms (and IRIs where SPARQL allows).

Lengths and positions count Unicode code points, which is how Spark counts
characters in UTF-8 strings. Text is used as stored: no trimming and no
normalization.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..terms import LITERAL


def literal_text(t: Column) -> Column:
    """The text of a literal term; NULL for other terms (an evaluation error)."""
    return F.when(t.getField("kind") == LITERAL, t.getField("value"))


def strlen(t: Column) -> Column:
    return F.length(literal_text(t)).cast("long")


def ucase(t: Column) -> Column:
    """Full Unicode upper case ('ß' becomes 'SS')."""
    return F.upper(literal_text(t))


def lcase(t: Column) -> Column:
    return F.lower(literal_text(t))


def strstarts(t: Column, prefix: str) -> Column:
    return literal_text(t).startswith(prefix)


def strends(t: Column, suffix: str) -> Column:
    return literal_text(t).endswith(suffix)


def contains(t: Column, part: str) -> Column:
    return literal_text(t).contains(part)


def substr(t: Column, start: int, length: int | None = None) -> Column:
    """SUBSTR with 1-based code-point positions."""
    text = literal_text(t)
    if length is None:
        return F.substring(text, start, 2147483647)
    return F.substring(text, start, length)


def strbefore(t: Column, part: str) -> Column:
    text = literal_text(t)
    pos = F.instr(text, part)
    return F.when(pos > 0, F.substring(text, F.lit(1), pos - 1)).otherwise(F.when(text.isNotNull(), F.lit("")))


def strafter(t: Column, part: str) -> Column:
    text = literal_text(t)
    pos = F.instr(text, part)
    return F.when(pos > 0, F.substring(text, pos + F.lit(len(part)), F.lit(2147483647))).otherwise(
        F.when(text.isNotNull(), F.lit(""))
    )


def concat(*ts: Column) -> Column:
    return F.concat(*[literal_text(t) for t in ts])


def replace(t: Column, pattern: str, replacement: str, flags: str = "") -> Column:
    return F.regexp_replace(literal_text(t), _with_flags(pattern, flags), replacement)


def remove_all(t: Column, part: str) -> Column:
    """The text with every occurrence of ``part`` removed (a literal, not a pattern)."""
    return F.replace(literal_text(t), F.lit(part), F.lit(""))


def _with_flags(pattern: str, flags: str) -> str:
    java = ""
    if "i" in flags:
        java += "iu"
    for f in "smx":
        if f in flags:
            java += f
    return f"(?{java}){pattern}" if java else pattern


def regex(t: Column, pattern: str, flags: str = "") -> Column:
    """REGEX over literal text; 'i' folds case by Unicode rules. NULL (error) for non-literals."""
    return literal_text(t).rlike(_with_flags(pattern, flags))


def encode_for_uri(t: Column) -> Column:
    """Percent-encode all but unreserved characters (RFC 3986): url_encode, then fix
    its form encoding of space and of '~' and '*'."""
    e = F.url_encode(literal_text(t))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("*"), F.lit("%2A"))


def md5(t: Column) -> Column:
    return F.md5(literal_text(t))


def sha1(t: Column) -> Column:
    return F.sha1(literal_text(t))


def sha256(t: Column) -> Column:
    return F.sha2(literal_text(t), 256)


def sha384(t: Column) -> Column:
    return F.sha2(literal_text(t), 384)


def sha512(t: Column) -> Column:
    return F.sha2(literal_text(t), 512)
