"""Scalar column functions.

All of them are built from Spark's own expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five entities XML predefines, with the character each one stands for.
NAMED_ENTITIES = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_xml_character(code: Column) -> Column:
    """Whether XML text may hold the character with this code point."""
    return code.isin(9, 10, 13) | code.between(0x20, 0xD7FF) | code.between(0xE000, 0xFFFD) | code.between(0x10000, 0x10FFFF)


def _code_point_to_char(hex_digits: Column) -> Column:
    """One Unicode scalar value, given in hex, as a one-character string."""
    return F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")


def _decode_references(v: Column) -> Column:
    """Decode every reference, splitting on ``&`` so the text is read in one pass.

    A reference to a character that XML does not allow stays as it is written.
    """

    def piece(p: Column, i: Column) -> Column:
        expr = F.when(i == 0, p)
        for name, char in NAMED_ENTITIES.items():
            expr = expr.when(p.startswith(name + ";"), F.concat(F.lit(char), F.substring(p, len(name) + 2, 1 << 30)))
        hex_ref = F.regexp_extract(p, r"^#x0*([0-9A-Fa-f]{1,6});", 1)
        dec_ref = F.regexp_extract(p, r"^#0*([0-9]{1,7});", 1)
        rest = F.substring(p, F.instr(p, ";") + 1, 1 << 30)
        code = F.when(hex_ref != "", F.conv(hex_ref, 16, 10)).when(dec_ref != "", dec_ref).cast("bigint")
        expr = expr.when(is_xml_character(code), F.concat(_code_point_to_char(F.hex(code)), rest))
        return expr.otherwise(F.concat(F.lit("&"), p))

    return F.array_join(F.transform(F.split(v, "&"), piece), "")


def xml_unescape(c: Column | str) -> Column:
    """Decode XML entity and character references in an attribute value.

    Values without ``&`` are returned as they are.  Values with only the five named
    entities take a chain of plain replacements: ``&amp;`` is parked on U+0000, which
    XML text cannot hold, so ``&amp;lt;`` correctly becomes the literal ``&lt;``.
    Values with numeric references (``&#233;``, ``&#xE9;``) take a slower exact path.
    """
    v = _col(c)
    fast = F.replace(v, F.lit("&amp;"), F.lit("\u0000"))
    for name, char in NAMED_ENTITIES.items():
        if name != "amp":
            fast = F.replace(fast, F.lit(f"&{name};"), F.lit(char))
    fast = F.replace(fast, F.lit("\u0000"), F.lit("&"))
    return F.when(F.instr(v, "&") == 0, v).when(F.instr(v, "&#") == 0, fast).otherwise(_decode_references(v))


def split_tags(c: Column | str) -> Column:
    """``<a><b>`` to ``[a, b]``.

    Split on ``><``, trim spaces, remove one leading ``<`` and one trailing ``>``, then
    drop empty items.  Order, case and repeats stay; a null or empty text gives ``[]``.
    The per-item steps run as whole-string replacements around a U+0000 separator, which
    XML text cannot hold, so the expression needs no lambda and stays in generated code.
    """
    sep = "\u0000"
    s = F.replace(F.coalesce(_col(c), F.lit("")), F.lit("><"), F.lit(sep))
    s = F.regexp_replace(F.regexp_replace(s, f" *{sep} *", sep), r"^ +| +\z", "")
    s = F.regexp_replace(s, f"(^|{sep})<", "$1")
    s = F.regexp_replace(s, f">({sep}|\\z)", "$1")
    return F.array_remove(F.split(s, sep), "")


def to_day(c: Column | str) -> Column:
    """The text before ``T`` read strictly as ``yyyy-MM-dd``; null when it is no valid date.

    Strict parsing rejects 30 February, and a ``DateType`` carries no time zone.
    """
    text = F.substring_index(_col(c), "T", 1)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def typed_attribute(c: Column | str, default, dtype: str) -> Column:
    """An absent attribute (null) takes ``default``; a present one must be an integer.

    A present value that is not an optionally signed run of digits, or that does not fit
    ``dtype``, gives null, which the parsers report as a bad number instead of silently
    defaulting it.
    """
    v = _col(c)
    parsed = F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast(dtype))
    return F.when(v.isNull(), F.lit(default).cast(dtype)).otherwise(parsed)


def ascii_label(c: Column | str) -> Column:
    """A display label: the text with every character outside U+0000..U+007F removed."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")
