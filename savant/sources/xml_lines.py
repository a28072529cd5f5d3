"""Reading one ``<row …/>`` element per line of a Q&A dump.

A dump file holds an XML declaration, an opening wrapper tag, one row element per line
and a closing wrapper tag.  Lines are classified with one well-formedness pattern, and
the attributes of a row are captured in a single regular-expression pass.  Attribute
names match exactly (case matters) and values are kept as written, apart from decoding
their entity and character references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from savant.functions.columns import xml_unescape

_NAME = r"[A-Za-z_:][-A-Za-z0-9_:.]*+"
# Character references that XML doesn't allow: control characters, surrogates, U+FFFE, U+FFFF, beyond U+10FFFF.
_NOT_DECIMAL = (
    r"[0-8]?;|1[124-9];|2[0-9];|3[01];|5529[6-9];|55[3-9][0-9]{2};|56[0-9]{3};|57[0-2][0-9]{2};|573[0-3][0-9];|5734[0-3];"
    r"|6553[45];|11141(?:1[2-9]|[2-9][0-9]);|1114[2-9][0-9]{2};|111[5-9][0-9]{3};|11[2-9][0-9]{4};|1[2-9][0-9]{5};|[2-9][0-9]{6};"
)
_NOT_HEX = r"[0-8BCEF]?;|1[0-9A-F];|D[89A-F][0-9A-F]{2};|FFF[EF];|1[1-9A-F][0-9A-F]{4};|[2-9A-F][0-9A-F]{5};"
_REF = r"&(?:lt|gt|amp|quot|apos|#0*+(?!" + _NOT_DECIMAL + r")[0-9]{1,7}|#x0*+(?!(?i:" + _NOT_HEX + r"))[0-9A-Fa-f]{1,6});"
_DQ = r'"[^"<&]*+(?:' + _REF + r'[^"<&]*+)*+"'
_SQ = r"'[^'<&]*+(?:" + _REF + r"[^'<&]*+)*+'"

#: One well-formed ``row`` element, empty or self-closing, with any attributes.
ROW_PATTERN = r"^\s*+<row(?:\s++" + _NAME + r"\s*+=\s*+(?:" + _DQ + "|" + _SQ + r"))*+\s*+(?:/>|>\s*+</row\s*+>)\s*+$"
#: A row as dumps write it: each attribute after one space, ``=`` without spaces, values in double quotes.
PLAIN_ROW_PATTERN = r"^\s*+<row(?: " + _NAME + "=" + _DQ + r")++\s*+/>\s*+$"
#: One attribute: group 1 is its name, group 2 its quoted value.  Used only on lines that
#: match ROW_PATTERN, where every match starts at an attribute boundary.
ATTRIBUTE_PATTERN = r"\s(" + _NAME + r")\s*+=\s*+(\"[^\"]*+\"|'[^']*+')"
DECLARATION_PATTERN = r"^\uFEFF?\s*<\?xml\b[^>]*\?>\s*$"
WRAPPER_PATTERN = r"^\uFEFF?\s*</?(?!row\b)[A-Za-z][A-Za-z0-9_]*\s*>\s*$"
BLANK_PATTERN = r"^\s*$"


def line_shape(line: Column) -> Column:
    """'row', 'blank', 'declaration', 'wrapper' or 'malformed'."""
    return (
        F.when(line.rlike(BLANK_PATTERN), "blank")
        .when(line.rlike(ROW_PATTERN), "row")
        .when(line.rlike(DECLARATION_PATTERN), "declaration")
        .when(line.rlike(WRAPPER_PATTERN), "wrapper")
        .otherwise("malformed")
    )


def with_attributes(lines: DataFrame, names: list[str], line_col: str = "line") -> DataFrame:
    """Add ``_shape`` and one column ``_raw_<name>`` per wanted attribute.

    ``_raw_<name>`` is the value as written, without quotes and with references not yet
    decoded; null when the attribute is absent or the line is not a well-formed row.  A
    plain row (see :data:`PLAIN_ROW_PATTERN`) is split at its quotes, which makes every other
    piece a name; the attributes of other rows are collected with regular expressions.
    """
    line = F.col(line_col)
    plain, other_row = F.col("_plain"), ~F.col("_plain") & (F.col("_shape") == "row")
    empty = F.array().cast("array<string>")
    attributes = F.substring(line, F.instr(line, "<row") + 4, 1 << 30)
    scanned = (
        lines.withColumn("_plain", F.coalesce(line.rlike(PLAIN_ROW_PATTERN), F.lit(False)))
        .withColumns({
            "_shape": F.when(plain, "row").otherwise(line_shape(line)),
            "_pieces": F.when(plain, F.split(attributes, '"')).otherwise(empty),
        })
        .withColumns({
            "_names": F.when(plain, F.filter("_pieces", lambda piece, i: i % 2 == 0))
            .when(other_row, F.regexp_extract_all(line, F.lit(ATTRIBUTE_PATTERN), 1))
            .otherwise(empty),
            "_values": F.when(other_row, F.regexp_extract_all(line, F.lit(ATTRIBUTE_PATTERN), 2)).otherwise(empty),
        })
    )
    repeated = F.size(F.array_distinct("_names")) < F.size("_names")
    scanned = scanned.withColumn("_shape", F.when(repeated, "malformed").otherwise(F.col("_shape")))

    def value(name: Column) -> Column:
        quoted = F.get("_values", F.array_position("_names", name) - 1)
        piece = F.get("_pieces", 2 * F.array_position("_names", F.concat(F.lit(" "), name, F.lit("="))) - 1)
        return F.when(plain, piece).otherwise(quoted.substr(F.lit(2), F.length(quoted) - 2))

    # one lambda for all names: a loop for each of them would make a generated method too long for the JVM to compile
    found = scanned.withColumn("_found", F.transform(F.array(*map(F.lit, names)), value))
    unpacked = found.withColumns({f"_raw_{n}": F.get("_found", F.lit(i)) for i, n in enumerate(names)})
    return unpacked.drop("_plain", "_pieces", "_names", "_values", "_found")


def raw_attribute(name: str) -> Column:
    """The value of attribute ``name`` as written (references not decoded); null when absent."""
    return F.col(f"_raw_{name}")


def text_attribute(name: str) -> Column:
    """The decoded text of attribute ``name``; null when absent."""
    return F.col(f"_text_{name}")


def with_decoded(df: DataFrame, names: list[str]) -> DataFrame:
    """Add ``_text_<name>``, the decoded value, for every attribute in ``names``."""
    return df.withColumns({f"_text_{n}": xml_unescape(F.col(f"_raw_{n}")) for n in names})
