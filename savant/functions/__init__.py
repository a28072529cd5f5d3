"""Column expressions shared by the parsers and jobs."""

from savant.functions.columns import (
    ascii_label,
    split_tags,
    to_day,
    typed_attribute,
    xml_unescape,
)

__all__ = ["ascii_label", "split_tags", "to_day", "typed_attribute", "xml_unescape"]
