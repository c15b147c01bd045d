"""Text helpers shared by the jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def before_first(text: Column, sep: str) -> Column:
    """Text before the first ``sep``, or the whole value when ``sep`` is absent."""
    return F.substring_index(text, sep, 1)


def before_last(text: Column, sep: str) -> Column:
    """Text before the last ``sep`` (one character); '' when absent or NULL."""
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    esc = re.escape(sep)
    return F.coalesce(
        F.regexp_extract(text, rf"(?s)^(.*){esc}[^{esc}]*$", 1), F.lit("")
    )


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing ' ' only; tabs and carriage returns stay."""
    return F.btrim(text, F.lit(" "))


def split_lines(text: Column) -> Column:
    """Split on '\\n' keeping a trailing empty line."""
    return F.split(text, "\n", -1)


def whole_json(text: Column) -> Column:
    """The variant of a text that is one valid JSON value and nothing more, else NULL.

    The parser stops after the first value, so the text is parsed as a field of an
    object whose next field has to follow. Repeated keys are valid; the last counts.
    """
    framed = F.concat(F.lit('{"value":'), text, F.lit(',"end":0}'))
    only = F.json_object_keys(framed) == F.array(F.lit("value"), F.lit("end"))
    return F.when(only, F.try_variant_get(F.try_parse_json(framed), "$.value", "variant"))
