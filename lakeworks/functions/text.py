"""String functions as native column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` with ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def title_case(c: Column | str) -> Column:
    """Upper-case a letter at the start or after a non-letter; lower-case the rest.

    ``initcap`` only capitalises after spaces, so the text is split into runs
    of letters and non-letters and each run is capitalised separately:
    ``mobile-web`` becomes ``Mobile-Web``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    titled = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))


def parse_unit_number(c: Column | str, unit: str = "/Kg", strict: bool = False) -> Column:
    """Strip every ``unit`` and read the rest as a double; unparsable text is null."""
    stripped = F.trim(F.replace(_col(c), F.lit(unit), F.lit("")))
    return stripped.cast("double") if strict else stripped.try_cast("double")


def path_segment(c: Column | str, sep: str = "/", index: int = -1) -> Column:
    """A segment of a path or URL, counted from the end when negative; empty input gives null."""
    value = F.nullif(_col(c), F.lit(""))
    if index == -1:
        return F.substring_index(value, sep, -1)
    return F.try_element_at(F.split(value, sep, -1), F.lit(index if index < 0 else index + 1))


def url_id(c: Column | str) -> Column:
    """The integer id that ends a resource URL; null for an empty or null URL."""
    return path_segment(c).try_cast("bigint")


def discount_label(value: Column | str) -> Column:
    """``"<value>%"`` with whole numbers printed without decimals, else ``"No discount"``."""
    v = _col(value)
    text = F.when(v == F.floor(v), F.format_string("%d", v.cast("bigint"))).otherwise(v.cast("string"))
    return F.coalesce(F.concat(text, F.lit("%")), F.lit("No discount"))


def url_decode(c: Column | str) -> Column:
    """Form-decode text: '+' becomes a space and %XX escapes their byte, read as UTF-8."""
    return F.try_url_decode(_col(c))


def utf8_text(binary: Column | str) -> Column:
    """Bytes as text, null when they are not valid UTF-8."""
    b = _col(binary)
    return F.when(F.is_valid_utf8(b), b.cast("string"))


# Python literals that JSON spells differently.
_PY_LITERALS = (("None", "null"), ("True", "true"), ("False", "false"))
# A whole string in either quotes, a stretch without quotes, or a quote that nothing closes.
_RUNS = r"""(?s)('[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++|['"])"""


def parse_literal(c: Column | str, schema) -> Column:
    """Parse a dict or list stored as Python text (``{'a': None, 'b': [1, 2]}``) into ``schema``.

    The text is cut once into strings and what lies between them. ``None``,
    ``True`` and ``False`` outside strings become their JSON spellings;
    ``from_json`` accepts single quotes as they are.
    """
    def respell(run: Column) -> Column:
        out = run
        for py, js in _PY_LITERALS:
            out = F.regexp_replace(out, rf"\b{py}\b", js)
        return F.when(run.rlike("^['\"]"), run).otherwise(out)

    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), F.lit(1))
    return F.from_json(F.array_join(F.transform(runs, respell), ""), schema)
