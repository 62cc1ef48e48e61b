"""String expressions for ids and message formatting."""

import re
from collections.abc import Collection, Mapping
from string import Formatter

from tallywatch.functions.numbers import FLOAT_PRECISION_PLACES
from tallywatch.functions.sql import literal
from tallywatch.vocabulary import NIL_UUID

_NUMBER_FORMAT = re.compile(r"\.(?P<places>[0-6])(?P<kind>[f%])")


def coalesce_id(column: str) -> str:
    """Replace nulls in an id column with the nil UUID, preserving the column name."""
    return f"coalesce({column}, {literal(NIL_UUID)}) AS {column}"


def or_blank(column: str) -> str:
    """Replace nulls in a string column with the empty string, preserving the column name."""
    return f"coalesce({column}, '') AS {column}"


def stable_uuid(*parts: str) -> str:
    """Build a deterministic, name-based (version 3) UUID from the given expressions."""
    digest = (
        f"md5(concat_ws(char(31), {', '.join(f'string({part})' for part in parts)}))"
    )
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '$1-$2-3$3-8$4-$5')"


def format_fixed_point(value: str, places: int) -> str:
    """Format a number in locale-independent fixed-point notation.

    Rounds half away from zero, keeps trailing zeros and never produces negative zero.
    """
    return f"string(CAST(CAST({value} AS decimal(38, {FLOAT_PRECISION_PLACES})) AS decimal(38, {places})))"


def validate_template(template: str, fields: Collection[str]) -> None:
    """Raise ``ValueError`` if the template has an unknown field or a format ``render_template`` does not support."""
    for _, field, format_spec, _ in Formatter().parse(template):
        if field is not None and field not in fields:
            raise ValueError(
                f"Unknown field {field!r} in {template!r}; use one of {sorted(fields)}."
            )
        if format_spec and not _NUMBER_FORMAT.fullmatch(format_spec):
            raise ValueError(
                f"Unknown format {format_spec!r} in {template!r}; use '.1f' or '.2%'."
            )


def render_template(template: str, fields: Mapping[str, str]) -> str:
    """Render a template such as ``"{trend}: {value:.1f} ({share:.2%})"`` from SQL expressions."""
    parts = []
    for literal_text, field, format_spec, _ in Formatter().parse(template):
        parts.append(literal(literal_text))
        if field is not None:
            parts.append(_format_value(fields[field], format_spec))
    return f"concat({', '.join(parts)})"


def _format_value(value: str, format_spec: str) -> str:
    if not format_spec:
        return f"string({value})"
    spec_match = _NUMBER_FORMAT.fullmatch(format_spec)
    if spec_match["kind"] == "%":
        return f"concat({format_fixed_point(f'{value} * 100', int(spec_match['places']))}, '%')"
    return format_fixed_point(value, int(spec_match["places"]))


def pack_id(column: str) -> str:
    """Encode an id as collision-free binary: 16 bytes for a lowercase UUID, and more for any other string."""
    is_uuid = f"octet_length({column}) = 36 AND {column} RLIKE '^[0-9a-f]{{8}}(?:-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}'"
    return f"IF({is_uuid}, unhex(replace({column}, '-', '')), concat(binary(string({column})), X'{'00' * 17}'))"


def unpack_id(column: str) -> str:
    """Decode a binary id produced by ``pack_id``."""
    groups = (
        f"hex(substring({column}, {start}, {size}))"
        for start, size in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
    )
    uuid = f"concat_ws('-', {', '.join(groups)})"
    # Avoid lower(): its first call on an executor initializes Unicode tables, blocking all of that executor's tasks.
    for digit in "abcdef":
        uuid = f"replace({uuid}, '{digit.upper()}', '{digit}')"
    return f"IF(length({column}) = 16, {uuid}, string(substring({column}, 1, length({column}) - 17)))"
