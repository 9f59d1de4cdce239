"""Column expressions for parsing tables in scraped HTML pages. Tables must be closed and not nested."""

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_element_at,
    unhex,
    when,
)

from leafstack.functions.basics import ColumnOrName

_ENTITY = r"&(?:[A-Za-z][A-Za-z0-9]*|#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6});"
_NAMED_CHARACTERS = {
    f"&{name};": chr(code) for name, code in name2codepoint.items()
} | {"&apos;": "'"}


def _extract_elements(html: ColumnOrName, tag: str) -> Column:
    return regexp_extract_all(html, lit(rf"(?is)<{tag}\b.*?</{tag}\s*>"), 0)


def tables(page: ColumnOrName) -> Column:
    """Extract the HTML of each table in a page."""
    return _extract_elements(page, "table")


def table_class(table: ColumnOrName) -> Column:
    """Extract a table's class attribute, including its quotes, or an empty string if it has none."""
    return regexp_extract(
        table, r"""(?is)\A<[^>]*?\sclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities, leaving unknown ones unchanged."""
    entity_map = from_json(lit(json.dumps(_NAMED_CHARACTERS)), "map<string, string>")

    def decode_token(token: Column) -> Column:
        digits = regexp_extract(token, r"\A&#[xX]?(\w+);", 1)
        hex_code = when(token.ilike("&#x%"), digits).otherwise(conv(digits, 10, 16))
        is_valid = conv(hex_code, 16, 10).try_cast("int").between(
            1, 0x10FFFF
        ) & ~hex_code.rlike(r"(?i)\A0*D[89A-F]..\z")
        numeric_char = when(is_valid, decode(unhex(lpad(hex_code, 8, "0")), "UTF-32"))
        named_char = try_element_at(entity_map, token)
        decoded = when(token.startswith("&#"), numeric_char).when(
            token.startswith("&"), named_char
        )
        return coalesce(decoded, token)

    tokens = regexp_extract_all(text, lit(f"{_ENTITY}|&|[^&]+"), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def cell_texts(row: ColumnOrName) -> Column:
    """Extract the text of each cell in a row, with tags removed, entities decoded and whitespace trimmed."""
    without_tags = transform(
        _extract_elements(row, "t[hd]"),
        lambda cell: regexp_replace(cell, "<[^>]*>", ""),
    )
    return transform(
        without_tags,
        lambda text: regexp_replace(decode_entities(text), r"(?U)\A\s+|\s+\z", ""),
    )


def table_rows(table: ColumnOrName) -> Column:
    """Extract the HTML of each row in a table."""
    return _extract_elements(table, "tr")
