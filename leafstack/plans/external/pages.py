"""Prices and tariffs extracted from scraped web pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    flatten,
    posexplode,
    size,
    transform,
    when,
)

from leafstack.functions import html
from leafstack.functions.basics import first_match
from leafstack.functions.parsing import parse_decimal_sql
from leafstack.jobs import job
from leafstack.operators.evaluation import with_columns_once
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_successful_responses
from leafstack.vocabulary import EUR_PER_DIRHAM

# Keyword regexes, case-insensitive but accent-sensitive. If several match a cell, the first takes precedence.
_QUOTE_TABLE_CLASS_PATTERN = "cotation|prix|tableau"
_QUOTE_HEADER_PATTERN = "prix|min"
_QUOTE_COLUMN_PATTERNS = {
    "variety": "variete|variety",
    "origin": "origine",
    "market": "marche|market",
    "price_min": "min",
    "price_max": "max",
    "price_avg": "moy|avg",
}
_TARIFF_CATEGORIES = {
    "Industriel": "industriel",
    "Professionnel": "professionnel",
    "Residentiel": "residentiel|domestique",
    "Agricole": "agricole",
}


def _with_quote_tables(pages: DataFrame) -> DataFrame:
    """Add ``tables``: the cell text, by row, of tables with a quote CSS class, or of all tables if none match."""
    pages_with_tables = with_columns_once(pages, found=html.tables("body"))
    matched = F.filter(
        "found",
        lambda table: html.table_class(table).rlike(
            f"(?i){_QUOTE_TABLE_CLASS_PATTERN}"
        ),
    )
    selected = when(size(matched) > 0, matched).otherwise(col("found"))
    cells = transform(
        selected,
        lambda table: transform(
            html.table_rows(table), lambda row: html.cell_texts(row)
        ),
    )
    return with_columns_once(pages_with_tables, tables=cells)


def _cell_sql(header: str) -> str:
    """Build SQL that selects the cell of ``row`` under ``header``, taking the rightmost for duplicate headers."""
    return f"try_element_at(filter(row, (cell, at) -> get(sheet.headings, at) = '{header}'), -1)"


def _price_sql(header: str) -> str:
    return parse_decimal_sql(
        f"translate(regexp_replace({_cell_sql(header)}, '[^0-9.,]', ''), ',', '.')"
    )


def extract_price_quotes(pages: DataFrame) -> DataFrame:
    """Extract each page's price quotes, numbered in document order. Columns are identified by their headers.

    Each page is processed as nested arrays within a single row, which avoids a shuffle.
    """
    cases_sql = " ".join(
        f"WHEN cell RLIKE '(?i){regex}' THEN '{name}'"
        for name, regex in _QUOTE_COLUMN_PATTERNS.items()
    )
    header_positions_sql = f"""
        transform(tables, rows -> int(array_position(
            transform(rows, row -> exists(row, cell -> cell RLIKE '(?i){_QUOTE_HEADER_PATTERN}')), true)))"""
    tables_sql = f"""
        array_compact(zip_with(tables, {header_positions_sql}, (rows, place) -> CASE WHEN place > 0 THEN struct(
            transform(element_at(rows, place), cell -> CASE {cases_sql} END) AS headings,
            slice(rows, place + 1, size(rows)) AS rows) END))"""
    entries_sql = f"""
        flatten(transform({tables_sql}, sheet -> transform(filter(sheet.rows, row -> size(row) >= 3), row -> struct(
            {_cell_sql("variety")} AS variety, {_cell_sql("origin")} AS origin, {_cell_sql("market")} AS market,
            {_price_sql("price_min")} AS low, {_price_sql("price_max")} AS high, {_price_sql("price_avg")} AS average,
            {_cell_sql("price_avg")} IS NULL AS lacks_average))))"""
    quotes_sql = f"filter({entries_sql}, entry -> coalesce(entry.low, entry.high, entry.average) IS NOT NULL)"
    return (
        _with_quote_tables(pages)
        .selectExpr(
            "fetch_id", "subject_id", f"posexplode({quotes_sql}) AS (place, entry)"
        )
        .select("fetch_id", "subject_id", "place", "entry.*")
        .selectExpr(
            "fetch_id",
            "place + 1 AS entry_no",
            "subject_id AS product",
            "variety",
            "origin",
            "market",
            "low AS price_min",
            "high AS price_max",
            "if(lacks_average AND low != 0 AND high != 0, (low + high) / 2, average) AS price_avg",
        )
    )


def _match_tariff_category(cell: Column) -> Column:
    return first_match(
        (cell.rlike(f"(?i){regex}"), name) for name, regex in _TARIFF_CATEGORIES.items()
    )


def extract_tariffs(pages: DataFrame) -> DataFrame:
    """Extract the price (first non-zero decimal) and rightmost customer category from each table row with a price."""
    rows = flatten(transform(html.tables("body"), lambda table: html.table_rows(table)))
    indexed_rows = pages.select("fetch_id", posexplode(rows).alias("place", "row"))
    prices_sql = r"transform(cells, cell -> try_cast(translate(regexp_substr(cell, r'\d+[.,]\d+'), ',', '.') AS double))"
    parsed_rows = with_columns_once(
        with_columns_once(indexed_rows, cells=html.cell_texts("row")),
        price=expr(f"get(filter({prices_sql}, number -> number != 0), 0)"),
        categories=array_compact(transform("cells", _match_tariff_category)),
    )
    return parsed_rows.filter("price IS NOT NULL").selectExpr(
        "fetch_id",
        "place + 1 AS row_no",
        "coalesce(try_element_at(categories, -1), 'Non specifie') AS category",
        "price AS price_dh_kwh",
        f"price * {EUR_PER_DIRHAM} AS price_eur_kwh",
    )


@job
def price_page_extract(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract wholesale herb quotes from scraped pages and store them as JSON."""
    quotes = extract_price_quotes(
        read_successful_responses(spark, data_dir, "price_page")
    )
    return Output(spark, output_dir).store("scraped_quotes", quotes, file_format="json")


@job
def tariff_page_extract(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract electricity tariffs from scraped pages, in dirhams and euros, and store them as JSON."""
    tariffs = extract_tariffs(read_successful_responses(spark, data_dir, "tariff_page"))
    return Output(spark, output_dir).store(
        "scraped_tariffs", tariffs, file_format="json"
    )
