"""Build small input DataFrames with the declared schemas from partial rows."""

from __future__ import annotations

import datetime as dt

from callscope.sources.tables import INPUT_SCHEMAS, schema_of

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, table: str, rows: list[dict]):
    schema = schema_of(INPUT_SCHEMAS[table])
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


# Price rows used by the tests: the list the collector ships with, USD per 1,000 tokens.
TEST_PRICES = [
    ("openai", 0, "gpt-4.1", "0.002", "0.008"),
    ("openai", 1, "gpt-4.1-mini", "0.0004", "0.0016"),
    ("openai", 2, "gpt-4o", "0.005", "0.015"),
    ("openai", 3, "gpt-4o-mini", "0.00015", "0.0006"),
    ("openai", 4, "gpt-4-turbo", "0.01", "0.03"),
    ("openai", 5, "gpt-3.5-turbo", "0.0005", "0.0015"),
    ("openai", 6, "o1", "0.015", "0.06"),
    ("openai", 7, "o1-mini", "0.003", "0.012"),
    ("anthropic", 0, "claude-sonnet-4-5", "0.003", "0.015"),
    ("anthropic", 1, "claude-3-5-sonnet-20241022", "0.003", "0.015"),
    ("anthropic", 2, "claude-3-5-haiku-20241022", "0.0008", "0.004"),
    ("anthropic", 3, "claude-3-opus-20240229", "0.015", "0.075"),
    ("anthropic", 4, "claude-3-haiku-20240307", "0.00025", "0.00125"),
    ("google", 0, "gemini-1.5-pro", "0.00125", "0.005"),
    ("google", 1, "gemini-1.5-flash", "0.000075", "0.0003"),
    ("google", 2, "gemini-2.0-flash", "0.0001", "0.0004"),
    ("google", 3, "gemini-pro", "0.0005", "0.0015"),
    ("deepseek", 0, "deepseek-chat", "0.00014", "0.00028"),
    ("deepseek", 1, "deepseek-reasoner", "0.00055", "0.00219"),
    ("xai", 0, "grok-2", "0.002", "0.01"),
    ("xai", 1, "grok-2-mini", "0.0002", "0.001"),
    ("xai", 2, "grok-beta", "0.005", "0.015"),
]


def prices(spark):
    from decimal import Decimal
    return spark.createDataFrame(
        [(p, o, m, Decimal(i), Decimal(x)) for p, o, m, i, x in TEST_PRICES],
        schema_of(INPUT_SCHEMAS["price_list"]))
