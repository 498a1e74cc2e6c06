"""Table readers, loaders and sinks."""

from tickframe.sources.quotes import (
    current_prices,
    current_quotes,
    merge_quote_loads,
    read_current_prices,
    read_current_quotes,
    stored_quotes,
)
from tickframe.sources.tables import read_table

__all__ = [
    "current_prices",
    "current_quotes",
    "merge_quote_loads",
    "read_current_prices",
    "read_current_quotes",
    "read_table",
    "stored_quotes",
]
