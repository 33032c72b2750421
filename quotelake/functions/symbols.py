"""Tickers and provider lookup symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import EXCHANGE_SUFFIX


def strip_suffix(symbol: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """The ticker of a lookup symbol: every literal occurrence of `suffix` removed.

    The match is literal and case-sensitive, anywhere in the text: 'A.SAB.SA' gives 'AB'.
    """
    return F.replace(symbol, F.lit(suffix), F.lit(""))


def lookup_symbol(ticker: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """The provider lookup key of a ticker: the ticker text followed by the exchange suffix."""
    return F.concat(ticker, F.lit(suffix))
