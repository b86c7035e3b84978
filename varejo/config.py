"""Feed configuration: what a deployment names, the rest is generic."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedConfig:
    """Names one delivery feed.

    feed           - ``sourcefile`` value of the feed in the load logs.
    file_token     - delivery files are named ``yyyyMM_<token>.xlsx`` (any case).
    product_source - ``fonte`` of the feed's rows in the shared product dimension.
    fact_source    - ``fonte`` written on fact rows.
    subsource      - ``subfonte`` written on fact rows.
    delimiter      - field separator of the delivery text form.
    null_token     - a field exactly equal to it is read as NULL.
    """

    feed: str
    file_token: str
    product_source: str
    fact_source: str
    subsource: str
    delimiter: str = ";"
    null_token: str = "\\N"


# The retailer feed loaded by this deployment.
MERCADO_AURORA = FeedConfig(
    feed="MERCADO_AURORA",
    file_token="AURORA_CNPJ",
    product_source="POSFEED",
    fact_source="posfeed",
    subsource="mercado_aurora",
)
