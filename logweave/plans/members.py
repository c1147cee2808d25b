"""Member profile selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logweave.operators.filters import filter_in

#: Countries selected by default.
DEFAULT_COUNTRIES = ["CN", "US"]


def members_in_countries(members: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Members whose country equals a listed code exactly; an empty list keeps nothing."""
    return filter_in(members, "country", DEFAULT_COUNTRIES if countries is None else countries)
