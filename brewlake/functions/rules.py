"""Data-quality rules over brewery records.

A rule is a named boolean column that is true when a record passes; a NULL
value fails every rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Brewery types the directory defines (exact, case-sensitive).
KNOWN_TYPES = (
    "micro", "nano", "regional", "brewpub", "large", "planning", "bar",
    "contract", "proprietor", "closed", "taproom", "beergarden", "location",
)

# Fields every landed record must carry.
REQUIRED_FIELDS = ("id", "name", "brewery_type", "country")


def _passes(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def record_rules() -> dict[str, Column]:
    """Rule name -> passing condition, in reporting order."""
    lat, lon = F.col("latitude"), F.col("longitude")
    url = F.col("website_url")
    return {
        "lat_range": _passes(lat.between(-90.0, 90.0)),
        "lon_range": _passes(lon.between(-180.0, 180.0)),
        "known_type": _passes(F.col("brewery_type").isin(*KNOWN_TYPES)),
        "url_scheme": _passes(url.startswith("http://") | url.startswith("https://")),
        "phone_digits": _passes(F.col("phone").rlike(r"\A[0-9]{10}\z")),
        "name_present": _passes(F.trim(F.col("name")) != ""),
    }


def is_missing(c: Column) -> Column:
    """NULL, empty, or only white space."""
    return c.isNull() | c.rlike(r"^\s*$")


def failed_rules(rules: dict[str, Column] | None = None) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    rules = rules or record_rules()
    names = F.array(*[F.when(~cond, F.lit(name)) for name, cond in rules.items()])
    return F.filter(names, lambda x: x.isNotNull())
