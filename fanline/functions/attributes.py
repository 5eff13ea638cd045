"""Reading message attributes that publishers spell inconsistently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def attribute(attributes: Column, name: str) -> Column:
    """Value of the key equal to ``name`` ignoring case.

    If several keys match, the one spelled exactly ``name`` (lower case)
    wins; otherwise the first match in map order.  NULL or empty maps and
    missing keys give NULL.
    """
    lname = name.lower()
    exact = F.try_element_at(attributes, F.lit(lname))
    matches = F.map_filter(attributes, lambda k, v: F.lower(k) == F.lit(lname))
    first_match = F.try_element_at(F.map_values(matches), F.lit(1))
    has_exact = F.array_contains(F.map_keys(attributes), F.lit(lname))
    return F.when(has_exact, exact).otherwise(first_match)


def clean(value: Column) -> Column:
    """Trim leading and trailing white space; an empty result becomes NULL."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def clean_attribute(attributes: Column, name: str) -> Column:
    return clean(attribute(attributes, name))


def event_type(attributes: Column) -> Column:
    """Event type, trimmed and lower-cased; NULL when missing or blank."""
    return F.lower(clean_attribute(attributes, "event_type"))


def device_id(attributes: Column) -> Column:
    """Device id, trimmed with case kept; NULL when missing or blank."""
    return clean_attribute(attributes, "device_id")
