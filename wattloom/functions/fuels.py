"""Fuel technology classification.

There are two classifications. The warehouse's *category* counts pumped hydro as renewable; the
dashboards' *group* counts it as storage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, lower

from wattloom.functions.columns import (
    ColumnLike,
    as_column,
    first_match,
    starts_with_any,
)

# Name prefixes of fossil fuel technologies.
THERMAL_PREFIXES = ("coal", "gas", "distillate")
# Technologies that the warehouse flags as renewable.
RENEWABLE_TECHNOLOGIES = (
    "solar_utility",
    "solar_rooftop",
    "wind",
    "hydro",
    "pumps",
    "bioenergy_biomass",
    "bioenergy_biogas",
)
# Streaming messages may also use plain "solar".
CLEAN_TECHNOLOGIES = (*RENEWABLE_TECHNOLOGIES, "solar")

FUEL_CATEGORIES = ("Fossil", "Renewable", "Storage", "Other")

# Fuel groups in display order.
FOSSIL_GROUPS = ("Coal", "Gas", "Distillate")
RENEWABLE_GROUPS = ("Bioenergy", "Hydro", "Wind", "Solar")
FUEL_GROUPS = (*FOSSIL_GROUPS, *RENEWABLE_GROUPS, "Storage", "Other")


def is_thermal(technology: ColumnLike) -> Column:
    return starts_with_any(technology, THERMAL_PREFIXES)


def is_renewable(technology: ColumnLike) -> Column:
    return as_column(technology).isin(*RENEWABLE_TECHNOLOGIES)


def fuel_category(technology: ColumnLike) -> Column:
    """Classify a technology as Fossil, Renewable, Storage or Other. Case-insensitive; nulls are preserved."""
    name = lower(technology)
    return first_match(
        {
            "Fossil": is_thermal(name),
            "Renewable": is_renewable(name),
            "Storage": name.startswith("battery"),
            "Other": name.isNotNull(),
        }
    )


def fuel_group_index(technology: ColumnLike) -> Column:
    """Return the index of the technology's group in ``FUEL_GROUPS``. Case-sensitive; null maps to Other."""
    name = as_column(technology)
    rules = {
        "Coal": name.startswith("coal"),
        "Gas": name.startswith("gas"),
        "Distillate": name == "distillate",
        "Bioenergy": name.startswith("bioenergy"),
        "Hydro": name == "hydro",
        "Wind": name.startswith("wind"),
        "Solar": name.startswith("solar"),
        "Storage": name.startswith("battery") | (name == "pumps"),
    }
    rules_by_index = {
        FUEL_GROUPS.index(group): condition for group, condition in rules.items()
    }
    return first_match(rules_by_index, FUEL_GROUPS.index("Other"))


def fuel_group_name(group_index: ColumnLike) -> Column:
    return get(lit(list(FUEL_GROUPS)), group_index)


def fuel_group(technology: ColumnLike) -> Column:
    return fuel_group_name(fuel_group_index(technology))
