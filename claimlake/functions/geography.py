"""State names, census regions and divisions, and urban/rural classification."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from claimlake.functions.labels import label_by_code, label_by_range

# US Census Bureau hierarchy: region -> division -> postal code -> state name.
CENSUS = {
    "Northeast": {
        "New England": {
            "CT": "Connecticut",
            "ME": "Maine",
            "MA": "Massachusetts",
            "NH": "New Hampshire",
            "RI": "Rhode Island",
            "VT": "Vermont",
        },
        "Middle Atlantic": {"NJ": "New Jersey", "NY": "New York", "PA": "Pennsylvania"},
    },
    "Midwest": {
        "East North Central": {
            "IL": "Illinois",
            "IN": "Indiana",
            "MI": "Michigan",
            "OH": "Ohio",
            "WI": "Wisconsin",
        },
        "West North Central": {
            "IA": "Iowa",
            "KS": "Kansas",
            "MN": "Minnesota",
            "MO": "Missouri",
            "NE": "Nebraska",
            "ND": "North Dakota",
            "SD": "South Dakota",
        },
    },
    "South": {
        "South Atlantic": {
            "DE": "Delaware",
            "DC": "District of Columbia",
            "FL": "Florida",
            "GA": "Georgia",
            "MD": "Maryland",
            "NC": "North Carolina",
            "SC": "South Carolina",
            "VA": "Virginia",
            "WV": "West Virginia",
        },
        "East South Central": {
            "AL": "Alabama",
            "KY": "Kentucky",
            "MS": "Mississippi",
            "TN": "Tennessee",
        },
        "West South Central": {
            "AR": "Arkansas",
            "LA": "Louisiana",
            "OK": "Oklahoma",
            "TX": "Texas",
        },
    },
    "West": {
        "Mountain": {
            "AZ": "Arizona",
            "CO": "Colorado",
            "ID": "Idaho",
            "MT": "Montana",
            "NV": "Nevada",
            "NM": "New Mexico",
            "UT": "Utah",
            "WY": "Wyoming",
        },
        "Pacific": {
            "AK": "Alaska",
            "CA": "California",
            "HI": "Hawaii",
            "OR": "Oregon",
            "WA": "Washington",
        },
    },
}

# Inhabited territories, which are not part of any census region.
TERRITORIES = {
    "PR": "Puerto Rico",
    "VI": "U.S. Virgin Islands",
    "GU": "Guam",
    "MP": "Northern Mariana Islands",
    "AS": "American Samoa",
}
OUTSIDE_CENSUS = "Territory / Other"

# Rural-urban commuting area (RUCA) code ranges by class, with inclusive bounds.
RUCA_CLASSES = {
    "Metropolitan": (1, 3),
    "Micropolitan": (4, 6),
    "Small Town": (7, 9),
    "Rural": (10, math.inf),
}
UNKNOWN_AREA = "Unknown"

DIVISIONS = {
    name: states for region in CENSUS.values() for name, states in region.items()
}
STATE_NAMES = {
    code: name for states in DIVISIONS.values() for code, name in states.items()
}
DIVISION_BY_STATE = {
    code: division for division, states in DIVISIONS.items() for code in states
}
REGION_BY_STATE = {
    code: region
    for region, divisions in CENSUS.items()
    for states in divisions.values()
    for code in states
}


def has_state(code: Column) -> Column:
    """Check that the state code is neither null nor empty. Unrecognized codes also pass."""
    return code != ""


def state_name(code: Column) -> Column:
    """Return the full state or territory name, falling back to the code if it is unknown."""
    return coalesce(label_by_code(code, STATE_NAMES | TERRITORIES), code)


def census_region(code: Column) -> Column:
    """Return the census region for a state code, or null if the code is null or empty."""
    return _census_label(code, REGION_BY_STATE)


def census_division(code: Column) -> Column:
    """Return the census division for a state code, or null if the code is null or empty."""
    return _census_label(code, DIVISION_BY_STATE)


def classify_ruca(ruca: Column) -> Column:
    """Classify a provider's RUCA code. Codes between two ranges, such as 3.5, are unknown."""
    return coalesce(label_by_range(ruca, RUCA_CLASSES), lit(UNKNOWN_AREA))


def classify_mean_ruca(ruca_sum: Column, ruca_count: Column) -> Column:
    """Classify a mean RUCA code, defaulting to rural if there are no codes.

    Each class extends up to, but excludes, the next class's lower bound. The mean is passed as a
    sum and a count so that rounding cannot push it across a boundary.
    """
    *urban, rural = RUCA_CLASSES
    cutoffs = [low for low, _ in RUCA_CLASSES.values()][1:]
    cases = (
        when(ruca_sum < ruca_count * cutoff, label)
        for label, cutoff in zip(urban, cutoffs)
    )
    return coalesce(*cases, lit(rural))


def _census_label(code: Column, labels: dict[str, str]) -> Column:
    return coalesce(label_by_code(code, labels), when(has_state(code), OUTSIDE_CENSUS))
