"""Classify HCPCS procedure codes by level and category."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from claimlake.functions.labels import label_by_code, label_by_range

LEVEL_ONE = "Level I (CPT)"
LEVEL_TWO = "Level II (HCPCS)"

# Level II categories, keyed by the first letter of the code.
LETTER_CATEGORIES = {
    "A": "Transportation & Medical Supplies",
    "B": "Enteral & Parenteral Therapy",
    "C": "Hospital Outpatient PPS",
    "D": "Dental Procedures",
    "E": "Durable Medical Equipment",
    "G": "Professional Services (Temporary)",
    "H": "Behavioral Health & Substance Use",
    "J": "Drugs & Biologics (Injectable)",
    "K": "DME (SADMERC Temporary)",
    "L": "Orthotics & Prosthetics",
    "M": "Medical Services",
    "P": "Pathology & Laboratory",
    "Q": "Temporary Codes",
    "R": "Diagnostic Radiology",
    "S": "Temporary National Codes",
    "T": "Medicaid State Codes",
    "V": "Vision, Hearing & Speech",
}

# Level I categories, as ranges of two-character prefixes compared lexicographically.
NUMBER_CATEGORIES = {
    "Anesthesia": ("00", "09"),
    "Surgery": ("10", "69"),
    "Radiology": ("70", "79"),
    "Pathology & Lab (CPT)": ("80", "89"),
    "Evaluation, Management & Other": ("90", "99"),
}
OTHER_CATEGORY = "Other"

CATEGORIES = (*LETTER_CATEGORIES.values(), *NUMBER_CATEGORIES, OTHER_CATEGORY)


def code_level(code: Column) -> Column:
    """Return Level I for codes that start with a digit and Level II otherwise."""
    return when(code.substr(1, 1).between("0", "9"), LEVEL_ONE).otherwise(LEVEL_TWO)


def code_category(code: Column) -> Column:
    """Return the category of a procedure code using a case-sensitive prefix match."""
    return coalesce(
        label_by_code(code.substr(1, 1), LETTER_CATEGORIES),
        label_by_range(code.substr(1, 2), NUMBER_CATEGORIES),
        lit(OTHER_CATEGORY),
    )
