"""Provider display names and entity types."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, trim, when

from claimlake.functions.labels import label_by_code

INDIVIDUAL = "I"

# Entity type labels, keyed by the code used in the release files.
ENTITY_TYPES = {INDIVIDUAL: "Individual", "O": "Organization"}
UNKNOWN_ENTITY = "Unknown"


def entity_type(entity_code: Column) -> Column:
    """Map an entity code to its label. Never returns null."""
    return coalesce(label_by_code(entity_code, ENTITY_TYPES), lit(UNKNOWN_ENTITY))


def display_name(
    entity_code: Column, last: Column, first: Column, initial: Column
) -> Column:
    """Return `Last, First I` for individuals and `last` for other entities. Never returns null."""
    last, first, initial = (coalesce(part, lit("")) for part in (last, first, initial))
    full_name = trim(concat(last, lit(", "), first, lit(" "), initial))
    return when(entity_code == INDIVIDUAL, full_name).otherwise(last)
