"""Networks of providers linked directly or transitively by shared practice addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, upper

from claimlake.operators.components import connected_components
from claimlake.operators.joins import lookup_join

NPI = "provider_npi"


def find_address_networks(staged_providers_df: DataFrame) -> DataFrame:
    """Return each provider with its network's minimum NPI and size, including singletons.

    Each provider is linked only to the lowest NPI at each of its addresses. This yields the same
    connected components as linking all pairs, with at most one edge per input row.
    """
    address_keys = ["street", "zip5"]
    street = upper(trim("address_line_1")).alias("street")
    addresses_df = (
        staged_providers_df.select(col(NPI).alias("node"), street, "zip5")
        .filter("street != '' AND zip5 != ''")
        .distinct()
    )
    min_npi_df = addresses_df.groupBy(*address_keys).agg(
        F.min("node").alias("neighbour")
    )
    edges_df = (
        lookup_join(addresses_df, min_npi_df, address_keys, "inner")
        .drop(*address_keys)
        .distinct()
    )
    components_df = connected_components(edges_df)
    sizes_df = components_df.groupBy("leader").agg(count("*").alias("size"))
    members_df = lookup_join(components_df, sizes_df, ["leader"]).withColumnRenamed(
        "node", NPI
    )
    return (
        staged_providers_df.select(NPI)
        .distinct()
        .join(members_df, NPI, "left")
        .select(
            NPI,
            coalesce("leader", NPI).alias("network_npi"),
            coalesce("size", lit(1)).alias("network_size"),
        )
    )
