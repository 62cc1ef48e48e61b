"""Build dimension tables from registries and enrich facts with their names and attributes.

``synced_at`` is a SQL expression: a timestamp literal for a sync, or a column name for an archived read.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallywatch.functions.sql import literal
from tallywatch.functions.text import or_blank, coalesce_id
from tallywatch.operators.frames import get_latest_by_key, union_by_name


def _build_dimension(
    registry: DataFrame, synced_at: str, *attributes: str
) -> DataFrame:
    return registry.selectExpr(
        *attributes, "IF(is_active, 1, 0) AS is_active", f"{synced_at} AS synced_at"
    )


def dim_businesses(registry: DataFrame, synced_at: str) -> DataFrame:
    """Build the business dimension, including inactive businesses. Null attributes become empty strings."""
    attributes = map(
        or_blank,
        ("inn", "industry", "segment", "region", "tax_regime", "current_tariff"),
    )
    return _build_dimension(
        registry, synced_at, "business_id", "company_name", *attributes
    )


def dim_clients(registry: DataFrame, synced_at: str) -> DataFrame:
    """Build the retail client dimension, including inactive clients. Null attributes become empty strings."""
    attributes = map(
        or_blank, ("segment", "region", "primary_product", "subscription_plan")
    )
    return _build_dimension(registry, synced_at, "client_id", "full_name", *attributes)


def dim_services(registry: DataFrame, synced_at: str) -> DataFrame:
    """Build the service dimension, including inactive services. A null type becomes an empty string."""
    return _build_dimension(
        registry, synced_at, "service_id", "service_name", or_blank("service_type")
    )


def dim_funnels(registry: DataFrame, synced_at: str) -> DataFrame:
    """Build the funnel dimension. A null service defaults to the all-zero id, and a null benchmark to 0."""
    benchmark = "coalesce(benchmark_duration_sec, 0L) AS benchmark_duration_sec"
    attributes = (coalesce_id("service_id"), or_blank("target_event"), benchmark)
    return _build_dimension(
        registry, synced_at, "funnel_id", "funnel_name", *attributes
    )


def get_latest_versions(dimension: DataFrame) -> DataFrame:
    """Return the most recently synced row for each entity."""
    return get_latest_by_key(dimension, dimension.columns[:1], "synced_at")


def enrich_with_dimensions(df: DataFrame, dimensions: Iterable[DataFrame]) -> DataFrame:
    """Add the name column of each dimension whose id column is in ``df``. Unmatched ids get a null name.

    The first two columns of each dimension must be its id and its name.
    """
    for dimension in dimensions:
        id_column, name_column = dimension.columns[:2]
        if id_column in df.columns:
            joined_df = df.join(
                dimension.select(id_column, name_column), id_column, "left"
            )
            df = joined_df.selectExpr(*df.columns, name_column)
    return df


def enrich_with_entity_attributes(
    df: DataFrame, businesses: DataFrame, clients: DataFrame
) -> DataFrame:
    """Add name, segment, region and active flag from the dimension matching each row's ``entity_type``.

    All four are null for an entity that is missing from its dimension.
    """
    entities_df = union_by_name(
        [
            _select_entity_attributes("business", businesses),
            _select_entity_attributes("client", clients),
        ]
    )
    return df.join(entities_df, ["entity_type", "entity_id"], "left")


def _select_entity_attributes(entity_type: str, dimension: DataFrame) -> DataFrame:
    id_column, name_column = dimension.columns[:2]
    return dimension.selectExpr(
        f"{literal(entity_type)} AS entity_type",
        f"{id_column} AS entity_id",
        f"{name_column} AS entity_name",
        "segment",
        "region",
        "is_active",
    )
