"""Views of the star schema filtered by a page's slicers and the user's row-level security."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimlake.dashboard import security
from claimlake.dashboard.attributes import Attributes, Slicers, apply_slicers
from claimlake.plans.star import FACT, Star


@dataclass(frozen=True)
class View:
    """Slicer filters and an optional `user`; row-level security applies only if `user` is set."""

    slicers: Slicers = field(default_factory=dict)
    user: str | None = None

    def at(self, spark: SparkSession, path: str) -> Star:
        """Load the star schema at `path`, with facts and providers filtered by this view."""
        star = Star.at(spark, path)
        return (
            star if self == UNFILTERED_VIEW else _FilteredStar(star.tables, view=self)
        )


UNFILTERED_VIEW = View()


@dataclass(frozen=True)
class _FilteredStar(Star):
    view: View = UNFILTERED_VIEW

    def model(self, name: str) -> DataFrame:
        df = super().model(name)
        # A fact table derived on the fly inherits the filters already applied to `stg_claims`.
        needs_filter = name == "stg_claims" or (name == FACT and self.is_published)
        return self._shown_claims(df) if needs_filter else df

    @cached_property
    def providers(self) -> DataFrame:
        providers = Attributes(self._whole, self.view.slicers).providers
        return self._shown(providers).select(*self._whole.providers.columns)

    @cached_property
    def _whole(self) -> Star:
        return Star(self.tables)

    @cached_property
    def _roles(self) -> list[security.Role]:
        return [] if self.view.user is None else security.build_all_roles(self.tables)

    def _shown_claims(self, claims: DataFrame) -> DataFrame:
        filter_cols = [*self.view.slicers, *(role.attribute for role in self._roles)]
        missing_attributes = Attributes(
            self._whole, [name for name in filter_cols if name not in claims.columns]
        )
        enriched = missing_attributes.by_provider(
            missing_attributes.by_procedure_and_year(claims, self.view.slicers)
        )
        return self._shown(enriched).select(*claims.columns)

    def _shown(self, df: DataFrame) -> DataFrame:
        return security.apply_row_level_security(
            apply_slicers(df, self.view.slicers), self.view.user, self._roles
        )
