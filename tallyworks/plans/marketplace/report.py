"""Container for a marketplace's report for one period and the data needed to reconcile it."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyworks.period import Period
from tallyworks.runtime import materialize
from tallyworks.sources.versions import publish_table


@dataclass(frozen=True)
class Report:
    """Report data (``rows``) and the source DataFrame of each reconciled measure (``origins``).

    ``revenue`` names the measure that is reconciled on every run. Totals must match when rounded to
    ``checked_places`` decimal places, or exactly if it is None.
    """

    mp: str
    period: Period
    rows: DataFrame
    origins: Mapping[str, DataFrame]
    revenue: str
    checked_places: int | None = None

    def materialized(self) -> "Report":
        return replace(self, rows=materialize(self.rows))

    def published(self, output_dir: str, table_name: str) -> "Report":
        return replace(self, rows=publish_table(self.rows, output_dir, table_name))
