"""The seller's business constants and default reporting periods."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from tallyworks.period import Period

REPORT_PERIOD = Period(date(2025, 1, 1), date(2025, 5, 18))
COMPARISON_PERIOD = Period(date(2025, 5, 12), date(2025, 5, 18))
# The period for which the ingested acceptance fees were requested. The API pages do not record it.
FEE_PERIOD = COMPARISON_PERIOD
REFRESH_DATE = date(2025, 5, 26)

# The seller's legal entities, keyed by their id in the stock and advertising tables.
ORGANISATIONS = {
    12: "Организация 1",
    13: "Организация 2",
    14: "Организация 3",
    16: "Организация 4",
    49: "Организация 5",
}

# Sentinel labels and keys for missing or unknown values.
UNKNOWN_CAMPAIGN_OWNER = "0"
NO_MANAGER = "нет менеджера"
NO_CATEGORY = "нет категории"
PLACEHOLDER_ARTICLE = "нет"
UNATTRIBUTED_SKU = 0

# Stock in this warehouse is not counted.
EXCLUDED_WAREHOUSE = "Санкт-Петербург Шушары"
# Maximum time to capture one stock snapshot, in minutes.
SNAPSHOT_MINUTES = 5
# Expected return rate of units in transit to customers, used to compute weighted stock.
OUTBOUND_WEIGHT = 0.7
# Off-platform advertising spend is recognised this many days after its recorded date.
OFF_PLATFORM_LAG_DAYS = 7
# Maximum period length, in days, for which WB reports actual acceptance fees.
ACTUAL_ACCEPTANCE_DAYS = 31
# Packaging cost included in each OZ unit cost.
PACKAGING_COST = 150


@dataclass(frozen=True)
class TaxRates:
    """Tax rates on net revenue: the organisation's rate (falling back to ``default``) plus ``surcharge``."""

    by_org: Mapping[str, float]
    default: float = 0.02
    surcharge: float = 0.05


WB_TAX = TaxRates({"Организация 1": 0.07, "Организация 3": 0.04, "Организация 5": 0.11})
OZ_TAX = TaxRates({"Организация 3": 0.04, "Организация 4": 0.07, "Организация 5": 0.11})
