"""Classify signed OZ ledger accruals into revenue and charges."""

from collections.abc import Mapping
from functools import reduce
from operator import add, and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyworks.functions.aggregates import MONEY, UNITS, total
from tallyworks.functions.text import is_one_of
from tallyworks.period import Period

# Service groups, exactly as they appear in the marketplace data.
SALES = "Продажи"
RETURNS = "Возвраты"
FEE = "Вознаграждение Ozon"
DELIVERY = "Услуги доставки"
AGENT = "Услуги агентов"
FULFILMENT = "Услуги FBO"
ADS = "Продвижение и реклама"
OTHER = "Другие услуги"
COMPENSATION = "Компенсации и декомпенсации"
MISC = "Прочие начисления"

# Accrual types, exactly as they appear in the marketplace data.
REVENUE = "Выручка"
REFUND = "Возврат выручки"
POINTS = "Баллы за скидки"
PARTNER = "Программы партнёров"
LOGISTICS = "Логистика"
REVERSE_LOGISTICS = "Обратная логистика"
ACQUIRING = "Эквайринг"
LAST_MILE = "Последняя миля"
LAST_MILE_CANCEL = "Последняя миля - отмена начисления"
CROSS_DOCK = "Кросс-докинг"
REMOVAL = "Вывоз товара со склада силами Ozon: Доставка курьером"
RETURN_DELIVERY = "Доставка возвратов до склада продавца силами Ozon"
REVIEW_POINTS = "Баллы за отзывы"
REVIEW_PURCHASE = "Приобретение отзывов на платформе"
STENCIL = "Трафареты"
SEARCH = "Продвижение в поиске"
TOP = "Вывод в топ"


class AccrualFilter(NamedTuple):
    """A filter on accrual type and service group. Empty ``types`` or ``groups`` match any value, including null."""

    types: tuple[str, ...] = ()
    groups: tuple[str, ...] = ()
    except_types: tuple[str, ...] = ()

    def condition(self) -> Column:
        accrual_type = col("accrual_type")
        service_group = col("service_group")
        predicates = [
            column.isin(*allowed)
            for column, allowed in (
                (accrual_type, self.types),
                (service_group, self.groups),
            )
            if allowed
        ]
        if self.except_types:
            predicates.append(~is_one_of(accrual_type, self.except_types))
        return reduce(and_, predicates)


class Measure(NamedTuple):
    """A signed sum of a ledger column: rows matching ``plus`` are added and rows matching ``minus`` subtracted."""

    column: str
    plus: tuple[AccrualFilter, ...] = ()
    minus: tuple[AccrualFilter, ...] = ()

    @property
    def data_type(self) -> str:
        return UNITS if self.column == "quantity" else MONEY

    def is_fed(self) -> Column:
        """Return a boolean column indicating whether a row contributes to the measure."""
        return coalesce(_matches_any(self.plus + self.minus), lit(False))

    def total(self) -> Column:
        value = col(self.column)
        signed_terms = [
            when(_matches_any(filters), term)
            for filters, term in ((self.plus, value), (self.minus, -value))
            if filters
        ]
        return coalesce(F.sum(coalesce(*signed_terms)), lit(0)).cast(self.data_type)


def _matches_any(filters: tuple[AccrualFilter, ...]) -> Column:
    return reduce(or_, (accrual_filter.condition() for accrual_filter in filters))


def _quantity_measure(*accrual_types: str) -> Measure:
    return Measure("quantity", plus=(AccrualFilter(accrual_types),))


def _income_measure(*filters: AccrualFilter) -> Measure:
    return Measure("amount", plus=filters)


def _expense_measure(*filters: AccrualFilter) -> Measure:
    """Build a measure that negates amounts, since expenses are negative in the ledger but positive in reports."""
    return Measure("amount", minus=filters)


REVENUE_MEASURES = {
    "orders": _quantity_measure(LOGISTICS, REVERSE_LOGISTICS),
    "sales_count": _quantity_measure(REVENUE),
    "return_count": _quantity_measure(REFUND),
    "sales_with_return": Measure(
        "quantity", plus=(AccrualFilter((REVENUE,)),), minus=(AccrualFilter((REFUND,)),)
    ),
    "sales_spp": _income_measure(
        AccrualFilter((REVENUE,)), AccrualFilter((PARTNER,), groups=(SALES,))
    ),
    "return_spp": _expense_measure(
        AccrualFilter((REFUND,)), AccrualFilter((PARTNER,), groups=(RETURNS,))
    ),
    "revenue_spp": _income_measure(AccrualFilter((REVENUE, REFUND, PARTNER))),
    "sales_op": _income_measure(
        AccrualFilter((REVENUE,)), AccrualFilter((POINTS, PARTNER), groups=(SALES,))
    ),
    "return_op": _expense_measure(
        AccrualFilter((REFUND,)), AccrualFilter((POINTS, PARTNER), groups=(RETURNS,))
    ),
    "revenue_op": _income_measure(AccrualFilter((REVENUE, REFUND, POINTS, PARTNER))),
    "discount": _income_measure(AccrualFilter((POINTS,))),
}
CHARGE_MEASURES = {
    "commission": _expense_measure(
        AccrualFilter(groups=(FEE,)), AccrualFilter((ACQUIRING,))
    ),
    "log_inbound": _expense_measure(AccrualFilter((CROSS_DOCK,))),
    "log_to_seller": _expense_measure(AccrualFilter((REMOVAL, RETURN_DELIVERY))),
    "log_sales": _expense_measure(
        AccrualFilter(groups=(DELIVERY,)),
        AccrualFilter((LAST_MILE, LAST_MILE_CANCEL), groups=(AGENT,)),
    ),
    "other_services": _expense_measure(
        AccrualFilter(groups=(OTHER, COMPENSATION, MISC)),
        AccrualFilter(
            groups=(AGENT,), except_types=(ACQUIRING, LAST_MILE, LAST_MILE_CANCEL)
        ),
    ),
    "storage": _expense_measure(
        AccrualFilter(
            groups=(FULFILMENT,), except_types=(CROSS_DOCK, REMOVAL, RETURN_DELIVERY)
        )
    ),
    "reviews": _expense_measure(AccrualFilter((REVIEW_POINTS, REVIEW_PURCHASE))),
    "promotion": _expense_measure(
        AccrualFilter(
            groups=(ADS,),
            except_types=(STENCIL, SEARCH, TOP, REVIEW_POINTS, REVIEW_PURCHASE),
        )
    ),
}
LEDGER_MEASURES = REVENUE_MEASURES | CHARGE_MEASURES


def ledger_totals(
    ledger_df: DataFrame,
    period: Period,
    measures: Mapping[str, Measure] = LEDGER_MEASURES,
    keys: tuple[str, ...] = ("article", "sku", "org"),
) -> DataFrame:
    """Aggregate the measures by ``keys``, including groups with null keys.

    Raw rows are pre-aggregated by service group and accrual type, which minimises the columns in the large
    shuffle and reduces skew from high-volume articles. The measure filters then run on those aggregates.
    """
    accrual_totals_df = _aggregate_by_accrual_type(ledger_df, period, *keys)
    return accrual_totals_df.groupBy(*keys).agg(
        *(measure.total().alias(name) for name, measure in measures.items())
    )


def audit_coverage(ledger_df: DataFrame, period: Period) -> DataFrame:
    """Return the total amount and the number of matching P&L lines per service group and accrual type."""
    pnl_measures = [REVENUE_MEASURES["revenue_op"], *CHARGE_MEASURES.values()]
    measure_count = col("measure_count")
    return (
        _aggregate_by_accrual_type(ledger_df, period)
        .drop("quantity")
        .withColumn(
            "measure_count",
            reduce(add, (measure.is_fed().cast("int") for measure in pnl_measures)),
        )
        .withColumn(
            "coverage",
            when(measure_count == 0, "none")
            .when(measure_count == 1, "once")
            .otherwise("several"),
        )
    )


def _aggregate_by_accrual_type(
    ledger_df: DataFrame, period: Period, *keys: str
) -> DataFrame:
    return (
        ledger_df.where(period.has_day("accrual_date"))
        .groupBy(*keys, "service_group", "accrual_type")
        .agg(
            count("*").alias("row_count"),
            F.sum("quantity").alias("quantity"),
            total("amount", MONEY).alias("amount"),
        )
    )
