"""Test the OZ ledger measures and the OZ report against hand-calculated examples."""

from datetime import date, datetime
from decimal import Decimal

from tallyworks.plans.marketplace import queries
from tallyworks.plans.marketplace.oz_ledger import LEDGER_MEASURES, ledger_totals
from tallyworks.plans.marketplace.settings import COMPARISON_PERIOD
from tests.support import collect_sorted, make_arrow_table, write_tables

DAY = date(2025, 5, 18)
SALE_MEASURES = dict.fromkeys(
    ("sales_spp", "sales_op", "revenue_spp", "revenue_op"), 10
)
RETURN_MEASURES = {
    "return_spp": 10,
    "return_op": 10,
    "revenue_spp": -10,
    "revenue_op": -10,
}
# (service group, accrual type, amount, expected non-zero measures) for an accrual with quantity 2.
ACCRUAL_CASES = [
    (
        "Продажи",
        "Выручка",
        10,
        {"sales_count": 2, "sales_with_return": 2, **SALE_MEASURES},
    ),
    (
        "Возвраты",
        "Возврат выручки",
        -10,
        {"return_count": 2, "sales_with_return": -2, **RETURN_MEASURES},
    ),
    ("Продажи", "Программы партнёров", 10, SALE_MEASURES),
    ("Возвраты", "Программы партнёров", -10, RETURN_MEASURES),
    (None, "Программы партнёров", 10, {"revenue_spp": 10, "revenue_op": 10}),
    (
        "Продажи",
        "Баллы за скидки",
        10,
        {"sales_op": 10, "revenue_op": 10, "discount": 10},
    ),
    (
        "Возвраты",
        "Баллы за скидки",
        -10,
        {"return_op": 10, "revenue_op": -10, "discount": -10},
    ),
    ("Вознаграждение Ozon", None, -10, {"commission": 10}),
    ("Услуги агентов", "Эквайринг", -10, {"commission": 10}),
    ("Услуги доставки", "Логистика", -10, {"orders": 2, "log_sales": 10}),
    ("Услуги доставки", "Обратная логистика", -10, {"orders": 2, "log_sales": 10}),
    ("Услуги агентов", "Последняя миля", -10, {"log_sales": 10}),
    ("Услуги агентов", "Последняя миля - отмена начисления", 10, {"log_sales": -10}),
    ("Услуги агентов", None, -10, {"other_services": 10}),
    ("Другие услуги", "Эквайринг", -10, {"other_services": 10, "commission": 10}),
    ("Компенсации и декомпенсации", "Потеря", 10, {"other_services": -10}),
    ("Прочие начисления", None, -10, {"other_services": 10}),
    ("Услуги FBO", "Кросс-докинг", -10, {"log_inbound": 10}),
    (
        "Услуги FBO",
        "Вывоз товара со склада силами Ozon: Доставка курьером",
        -10,
        {"log_to_seller": 10},
    ),
    (
        "Услуги FBO",
        "Доставка возвратов до склада продавца силами Ozon",
        -10,
        {"log_to_seller": 10},
    ),
    ("Услуги FBO", "Размещение", -10, {"storage": 10}),
    ("Продвижение и реклама", "Баллы за отзывы", -10, {"reviews": 10}),
    (
        "Продвижение и реклама",
        "Приобретение отзывов на платформе",
        -10,
        {"reviews": 10},
    ),
    ("Продвижение и реклама", "Баннер", -10, {"promotion": 10}),
    *(
        ("Продвижение и реклама", accrual_type, -10, {})
        for accrual_type in ("Трафареты", "Продвижение в поиске", "Вывод в топ")
    ),
    ("Продажи", "выручка", 10, {}),
]


def make_accrual(
    article: str | None,
    sku: int | None,
    org: str | None,
    service_group: str,
    accrual_type: str,
    amount: int,
) -> dict:
    dimensions = {
        "article": article,
        "sku": sku,
        "org": org,
        "service_group": service_group,
        "accrual_type": accrual_type,
    }
    return {**dimensions, "accrual_date": DAY, "quantity": 2, "amount": Decimal(amount)}


def get_nonzero_measures(row, measures) -> dict:
    return {name: row[name] for name in measures if row[name]}


def test_each_accrual_type_maps_to_expected_measures(spark):
    rows = [
        make_accrual("a", sku, "o", *case[:3]) for sku, case in enumerate(ACCRUAL_CASES)
    ]
    totals_df = ledger_totals(
        spark.createDataFrame(make_arrow_table("oz_ledger", rows)), COMPARISON_PERIOD
    )
    assert [
        get_nonzero_measures(row, LEDGER_MEASURES)
        for row in totals_df.orderBy("sku").collect()
    ] == [case[3] for case in ACCRUAL_CASES]
    assert (
        len({name for case in ACCRUAL_CASES for name in case[3]})
        == len(LEDGER_MEASURES)
        == 19
    )


def test_report_rolls_up_sizes_and_allocates_shared_charges_by_revenue_or_stock(
    spark, tmp_path
):
    coat_org = "Организация 3"
    hat_org = "Организация 1"
    ledger_rows = [
        make_accrual("coat-red-42", 1, coat_org, "Продажи", "Выручка", 100),
        make_accrual("coat-red-44", 2, coat_org, "Продажи", "Выручка", 150),
        make_accrual("coat-red-44", 2, coat_org, "Продажи", "Баллы за скидки", 50),
        make_accrual("coat-red-44", 2, coat_org, "Услуги FBO", "Кросс-докинг", -80),
        make_accrual("hat-blue-1", 3, hat_org, "Продажи", "Выручка", 100),
        make_accrual("hat-blue-1", 3, hat_org, "Вознаграждение Ozon", "За продажу", -9),
        make_accrual(None, None, coat_org, "Услуги FBO", "Размещение", -16),
        make_accrual(
            "нет-0", None, hat_org, "Продвижение и реклама", "Баллы за отзывы", -40
        ),
    ]
    snapshots = [
        ("coat-red-42", 17, 6),
        ("coat-red-42", 18, 2),
        ("coat-red-44", 17, 1),
        ("hat-blue-1", 18, 15),
    ]
    stock_defaults = {"promised_amount": 0, "reserved_amount": 1}
    stock_rows = [
        {
            "article": article,
            "created_at": datetime(2025, 5, day, 9),
            "free_to_sell_amount": units - 1,
            **stock_defaults,
        }
        for article, day, units in snapshots
    ]
    ad_rows = [
        {
            "sheet": "oz_ads",
            "date_text": "18.05.2025",
            "oz_sku": 2,
            "amount": Decimal(7),
        }
    ]
    data_dir = write_tables(
        tmp_path,
        oz_ledger=ledger_rows,
        oz_stock=stock_rows,
        sheet_rows=ad_rows,
        api_pages=[],
    )

    report_df = queries.oz_article_report(spark, data_dir, COMPARISON_PERIOD)
    columns = (
        "article",
        "revenue_op",
        "closing_stock",
        "avg_stock",
        "reviews",
        "log_inbound",
        "storage",
        "internal_ads",
    )
    assert collect_sorted(report_df, *columns) == [
        (None, 0, 0, 0, 0, 0, 0, 0),
        ("coat-red", 300, 2, 5, 30, 20, 16, 7),
        ("hat-blue", 100, 15, 15, 10, 60, 0, 0),
    ]
    pnl_df = (
        queries.oz_period_pnl(spark, data_dir)
        .dropna()
        .selectExpr("article", "round(tax, 9)", "expenses", "ads")
    )
    assert collect_sorted(pnl_df) == [
        ("coat-red", 22.5, 36, 37),
        ("hat-blue", 7, 69, 10),
    ]
