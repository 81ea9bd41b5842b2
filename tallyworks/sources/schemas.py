"""Explicit schemas for the input tables. No job uses schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(18, 4)
DAY = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING = StringType()

# One column per rule evaluated on every loan application.
RULES = tuple(f"rule_{number}" for number in range(1, 171))


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "wb_stock": columns(
        sku=LONG,
        created_at=TIMESTAMP_NTZ,
        barcode=STRING,
        warehouse_name=STRING,
        subject=STRING,
        organization_id=LONG,
        quantity=LONG,
        quantity_full=LONG,
        in_way_from_client=LONG,
        in_way_to_client=LONG,
    ),
    "wb_finance": columns(
        sku=LONG,
        org=STRING,
        date_sales=DAY,
        sales_spp=AMOUNT,
        return_spp=AMOUNT,
        sales_op=AMOUNT,
        return_op=AMOUNT,
        logistics_full=AMOUNT,
        log_to_wb=AMOUNT,
        log_to_seller=AMOUNT,
        penalty=AMOUNT,
        wb_compensations=AMOUNT,
        commission=AMOUNT,
        sales_count=LONG,
        return_count=LONG,
        log_to_wb_count=LONG,
        log_to_seller_count=LONG,
        log_to_client_sales=LONG,
        log_to_client_cancel=LONG,
        log_from_client_return=LONG,
        log_from_client_cancel=LONG,
    ),
    "wb_ad_stats": columns(
        external_id=LONG,
        stat_date=DAY,
        sku=LONG,
        stat_sum=AMOUNT,
        click_count=LONG,
        view_count=LONG,
    ),
    "wb_ad_ids": columns(external_id=LONG, organization_id=LONG),
    "wb_weekly": columns(
        org=STRING,
        start_date=DAY,
        end_date=DAY,
        transit=AMOUNT,
        acceptance=AMOUNT,
        storage=AMOUNT,
        ads=AMOUNT,
        promotion=AMOUNT,
        media=AMOUNT,
    ),
    "wb_cost_sheet": columns(
        sku=LONG, purchase_price=AMOUNT, package_full=AMOUNT, rrp=AMOUNT, mrp=AMOUNT
    ),
    "oz_ledger": columns(
        article=STRING,
        sku=LONG,
        org=STRING,
        accrual_date=DAY,
        service_group=STRING,
        accrual_type=STRING,
        quantity=LONG,
        amount=AMOUNT,
    ),
    "oz_stock": columns(
        article=STRING,
        created_at=TIMESTAMP_NTZ,
        organization_id=LONG,
        promised_amount=LONG,
        free_to_sell_amount=LONG,
        reserved_amount=LONG,
    ),
    "sheet_rows": columns(
        sheet=STRING,
        date_text=STRING,
        org=STRING,
        wb_sku=LONG,
        oz_sku=LONG,
        amount=AMOUNT,
        manager=STRING,
        article=STRING,
        labelling_fee=AMOUNT,
        note=STRING,
    ),
    "api_pages": columns(
        fetch_id=LONG,
        kind=STRING,
        org=STRING,
        fetched_at=TIMESTAMP_NTZ,
        product_id=LONG,
        body=STRING,
    ),
    "daily_sales": columns(
        sku=STRING,
        sale_date=DAY,
        subject=STRING,
        subcategory=STRING,
        marketplace=STRING,
        spp=DOUBLE,
        paid_reception_sum=DOUBLE,
        order_count=LONG,
        sales_count=LONG,
        return_count=LONG,
        price=DOUBLE,
        storage_sum=DOUBLE,
        logistics_sum=DOUBLE,
        penalties_sum=DOUBLE,
        ad_cost_sum=DOUBLE,
        stock=LONG,
    ),
    "applications": columns(
        application_id=LONG,
        application_date=DAY,
        **dict.fromkeys(RULES, INT),
        score=INT,
    ),
    "outcomes": columns(
        loan_id=LONG,
        decided_at=TIMESTAMP_NTZ,
        loan_serial=INT,
        issued_at=TIMESTAMP_NTZ,
        user_id=STRING,
        main_debt=DOUBLE,
        loan_status=STRING,
        vendor_score=DOUBLE,
        vendor_score_issued=DOUBLE,
        fpd_30=INT,
        surplus_60=DOUBLE,
        ltv_60=DOUBLE,
        dpd_20_75=INT,
    ),
}

# The date or timestamp column of each table that is appended to daily.
DATE_COLUMN_BY_TABLE = {
    "wb_finance": "date_sales",
    "wb_stock": "created_at",
    "wb_ad_stats": "stat_date",
    "oz_ledger": "accrual_date",
    "oz_stock": "created_at",
}
