"""Declared schemas of the input tables and their CSV header mappings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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

from channelscope.config import AGE_GROUPS, DEFAULT_RULES, INCOME_BRACKETS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIME = TimestampNTZType()


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Numeric features of the channel classifier, in training table column order.
FEATURES = (
    *DEFAULT_RULES.columns("sales"),
    *DEFAULT_RULES.columns("units"),
    *DEFAULT_RULES.columns("frequency"),
    *INCOME_BRACKETS,
    *AGE_GROUPS,
    "unique_customers",
    "high_price_share",
    "median_income",
    "avg_temp_c",
    "rainfall_mm",
)

TREE_NODE = record(
    feature=TEXT,
    threshold=DOUBLE,
    if_below=INT,
    if_not_below=INT,
    if_missing=INT,
    node_value=DOUBLE,
)
TREES = ArrayType(record(round_no=INT, class_label=TEXT, nodes=ArrayType(TREE_NODE)))

TABLE_SCHEMAS = {
    "retail_sales": record(
        sale_date=TEXT,
        city_id=LONG,
        sku_id=LONG,
        channel=TEXT,
        sales_amount=MONEY,
        units_sold=LONG,
        received_at=TIME,
    ),
    "cities": record(
        city_id=LONG,
        city_name=TEXT,
        city_tier=TEXT,
        population_density=DOUBLE,
        per_capita_income=TEXT,
    ),
    "consumer_behavior": record(
        customer_id=LONG,
        city_id=LONG,
        preferred_channel=TEXT,
        purchase_frequency=LONG,
        price_sensitivity=TEXT,
        income_level=DOUBLE,
        age_group=TEXT,
        preferred_flavor=TEXT,
        received_at=TIME,
    ),
    "competitor_signals": record(
        week_start=DATE,
        channel=TEXT,
        brand=TEXT,
        mentions_count=LONG,
        share_of_voice=DOUBLE,
        sentiment_score=DOUBLE,
        feed_id=LONG,
        received_at=TIME,
    ),
    "market_factors": record(
        week_start=DATE,
        city_id=LONG,
        avg_temp_c=DOUBLE,
        rainfall_mm=DOUBLE,
        festival=TEXT,
        bulletin=TEXT,
        received_at=TIME,
    ),
    "products": record(
        sku_id=LONG, product_name=TEXT, flavor=TEXT, pack_size_ml=LONG, list_price=MONEY
    ),
    "landing_files": record(
        file_id=LONG,
        file_path=TEXT,
        dataset=TEXT,
        received_at=TIME,
        file_bytes=BinaryType(),
    ),
    "feature_rows": record(
        row_id=LONG,
        week_start=DATE,
        city_id=LONG,
        city_tier=TEXT,
        **dict.fromkeys(FEATURES, DOUBLE),
        optimal_channel=TEXT,
    ),
    "experiments": record(
        experiment_id=LONG, experiment_name=TEXT, created_at=TIME, last_updated_at=TIME
    ),
    "training_runs": record(
        run_id=LONG,
        experiment_id=LONG,
        run_status=TEXT,
        started_at=TIME,
        ended_at=TIME,
        artifact_uri=TEXT,
        params=ArrayType(record(param_name=TEXT, param_value=TEXT)),
        metrics=ArrayType(record(metric_name=TEXT, metric_value=DOUBLE)),
    ),
    "model_versions": record(
        version_id=LONG,
        model_name=TEXT,
        version_no=LONG,
        created_at=TIME,
        run_id=LONG,
        source_uri=TEXT,
        signature=ArrayType(TEXT),
        trees=TREES,
    ),
    "prediction_log": record(
        case_id=LONG,
        version_id=LONG,
        city_id=LONG,
        scored_at=TIME,
        predicted_label=TEXT,
        actual_label=TEXT,
    ),
    "deployments": record(
        deployment_id=LONG, model_name=TEXT, version_no=LONG, deployed_at=TIME
    ),
    "export_blocks": record(
        block_id=LONG, file_path=TEXT, block_no=LONG, block_bytes=BinaryType()
    ),
}


@dataclass(frozen=True)
class CsvLayout:
    """Layout of a CSV dataset: its target table, column-to-header mapping and optional columns."""

    table: str
    headers: dict[str, str]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType([TABLE_SCHEMAS[self.table][name] for name in self.headers])


# Input files for model scoring; their headers are the feature names.
SCORING_DATASET = "scoring"

# Header names exactly as they appear in the source files.
CSV_DATASETS = {
    "retail": CsvLayout(
        "retail_sales",
        {
            "sale_date": "Date",
            "city_id": "City_ID",
            "sku_id": "SKU_ID",
            "channel": "Channel",
            "sales_amount": "Sales",
            "units_sold": "Units_Sold",
        },
        optional=("sku_id",),
    ),
    "city": CsvLayout(
        "cities",
        {
            "city_id": "City_ID",
            "city_name": "City_Name",
            "city_tier": "City_tier",
            "population_density": "Population_Density(persons/km²)",
            "per_capita_income": "Per_Capita_Income (INR)",
        },
    ),
    "consumer": CsvLayout(
        "consumer_behavior",
        {
            "customer_id": "Customer_ID",
            "city_id": "City_ID",
            "preferred_channel": "Preferred_Channel",
            "purchase_frequency": "Purchase_Frequency",
            "price_sensitivity": "Price_Sensitivity",
            "income_level": "Income_Level",
            "age_group": "Age_Group",
            "preferred_flavor": "Preferred_Flavor",
        },
    ),
    "competitive": CsvLayout(
        "competitor_signals",
        {
            "week_start": "Date",
            "channel": "Channel",
            "brand": "Brand",
            "mentions_count": "Mentions_Count",
            "share_of_voice": "Share_of_Voice",
            "sentiment_score": "Sentiment_Score",
        },
    ),
    "external": CsvLayout(
        "market_factors",
        {
            "week_start": "Week_Start_Date",
            "city_id": "City_ID",
            "avg_temp_c": "Avg_Temp_C",
            "rainfall_mm": "Rainfall_MM",
            "festival": "Festival",
            "bulletin": "Bulletin",
        },
        optional=("avg_temp_c", "rainfall_mm", "festival", "bulletin"),
    ),
    "products": CsvLayout(
        "products",
        {
            "sku_id": "SKU_ID",
            "product_name": "Product_Name",
            "flavor": "Flavor",
            "pack_size_ml": "Pack_Size_ML",
            "list_price": "List_Price",
        },
    ),
}
