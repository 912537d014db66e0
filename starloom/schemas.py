"""Warehouse table schemas. Every column is nullable and no schema is inferred."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]
Tables = Mapping[str, DataFrame]

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# Incremental rows received after each CRM table was extracted, and unparsed CSV records.
DELIVERIES = {
    CUSTOMERS: "crm_cust_delta",
    PRODUCTS: "crm_prd_delta",
    SALES: "crm_sales_delta",
}
EXTRACTS = "extract_lines"
ERASURE_REQUESTS = "erasure_requests"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

LOADED_AT = "dwh_created_at"
RECEIVED_AT = "received_at"

# Maximum length of a source text field, in code points.
MAX_TEXT_LENGTH = 50

# Schemas of the six source extracts, with columns in file order.
BRONZE = {
    CUSTOMERS: {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
    PRODUCTS: {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
    SALES: {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    DEMOGRAPHICS: {"cid": "string", "bdate": "date", "gen": "string"},
    LOCATIONS: {"cid": "string", "cntry": "string"},
    CATEGORIES: {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
}

SALES_KEY = ["sls_ord_num", "sls_prd_key"]
SALES_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
SALES_MEASURES = ["sls_sales", "sls_quantity", "sls_price"]
CATEGORY_TEXTS = ["cat", "subcat", "maintenance"]

# Cleaning splits the product key, parses the integer sales dates and widens repaired measures.
CLEANED = BRONZE | {
    PRODUCTS: {"prd_id": "bigint", "cat_id": "string"} | BRONZE[PRODUCTS],
    SALES: BRONZE[SALES]
    | dict.fromkeys(SALES_DATES, "date")
    | {"sls_sales": "bigint", "sls_price": "bigint"},
}

SILVER = {
    table: columns | {LOADED_AT: "timestamp_ntz"} for table, columns in CLEANED.items()
}

GOLD = {
    DIM_CUSTOMERS: {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "customer_number": "string",
        "first_name": "string",
        "last_name": "string",
        "country": "string",
        "marital_status": "string",
        "gender": "string",
        "birthdate": "date",
        "creation_date": "date",
    },
    DIM_PRODUCTS: {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_number": "string",
        "product_name": "string",
        "category_id": "string",
        "category": "string",
        "subcategory": "string",
        "maintenance": "string",
        "cost": "int",
        "product_line": "string",
        "start_date": "date",
    },
    FACT_SALES: {
        "order_number": "string",
        "product_key": "bigint",
        "customer_key": "bigint",
        "order_date": "date",
        "ship_date": "date",
        "due_date": "date",
        "sales_amount": "bigint",
        "quantity": "int",
        "price": "bigint",
    },
}

# Upstream silver tables for each gold table.
GOLD_SOURCES = {
    DIM_CUSTOMERS: [CUSTOMERS, DEMOGRAPHICS, LOCATIONS],
    DIM_PRODUCTS: [PRODUCTS, CATEGORIES],
    FACT_SALES: list(SILVER),
}

# Source lineage columns, which precede the data columns in stored bronze tables.
LINEAGE = {"file_name": "string", "line_no": "bigint"}

INPUTS = {
    **BRONZE,
    **{
        name: BRONZE[table] | {RECEIVED_AT: "timestamp_ntz"}
        for table, name in DELIVERIES.items()
    },
    EXTRACTS: LINEAGE | {"target_table": "string", "line_text": "string"},
    ERASURE_REQUESTS: {"cst_id": "bigint", RECEIVED_AT: "timestamp_ntz"},
}


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select the schema's columns by name, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{n}` AS {dtype}) AS `{n}`" for n, dtype in schema.items())
    )
