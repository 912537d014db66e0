"""Gold layer: the customer and product dimensions and the sales fact that references them."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starloom.concurrency import run_concurrently
from starloom.functions.aggregates import joined_row_count
from starloom.functions.cleansing import coalesce_sources
from starloom.functions.ordering import ascending
from starloom.functions.predicates import any_missing
from starloom.operators.joins import enrich, lookup
from starloom.operators.numbering import number_rows
from starloom.operators.stacking import union_by_name
from starloom.operators.versions import filter_current_versions
from starloom.plans.layers.silver import read_stored_silver
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Tables,
)
from starloom.sources.release import Draft, Release
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import (
    Warehouse,
    find_changed_silver_tables,
    record_silver_revisions,
    clear_silver_revisions,
)

# Mappings from silver column names to business names.
CUSTOMER_COLUMN_MAPPING = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "bdate": "birthdate",
    "cst_create_date": "creation_date",
}
PRODUCT_COLUMN_MAPPING = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_COLUMN_MAPPING = {
    "sls_ord_num": "order_number",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "ship_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

STAR_COLUMNS = tuple(GOLD[FACT_SALES] | GOLD[DIM_PRODUCTS] | GOLD[DIM_CUSTOMERS])

# Added by ``build_weighted_sales``: fact rows per row, and whether both dimensions matched.
ROW_WEIGHT = "copies"
IS_LINKED = "is_linked"

# Default dimension attributes for sales breakdowns.
OVERVIEW_ATTRIBUTES = ("product_number", "category", "customer_id", "country", "gender")

# Surrogate keys are ordered by the leading columns; the rest are tiebreakers for determinism.
_CUSTOMER_ORDER = ["customer_id", "country", "gender", "birthdate"]
_PRODUCT_ORDER = [
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
]


def join_customer_sources(silver: Tables) -> DataFrame:
    """Join CRM customers to all matching ERP rows on customer number and resolve the gender."""
    erp_tables = [_rename_erp_key(silver[table]) for table in (DEMOGRAPHICS, LOCATIONS)]
    return _with_gender(
        enrich(silver[CUSTOMERS], *((table, "cst_key") for table in erp_tables))
    )


def join_product_sources(silver: Tables) -> DataFrame:
    """Join current product versions to all matching category rows on category id."""
    categories = silver[CATEGORIES].withColumnRenamed("id", "cat_id")
    return enrich(
        filter_current_versions(silver[PRODUCTS], "prd_end_dt"), (categories, "cat_id")
    )


def customer_attributes(silver: Tables) -> DataFrame:
    """Return the customer dimension rows without surrogate keys."""
    return _select_customer_columns(join_customer_sources(silver))


def product_attributes(silver: Tables) -> DataFrame:
    """Return the product dimension rows (current versions only) without surrogate keys."""
    renamed = join_product_sources(silver).withColumnsRenamed(PRODUCT_COLUMN_MAPPING)
    return renamed.select(
        *(name for name in GOLD[DIM_PRODUCTS] if name != "product_key")
    )


def get_customer_attribute_values(silver: Tables) -> DataFrame:
    """Return rows like ``customer_attributes`` with each ERP value of a customer at least once.

    Demographics are joined only to a customer's first country and the other countries are
    unioned in, which avoids a per-customer cross product of demographics and countries.
    """
    demographics, locations = (
        _rename_erp_key(silver[t]).distinct() for t in (DEMOGRAPHICS, LOCATIONS)
    )
    first_countries = materialize(
        locations.groupBy("cst_key").agg(F.min("cntry").alias("cntry"))
    )
    first_country_rows = lookup(
        lookup(silver[CUSTOMERS], first_countries, ["cst_key"]),
        demographics,
        ["cst_key"],
    )
    other_country_rows = lookup(
        silver[CUSTOMERS], locations.subtract(first_countries), ["cst_key"], "inner"
    )
    return _select_customer_columns(
        _with_gender(union_by_name([first_country_rows, other_country_rows]))
    )


def customer_counts(silver: Tables, attributes: Collection[str]) -> DataFrame:
    """Return customer ids with ``attributes`` and their dimension row count as ``ROW_WEIGHT``."""
    column_mapping = CUSTOMER_COLUMN_MAPPING | {"gen": "gender"}
    erp_counts = {
        table: _count_by_attributes(
            _rename_erp_key(silver[table]), "cst_key", column_mapping, attributes, table
        )
        for table in (DEMOGRAPHICS, LOCATIONS)
    }
    joined = enrich(
        silver[CUSTOMERS], *((counts, "cst_key") for counts in erp_counts.values())
    )
    joined = _with_gender(joined) if "gender" in attributes else joined
    return joined.withColumn(
        ROW_WEIGHT, joined_row_count(*erp_counts)
    ).withColumnsRenamed(CUSTOMER_COLUMN_MAPPING)


def product_counts(silver: Tables, attributes: Collection[str]) -> DataFrame:
    """Return product numbers with ``attributes`` and their dimension row count as ``ROW_WEIGHT``."""
    requested_cols = ["product_number", *attributes]
    sources = {
        PRODUCTS: filter_current_versions(silver[PRODUCTS], "prd_end_dt"),
        CATEGORIES: silver[CATEGORIES].withColumnRenamed("id", "cat_id"),
    }
    products, categories = (
        _count_by_attributes(
            df, "cat_id", PRODUCT_COLUMN_MAPPING, requested_cols, table
        )
        for table, df in sources.items()
    )
    joined = lookup(products, categories, ["cat_id"]).withColumnsRenamed(
        PRODUCT_COLUMN_MAPPING
    )
    group_cols = [name for name in joined.columns if name in requested_cols]
    return joined.groupBy(*group_cols).agg(
        F.sum(joined_row_count(*sources)).alias(ROW_WEIGHT)
    )


def _count_by_attributes(
    df: DataFrame,
    key: str,
    column_mapping: Mapping[str, str],
    attributes: Collection[str],
    count_col: str,
) -> DataFrame:
    """Count rows grouped by ``key`` and the columns whose business names are in ``attributes``."""
    group_cols = [
        name
        for name in df.columns
        if name == key or column_mapping.get(name, name) in attributes
    ]
    return df.groupBy(*group_cols).agg(count("*").alias(count_col))


def _rename_erp_key(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("cid", "cst_key")


def _with_gender(customers: DataFrame) -> DataFrame:
    return customers.withColumn("gender", coalesce_sources(col("cst_gndr"), col("gen")))


def _select_customer_columns(df: DataFrame) -> DataFrame:
    renamed = df.withColumnsRenamed(CUSTOMER_COLUMN_MAPPING)
    return renamed.select(
        *(name for name in GOLD[DIM_CUSTOMERS] if name != "customer_key")
    )


@dataclass(frozen=True)
class Dimension:
    """Definition of how a dimension is built from silver and joined to sales lines.

    The ``identity`` columns identify the same entity across refreshes.
    """

    table: str
    attributes: Callable[[Tables], DataFrame]
    counts: Callable[[Tables, Collection[str]], DataFrame]
    order: Sequence[str]
    identity: Sequence[str]
    surrogate_key: str
    business_key: str
    sales_key: str

    def numbered(
        self, silver: Tables, columns: Collection[str] = STAR_COLUMNS
    ) -> DataFrame:
        """Build the dimension with its surrogate key, business key and attributes in ``columns``."""
        df = self.attributes(silver)
        selected_cols = [
            name for name in df.columns if name in columns or name == self.business_key
        ]
        # Trailing sort columns could only swap keys between rows that are equal after projection.
        last_index = max(
            index for index, name in enumerate(self.order) if name in selected_cols
        )
        sort_cols = self.order[: last_index + 1]
        projected = df.select(*dict.fromkeys([*selected_cols, *sort_cols]))
        keyed = number_rows(projected, ascending(*sort_cols), self.surrogate_key)
        return keyed.select(self.surrogate_key, *selected_cols)

    def narrowed(self, df: DataFrame, attributes: Collection[str]) -> DataFrame:
        """Select the surrogate key and any of ``attributes`` present in ``df``."""
        return df.select(
            *(n for n in df.columns if n in attributes or n == self.surrogate_key)
        )

    def as_lookup(
        self, df: DataFrame, columns: Collection[str]
    ) -> tuple[DataFrame, str]:
        """Return a lookup table of ``columns`` keyed by the sales join key, and that key's name."""
        selected_cols = [name for name in df.columns if name in columns]
        return (
            df.select(col(self.business_key).alias(self.sales_key), *selected_cols),
            self.sales_key,
        )


PRODUCT = Dimension(
    DIM_PRODUCTS,
    product_attributes,
    product_counts,
    _PRODUCT_ORDER,
    identity=("category_id", "product_number"),
    surrogate_key="product_key",
    business_key="product_number",
    sales_key="sls_prd_key",
)
CUSTOMER = Dimension(
    DIM_CUSTOMERS,
    customer_attributes,
    customer_counts,
    _CUSTOMER_ORDER,
    identity=("customer_id",),
    surrogate_key="customer_key",
    business_key="customer_id",
    sales_key="sls_cust_id",
)
DIMENSIONS = (PRODUCT, CUSTOMER)


def build_customer_dimension(
    silver: Tables, columns: Collection[str] = STAR_COLUMNS
) -> DataFrame:
    """Build the customer dimension with consecutive surrogate keys ordered by id."""
    return CUSTOMER.numbered(silver, columns)


def build_product_dimension(
    silver: Tables, columns: Collection[str] = STAR_COLUMNS
) -> DataFrame:
    """Return current products with consecutive surrogate keys ordered by start date and number."""
    return PRODUCT.numbered(silver, columns)


def build_dimensions(
    silver: Tables, columns: Collection[str] = STAR_COLUMNS
) -> list[DataFrame]:
    """Build the product and customer dimensions concurrently."""
    tasks = [partial(dimension.numbered, silver, columns) for dimension in DIMENSIONS]
    return run_concurrently(silver[CATEGORIES].sparkSession, tasks)


def lookup_surrogate_keys(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add surrogate keys to cleaned sales lines and rename columns to their business names.

    Unmatched lines are kept with a null key. Other columns of ``sales`` are preserved.
    """
    keys = [dimension.surrogate_key for dimension in DIMENSIONS]
    joined = enrich(
        sales, PRODUCT.as_lookup(products, keys), CUSTOMER.as_lookup(customers, keys)
    )
    return joined.withColumnsRenamed(SALES_COLUMN_MAPPING)


def star_join(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Join a published fact table to its dimensions on their surrogate keys."""
    return enrich(
        fact, (products, PRODUCT.surrogate_key), (customers, CUSTOMER.surrogate_key)
    )


def build_wide_sales(
    silver: Tables, columns: Sequence[str] = STAR_COLUMNS
) -> DataFrame:
    """Build denormalized sales with the given columns directly from silver.

    A surrogate key identifies exactly one dimension row, so joining on business keys gives the
    same rows as ``star_join`` with half as many joins.
    """
    products, customers = build_dimensions(silver, columns)
    lookups = PRODUCT.as_lookup(products, columns), CUSTOMER.as_lookup(
        customers, columns
    )
    return (
        enrich(silver[SALES], *lookups)
        .withColumnsRenamed(SALES_COLUMN_MAPPING)
        .select(*columns)
    )


def build_weighted_sales(
    sales: DataFrame, silver: Tables, attributes: Collection[str]
) -> DataFrame:
    """Add dimension attributes to sales lines, with each row representing ``ROW_WEIGHT`` fact rows.

    Reports do not need surrogate keys, so source rows are pre-aggregated by the requested
    attributes and their counts are multiplied, which avoids join fan-out from duplicates.
    """

    def build_count_lookup(dimension: Dimension) -> tuple[DataFrame, str]:
        counts = dimension.counts(silver, attributes)
        lookup_df, join_key = dimension.as_lookup(counts, [*attributes, ROW_WEIGHT])
        return (
            materialize(lookup_df.withColumnRenamed(ROW_WEIGHT, dimension.table)),
            join_key,
        )

    lookups = run_concurrently(
        sales.sparkSession, [partial(build_count_lookup, d) for d in DIMENSIONS]
    )
    count_cols = [dimension.table for dimension in DIMENSIONS]
    weighted = enrich(sales, *lookups).withColumns(
        {
            ROW_WEIGHT: joined_row_count(*count_cols),
            IS_LINKED: ~any_missing(*count_cols),
        }
    )
    return weighted.drop(*count_cols).withColumnsRenamed(SALES_COLUMN_MAPPING)


def store_dimensions(draft: Draft, silver: Tables) -> list[DataFrame]:
    """Write both dimensions with regenerated keys and return the stored products and customers."""
    clear_silver_revisions(draft)

    def write_dimension(dimension: Dimension) -> DataFrame:
        draft.replace(dimension.table, dimension.numbered(silver))
        return draft.read(dimension.table)

    return run_concurrently(
        draft.spark, [partial(write_dimension, dimension) for dimension in DIMENSIONS]
    )


def publish_gold(warehouse: Warehouse, force: bool = False) -> Release:
    """Build the star schema from the current silver release and register its three catalog views.

    Surrogate keys are regenerated, so all three tables are built from one release and published
    atomically. If gold is up to date, only the views are re-registered, unless ``force`` is set.
    """
    silver_release = warehouse.silver.current()
    with warehouse.gold.change() as draft:
        if force or find_changed_silver_tables(draft, silver_release):
            silver = read_stored_silver(silver_release)
            draft.create(FACT_SALES, GOLD[FACT_SALES])
            draft.append(
                FACT_SALES,
                lookup_surrogate_keys(silver[SALES], *store_dimensions(draft, silver)),
            )
            record_silver_revisions(draft, silver_release)
    warehouse.register("gold")
    return draft


def read_published_sales(
    warehouse: Warehouse, attributes: Collection[str] = OVERVIEW_ATTRIBUTES
) -> DataFrame:
    """Read all published fact rows with the given dimension attributes through the gold views."""

    def read_dimension(dimension: Dimension) -> DataFrame:
        return dimension.narrowed(warehouse.view("gold", dimension.table), attributes)

    fact = warehouse.view("gold", FACT_SALES).select(*GOLD[FACT_SALES])
    return star_join(fact, read_dimension(PRODUCT), read_dimension(CUSTOMER))
