"""Schemas of all input tables, as declared by the source systems."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeloom.errors import MissingInputError


@dataclass(frozen=True)
class TableSchema:
    """Ordered column names and types. ``optional`` lists the columns that are nullable in the source."""

    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def key(self) -> str:
        """The key column, always the first. It is unique in the source, but ingested data may contain duplicates."""
        return self.columns[0]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


REGIONS = TableSchema(
    {
        "region_id": "string",
        "geo": "string",
        "sales_region": "string",
        "country": "string",
    }
)
PRODUCTS = TableSchema(
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "list_price": "decimal(12,2)",
    }
)
CUSTOMERS = TableSchema(
    {
        "customer_id": "string",
        "customer_name": "string",
        "segment": "string",
        "industry": "string",
        "region_id": "string",
        "country": "string",
        "account_owner": "string",
        "created_date": "string",
        "sensitivity_tier": "string",
    }
)
ORDERS = TableSchema(
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "order_date": "string",
        "quantity": "int",
        "discount_pct": "decimal(5,2)",
        "sales_amount": "decimal(14,2)",
        "channel": "string",
        "source_system": "string",
    }
)
SUPPORT_TICKETS = TableSchema(
    {
        "ticket_id": "string",
        "customer_id": "string",
        "opened_date": "string",
        "closed_date": "string",
        "priority": "string",
        "category": "string",
        "satisfaction_score": "int",
    },
    optional=("closed_date", "satisfaction_score"),
)

BRONZE = {
    "regions": REGIONS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "orders": ORDERS,
    "support_tickets": SUPPORT_TICKETS,
}

# Tables sourced from a database, where they have a primary key. Regions come from a file.
DATABASE_TABLES = ("products", "customers", "orders", "support_tickets")

# Metadata columns that change feeds and increment tables prepend to the full source row.
_CHANGE_METADATA_TYPES = {
    "change_seq": "bigint",
    "operation": "string",
    "committed_at": "timestamp",
    "landed_at": "timestamp",
}
_INCREMENT_METADATA_TYPES = {
    "row_version": "bigint",
    "run_no": "int",
    "modified_at": "timestamp",
}

INPUTS = {
    **BRONZE,
    "customer_changes": TableSchema({**_CHANGE_METADATA_TYPES, **CUSTOMERS.types}),
    "product_changes": TableSchema({**_CHANGE_METADATA_TYPES, **PRODUCTS.types}),
    "order_increments": TableSchema({**_INCREMENT_METADATA_TYPES, **ORDERS.types}),
    "ticket_increments": TableSchema(
        {**_INCREMENT_METADATA_TYPES, **SUPPORT_TICKETS.types}
    ),
    "account_owner_map": TableSchema(
        {"account_owner": "string", "user_principal_name": "string"}
    ),
    "role_members": TableSchema(
        {"user_principal_name": "string", "role_name": "string"}
    ),
    "user_questions": TableSchema(
        {"question_id": "bigint", "user_principal_name": "string", "question": "string"}
    ),
    "catalog_lineage": TableSchema(
        {
            "item_id": "bigint",
            "item_name": "string",
            "item_type": "string",
            "sensitivity_label": "string",
            "upstream_id": "bigint",
        }
    ),
}


def select_declared_columns(table: str, df: DataFrame) -> DataFrame:
    """Select an input's declared columns in schema order. Raise ``MissingInputError`` if any are missing."""
    declared_columns = INPUTS[table].columns
    if missing := [column for column in declared_columns if column not in df.columns]:
        raise MissingInputError(
            f"The input {table} lacks {', '.join(missing)}. Ingest it with all its columns."
        )
    return df if df.columns == declared_columns else df.select(declared_columns)
