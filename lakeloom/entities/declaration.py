"""Entity and relationship definitions, mapped to Gold tables and to Silver tables at their native grain."""

from dataclasses import dataclass

from lakeloom.medallion.gold import CUSTOMER_360, SALES_SUMMARY, SUMMARY_KEY


@dataclass(frozen=True)
class Entity:
    """A business entity mapped to columns of ``table``.

    ``figures`` are its numeric measures, ``links`` are foreign keys used only by relationships, and
    ``label`` is its display column. An ``embedded`` entity is denormalized into its table,
    so its rows are the distinct combinations of its columns.
    """

    name: str
    table: str
    key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    figures: tuple[str, ...] = ()
    links: tuple[str, ...] = ()
    label: str | None = None
    embedded: bool = False

    @property
    def columns(self) -> list[str]:
        """All columns mapped to the entity."""
        return [*self.key, *self.attributes, *self.figures, *self.links]


@dataclass(frozen=True)
class Relationship:
    """Each ``source`` row should match exactly one ``target`` row on the join keys ``on``. Null keys never match."""

    name: str
    source: Entity
    target: Entity
    on: tuple[str, ...]

    @property
    def groups_its_own_table(self) -> bool:
        """Whether the target rows are just the source's distinct join keys, so no join is needed."""
        target = self.target
        return (
            target.embedded
            and target.table == self.source.table
            and set(target.columns) == set(self.on)
        )


@dataclass(frozen=True)
class EntitySchema:
    """A set of relationships and the entities they connect."""

    relationships: tuple[Relationship, ...]

    @property
    def entities(self) -> list[Entity]:
        """The distinct entities, in order of first appearance."""
        return list(
            dict.fromkeys(
                entity
                for rel in self.relationships
                for entity in (rel.source, rel.target)
            )
        )


_PROFILE_ATTRIBUTES = (
    "customer_name",
    "segment",
    "industry",
    "account_owner",
    "created_date",
    "sensitivity_tier",
)
_SUPPORT_METRICS = (
    "support_ticket_count",
    "average_satisfaction_score",
    "critical_ticket_count",
)

CUSTOMER = Entity(
    "Customer",
    CUSTOMER_360,
    key=("customer_id",),
    attributes=_PROFILE_ATTRIBUTES,
    figures=("lifetime_sales", "order_count", *_SUPPORT_METRICS),
    links=("region_id",),
    label="customer_name",
)
REGION = Entity(
    "Region",
    CUSTOMER_360,
    key=("region_id",),
    attributes=("geo", "sales_region", "country"),
    label="sales_region",
    embedded=True,
)
SUPPORT_TICKET = Entity(
    "SupportTicket", CUSTOMER_360, key=("customer_id",), figures=_SUPPORT_METRICS
)
SALES_FACT = Entity(
    "SalesFact",
    SALES_SUMMARY,
    key=SUMMARY_KEY,
    figures=("total_sales", "active_customers", "order_count"),
)
PRODUCT = Entity(
    "Product", SALES_SUMMARY, key=("category",), label="category", embedded=True
)

CUSTOMER_LOCATED_IN = Relationship(
    "customer_located_in", CUSTOMER, REGION, ("region_id",)
)
CUSTOMER_HAS_TICKETS = Relationship(
    "customer_has_tickets", CUSTOMER, SUPPORT_TICKET, ("customer_id",)
)
SALES_IN_REGION = Relationship(
    "sales_in_region", SALES_FACT, REGION, ("sales_region", "country")
)
SALES_OF_PRODUCT = Relationship("sales_of_product", SALES_FACT, PRODUCT, ("category",))

GOLD_ENTITIES = EntitySchema(
    (CUSTOMER_LOCATED_IN, CUSTOMER_HAS_TICKETS, SALES_IN_REGION, SALES_OF_PRODUCT)
)

NATIVE_CUSTOMER = Entity(
    "Customer",
    "customers",
    key=("customer_id",),
    attributes=(*_PROFILE_ATTRIBUTES, "region_id", "geo", "sales_region", "country"),
    label="customer_name",
)
NATIVE_PRODUCT = Entity(
    "Product",
    "products",
    key=("product_id",),
    attributes=("product_name", "category"),
    figures=("list_price",),
    label="product_name",
)
NATIVE_ORDER = Entity(
    "Order",
    "orders",
    key=("order_id",),
    attributes=("order_date", "channel", "source_system"),
    figures=("quantity", "discount_pct", "sales_amount"),
    links=("customer_id", "product_id"),
)
NATIVE_TICKET = Entity(
    "SupportTicket",
    "support_tickets",
    key=("ticket_id",),
    attributes=("customer_id", "opened_date", "closed_date", "priority", "category"),
    figures=("satisfaction_score",),
)

ORDER_PLACED_BY = Relationship(
    "order_placed_by", NATIVE_ORDER, NATIVE_CUSTOMER, ("customer_id",)
)
ORDER_OF_PRODUCT = Relationship(
    "order_of_product", NATIVE_ORDER, NATIVE_PRODUCT, ("product_id",)
)
TICKET_RAISED_BY = Relationship(
    "ticket_raised_by", NATIVE_TICKET, NATIVE_CUSTOMER, ("customer_id",)
)

SILVER_ENTITIES = EntitySchema((ORDER_PLACED_BY, ORDER_OF_PRODUCT, TICKET_RAISED_BY))
