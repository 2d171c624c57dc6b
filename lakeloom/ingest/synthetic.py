"""Generate synthetic business data at any scale, for dry runs and load tests without a source system."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    format_string,
    get,
    lit,
    pmod,
    xxhash64,
)

from lakeloom.errors import MissingInputError
from lakeloom.functions.money import net_amount
from lakeloom.sources.schemas import BRONZE

# Synthetic reference data: complete region and product rows, and the values sampled for other columns.
REGIONS = (
    ("R-1", "Americas", "Pacific", "United States"),
    ("R-2", "Americas", "Atlantic", "United States"),
    ("R-3", "Americas", "Andes", "Chile"),
    ("R-4", "Europe", "Nordics", "Norway"),
    ("R-5", "Asia", "Far East", "Japan"),
)
PRODUCTS = (
    ("P-1", "Rack Server", "Compute", "6400.00"),
    ("P-2", "Archive Array", "Storage", "9150.00"),
    ("P-3", "Edge Switch", "Networking", "2275.50"),
    ("P-4", "Uptime Monitor", "Monitoring", "799.99"),
    ("P-5", "Design Workshop", "Consulting", "12000.00"),
    ("P-6", "Admin Course", "Training", "1450.00"),
)
SEGMENTS = ("Key Account", "Mid Market", "Small Business", "Civic")
INDUSTRIES = ("Agriculture", "Education", "Energy", "Insurance", "Logistics")
OWNERS = ("Owner A", "Owner B", "Owner C", "Owner D", "Owner E")
TIERS = ("Open", "Internal", "Restricted")
CHANNELS = ("Field Sales", "Online Shop", "Reseller", "Telesales")
PRIORITIES = ("Minor", "Normal", "Major", "Critical")
TOPICS = ("Delivery", "How-to", "Invoice", "Login", "Outage")

# Entries are sampled uniformly: half of all orders get no discount, one ticket in seven is still open,
# and one in six has no score.
DISCOUNTS = (0.0, 0.0, 0.0, 0.05, 0.1, 0.15)
DAYS_TO_CLOSE = (None, 1, 2, 3, 5, 8, 13)
SCORES = (1, 2, 3, 4, 5, None)
QUANTITIES = range(1, 9)


@dataclass(frozen=True)
class SyntheticSnapshot:
    """Generates clean data for the five raw tables, using the source data types.

    Generated values are derived from a hash of the seed, a column salt and the row number. Tasks therefore
    generate rows independently, and the output is deterministic across clusters and retries.
    """

    spark: SparkSession
    customers: int = 150
    orders: int = 1_200
    tickets: int = 400
    seed: int = 1
    last_day: date = date(2026, 6, 30)

    def read(self, table: str) -> DataFrame:
        """Generate one of the five raw tables."""
        generators = {
            "regions": lambda: self.spark.createDataFrame(
                REGIONS, BRONZE["regions"].columns
            ),
            "products": lambda: self.spark.createDataFrame(
                PRODUCTS, BRONZE["products"].columns
            ),
            "customers": self._customers,
            "orders": self._orders,
            "support_tickets": self._tickets,
        }
        if table not in generators:
            raise MissingInputError(
                f"A synthetic snapshot has no {table}. It has: {', '.join(generators)}."
            )
        return generators[table]().select(
            [
                col(name).cast(data_type)
                for name, data_type in BRONZE[table].types.items()
            ]
        )

    def _customers(self) -> DataFrame:
        region_ids, _, _, countries = zip(*REGIONS)
        return self.spark.range(self.customers).select(
            _format_index("C-%08d", col("id")).alias("customer_id"),
            _format_index("Sample Customer %d", col("id")).alias("customer_name"),
            self._pick("segment", SEGMENTS).alias("segment"),
            self._pick("industry", INDUSTRIES).alias("industry"),
            self._pick("region", region_ids).alias("region_id"),
            self._pick("region", countries).alias("country"),
            self._pick("owner", OWNERS).alias("account_owner"),
            self._day_within("created", 900).alias("created_date"),
            self._pick("tier", TIERS).alias("sensitivity_tier"),
        )

    def _orders(self) -> DataFrame:
        product_ids, _, _, prices = zip(*PRODUCTS)
        orders_df = self.spark.range(self.orders).select(
            _format_index("O-%010d", col("id")).alias("order_id"),
            _format_index("C-%08d", self._draw("buyer", self.customers)).alias(
                "customer_id"
            ),
            self._pick("product", product_ids).alias("product_id"),
            self._pick("product", prices).alias("list_price"),
            self._day_within("ordered", 540).alias("order_date"),
            self._pick("quantity", QUANTITIES).alias("quantity"),
            self._pick("discount", DISCOUNTS).alias("discount_pct"),
            self._pick("channel", CHANNELS).alias("channel"),
            lit("synthetic").alias("source_system"),
        )
        return orders_df.withColumn(
            "sales_amount", net_amount("list_price", "quantity", "discount_pct")
        )

    def _tickets(self) -> DataFrame:
        opened_date = self._day_within("opened", 365)
        return self.spark.range(self.tickets).select(
            _format_index("T-%010d", col("id")).alias("ticket_id"),
            _format_index("C-%08d", self._draw("caller", self.customers)).alias(
                "customer_id"
            ),
            opened_date.alias("opened_date"),
            date_add(opened_date, self._pick("closed", DAYS_TO_CLOSE)).alias(
                "closed_date"
            ),
            self._pick("priority", PRIORITIES).alias("priority"),
            self._pick("topic", TOPICS).alias("category"),
            self._pick("score", SCORES).alias("satisfaction_score"),
        )

    def _draw(self, salt: str, upper_bound: int) -> Column:
        """Hash the row ID into ``[0, upper_bound)``. The same salt repeats the hash; other salts are independent."""
        return pmod(xxhash64(lit(self.seed), lit(salt), "id"), upper_bound)

    def _pick(self, salt: str, choices: Sequence) -> Column:
        return get(lit(list(choices)), self._draw(salt, len(choices)).cast("int"))

    def _day_within(self, salt: str, lookback_days: int) -> Column:
        return date_sub(lit(self.last_day), self._draw(salt, lookback_days).cast("int"))


def _format_index(pattern: str, index: Column) -> Column:
    return format_string(pattern, index + 1)
