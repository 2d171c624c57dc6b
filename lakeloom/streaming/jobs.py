"""Registry of streaming jobs, keyed by target table name."""

from lakeloom.streaming.customer_360 import LiveCustomer360
from lakeloom.streaming.live_table import LiveTable
from lakeloom.streaming.mirror import LiveCustomers, LiveMirrorLag, LiveProducts
from lakeloom.streaming.orders import LiveCustomerOrders, LiveSilverOrders
from lakeloom.streaming.sales_summary import LiveSalesSummary

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "mirror_customers": LiveCustomers,
    "mirror_products": LiveProducts,
    "mirror_lag": LiveMirrorLag,
    "silver_orders": LiveSilverOrders,
    "customer_orders": LiveCustomerOrders,
    "sales_summary": LiveSalesSummary,
    "customer_360": LiveCustomer360,
}
