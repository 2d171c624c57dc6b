"""A small extract covering every kind of data quality issue the jobs must handle.

All names, user principal names and invalid values are synthetic test data.
"""

from tests.rows import (
    change,
    customer,
    grant,
    item,
    member,
    order,
    product,
    region,
    ticket,
    version,
)

_REGIONS = [
    region("R1"),
    region("R1"),
    region("R1", sales_region="Coast (old)"),
    region("R2"),
    region("R3", "Old World", 'The "Ring", Cities', "Kestria"),
    region("R3", None, "Aaa", "Aaa"),
    region("R3 ", "Old World", "Coast", "Côte d'Ambre"),
    region("R4", "Polar Rim", " Ice\nShelf ", ""),
    region("R5", "Polar Rim", "Unused"),
    region(None, "Nowhere", "Unassigned", None),
    region("", "Anywhere", "", "Zahrun"),
]

_PRODUCTS = [
    product("P1", list_price=10),
    product("P1", list_price=9.5),
    product("P2", product_name="Course", category="Training", list_price=0.05),
    {"product_id": "P3"},
    product("P4", category="Unsold", list_price=-1),
    product("p1", category="devices"),
]

_CUSTOMERS = [
    customer(
        "C1",
        customer_name="ACME o'neil-smith  co",
        country=None,
        created_date=" 2021-3-7 ",
    ),
    customer("C1", customer_name="Zeta"),
    customer("C1", customer_name=None),
    customer(
        "C2", customer_name="acme O'NEIL-SMITH  CO", region_id="R2", account_owner="Bo"
    ),
    customer(
        "C3",
        customer_name="li",
        segment="Mid Market",
        industry="Media",
        sensitivity_tier="Restricted",
    ),
    customer(
        "C3",
        customer_name="li",
        segment="Mid Market",
        industry="Media",
        sensitivity_tier="Restricted",
    ),
    {"customer_id": "C4"},
    customer(
        "C5",
        customer_name="",
        country="united states",
        segment="key account",
        account_owner="ann",
    ),
    customer(
        "C6",
        customer_name="𠮷霧屋\tpaper\xa0mill",
        region_id="R9",
        created_date="2025-02-30",
    ),
    customer(
        "C7",
        customer_name="вельтарос",
        region_id="R3",
        country=None,
        industry=None,
        account_owner="Bo",
    ),
    customer("C8", region_id="R4", country="", created_date="n/a", industry="Idle"),
    customer("C9", region_id="R3 ", country=None, account_owner=None, created_date=""),
    customer("", customer_name="Blank Id", segment="Civic"),
]

_ORDERS = [
    order("O1", "C1", 9.5),
    order("O1", "C1", 9.5),
    order("O2", "C1", 100.10, order_date="2026-1-31T23:59", discount_pct=0.15),
    order("O3", "C1", 0.03, product_id="P2", discount_pct=0.5, order_date="2025-10"),
    order("O4", "C2", 109.63, order_date="07/03/2025", discount_pct=None),
    order("O5", "C3", 0),
    order("O5", "C3", 50, source_system="shop"),
    order("O6", "C3", 20, product_id="P9", order_date="2025"),
    order("O6", None, 70, source_system=None),
    order("O7", "C4", 30, product_id=None, quantity=None),
    order("O8", "C5", -5, quantity=-1),
    order("O9", "C5", None),
    order("O10", "c1", 11),
    order("O11", None, 12),
    order("O12", "C20", 13, order_date="2026-09-01"),
    order("O13", "C7", 999999999999.99, product_id="P3", order_date="2026-07-04 noon"),
    order("O14", "C6", 14, order_date=None),
    order("O15", "C9", 15, order_date="2026-13-01", product_id="p1"),
    order("O16", "C2", 16),
    order("", "", 17, order_date="202603"),
    {"order_id": "O17"},
]

_TICKETS = [
    ticket("T1", "C1", 5, priority="Critical"),
    ticket("T1", "C1", None, priority="Critical", closed_date=None),
    ticket(
        "T2",
        "C1",
        2,
        priority="critical",
        opened_date="2026-08-01",
        closed_date="2026-07-01",
    ),
    ticket("T3", "C2", 10, priority="Critical "),
    ticket("T3", "C2", 9, priority="Critical "),
    ticket("T4", "C3", None, closed_date="pending", opened_date="2026-09-01"),
    ticket("T5", "C7", 0, priority=None, opened_date=""),
    ticket("T6", "C20", 1),
    ticket("T7", None, 4),
    ticket("T8", "C4", 0),
    {"ticket_id": "T9"},
]

_CUSTOMER_CHANGES = [
    change(20, "delete", {"customer_id": "C2"}, committed=3599.999999, lag=60),
    change(
        10,
        "update",
        customer("C2", customer_name="too late"),
        committed=3600,
        lag=60.000001,
    ),
    change(12, "delete", {"customer_id": "C3"}, lag=-2),
    change(
        13,
        "insert",
        customer("C3", customer_name="back again", region_id="R3", country=None),
    ),
    change(
        13,
        "insert",
        customer("C3", customer_name="back again", region_id="R3", country=None),
    ),
    change(
        14,
        "insert",
        customer("C20", customer_name="new co"),
        committed=200_000,
        lag=90_000,
    ),
    change(15, "delete", {"customer_id": "C99"}),
    change(16, "DELETE", {"customer_id": "C5"}),
    change(-3, "update", customer("C8", segment=None), committed=-0.5),
]

_PRODUCT_CHANGES = [
    change(13, "delete", {"product_id": "P2"}),
    change(11, "update", product("P2", list_price=1), lag=600),
    change(12, "update", product("P1", category="Gadgets")),
    change(14, "insert", product("P9", category="Storage"), committed=7200),
]

_ORDER_INCREMENTS = [
    version(1, order("O1", "C1", 0), run_no=1, modified=10),
    version(2, order("O20", "C3", 40, order_date="2026-09-28"), run_no=1, modified=20),
    version(2, order("O20", "C3", 40, order_date="2026-09-28"), run_no=1, modified=20),
    version(6, order("O20", "C1", 41, order_date="2024-02-29"), run_no=2, modified=30),
    version(3, order("O21", "C1", 42), run_no=2, modified=20),
    version(4, order("O20", "C7", 43), run_no=4, modified=25),
    version(7, order("O13", "C99", 44), run_no=5, modified=40),
    version(8, order("O9", "C5", 45, order_date="soon"), run_no=5, modified=41),
    version(9, order("O16", "C2", 16, channel="Phone"), run_no=5, modified=42),
    version(
        10, order("O2", "C1", 100.11, order_date="2026-01-31"), run_no=5, modified=42
    ),
    version(11, {"order_id": "O7"}, run_no=5, modified=43),
]

_TICKET_INCREMENTS = [
    version(5, ticket("T1", "C1", None, closed_date=None), run_no=1, modified=10),
    version(2, ticket("T1", "C1", 1), run_no=3, modified=5),
    version(6, ticket("T3", "C7", 4, priority="Critical"), run_no=3, modified=11),
    version(7, ticket("T20", "C20", 5), run_no=3, modified=12),
]

_OWNER_MAP = [
    grant("Ann", "ann@test.example"),
    grant("Ann", "ann@test.example"),
    grant("Ann", "lead@test.example"),
    grant("Bo", "lead@test.example"),
    grant("ANN", "ANN@test.example"),
    grant(None, "idle@test.example"),
    grant("Bo", None),
]

_ROLE_MEMBERS = [
    member("boss@test.example", "SalesManagers"),
    member("admin@test.example", "db_owner"),
    member("lead@test.example", "SalesManagers"),
    member("lead@test.example", "Analysts"),
    member("analyst@test.example", "Analysts"),
    member("reader@test.example", "salesmanagers"),
]

_CATALOG = [
    item(1, "source"),
    item(2, "silver_table", 1, "Confidential"),
    item(2, "silver_table", 1),
    item(3, "gold_table", 2, "Internal"),
    item(3, "gold_table", 3),
    item(3, "gold_table", 5),
    item(4, "semantic_model", 3),
    item(4, "semantic_model", 99),
    item(5, "gold_table", 4, "confidential"),
    item(6, "report", 4),
    item(6, "report", None),
    item(7, "data_agent", 7),
    item(8, "report"),
    item(9, "gold_table", None, "Confidential"),
    item(10, "report", 9),
    item(10, "report", 2),
]

EDGE_CASE_ROWS = {
    "regions": _REGIONS,
    "products": _PRODUCTS,
    "customers": _CUSTOMERS,
    "orders": _ORDERS,
    "support_tickets": _TICKETS,
    "customer_changes": _CUSTOMER_CHANGES,
    "product_changes": _PRODUCT_CHANGES,
    "order_increments": _ORDER_INCREMENTS,
    "ticket_increments": _TICKET_INCREMENTS,
    "account_owner_map": _OWNER_MAP,
    "role_members": _ROLE_MEMBERS,
    "catalog_lineage": _CATALOG,
}
