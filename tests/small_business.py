"""A synthetic dataset of five customers, small enough to compute every metric by hand.

    id  name     segment      industry  region  country        owner  orders              ticket scores
    C1  Acme     Key Account  Energy    Coast   United States  Ann    100, 50 and 30      5 (critical), 3
    C2  Acme     Key Account  Energy    Coast   United States  Bo     70                  1
    C3  Birch    Mid Market   Media     Hills   Kestria        Ann    200                 2, unrated
    C4  Oz       Mid Market   Media     Coast   United States  Bo     70
    C5  (null)   (null)       Mining    (null)  (null)         (null)

All orders are from January 2026, except C1's 50 (March 2026) and 30 (December 2025).
"""

from tests.rows import customer, grant, member, order, product, region, ticket

_MID_MARKET = {"segment": "Mid Market", "industry": "Media"}

SMALL_BUSINESS = {
    "regions": [region("R1"), region("R2", "Old World", "Hills", "Kestria")],
    "products": [
        product("P1"),
        product("P2", category="Training"),
        product("P3", category="Unsold"),
    ],
    "customers": [
        customer("C1", customer_name="ACME"),
        customer("C2", customer_name="acme", account_owner="Bo"),
        customer(
            "C3", customer_name="Birch", region_id="R2", country=None, **_MID_MARKET
        ),
        customer(
            "C4",
            customer_name="Oz",
            account_owner="Bo",
            sensitivity_tier="Restricted",
            **_MID_MARKET
        ),
        {"customer_id": "C5", "industry": "Mining"},
    ],
    "orders": [
        order("O1", "C1", 100, discount_pct=0.1),
        order("O2", "C1", 50, order_date="2026-03-01", discount_pct=0.5),
        order("O3", "C1", 30, order_date="2025-12-31"),
        order("O4", "C2", 70, discount_pct=0.3),
        order("O5", "C3", 200, product_id="P2"),
        order("O6", "C4", 70, product_id=None),
    ],
    "support_tickets": [
        ticket("T1", "C1", 5, priority="Critical"),
        ticket("T2", "C1", 3),
        ticket("T3", "C2", 1),
        ticket("T4", "C3", 2),
        ticket("T5", "C3", None),
    ],
    "account_owner_map": [
        grant("Ann", "ann"),
        grant("Ann", "ann"),
        grant("Ann", "lead"),
        grant("Bo", "lead"),
        grant("Owner without customers", "lead"),
        grant(None, "idle"),
        grant("Bo", None),
    ],
    "role_members": [
        member("boss", "SalesManagers"),
        member("analyst", "Analysts"),
        member("lead", "Analysts"),
        member("lead", "db_owner"),
        member("reader", "Readers"),
    ],
}
