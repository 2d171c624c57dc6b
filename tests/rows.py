"""Factories for synthetic input rows, with defaults so that tests specify only the relevant fields."""

from datetime import UTC, datetime, timedelta

_START = datetime(2026, 9, 28, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the snapshot timestamp offset by ``seconds``."""
    return _START + timedelta(seconds=seconds)


def region(
    region_id, geo="West Arc", sales_region="Coast", country="United States"
) -> dict:
    return {
        "region_id": region_id,
        "geo": geo,
        "sales_region": sales_region,
        "country": country,
    }


def product(product_id, **overrides) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Widget",
        "category": "Devices",
        "list_price": 10,
        **overrides,
    }


def customer(customer_id, **overrides) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": "Acme Ltd",
        "segment": "Key Account",
        "industry": "Energy",
        "region_id": "R1",
        "country": "United States",
        "account_owner": "Ann",
        "created_date": "2021-03-07",
        "sensitivity_tier": "Open",
        **overrides,
    }


def order(order_id, customer_id="C1", sales_amount=10, **overrides) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "product_id": "P1",
        "order_date": "2026-01-15",
        "quantity": 1,
        "discount_pct": 0,
        "sales_amount": sales_amount,
        "channel": "Shop",
        "source_system": "erp",
        **overrides,
    }


def ticket(ticket_id, customer_id="C1", satisfaction_score=3, **overrides) -> dict:
    return {
        "ticket_id": ticket_id,
        "customer_id": customer_id,
        "opened_date": "2026-02-01",
        "closed_date": "2026-02-03",
        "priority": "Normal",
        "category": "Login",
        "satisfaction_score": satisfaction_score,
        **overrides,
    }


def change(
    change_seq: int, operation: str, row: dict, committed: float = 0, lag: float = 1
) -> dict:
    """Build a change feed record by adding CDC metadata to ``row``."""
    timestamps = {"committed_at": at(committed), "landed_at": at(committed + lag)}
    return {"change_seq": change_seq, "operation": operation, **timestamps, **row}


def version(row_version: int, row: dict, run_no: int = 1, modified: float = 0) -> dict:
    """Build an incremental load record by adding version metadata to ``row``."""
    return {
        "row_version": row_version,
        "run_no": run_no,
        "modified_at": at(modified),
        **row,
    }


def grant(account_owner, user) -> dict:
    return {"account_owner": account_owner, "user_principal_name": user}


def member(user: str, role: str) -> dict:
    return {"user_principal_name": user, "role_name": role}


def item(
    item_id: int,
    item_type: str,
    upstream_id: int | None = None,
    label: str | None = None,
) -> dict:
    """Build a catalog lineage row linking an item to one of its upstream dependencies."""
    item_fields = {
        "item_id": item_id,
        "item_name": f"item {item_id}",
        "item_type": item_type,
    }
    return {**item_fields, "sensitivity_label": label, "upstream_id": upstream_id}
