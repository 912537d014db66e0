"""Factories for synthetic raw rows, with valid defaults that tests can override."""

from datetime import date


def make_customer(
    customer_id, customer_key, create_date=None, first_name="Ann", status="S"
):
    """Build a CRM customer row."""
    return (customer_id, customer_key, first_name, "Lee", status, "F", create_date)


def make_product(product_id, product_key, start=date(2020, 1, 1), cost=1):
    """Build a CRM product version row."""
    return (product_id, product_key, "Tent", cost, "M", start, None)


def make_sales_line(
    order_number, order_date, customer=1, product="X", measures=(6, 2, 3)
):
    """Build a sales line with equal order, ship and due dates. `measures` is (amount, quantity, price)."""
    return (
        order_number,
        product,
        customer,
        order_date,
        order_date,
        order_date,
        *measures,
    )
