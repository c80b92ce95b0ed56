"""Labels for the coded trip columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes 1-5 and their labels; any other code has no label (NULL).
PAYMENT_METHODS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
}

# Rate codes 1-6 and their labels; anything else, NULL included, is 'Unknown'.
RATE_CODES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# The airport zones, found by zone name, in the order a trip is attributed:
# a trip touching two airports counts under the first one listed.
AIRPORT_ZONES = ("JFK Airport", "LaGuardia Airport", "Newark Airport")


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def payment_method(code) -> Column:
    code = _c(code)
    expr = None
    for k, label in PAYMENT_METHODS.items():
        expr = F.when(code == k, F.lit(label)) if expr is None else expr.when(code == k, F.lit(label))
    return expr


def rate_code_description(code) -> Column:
    code = _c(code)
    expr = None
    for k, label in RATE_CODES.items():
        expr = F.when(code == k, F.lit(label)) if expr is None else expr.when(code == k, F.lit(label))
    return expr.otherwise(F.lit("Unknown"))


def passenger_category(count) -> Column:
    return F.when(_c(count) == 1, F.lit("Single Passenger")).otherwise(F.lit("Multiple Passengers"))


def airport_of(pickup_zone, dropoff_zone, airports=AIRPORT_ZONES) -> Column:
    """First airport in ``airports`` found at either end, NULL if there is none."""
    pu, do = _c(pickup_zone), _c(dropoff_zone)
    expr = None
    for name in airports:
        cond = (pu == name) | (do == name)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
