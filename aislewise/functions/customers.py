"""Attributes derived from the columns of a raw customer record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.codes import case_when, to_flag, recode

# Trade customers are registered with this word in their name.
TRADE_MARKER = "Fishy"

# Diet labels, keyed by whether the customer has bought (fish, meat).
DIETS = {
    (True, True): "Fish and Meat",
    (True, False): "Only Fish",
    (False, True): "Only Meat",
    (False, False): "No Fish or Meat",
}


def is_trade_customer() -> Column:
    """Check whether the customer's name contains the trade marker; false if the name is null."""
    return F.coalesce(F.col("customer_name").contains(TRADE_MARKER), F.lit(False))


def cohort() -> Column:
    """Label the customer ``trade`` or ``household``. Most reports separate the two because spending differs widely."""
    return F.when(is_trade_customer(), "trade").otherwise("household")


def is_male() -> Column:
    """Return 1 for ``male``, 0 for ``female`` and null for any other value."""
    return recode(F.col("customer_gender"), {"male": 1, "female": 0})


def has_loyalty_card(zero_is_card: bool = True) -> Column:
    """Return 1 if the customer has a card number, else 0. Some sources use 0 as a sentinel for no card."""
    card_number = F.col("loyalty_card_number")
    return to_flag(card_number.isNotNull() if zero_is_card else card_number != 0)


def children() -> Column:
    """Return the total number of kids and teenagers at home, or null if either count is null."""
    return F.col("kids_home") + F.col("teens_home")


def diet() -> Column:
    """Infer the diet from fish and meat spend; null if either is null or negative."""

    def matches(category: str, purchased: bool) -> Column:
        spend = F.col(f"lifetime_spend_{category}")
        return spend > 0 if purchased else spend == 0

    return case_when(
        (matches("fish", fish) & matches("meat", meat), label)
        for (fish, meat), label in DIETS.items()
    )


def share_or_zero(spend: Column, total: Column) -> Column:
    """Return ``spend / total``, or 0 if either is null or the total is not positive."""
    return F.coalesce(F.when(total > 0, spend / total), F.lit(0.0))


def smoothed_share(spend: Column, total: Column, smoothing: float = 0.01) -> Column:
    """Return ``spend / (total + smoothing)``, so customers with no spend get a share of 0."""
    return F.try_divide(spend, total + smoothing)
