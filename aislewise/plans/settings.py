"""Business settings shared across jobs."""

from datetime import date

from aislewise.functions.geo import Circle

CUSTOMER_KEY = "customer_id"
SEED = 42

# Customer snapshot date, used as the reference date for age and tenure.
AS_OF = date(2025, 6, 9)

# The city that the stores serve.
TOWN = Circle(latitude=44.5, longitude=-30.2, radius_km=20.0)

# Upper bounds for count columns; higher values are too rare to treat separately.
COUNT_CAPS = {
    "kids_home": 3,
    "teens_home": 2,
    "number_complaints": 2,
    "distinct_stores_visited": 6,
}

COORDINATES = ("latitude", "longitude")
