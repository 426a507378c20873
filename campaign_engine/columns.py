"""Column names of the customer file, grouped by role."""

OUTCOME = "purchased_in_campaign"

BASE_SCORE = "base_propensity_score"
SEASONAL_FLAGS = ("purchased_same_period_1yr_ago", "purchased_same_period_2yr_ago")
ACTIVITY_FLAGS = (
    "purchased_month_minus_1",
    "purchased_month_minus_2",
    "purchased_month_minus_3",
)
PURCHASE_FLAGS = (*SEASONAL_FLAGS, *ACTIVITY_FLAGS)
FEATURES = (BASE_SCORE, *PURCHASE_FLAGS)

# Present in the file, but not used as model features.
OCCASION_FLAGS = ("birthday_occasion_flag", "anniversary_occasion_flag")
LIFETIME_COLUMNS = ("total_orders_lifetime", "lifetime_value", "days_since_last_order")

SIGNAL_COLUMNS = (*FEATURES, *OCCASION_FLAGS, *LIFETIME_COLUMNS)
CUSTOMER_COLUMNS = ("customer_id", *SIGNAL_COLUMNS, OUTCOME)

# Contact record columns required by the mailing vendor.
CONTACT_COLUMNS = (
    "current_client_cust_id",
    "first_name",
    "last_name",
    "address",
    "address_line_2",
    "city",
    "state_abbrev",
    "zip5",
)
