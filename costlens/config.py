"""Business settings: monthly DBU discounts and infrastructure markups.

Each setting maps a month, written ``MM-yyyy``, to a rate. A month without a
setting carries the latest earlier rate forward; the first and last settings
bound the calendar, so both lists end with a distant month.
"""

# Monthly discount on list DBU cost (default settings).
DBU_DISCOUNTS = {
    "01-2020": "0.235",
    "01-2030": "0.235",
}

# Monthly infrastructure markup on discounted DBU cost (default settings).
INFRA_MARKUPS = {
    "01-2020": "0.65",
    "02-2024": "0.55",
    "03-2024": "0.55",
    "01-2030": "0.55",
}

# The billing tag whose values own usage in the tag cost report.
OWNER_TAG = "x_Owner"

# The billing tag that names the cost center of usage.
COST_CENTER_TAG = "CostCenter"

# Prefix of the host name that carries a workspace id in saved API page URLs.
WORKSPACE_URL_PREFIX = "https://ws-"
