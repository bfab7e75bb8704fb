"""Field names, bins, defaults and business rules for the telecom subscriber dataset."""

from holdfast.functions.features import Bins, count_matches, cross_features
from holdfast.functions.values import finite_or_null, is_finite

KEY = "row_id"
LABEL = "churn_value"
CLASS_NAMES = ("no_churn", "churn")

ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
CATEGORICAL_FIELDS = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "phone_service",
    "multiple_lines",
    "internet_service",
    *ADD_ONS,
    "contract",
    "paperless_billing",
    "payment_method",
)
NUMERIC_FIELDS = ("tenure_months", "monthly_charges", "total_charges")

# A row is considered blank if all fields other than these are missing.
IGNORED_IN_BLANK_ROWS = (KEY, "churn_reason")

# Numeric fields known only after the outcome. Audits include them to demonstrate target leakage.
SUSPECTED_LEAKAGE_FIELDS = ("churn_score", "cltv")

# Filter predicates for the groups in distribution reports.
CLASS_GROUPS = {
    "all": "true",
    "stayed": "churn_value = 0",
    "churned": "churn_value = 1",
}

# Contract levels, keyed by report column name.
CONTRACTS = {
    "month_to_month": "Month-to-month",
    "one_year": "One year",
    "two_year": "Two year",
}

# Bin edges and labels for the tenure groups (months) and the monthly charge tiers (dollars).
TENURE_GROUPS = Bins(
    (0, 12, 24, 48, 72), ("0-12 mo", "13-24 mo", "25-48 mo", "49-72 mo")
)
CHARGES_TIERS = Bins(
    (0, 35, 70, 120), ("Low ($18-35)", "Mid ($35-70)", "High ($70-120)")
)
ORDINAL_LEVELS = {
    "tenure_group": TENURE_GROUPS.labels,
    "charges_tier": CHARGES_TIERS.labels,
}

# Derived features and candidates for feature selection.
DERIVED_CATEGORICAL_FEATURES = ("tenure_group", "charges_tier", "contract_internet")
DERIVED_NUMERIC_FEATURES = (
    "num_addon_services",
    "avg_monthly_spend",
    "engagement_score",
)
CATEGORICAL_CANDIDATES = (*CATEGORICAL_FIELDS, *DERIVED_CATEGORICAL_FEATURES)
RETAINED_NUMERIC_FEATURES = ("tenure_months", "monthly_charges", "num_addon_services")
REDUNDANT_NUMERIC_FEATURES = ("total_charges", "avg_monthly_spend", "engagement_score")
NUMERIC_CANDIDATES = (*RETAINED_NUMERIC_FEATURES, *REDUNDANT_NUMERIC_FEATURES)
BORDERLINE_CANDIDATES = ("gender",)

ADD_ON_COUNT = count_matches(ADD_ONS, "Yes")
PLAN_COMBINATION = cross_features(["contract", "internet_service"])

# Source SQL expressions for model features. Unlike in reports, out-of-range values are clamped to the nearest bin.
MODEL_SOURCES = {
    "tenure_months": "double(tenure_months)",
    "monthly_charges": finite_or_null("monthly_charges"),
    "num_addon_services": ADD_ON_COUNT,
    "tenure_group": TENURE_GROUPS.code("tenure_months", clamp=True),
    "charges_tier": CHARGES_TIERS.code(finite_or_null("monthly_charges"), clamp=True),
    "contract_internet": PLAN_COMBINATION,
}

# Scoring requires both numeric inputs; training also requires a valid label.
IS_SCORABLE = f"tenure_months IS NOT NULL AND monthly_charges IS NOT NULL AND {is_finite('monthly_charges')}"
IS_LABELLED = "churn_value IS NOT NULL AND churn_value IN (0, 1)"
IS_CLEAN = f"({IS_LABELLED} AND {IS_SCORABLE})"

# Scoring inputs and their defaults, which apply when an upload is missing the entire column.
NUMERIC_INPUTS = ("tenure_months", "monthly_charges")
INPUT_DEFAULTS = {
    "tenure_months": 0.0,
    "monthly_charges": 0.0,
    "senior_citizen": "No",
    "partner": "No",
    "dependents": "No",
    "phone_service": "Yes",
    "multiple_lines": "No",
    "internet_service": "No",
    **dict.fromkeys(ADD_ONS, "No"),
    "contract": "Month-to-month",
    "paperless_billing": "No",
    "payment_method": "Bank transfer (automatic)",
}

# Column aliases accepted in uploads for the two numeric inputs.
INPUT_ALIASES = {"tenure_months": ("tenure",), "monthly_charges": ("monthly_charges",)}

# Dependent services: field -> (required service, that service's "off" value, the override applied when it is off).
SERVICE_DEPENDENCIES = {
    **dict.fromkeys(ADD_ONS, ("internet_service", "No", "No internet service")),
    "multiple_lines": ("phone_service", "No", "No phone service"),
}

# The stored model used for serving, and the decision threshold at which candidate models are compared with it.
SERVING_MODEL = "gradient_boosting"
SERVING_THRESHOLD = 0.16
