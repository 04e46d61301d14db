"""Default parameters of the jobs.

Every value here is a default: the operators take them as arguments so a
caller can pass their own allow-list, drop list or seed.
"""

from __future__ import annotations

# Outward postcode areas served by the business.  "CRO" is spelled with the
# letter O, as in the configured list, so it never
# matches a real postcode.
VALID_POSTCODES: tuple[str, ...] = (
    "BR1", "BR2", "BR3", "CRO", "CR7", "SE4", "SE6", "SE13", "SE15", "SE19",
    "SE20", "SE21", "SE22", "SE23", "SE24", "SE25", "SE26", "SW2", "SW18",
)

# The 44 shipping, dispute, checkout, tracking, terminal, transfer and
# metadata columns removed from the unified payments table when present.
REMOVABLE_COLUMNS: tuple[str, ...] = (
    "card_cvc_status",
    "shipping_name",
    "shipping_address_line1",
    "shipping_address_line2",
    "shipping_address_city",
    "shipping_address_state",
    "shipping_address_country",
    "shipping_address_postal_code",
    "disputed_amount",
    "dispute_date_utc",
    "dispute_evidence_due_utc",
    "dispute_reason",
    "dispute_status",
    "checkout_session_id",
    "checkout_custom_field_1_key",
    "checkout_custom_field_1_value",
    "checkout_custom_field_2_key",
    "checkout_custom_field_2_value",
    "checkout_custom_field_3_key",
    "checkout_custom_field_3_value",
    "checkout_promotional_consent",
    "checkout_terms_of_service_consent",
    "client_reference_id",
    "payment_link_id",
    "utm_campaign",
    "utm_content",
    "utm_medium",
    "utm_source",
    "utm_term",
    "terminal_location_id",
    "terminal_reader_id",
    "application_fee",
    "application_id",
    "destination",
    "transfer",
    "transfer_group",
    "billing_address_metadata",
    "customer_email_metadata",
    "customer_name_metadata",
    "customer_phone_metadata",
    "wix_transaction_id_metadata",
    "shipping_address_metadata",
    "wix_metasite_id_metadata",
    "invoice_id_metadata",
)

# Text values that CSV exports use for a missing cell (the default null
# tokens of the common CSV readers), matched exactly.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Blank-like values turned into null by the generic text normaliser.
BLANK_TOKENS: tuple[str, ...] = ("", "nan", "None")

# Blank-like values turned into null for emails (after lower-casing) and names.
CUSTOMER_BLANK_TOKENS: tuple[str, ...] = ("", "nan")

# Columns each export must have, after header trimming.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "payments": (
        "id", "created_date_utc", "amount", "customer_id", "customer_email",
        "customer_name", "card_address_zip", "payment_link_id",
        "line_item_summary", "checkout_line_item_summary",
    ),
    "checkout_sessions": (
        "payment_link_id", "customer_email", "customer_name", "created_utc",
    ),
    "payment_links": ("id", "name"),
}

# Headers that the processor's CSV exports must have, and the columns they become.
PROCESSOR_HEADERS: dict[str, dict[str, str]] = {
    "payments": {
        "id": "id",
        "Created date (UTC)": "created_date_utc",
        "Amount": "amount",
        "Amount Refunded": "amount_refunded",
        "Customer Email": "customer_email",
        "Customer Name": "customer_name",
        "Card Address Zip": "card_address_zip",
        "Payment Link ID": "payment_link_id",
        "Line Item Summary": "line_item_summary",
    },
    "checkout_sessions": {
        "Payment Link ID": "payment_link_id",
        "Created (UTC)": "created_utc",
        "Customer Email": "customer_email",
        "Customer Name": "customer_name",
    },
    "payment_links": {"id": "id", "Name": "name"},
}

# Columns the transaction dataset needs from payments.
TRANSACTION_REQUIRED_COLUMNS: tuple[str, ...] = (
    "payment_link_id", "customer_email", "customer_name",
)

# Columns the jobs read after cleaning; the empty/zero column pruning never
# removes them.
PROTECTED_COLUMNS: dict[str, tuple[str, ...]] = {
    "payments": (
        "id", "created_date_utc", "amount", "amount_refunded", "customer_id",
        "customer_email", "customer_name", "client_id", "card_address_zip",
        "payment_link_id", "line_item_summary", "checkout_line_item_summary",
    ),
    "checkout_sessions": (
        "payment_link_id", "customer_email", "customer_name", "client_id",
        "created_utc",
    ),
    "payment_links": ("id", "name"),
}

# Model features: numeric columns first, then the one-hot encoded categories.
NUMERIC_FEATURES: tuple[str, ...] = (
    "payments_count", "lifetime_months", "monthly_payment",
)
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "postcode", "class_day", "class_time", "class_type",
)
LABEL = "missed_payment"

# Customer-level correlation inputs.
UNIFIED_NUMERIC_FEATURES: tuple[str, ...] = (
    "payments_count", "lifetime_months", "total_amount_paid", "monthly_payment",
)
UNIFIED_CATEGORICAL_FEATURES: tuple[str, ...] = (
    "postcode_outward", "class_day", "class_time", "class_type",
)

RANDOM_STATE = 42
TEST_SIZE = 0.25
FOREST_TREES = 300
FOREST_MAX_DEPTH = 30
LOGISTIC_MAX_ITER = 1000
