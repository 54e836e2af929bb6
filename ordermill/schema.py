"""Table schemas and the allowed values for categorical columns.

Types are never inferred: surrogate keys hash a value's string representation, so an id that is read
as ``7.0`` in one load and as ``7`` in the next would silently change every key.
"""

ORDER_TYPES = {
    "order_id": "bigint",
    "order_date": "timestamp_ntz",
    "shipping_date": "timestamp_ntz",
    "status": "string",
    "quantity": "int",
    "unit_price": "double",
    "payment_method": "string",
    "customer_id": "bigint",
    "customer_name": "string",
    "customer_email": "string",
    "customer_city": "string",
    "customer_state": "string",
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "supplier": "string",
    "review": "string",
}
ORDER_COLUMNS = tuple(ORDER_TYPES)
CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "customer_email",
    "customer_city",
    "customer_state",
)
PRODUCT_ATTRIBUTES = ("product_name", "category", "supplier")

# Sort key for updates to the same order; the greater value is the newer update.
UPDATE_VERSION = ("changed_at", "update_id")

# Allowed values, with precomposed accents: statuses (delivered, in transit, cancelled), payment methods, states served.
STATUSES = ("Entregue", "Em trânsito", "Cancelado")
PAYMENT_METHODS = ("Cartão de crédito", "Boleto", "Pix")
STATES = ("SP", "RJ", "MG", "PR", "RS", "SC", "BA", "PE", "CE", "GO", "DF")
CANCELLED = "Cancelado"
VALID_CODES = {
    "status": STATUSES,
    "payment_method": PAYMENT_METHODS,
    "customer_state": STATES,
}


def order_types(*columns: str) -> dict[str, str]:
    """Return the declared types of the given order columns."""
    return {name: ORDER_TYPES[name] for name in columns}


def ddl(types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in types.items())


VERSION_TYPES = {"update_id": "bigint", "changed_at": "timestamp_ntz"}

TABLE_TYPES = {
    "raw_orders": ORDER_TYPES,
    "silver_orders": ORDER_TYPES,
    "order_updates": {**VERSION_TYPES, "received_at": "timestamp_ntz", **ORDER_TYPES},
    "order_csv_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "source_orders": {
        **order_types(
            "order_id",
            "customer_id",
            "product_id",
            "quantity",
            "payment_method",
            "status",
        ),
        "order_epoch": "bigint",
        "shipping_days": "int",
        "review": "string",
    },
    "customer_accounts": order_types("customer_id", *CUSTOMER_ATTRIBUTES),
    "product_catalog": {
        **order_types("product_id", *PRODUCT_ATTRIBUTES, "unit_price"),
        "weight": "double",
    },
}
