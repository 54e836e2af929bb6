"""Safe quoting and escaping of Spark SQL identifiers and literals."""

# Escape dollar signs as code points so Spark does not apply variable substitution to ${...}.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float) -> str:
    """Format a string, boolean or finite number as a SQL literal."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return str(value).lower()
    raise TypeError(f"cannot write {value!r} as a SQL constant")
