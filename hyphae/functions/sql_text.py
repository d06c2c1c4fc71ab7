"""Spark SQL identifiers and literals, for expressions too large to build with the Column API."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Format a string literal as hex to bypass escape processing and variable substitution."""
    return f"string(X'{text.encode('utf-8').hex()}')"


def double_literal(number: float) -> str:
    """Format a double literal without loss of precision. Supports NaN and infinities."""
    return (
        f"{float(number)!r}D" if abs(number) < float("inf") else f"double('{number}')"
    )
