"""SQL quoting helpers for DDL statements."""


def sql_text(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote each part of a dot-separated identifier with backticks."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))
