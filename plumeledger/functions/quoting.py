"""Quoting and escaping of Spark SQL identifiers and string literals."""


def identifier(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Quote and escape ``value`` as a string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
