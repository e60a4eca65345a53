"""DuckDB SQL equivalents of the string helpers, used to cross-check jobs on a second engine."""


def strip_sql(text: str) -> str:
    whitespace_pattern = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def lower_sql(text: str) -> str:
    """Build SQL for full Unicode lowercasing. DuckDB's `lower` omits the dotted capital I and final sigma rules."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def words_sql(text: str) -> str:
    return rf"regexp_extract_all({lower_sql(text)}, '[\pL\pN]+')"
