"""Text matching helpers that build SQL strings, because classification rules are stored as SQL conditions."""

# Portuguese accented letters, their base letters, and the combining marks U+0300 to U+036F.
_ACCENTED = "áàâãéêíóôõúüç"
_BASE_LETTERS = "aaaaeeiooouuc"
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))

_ACCENT_TRANSLATION = str.maketrans(_ACCENTED, _BASE_LETTERS, _COMBINING_MARKS)


def quote_literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal. ``$`` is escaped because Spark expands ``${...}`` in SQL."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def fold(pattern: str) -> str:
    """Lowercase a search pattern and strip its accents, to match the output of :func:`normalize_text_sql`."""
    return pattern.lower().translate(_ACCENT_TRANSLATION)


def normalize_text_sql(column: str) -> str:
    """Build SQL that lowercases ``column`` and strips accents, whether composed (NFC) or decomposed (NFD)."""
    unaccented_sql = f"translate(lower({column}), '{_ACCENTED}{_COMBINING_MARKS}', '{_BASE_LETTERS}')"
    return f"if(octet_length({column}) = length({column}), lower({column}), {unaccented_sql})"


def contains_any_sql(expr: str, *patterns: str) -> str:
    """Build a SQL predicate that checks whether ``expr`` contains any pattern; ``*`` matches any characters.

    Spark evaluates a ``LIKE`` with an inner wildcard as a regular expression, so such patterns are
    guarded by a ``contains`` check on their first segment.
    """
    predicates = []
    for pattern in patterns:
        parts = pattern.split("*")
        like = f"{expr} LIKE {quote_literal('%' + '%'.join(parts) + '%')}"
        predicates.append(
            like
            if len(parts) == 1
            else f"(contains({expr}, {quote_literal(parts[0])}) AND {like})"
        )
    return " OR ".join(predicates)
