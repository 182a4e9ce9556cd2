"""String rules: email masking and category standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mask pattern appended to an email's first character.
EMAIL_MASK_SUFFIX = "XXX@XXXX.com"

# Category synonyms: standard name -> spellings (compared lower-cased with
# trailing spaces removed).
CATEGORY_SYNONYMS = {
    "Electronics": ["electronics", "electronic"],
    "Furniture": ["furniture", "furn", "office furniture"],
    "Kitchen": ["kitchen", "kitchenware"],
}

# Category suffix patterns, first match wins, applied to the lower-cased value.
CATEGORY_PATTERNS = [
    ("%phone", "SmartPhone"),
    ("%lap", "Laptop"),
    ("%furn", "Furniture"),
]


def mask_email(email: Column) -> Column:
    """First character (taken whole, as is) followed by the fixed mask; NULL stays NULL."""
    return F.when(email.isNotNull(), F.concat(F.substring(email, 1, 1), F.lit(EMAIL_MASK_SUFFIX)))


def synonym_category(category: Column, synonyms: dict[str, list[str]] | None = None) -> Column:
    """Map known spellings to their standard name; other values and NULL stay."""
    synonyms = CATEGORY_SYNONYMS if synonyms is None else synonyms
    key = F.lower(F.rtrim(category))
    expr = None
    for standard, spellings in synonyms.items():
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(standard)) if expr is None else expr.when(cond, F.lit(standard))
    return category if expr is None else expr.otherwise(category)


def pattern_category(category: Column, rules: list[tuple[str, str]] | None = None) -> Column:
    """First matching LIKE rule on the lower-cased value wins; nothing is trimmed."""
    rules = CATEGORY_PATTERNS if rules is None else rules
    lowered = F.lower(category)
    expr = None
    for pattern, standard in rules:
        cond = lowered.like(pattern)
        expr = F.when(cond, F.lit(standard)) if expr is None else expr.when(cond, F.lit(standard))
    return category if expr is None else expr.otherwise(category)


def cleansed_category(category: Column) -> Column:
    """Synonyms first, then suffix patterns on the result."""
    return pattern_category(synonym_category(category))
