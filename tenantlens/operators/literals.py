"""Search texts for many literal substrings using an equi-join.

Testing every text against every literal is quadratic. However, identifiers have very few *shapes*
(character-class patterns); for example, all GUIDs share one. Each text is therefore scanned once
per shape, and the matching substrings are joined to the literals. Every literal matches its own
shape, so there are no false negatives, regardless of its format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer literals are matched verbatim; a regex with that many character classes would nest too deeply.
MAX_SHAPE_LENGTH = 256
OTHER_CHARACTER_PATTERN = r"[^\w\-\p{Cs}]"


def build_literal_patterns(
    literals: DataFrame, scope_column: str, literal_column: str
) -> DataFrame:
    """Return, per scope, the array `shapes` of regex patterns that match its non-empty literals."""
    masked = F.regexp_replace(literal_column, OTHER_CHARACTER_PATTERN, "#")
    char_classes = F.replace(
        F.regexp_replace(masked, r"\w", r"\\w"),
        F.lit("#"),
        F.lit(OTHER_CHARACTER_PATTERN),
    )
    escaped = F.regexp_replace(literal_column, r"\p{Punct}", r"\\$0")
    pattern = F.when(
        F.length(literal_column) <= MAX_SHAPE_LENGTH, char_classes
    ).otherwise(escaped)
    lookahead_pattern = F.concat(F.lit("(?=("), pattern, F.lit("))"))
    return literals.groupBy(scope_column).agg(
        F.collect_set(lookahead_pattern).alias("shapes")
    )


def extract_candidate_substrings(text: Column) -> Column:
    """Return the distinct substrings that match any of the row's `shapes`, including overlaps."""
    matches = F.transform(
        "shapes", lambda pattern: F.regexp_extract_all(text, pattern, 1)
    )
    return F.array_distinct(F.flatten(matches))


def find_literals(
    texts: DataFrame,
    literals: DataFrame,
    scope_column: str,
    text_column: str,
    literal_column: str,
) -> DataFrame:
    """Join each row of `texts` to the literals in the same scope that its text contains.

    The result has the columns of both sides, except for `text_column`.
    """
    candidates = (
        texts.join(
            build_literal_patterns(literals, scope_column, literal_column), scope_column
        )
        .withColumn(
            literal_column, F.explode(extract_candidate_substrings(F.col(text_column)))
        )
        .drop(text_column, "shapes")
    )
    return candidates.join(literals, [scope_column, literal_column])
