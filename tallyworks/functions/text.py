"""String matching and extraction for product text."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_replace, when


def keyword_match(
    text: Column,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> Column:
    """Match keywords as case-insensitive substrings. Null text is treated as empty, so the result is never null."""
    lookaheads = [f"(?=.*{re.escape(word)})" for word in all_of] + [
        f"(?!.*{re.escape(word)})" for word in none_of
    ]
    if any_of:
        lookaheads.append(f"(?=.*(?:{'|'.join(map(re.escape, any_of))}))")
    return (
        coalesce(text, lit("")).rlike(r"(?isu)\A" + "".join(lookaheads))
        if lookaheads
        else lit(True)
    )


def strip_size_suffix(article: Column | str) -> Column:
    """Remove the last hyphenated segment of a model-colour-size article code. Codes with no hyphen are unchanged."""
    return regexp_replace(article, r"-[^-]*\z", "")


def first_tag(tags: Column, default: str) -> Column:
    """Return the first tag's name, or ``default`` if the tag or its name is missing."""
    return coalesce(get(tags, 0)["name"], lit(default))


def is_one_of(value: Column, options: Sequence) -> Column:
    """Test membership, returning false for null so that a negated filter keeps null rows."""
    return coalesce(value.isin(*options), lit(False))


def look_up(key: Column, mapping: Mapping, default=None) -> Column:
    """Look up a key in a small static mapping, returning ``default`` for unknown or null keys."""
    return coalesce(
        *(when(key == map_key, lit(value)) for map_key, value in mapping.items()),
        lit(default),
    )
