"""Domain-specific column expressions for posts and users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, elt, lit, split, trim

from postlake.functions.values import null_if_any

# Placeholders that the source site sends for missing values, keyed by post field.
PLACEHOLDERS = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "follower_count": "User Info Error",
    "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "image_src": "Image src error.",
}
# Placeholder poster name sent when the account could not be read. Preserved during cleaning.
UNKNOWN_POSTER = "User Info Error"
# Prefix that the source site adds to the path in save_location.
SAVE_PREFIX = "Local save in "

# Age groups as (minimum age, label). The first group also includes all younger ages.
AGE_GROUPS = ((18, "18-24"), (25, "25-35"), (36, "36-50"), (51, "50+"))


def age_group(age: Column) -> Column:
    """Return the age group label, or null if the age is null."""
    group_index = sum((age >= min_age).cast("int") for min_age, _ in AGE_GROUPS[1:])
    return elt(group_index + 1, *(lit(label) for _, label in AGE_GROUPS))


def is_known_poster(poster_name: Column) -> Column:
    """Return whether the name is non-null, non-empty and not the unknown-poster placeholder."""
    return poster_name.isNotNull() & ~poster_name.isin("", UNKNOWN_POSTER)


def split_tags(tag_list: Column) -> Column:
    """Split a raw or clean tag list into distinct, trimmed tags. Return null if it is missing."""
    tags = split(trim(null_if_any(tag_list, PLACEHOLDERS["tag_list"])), " *+, *+")
    return array_distinct(array_remove(tags, ""))
