"""An inverted n-gram index of contact names for substring search.

A name that contains a fragment contains all of its trigrams, so a search only needs to scan the posting list of
the rarest one. Unigrams and bigrams are also indexed, to support shorter fragments.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgate.plans.joins import skew_join

GRAM_LENGTH = 3


def ngrams_sql(text: str, size: str) -> str:
    """Build a SQL expression for the distinct n-grams of `text` with length `size`."""
    positions_expr = (
        f"if(length({text}) >= {size}, sequence(1, length({text}) - {size} + 1), NULL)"
    )
    return f"array_distinct(transform({positions_expr}, at -> substring({text}, at, {size})))"


def build_name_postings(contacts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per `contact_id` and distinct `gram` of its lowercased sort name."""
    names_by_width = contacts.selectExpr(
        "*", "lower(sort_name) AS name", f"explode(sequence(1, {GRAM_LENGTH})) AS width"
    )
    return names_by_width.selectExpr(
        f"explode({ngrams_sql('name', 'width')}) AS gram",
        "id AS contact_id",
        *extra_columns,
    )


@dataclass(frozen=True)
class NameIndex:
    """The postings of all contacts (see `build_name_postings`) and the number of `contacts` per `gram`."""

    postings: DataFrame
    counts: DataFrame

    def rarest_grams(self, searches: DataFrame) -> DataFrame:
        """For each distinct `fragment`, return its `gram` that matches the fewest contacts."""
        grams_expr = ngrams_sql("fragment", f"least(length(fragment), {GRAM_LENGTH})")
        candidate_grams = (
            searches.select("fragment")
            .distinct()
            .selectExpr("*", f"explode({grams_expr}) AS gram")
        )
        gram_counts = skew_join(candidate_grams, self.counts, ["gram"], "left")
        return gram_counts.groupBy("fragment").agg(
            F.expr("min((zeroifnull(contacts), gram)).gram AS gram")
        )
