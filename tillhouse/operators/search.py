"""Catalog search by product name and category. See ``functions.patterns`` for the matching rules."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    explode,
    lit,
    size,
    when,
)

from tillhouse.functions.patterns import matches
from tillhouse.operators.categories import get_product_details
from tillhouse.plans.skew import skew_join
from tillhouse.sources.shop import Shop


class Search(NamedTuple):
    """The name and category filters of a search. Empty filters are ignored."""

    name: str = ""
    category: str = ""


def search_products(shop: Shop, searches: Sequence[Search]) -> DataFrame:
    """Run all searches in one pass, returning ``(search_no, product_id, name, price, categories)`` per match.

    Searches are numbered from 1. Each result lists all of the product's categories, including non-matching ones.
    """
    name_matches = _matching_search_numbers(
        _matches_filter("product_name", search.name) for search in searches
    )
    product_details = get_product_details(
        shop.replacing(products=shop.products.where(size(name_matches) > 0))
    )
    search_numbers = _matching_search_numbers(
        _matches_filter("name", search.name)
        & _any_matches_filter("categories", search.category)
        for search in searches
    )
    return product_details.select(explode(search_numbers).alias("search_no"), "*")


def search_categories(shop: Shop, searches: Sequence[Search]) -> DataFrame:
    """Return ``(search_no, category_id, name)`` for categories that match a search and contain a matching product."""
    name_matches = _matching_search_numbers(
        _matches_filter("product_name", search.name) for search in searches
    )
    category_matches = _matching_search_numbers(
        _matches_filter("category_name", search.category) for search in searches
    )
    products = shop.products.select("product_id", name_matches.alias("found_by")).where(
        size("found_by") > 0
    )
    links = skew_join(shop.product_categories.drop("link_id"), products, ["product_id"])
    categories_with_hits = links.select(
        explode("found_by").alias("search_no"), "category_id"
    ).distinct()
    candidate_categories = shop.categories.select(
        explode(category_matches).alias("search_no"),
        "category_id",
        col("category_name").alias("name"),
    )
    return candidate_categories.join(
        categories_with_hits, ["search_no", "category_id"], "left_semi"
    )


def _matches_filter(column: str, search_filter: str) -> Column:
    return matches(column, search_filter) if search_filter else lit(True)


def _any_matches_filter(array_column: str, search_filter: str) -> Column:
    return (
        exists(array_column, lambda name: matches(name, search_filter))
        if search_filter
        else lit(True)
    )


def _matching_search_numbers(conditions: Iterable[Column]) -> Column:
    return array_compact(
        array(
            *[
                when(condition, search_no)
                for search_no, condition in enumerate(conditions, start=1)
            ]
        )
    )
