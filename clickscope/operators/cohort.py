"""Cohort predicates over enriched sessions.

Each predicate is off when its parameter is missing or empty, so it never enters
the plan; when on, a NULL value fails it.  Text matches are exact (case and
white space count).  The age range applies only when both bounds are set.
Predicates on profile columns are pushed by Catalyst below the session-user
join, to the profile scan.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.params import TaskParams, _int_list, _text_list


def filter_age_range(enriched: DataFrame, start_age: int | None, end_age: int | None) -> DataFrame:
    if start_age is None or end_age is None:
        return enriched
    return enriched.where(F.col("age").between(int(start_age), int(end_age)))


def _filter_text_in(enriched: DataFrame, column: str, values: Iterable[str] | str | None) -> DataFrame:
    items = _text_list(values)
    if not items:
        return enriched
    return enriched.where(F.col(column).isin(list(items)))


def filter_professionals(enriched: DataFrame, professionals: Iterable[str] | str | None) -> DataFrame:
    return _filter_text_in(enriched, "professional", professionals)


def filter_cities(enriched: DataFrame, cities: Iterable[str] | str | None) -> DataFrame:
    """Match the owner's home city, never the action's ``city_id``."""
    return _filter_text_in(enriched, "city", cities)


def filter_sex(enriched: DataFrame, sex: str | None) -> DataFrame:
    if sex is None or sex == "":
        return enriched
    return enriched.where(F.col("sex") == F.lit(sex))


def filter_keywords(enriched: DataFrame, keywords: Iterable[str] | str | None) -> DataFrame:
    """Sessions that searched any listed keyword."""
    items = _text_list(keywords)
    if not items:
        return enriched
    wanted = F.array(*[F.lit(k) for k in items])
    return enriched.where(F.coalesce(F.arrays_overlap("search_keywords", wanted), F.lit(False)))


def filter_categories(enriched: DataFrame, category_ids: Iterable[int] | str | None) -> DataFrame:
    """Sessions that clicked any listed category."""
    ids = _int_list(category_ids)
    if not ids:
        return enriched
    wanted = F.array(*[F.lit(i).cast("bigint") for i in ids])
    return enriched.where(F.coalesce(F.arrays_overlap("click_category_ids", wanted), F.lit(False)))


def session_cohort(enriched: DataFrame, params: TaskParams) -> DataFrame:
    """Rows passing every active predicate of ``params`` together."""
    out = filter_age_range(enriched, params.start_age, params.end_age)
    out = filter_professionals(out, params.professionals)
    out = filter_cities(out, params.cities)
    out = filter_sex(out, params.sex)
    out = filter_keywords(out, params.keywords)
    return filter_categories(out, params.category_ids)
