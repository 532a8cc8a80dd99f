"""Flatten JSON records into string columns using a list of field mappings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.lists import LIST_SEPARATOR
from tillstar.sources.json_replies import JSON_OPTIONS, scan_replies


class FieldMapping(NamedTuple):
    """Mapping from a top-level JSON key to an output column. ``default`` is used only if the key is missing."""

    column: str
    key: str
    default: str = "Unknown"
    is_list: bool = False


# Export columns for each endpoint of the story catalogue API.
CATALOGUE_FIELDS: dict[str, Sequence[FieldMapping]] = {
    "characters": (
        FieldMapping("full_name", "fullName"),
        FieldMapping("nickname", "nickname"),
        FieldMapping("hogwarts_house", "hogwartsHouse"),
        FieldMapping("interpreted_by", "interpretedBy"),
        FieldMapping("children", "children", is_list=True),
        FieldMapping("image", "image", "No image available"),
        FieldMapping("birthdate", "birthdate"),
        FieldMapping("index", "index"),
    ),
    "houses": (
        FieldMapping("house", "house"),
        FieldMapping("emoji", "emoji"),
        FieldMapping("founder", "founder"),
        FieldMapping("colors", "colors", is_list=True),
        FieldMapping("animal", "animal"),
        FieldMapping("index", "index"),
    ),
    "spells": (
        FieldMapping("spell", "spell"),
        FieldMapping("use", "use"),
        FieldMapping("index", "index"),
    ),
    "books": (
        FieldMapping("title", "title", "Unknown Title"),
        FieldMapping("release_date", "releaseDate", "Unknown Release Date"),
        FieldMapping("description", "description", "No description available"),
        FieldMapping("pages", "pages"),
        FieldMapping("cover_image", "cover", "No cover image available"),
        FieldMapping("book_number", "number"),
        FieldMapping("index", "index"),
    ),
}


def _extract_field(field: FieldMapping) -> Column:
    value = F.try_element_at("fields", F.lit(field.key))
    if field.is_list:
        value = F.coalesce(
            F.array_join(
                F.from_json(value, "array<string>", JSON_OPTIONS), LIST_SEPARATOR
            ),
            value,
        )
    return F.when(F.map_contains_key("fields", field.key), value).otherwise(
        field.default
    )


def flattened_columns(fields: Sequence[FieldMapping]) -> list[Column]:
    """Return the columns that flatten ``scan_replies`` rows. A JSON null stays null and an empty list becomes ''."""
    return [_extract_field(field).alias(field.column) for field in fields]


def count_missing_keys(fields: Sequence[FieldMapping]) -> Column:
    """Count the mapped JSON keys that are missing from a ``scan_replies`` row."""
    return F.array_size(
        F.array_except(F.lit([field.key for field in fields]), F.map_keys("fields"))
    )


def flatten_replies(
    responses: DataFrame, endpoint: str, fields: Sequence[FieldMapping] | None = None
) -> DataFrame:
    """Return one row per object in the endpoint's valid responses; ``fields`` defaults to its catalogue mappings."""
    records = scan_replies(responses.filter(F.col("endpoint") == endpoint)).filter(
        "record_no IS NOT NULL"
    )
    return records.select(
        "response_id",
        "record_no",
        *flattened_columns(fields or CATALOGUE_FIELDS[endpoint])
    )
