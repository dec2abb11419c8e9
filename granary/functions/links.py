"""Pick a granule's item-document link out of its catalog link array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from granary.functions.text import strict_json

# A link to an item document ends with this suffix (case-sensitive).
ITEM_LINK_SUFFIX = "stac.json"


def item_link(links_json: Column, protocol: str = "https") -> Column:
    """href of the first usable element of a JSON link array, else null.

    The text is parsed as a variant, so malformed input costs nothing: null,
    invalid JSON or a top value that is not an array gives null. Elements that
    are not objects, lack ``href`` or hold a non-string ``href`` are skipped.
    Prefix and suffix tests are exact and case-sensitive; the first match wins.
    """
    doc = strict_json(links_json)
    elements = F.try_variant_get(doc, "$", "array<variant>")

    def usable(element: Column) -> Column:
        href_v = F.try_variant_get(element, "$.href", "variant")
        href = F.try_variant_get(element, "$.href", "string")
        return (
            F.coalesce(F.schema_of_variant(href_v) == F.lit("STRING"), F.lit(False))
            & F.coalesce(href.startswith(protocol), F.lit(False))
            & F.coalesce(href.endswith(ITEM_LINK_SUFFIX), F.lit(False))
        )

    first = F.get(F.filter(elements, usable), 0)
    return F.try_variant_get(first, "$.href", "string")
