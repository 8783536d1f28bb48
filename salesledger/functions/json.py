"""Decoding and encoding of the two JSON record shapes.

Order:          {"orderId": str, "productIds": [int, ...]}
Enriched order: {"orderId": str, "products": [{"id": int, "name": str, "price": number}, ...]}

Decoding uses one ``from_json`` call per document with a fixed schema, so it
stays inside the JVM and reads only the two fields it needs.  Fields whose
JSON type Spark would silently coerce (a number read into a string column, a
price rounded to two decimals) are read as VARIANT and checked, so that a
wrongly typed field marks the whole document malformed instead of being
converted.  Spark's corrupt-record column flags unparseable text, non-object
documents and elements of the wrong type (quoted ids, for example).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}

ORDER_JSON_SCHEMA = "orderId: VARIANT, productIds: ARRAY<BIGINT>"
ENRICHED_JSON_SCHEMA = (
    "orderId: VARIANT, "
    "products: ARRAY<STRUCT<id: BIGINT, name: VARIANT, price: VARIANT>>"
)

# Variant kinds (as named by schema_of_variant) that a JSON string or null has.
_STRING_KINDS = ("STRING", "VOID")
# Variant kinds a JSON number can have.
_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def evaluate_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add column ``name`` holding ``value`` computed exactly once per row.

    Catalyst copies a projected expression into every filter and projection
    that reads one of its fields, so a parsed document read five times would
    be parsed five times.  A generator output is an attribute that nothing
    can be pushed through, so emitting the value as the single row of an
    ``inline`` pins its evaluation to one place.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def utf8_text(data: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def utf8_text_replacing(data: Column) -> Column:
    """Bytes as text, with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def _is_string_or_null(v: Column) -> Column:
    """True when a VARIANT field is absent, JSON null or a JSON string."""
    return v.isNull() | F.schema_of_variant(v).isin(*_STRING_KINDS)


def _variant_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _parse_strictly(text: Column, fields: str) -> Column:
    """Parse a document of some fields; text that is not exactly one JSON object is flagged.

    Spark's parser stops at the end of the first value.  Here the document is
    a field of an outer object, so anything behind it breaks the outer one.
    Only further fields would fit in there; those need a brace and a comma,
    and such texts must also be the only element of a list.
    """
    outer = F.concat(F.lit('{"doc":'), text, F.lit(',"end":true}'))
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    parsed = F.from_json(outer, f"doc STRUCT<{fields}>, end BOOLEAN, {CORRUPT} STRING", PARSE_OPTIONS)
    return F.when(~F.rlike(text, F.lit(r'\}\s*,\s*"')) | alone, parsed)


def _unreadable(j: Column) -> Column:
    return j.isNull() | j[CORRUPT].isNotNull() | j["doc"].isNull() | j["end"].isNull()


def parse_order(text: Column) -> Column:
    """The raw parse of an order document (input of :func:`typed_order`)."""
    return _parse_strictly(text, ORDER_JSON_SCHEMA)


def decode_order(text: Column) -> Column:
    """Parse an order document; see :func:`typed_order`."""
    return typed_order(parse_order(text))


def typed_order(j: Column) -> Column:
    """Type a parsed order document.

    Returns STRUCT<order_id STRING, product_ids ARRAY<BIGINT>, malformed BOOLEAN>.
    malformed is true for null or empty text, unparseable JSON, JSON that is
    not an object, an orderId that is not a string or null, and a productIds
    that is not an array of integers and nulls.  Malformed documents have
    null order_id and product_ids; otherwise both are kept exactly (absent
    or JSON null fields give SQL null, an empty list stays empty).
    """
    doc = j["doc"]
    malformed = _unreadable(j) | ~_is_string_or_null(doc["orderId"])
    ok = ~malformed
    return F.struct(
        F.when(ok, _variant_string(doc["orderId"])).alias("order_id"),
        F.when(ok, doc["productIds"]).alias("product_ids"),
        malformed.alias("malformed"),
    )


def _price_is_exact(price: Column) -> Column:
    """True when a VARIANT price is null or a number with at most two decimals.

    The value is compared at twenty decimals with its two-decimal rounding,
    so 12.500 passes and 1.005 does not; values too large for DECIMAL(18,2)
    fail.  A quoted price is the wrong type.
    """
    kind = F.schema_of_variant(price)
    two = F.try_variant_get(price, "$", "decimal(18,2)")
    fine = F.try_variant_get(price, "$", "decimal(38,20)")
    numeric = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL(")
    return price.isNull() | (kind == "VOID") | (numeric & two.isNotNull() & (fine == two))


def _product_is_well_typed(p: Column) -> Column:
    return p.isNull() | (_is_string_or_null(p["name"]) & _price_is_exact(p["price"]))


def _typed_product(p: Column) -> Column:
    return F.when(
        p.isNotNull(),
        F.struct(
            p["id"].alias("id"),
            _variant_string(p["name"]).alias("name"),
            F.try_variant_get(p["price"], "$", "decimal(18,2)").alias("price"),
        ),
    )


def parse_enriched(text: Column) -> Column:
    """The raw parse of an enriched order document (input of :func:`typed_enriched`)."""
    return _parse_strictly(text, ENRICHED_JSON_SCHEMA)


def decode_enriched(text: Column) -> Column:
    """Parse an enriched order document; see :func:`typed_enriched`."""
    return typed_enriched(parse_enriched(text))


def typed_enriched(j: Column) -> Column:
    """Type a parsed enriched order document.

    Returns STRUCT<order_id STRING, products ARRAY<STRUCT<id, name, price>>,
    malformed BOOLEAN>.  malformed is true for null or unparseable text,
    non-objects, wrongly typed fields and prices with more than two decimals;
    then order_id and products are null.  Otherwise null elements and null
    fields are kept, and prices are exact DECIMAL(18,2) values.
    """
    doc = j["doc"]
    products = doc["products"]
    malformed = (
        _unreadable(j)
        | ~_is_string_or_null(doc["orderId"])
        | (products.isNotNull() & ~F.forall(products, _product_is_well_typed))
    )
    ok = ~malformed
    return F.struct(
        F.when(ok, _variant_string(doc["orderId"])).alias("order_id"),
        F.when(ok, F.transform(products, _typed_product)).alias("products"),
        malformed.alias("malformed"),
    )


def encode_order(order_id: Column, product_ids: Column) -> Column:
    """JSON text {"orderId": ..., "productIds": [...]}; nulls are written as null."""
    return F.to_json(
        F.struct(order_id.alias("orderId"), product_ids.alias("productIds")),
        {"ignoreNullFields": "false"},
    )


def encode_enriched(order_id: Column, products: Column) -> Column:
    """JSON text {"orderId": ..., "products": [{"id", "name", "price"}, ...]}."""
    return F.to_json(
        F.struct(order_id.alias("orderId"), products.alias("products")),
        {"ignoreNullFields": "false"},
    )
