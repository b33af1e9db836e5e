"""Schema-on-read access to the JSON ``payload`` and ``args`` columns.

Payloads are parsed once per row.  ``Doc.attach`` reads just the keys a job
needs with ``from_json`` into VARIANT-typed fields (malformed text gives
NULLs instead of failing the job), then adds each key's JSON type and text in
separate projection levels, so each key's type is computed once per row
however many rules read it.  ``parse`` gives a whole-document variant for
the few places that walk nested documents.

The application that wrote these payloads runs JavaScript, so presence and
truth follow JavaScript rules: a key can be absent, JSON ``null``, a boolean,
a number, a string, an object or an array, and ``"false"`` is a true value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from souq.functions.memo import per_application
from souq.functions.text import col, js_trim, try_cast

MONEY = "decimal(18,2)"
WIDE = "decimal(38,10)"


def parse(c: Column | str) -> Column:
    """Parse JSON text into a variant; NULL when the text is not JSON."""
    return F.try_parse_json(col(c))


def path(key: str) -> str:
    if key.startswith("$"):
        return key
    return "$." + key if key.isidentifier() else "$['" + key + "']"


def get(v: Column, key: str) -> Column:
    """The variant at ``key``: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, path(key), "variant")


# --- rules on one JSON value (node) and its schema string -----------------
# ``schema`` is ``schema_of_variant(node)``: 'STRING', 'BOOLEAN', 'VOID' (JSON
# null), 'BIGINT' / 'DECIMAL(p,s)' / 'DOUBLE', 'OBJECT<...>' or 'ARRAY<...>'.


def _is_number(node: Column, schema: Column) -> Column:
    return (
        node.isNotNull()
        & ~schema.isin("STRING", "BOOLEAN", "VOID")
        & ~schema.startswith("OBJECT")
        & ~schema.startswith("ARRAY")
    )


def kind_of(node: Column, schema: Column) -> Column:
    """Type name: string, boolean, number, null, object, array; NULL when absent."""
    return (
        F.when(node.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def text_of(node: Column) -> Column:
    """Strings as written, other scalars as their JSON text; NULL for JSON null."""
    return F.try_variant_get(node, "$", "string")


def present_of(node: Column, schema: Column) -> Column:
    return node.isNotNull() & (schema != "VOID")


def truthy_of(node: Column, schema: Column) -> Column:
    """JavaScript truthiness (never NULL): absent, null, false, 0 and '' are false."""
    return (
        F.when(node.isNull() | (schema == "VOID"), False)
        .when(schema == "BOOLEAN", F.coalesce(F.try_variant_get(node, "$", "boolean"), F.lit(False)))
        .when(schema == "STRING", F.coalesce(text_of(node) != "", F.lit(False)))
        .when(_is_number(node, schema), F.coalesce(F.try_variant_get(node, "$", "double") != 0, F.lit(False)))
        .otherwise(True)
    )


def is_true_of(node: Column, schema: Column) -> Column:
    """The JSON boolean ``true`` (never NULL)."""
    return F.coalesce((schema == "BOOLEAN") & F.try_variant_get(node, "$", "boolean"), F.lit(False))


def number_of(node: Column, schema: Column, target: str = WIDE) -> Column:
    """A JSON number, or a string holding one (surrounding whitespace allowed);
    NULL for anything else, e.g. booleans, '1,234.50' or 'abc'."""
    return F.when(_is_number(node, schema), F.try_variant_get(node, "$", target)).when(
        schema == "STRING", try_cast(js_trim(text_of(node)), target)
    )


def to_text(node: Column) -> Column:
    """Strings as they are, any other JSON value as compact JSON text."""
    return F.when(F.schema_of_variant(node) == "STRING", text_of(node)).otherwise(F.to_json(node))


# --- the same rules addressed by key on a whole document ------------------
# Convenient for small inputs (settings, change calls); hot paths use Doc.


def text(v: Column, key: str) -> Column:
    return F.try_variant_get(v, path(key), "string")


def present(v: Column, key: str) -> Column:
    n = get(v, key)
    return present_of(n, F.schema_of_variant(n))


def truthy(v: Column, key: str) -> Column:
    n = get(v, key)
    return truthy_of(n, F.schema_of_variant(n))


def truthy_text(v: Column, key: str) -> Column:
    n = get(v, key)
    return F.when(truthy_of(n, F.schema_of_variant(n)), text_of(n))


def is_true(v: Column, key: str) -> Column:
    n = get(v, key)
    return is_true_of(n, F.schema_of_variant(n))


def number(v: Column, key: str, target: str = WIDE) -> Column:
    n = get(v, key)
    return number_of(n, F.schema_of_variant(n), target)


def array_length(v: Column, key: str) -> Column:
    """Length of the value when it is an array, else 0."""
    n = get(v, key)
    return F.coalesce(F.size(F.try_variant_get(n, "$", "array<variant>")), F.lit(0))


@per_application
def _attach_columns(prefix: str, source: str, keys: tuple[str, ...]):
    doc = f"{prefix}_doc"
    # Only the listed keys are read, each kept as a variant: the parser skips
    # every other key (long notes, lineage arrays) without building it, and
    # fields no caller uses are pruned from the schema.
    schema = StructType([StructField(k, VariantType(), True) for k in keys])
    parse_col = F.from_json(col(source), schema)
    nodes = [F.col(doc).getField(k).alias(prefix + k) for k in keys]
    derived = [F.schema_of_variant(F.col(prefix + k)).alias(prefix + k + "__t") for k in keys]
    derived += [text_of(F.col(prefix + k)).alias(prefix + k + "__s") for k in keys]
    return parse_col, nodes, derived


class Doc:
    """Keys of one JSON column, extracted once per row.

    ``attach`` adds, for every key, the key's variant node, its schema string
    and its text as columns named ``<prefix><key>``, ``<prefix><key>__t`` and
    ``<prefix><key>__s``; the accessors build rules from those columns, so
    each key is read out of the document once per row.
    """

    def __init__(self, prefix: str):
        self.prefix = prefix

    def attach(self, df: DataFrame, source: str, keys: Iterable[str]) -> DataFrame:
        parse_col, nodes, derived = _attach_columns(self.prefix, source, tuple(dict.fromkeys(keys)))
        return df.withColumn(f"{self.prefix}_doc", parse_col).select("*", *nodes).select("*", *derived)


    def node(self, key: str) -> Column:
        return F.col(self.prefix + key)

    def schema(self, key: str) -> Column:
        return F.col(self.prefix + key + "__t")

    def kind(self, key: str) -> Column:
        return kind_of(self.node(key), self.schema(key))

    def text(self, key: str) -> Column:
        return F.col(self.prefix + key + "__s")

    def string(self, key: str) -> Column:
        return F.when(self.schema(key) == "STRING", self.text(key))

    def present(self, key: str) -> Column:
        return present_of(self.node(key), self.schema(key))

    def truthy(self, key: str) -> Column:
        node, schema = self.node(key), self.schema(key)
        return (
            F.when(node.isNull() | (schema == "VOID"), False)
            .when(schema == "BOOLEAN", F.coalesce(self.text(key) == "true", F.lit(False)))
            .when(schema == "STRING", F.coalesce(self.text(key) != "", F.lit(False)))
            .when(_is_number(node, schema), F.coalesce(F.try_variant_get(node, "$", "double") != 0, F.lit(False)))
            .otherwise(True)
        )

    def truthy_text(self, key: str) -> Column:
        return F.when(self.truthy(key), self.text(key))

    def is_true(self, key: str) -> Column:
        return F.coalesce((self.schema(key) == "BOOLEAN") & (self.text(key) == "true"), F.lit(False))

    def number(self, key: str, target: str = WIDE) -> Column:
        node, schema = self.node(key), self.schema(key)
        return F.when(_is_number(node, schema), F.try_variant_get(node, "$", target)).when(
            schema == "STRING", try_cast(js_trim(self.text(key)), target)
        )

    def array_length(self, key: str) -> Column:
        return F.when(
            self.schema(key).startswith("ARRAY"), F.size(F.try_variant_get(self.node(key), "$", "array<variant>"))
        ).otherwise(0)
