"""JSON message expressions: encode records as UTF-8 JSON and classify decoded messages.

Classification uses Spark's VARIANT type: a message is parsed once, then its top-level keys and
the JSON type of each field are inspected without a fixed schema, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POST = "post"
COMMENT = "comment"
INVALID = "invalid"

# JSON types (as VARIANT reports them) accepted for text fields and for integer fields;
# VOID is a JSON null.
TEXT_TYPES = ("STRING", "VOID")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "VOID")

# Text of a generated comment: this prefix followed by the post's title.
COMMENT_PREFIX = "Interesting post about "


def json_bytes(fields: dict[str, Column]) -> Column:
    """A UTF-8 JSON object of ``fields``; null values are written as JSON null, not dropped."""
    record = F.struct(*[col.alias(name) for name, col in fields.items()])
    return F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8")


def comment_text(title: Column) -> Column:
    """The generated comment for a post; null when the title is null."""
    return F.concat(F.lit(COMMENT_PREFIX), title)


def parse_object(value: Column) -> Column:
    """Binary message to a VARIANT; null unless the bytes are UTF-8 text of one JSON value.

    The parser ignores what follows a value, so the text must also parse inside a list and inside
    an object: no text but a single value does both.
    """
    text = value.cast("string")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"m":'), text, F.lit("}")))
    return F.when(F.is_valid_utf8(text) & listed.isNotNull(), F.variant_get(named, "$.m", "variant"))


def _field(doc: Column, key: str) -> Column:
    return F.variant_get(doc, f"$.{key}", "variant")


def _has(doc: Column, key: str) -> Column:
    # A key holding JSON null gives a VARIANT null, which is not SQL NULL.
    return _field(doc, key).isNotNull()


def _typed(doc: Column, key: str, allowed: tuple[str, ...]) -> Column:
    return F.coalesce(F.schema_of_variant(_field(doc, key)).isin(*allowed), F.lit(False))


def message_kind(doc: Column) -> Column:
    """``comment``, ``post`` or ``invalid`` for a parsed message.

    Key presence decides: an object with ``id`` and ``comment`` is a comment (even when the
    comment is JSON null); otherwise one with ``id``, ``title`` and ``upvote`` is a post. Text
    fields must be JSON strings or null and ``upvote`` an integer or null. Extra keys are ignored.
    """
    is_object = F.coalesce(F.startswith(F.schema_of_variant(doc), F.lit("OBJECT<")), F.lit(False))
    comment_keys = _has(doc, "id") & _has(doc, "comment")
    post_keys = _has(doc, "id") & _has(doc, "title") & _has(doc, "upvote")
    comment_ok = _typed(doc, "id", TEXT_TYPES) & _typed(doc, "comment", TEXT_TYPES)
    post_ok = _typed(doc, "id", TEXT_TYPES) & _typed(doc, "title", TEXT_TYPES) & _typed(doc, "upvote", INTEGER_TYPES)
    return (
        F.when(~is_object, F.lit(INVALID))
        .when(comment_keys, F.when(comment_ok, F.lit(COMMENT)).otherwise(F.lit(INVALID)))
        .when(post_keys, F.when(post_ok, F.lit(POST)).otherwise(F.lit(INVALID)))
        .otherwise(F.lit(INVALID))
    )


def decoded_fields(doc: Column, kind: Column) -> dict[str, Column]:
    """The decoded ``id``, ``title``, ``upvote`` and ``comment`` of a routed message.

    Fields absent from the message, and all four for an invalid one, are null.
    """
    valid = kind != F.lit(INVALID)
    return {
        "id": F.when(valid, F.variant_get(doc, "$.id", "string")),
        "title": F.when(kind == F.lit(POST), F.variant_get(doc, "$.title", "string")),
        "upvote": F.when(kind == F.lit(POST), F.variant_get(doc, "$.upvote", "bigint")),
        "comment": F.when(kind == F.lit(COMMENT), F.variant_get(doc, "$.comment", "string")),
    }


def _shown(col: Column) -> Column:
    # Missing values print as None, the way the console consumer shows them.
    return F.coalesce(col.cast("string"), F.lit("None"))


def display_line(kind: Column, offset: Column, fields: dict[str, Column]) -> Column:
    """One console line per message."""
    return (
        F.when(
            kind == F.lit(COMMENT),
            F.concat(F.lit("Received comment for post "), _shown(fields["id"]), F.lit(": "), _shown(fields["comment"])),
        )
        .when(
            kind == F.lit(POST),
            F.concat(
                F.lit("Received post: ID="),
                _shown(fields["id"]),
                F.lit(", Title="),
                _shown(fields["title"]),
                F.lit(", Upvote="),
                _shown(fields["upvote"]),
            ),
        )
        .otherwise(F.concat(F.lit("Invalid message at offset "), _shown(offset)))
    )
