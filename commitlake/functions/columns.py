"""Column-level building blocks: ``Column -> Column`` functions.

Everything here is a built-in Spark expression, so it stays inside the JVM
and inside whole-stage code generation where Spark allows it.  No function
depends on the session time zone: calendar fields are computed from epoch
microseconds in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from commitlake.schemas import ANY_JSON, RAW_COMMIT

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# JSON options for the clean wire format: UTC instants with milliseconds.
CLEAN_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(raw) -> Column:
    """Record bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def is_utf8(raw) -> Column:
    """True when the record bytes are valid UTF-8; null for null input."""
    return F.is_valid_utf8(_col(raw).cast("string"))


def repo_name(url) -> Column:
    """Repository name of an API URL: the segment two after the first ``repos``.

    ``https://h/repos/org/name/commits/sha`` gives ``name``.  The match is
    case-sensitive, empty segments count, and nothing is decoded.  A null URL,
    a URL without a ``repos`` segment, or one too short gives null.
    """
    parts = F.split(_col(url), "/")
    marker = F.nullif(F.array_position(parts, "repos"), F.lit(0))
    return F.try_element_at(parts, (marker + 2).cast("int"))


# Standard JSON: no single quotes, no NaN.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _read_type(t: DataType) -> DataType:
    """The type to read a field with: text as a variant, which remembers the kind of its JSON value."""
    if isinstance(t, StringType):
        return VariantType()
    if isinstance(t, StructType):
        return StructType([StructField(f.name, _read_type(f.dataType)) for f in t.fields])
    return ArrayType(_read_type(t.elementType)) if isinstance(t, ArrayType) else t


def _as_declared(c: Column, t: DataType, any_value: bool = False) -> Column:
    """A value read with ``_read_type`` as its declared type; text fields take JSON strings only, or ``any_value``."""
    if isinstance(t, StringType):
        return c.cast("string") if any_value else F.when(F.schema_of_variant(c) == "STRING", c.cast("string"))
    if isinstance(t, StructType):
        fields = [_as_declared(c[f.name], f.dataType, ANY_JSON.items() <= f.metadata.items()).alias(f.name)
                  for f in t.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    return F.transform(c, lambda e: _as_declared(e, t.elementType)) if isinstance(t, ArrayType) else c


def parse_object(text: Column, schema: StructType) -> Column:
    """A JSON object with its declared fields; null unless the text is exactly one complete object.

    A field of another type is null.  The text is read as the only element of
    an array, so truncated text and text with anything after the object fail.
    """
    one = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(_read_type(schema)), JSON_OPTIONS)
    # the outer transform() names the parsed array, which is then read once
    return F.get(F.transform(F.array(one), lambda d: F.when(F.size(d) == 1, _as_declared(F.get(d, F.lit(0)), schema))), F.lit(0))


def parse_elements(elements: Column, schema: StructType) -> Column:
    """JSON texts as objects, each parsed alone: what is no object is null and spoils no other."""
    return F.transform(elements, lambda e: parse_object(e, schema))


def parse_array(text, schema: StructType) -> Column:
    """A JSON array of objects; elements of another type are null."""
    t = _col(text)
    whole = F.from_json(t, ArrayType(_read_type(schema)), JSON_OPTIONS)
    return F.coalesce(_as_declared(whole, ArrayType(schema)),
                      parse_elements(F.from_json(t, "array<string>", JSON_OPTIONS), schema))


def parse_commit(text, schema=RAW_COMMIT) -> Column:
    """Parse a commit document with a fixed schema, permissively.

    Keys are case-sensitive, the last of repeated keys wins, undeclared fields
    are ignored and a field of the wrong type becomes null without nulling
    its siblings; numbers are not turned into text.  In an array of objects,
    an element of another type is null alone.  Text that is not one complete
    JSON object gives null.
    """
    t = _col(text)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    lists = {f.name: f.dataType.elementType for f in schema.fields
             if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType)}
    doc = parse_object(t, schema)
    if not lists:
        return doc

    def mended(d: Column) -> Column:
        # one element of another type nulls the whole array: only then are its elements read one by one
        def array(name: str) -> Column:
            return F.from_json(t, StructType([StructField(name, ArrayType(StringType()))]), JSON_OPTIONS)[name]

        return F.when(d.isNotNull(), F.struct(*(
            (F.coalesce(d[f.name], parse_elements(array(f.name), lists[f.name])) if f.name in lists else d[f.name])
            .alias(f.name) for f in schema.fields)))

    return F.get(F.transform(F.array(doc), mended), F.lit(0))


# An ISO-8601 instant: date, time, optional seconds and fraction, and Z or a +hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
EPOCH_SECONDS = r"^-?\d{1,12}$"


def instant(text) -> Column:
    """A date read as text: epoch seconds, or ISO-8601 with Z or an offset; else null.

    A JSON number reaches here as its digits.  Text without a zone is not an
    instant and gives null, so no session time zone is ever applied.
    """
    t = _col(text)
    with_seconds = F.when(F.substring(t, 17, 1) == ":", t).otherwise(
        F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 6)))
    return (F.when(t.rlike(EPOCH_SECONDS), F.timestamp_seconds(t.cast("long")))
            .when(t.rlike(ISO_INSTANT), F.try_to_timestamp(with_seconds)))


def author_struct(author) -> Column:
    """The clean author (name, email, date as an instant) from the raw author struct."""
    a = _col(author)
    return F.when(a.isNotNull(), F.struct(a["name"].alias("name"), a["email"].alias("email"),
                                          instant(a["date"]).alias("date")))


def clean_columns(doc) -> list[Column]:
    """The clean commit columns, in wire order, from a parsed raw document."""
    d = _col(doc)
    return [
        author_struct(d["commit"]["author"]).alias("commit_author"),
        d["stats"].alias("stats"),
        d["files"].alias("files"),
        repo_name(d["url"]).alias("repo"),
        d["sha"].alias("id"),
    ]


def clean_json(*cols) -> Column:
    """Compact JSON of a clean commit: nulls omitted, UTC dates in milliseconds."""
    names = cols or ("commit_author", "stats", "files", "repo", "id")
    return F.to_json(F.struct(*[_col(c) for c in names]), CLEAN_JSON_OPTIONS)


def next_page_url(link) -> Column:
    """URL of the ``rel="next"`` entry of an HTTP ``Link`` header, else null.

    Entries may come in any order, with or without spaces after commas.
    """
    return F.nullif(
        F.regexp_extract(_col(link), r'<([^>]*)>\s*;\s*rel\s*=\s*"?next"?(?:\s*[;,]|\s*$)', 1),
        F.lit(""),
    )


def has_next_page(link) -> Column:
    return next_page_url(link).isNotNull()


def email_key(email) -> Column:
    """Author identity: email trimmed and lower-cased."""
    return F.lower(F.trim(_col(email)))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts) -> Column:
    """The instant truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def iso_weekday(date) -> Column:
    """1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(F.unix_date(_col(date)) + F.lit(3), F.lit(7)) + 1).cast("int")


def week_start(date) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(_col(date), iso_weekday(date) - 1)


def month_start(date) -> Column:
    return F.trunc(_col(date), "MM")


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def file_extension(filename) -> Column:
    """Lower-cased text after the last dot of the last path segment.

    Empty when the segment has no dot or its only dot is its first character;
    null when the filename is null.
    """
    base = F.element_at(F.split(_col(filename), "/"), -1)
    ext = F.regexp_extract(base, r"(?s)^.+\.([^.]*)$", 1)
    return F.when(_col(filename).isNull(), F.lit(None)).otherwise(F.lower(ext))


def file_directory(filename) -> Column:
    """Filename up to its last ``/``; empty when there is none."""
    return F.regexp_extract(_col(filename), r"(?s)^(.*)/[^/]*$", 1)


def size_bucket(size) -> Column:
    """Fixed buckets of changed lines."""
    s = _col(size)
    return (
        F.when(s <= 0, "0")
        .when(s < 10, "1-9")
        .when(s < 100, "10-99")
        .when(s < 1000, "100-999")
        .when(s < 10000, "1000-9999")
        .otherwise("10000+")
    )


def commit_size(stats) -> Column:
    """Additions plus deletions, each null counted as 0 (``total`` is not used)."""
    st = _col(stats)
    return (F.coalesce(st["additions"], F.lit(0)).cast("long")
            + F.coalesce(st["deletions"], F.lit(0)).cast("long"))


def n_files(files) -> Column:
    """Number of non-null elements of a files array; 0 when the array is null."""
    fs = _col(files)
    return F.when(fs.isNull(), F.lit(0)).otherwise(F.size(F.filter(fs, lambda x: x.isNotNull()))).cast("int")
