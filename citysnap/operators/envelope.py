"""Landed responses: classification, envelope and feed sections.

A response is accepted when ``fetch_error`` is NULL and ``body`` is exactly
one JSON value that is an object whose ``CITYDATA`` member is an object.
Each rejected response gets one reason, checked in this order:

``fetch_error``  the request itself failed;
``empty``        no body, or a body of length 0;
``malformed``    the body is not exactly one JSON value (white space around
                 it is allowed);
``no_envelope``  the value is not an object, lacks ``CITYDATA``, or
                 ``CITYDATA`` is not an object (``null`` included);
``ok``           accepted.

Two JVM-side parsers are used, each for what it does exactly:

* ``try_parse_json`` (variant) gives the JSON *type* of every value.  The
  body is wrapped as ``[body, hash of body]`` and must come back as an array
  of two that ends with the hash, which rejects trailing content that a
  plain parse would ignore, a stray ``]`` included.  A repeated key is
  allowed; its last value counts.
* ``from_json`` into text gives each field as its JSON text: numbers in
  their written form, digit for digit, arrays as compact JSON, strings as
  they are.  Both the variant and ``from_json`` alone would round long
  decimals, so numbers are parsed as marked strings (``marked``) and lose
  the mark at the end (``feed_records``).

A nested object of a record is flattened: its fields are named
``PARENT_FIELD``, as deep as the feed's columns can name.  When a record has a name twice, the last
one counts.

A section is *empty* (no records) when it is missing, ``null``, ``""``,
``{}``, ``[]``, ``0`` or ``false``; an object is one record; an array whose
elements are all objects gives one record per element; anything else is
rejected: ``scalar`` for other strings, numbers and ``true``,
``bad_element`` for an array with an element that is not an object.

``landed`` computes everything in one chain of projections with no filter,
so each expensive value (the parse of a body, the type of a section) is
computed once per row; callers that need many views of it store it once
and read the columns they need.  Do not filter its result directly: the
optimizer would push the predicate below the parse and evaluate it again.
Select rows through ``section_rows``, ``envelope_rows`` or ``only_ok``
(generators, which keep the parse in one place), or filter the stored
result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysnap.feeds import FEEDS, SECTIONS, Feed

RESPONSE_ID = ("AREA_CD", "CreateAt", "landed_at")
ENVELOPE_KEYS = ("AREA_NM", "AREA_CD")
STATUSES = ("fetch_error", "empty", "malformed", "no_envelope", "ok")

# Section kinds; the first group gives no records, the last is rejected.
EMPTY_KINDS = ("missing", "null", "empty_string", "zero", "false", "empty_object", "empty_array")
RECORD_KINDS = ("object", "array")
REJECT_KINDS = ("scalar", "bad_element")


def records_column(section: str) -> str:
    """Column of ``landed`` holding a section's parsed records."""
    return f"records_{section}"


def kind_column(section: str) -> str:
    return f"kind_{section}"


# Unicode noncharacters, which never occur in exchanged text: one marks numbers
# that are parsed as strings, one marks strings that look like an object.
NUMBER_MARK, STRING_MARK = "\ufdd0", "\ufdd1"
# What stands before a number (whole strings included), and the number.
_UP_TO_NUMBER = r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
_BEFORE_BRACE = r'(?<!\\)"(?=\{|\\u007[bB])'


def marked(json: Column) -> Column:
    """JSON text with every number as a marked string, and strings that begin with a brace marked too."""
    numbers = F.regexp_replace(json, _UP_TO_NUMBER, f'$1"{NUMBER_MARK}$2"')
    return F.regexp_replace(numbers, _BEFORE_BRACE, f'"{STRING_MARK}')


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _unmarked(text: str) -> str:
    """SQL for marked text without its marks."""
    return f"""translate(regexp_replace({text}, '"{NUMBER_MARK}([^"]*)"', '$1'), '{NUMBER_MARK}{STRING_MARK}', '')"""


def feed_records(parsed: str, feed: Feed) -> Column:
    """The parsed records of a column (maps of marked text) as structs of the feed's text columns.

    Every level of nesting adds an underscore to the name, so no more levels
    are opened than the feed's names have.  Written as SQL text, since the
    session would otherwise be asked for each of some thousand small parts.
    """
    levels = max(max(c.count("_"), len(feed.path(c)) - 1) for c in feed.text_columns)
    is_object = "e.value != '{}' and startswith(e.value, '{')"
    inner = "transform(map_entries(from_json(e.value, 'map<string,string>')), x -> named_struct('key', concat(e.key, '.', x.key), 'value', x.value))"
    opened = f"if(exists(fields, e -> {is_object}), flatten(transform(fields, e -> if({is_object}, {inner}, array(e)))), fields)"
    fields = f"reduce(sequence(1, {levels}), map_entries(r), (fields, level) -> {opened})" if levels else "map_entries(r)"
    # Last fields first, so that the first match is the one that counts.
    indexed = (
        f"named_struct('paths', transform(reverse(f.key), k -> translate(k, '{STRING_MARK}', '')), "
        f"'names', transform(reverse(f.key), k -> translate(k, '.{STRING_MARK}', '_')), "
        f"'values', transform(reverse(f.value), v -> {_unmarked('v')}))"
    )

    def value(column: str) -> str:
        path = feed.path(column)
        place = f"r.names, {_quoted(column)}" if "_".join(path) == column else f"r.paths, {_quoted('.'.join(path))}"
        return f"{_quoted(column)}, get(r.values, int(array_position({place})) - 1)"

    columns = ", ".join(map(value, feed.text_columns))
    return F.expr(f"transform(transform(transform({parsed}, r -> {fields}), f -> {indexed}), r -> named_struct({columns}))")


def all_fields(parsed: str, feed: Feed) -> Column:
    """The parsed records of a column as lists of all their fields, each a ``name`` and a text ``value``.

    Nested objects are opened at every depth and named ``PARENT_FIELD``, in
    upper case; an empty object gives no field.  A name can occur more than
    once.  A record is opened as often as its objects have braces, which is
    at least as deep as they are nested.
    """
    is_object = "e.value != '{}' and startswith(e.value, '{')"
    inner = "transform(map_entries(from_json(e.value, 'map<string,string>')), x -> named_struct('key', concat(e.key, '_', x.key), 'value', x.value))"
    opened = f"if(exists(fields, e -> {is_object}), flatten(transform(fields, e -> if({is_object}, {inner}, array(e)))), fields)"
    braces = "reduce(filter(map_values(r), v -> startswith(v, '{')), 1, (n, v) -> n + length(v) - length(replace(v, '{', '')))"
    fields = f"reduce(sequence(1, {braces}), map_entries(r), (fields, level) -> {opened})"
    kept = f"filter({fields}, f -> f.value is null or f.value != '{{}}')"
    named = f"named_struct('name', upper(translate(f.key, '{STRING_MARK}', '')), 'value', {_unmarked('f.value')})"
    return F.expr(f"transform({parsed}, r -> transform({kept}, f -> {named}))")


def _vget(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def landed(
    responses: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    keep_sections: bool = False,
    records_of: Callable[[str, Feed], Column] = feed_records,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per response row: id, ``status``, envelope fields and each feed section.

    Output columns: ``AREA_CD, CreateAt, landed_at, status, area_nm,
    unknown_keys`` and, per section S, ``kind_S`` and ``records_S`` (an
    array of record structs, NULL unless the section yields records).
    Envelope and section columns are NULL for rejected responses.  With
    ``keep_sections`` each section's variant value is kept as ``section_S``.
    ``records_of`` makes the records: the feeds' columns, or ``all_fields``.
    ``carry`` names further columns of the responses to keep.
    """
    ids = (*RESPONSE_ID, *carry)
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body, error = F.col("body"), F.col("fetch_error")
    wrapped = F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]"))
    df = responses.select(
        *ids,
        "body",
        "fetch_error",
        F.when(error.isNull() & (F.length(body) > 0), F.try_parse_json(wrapped)).alias("_doc"),
    )
    doc = F.col("_doc")
    df = df.select(
        *ids,
        "body",
        "fetch_error",
        _vget(doc, "$[0]").isNull().alias("_no_value"),
        (F.coalesce(F.try_variant_get(doc, "$[1]", "bigint") == F.xxhash64(body), F.lit(False)) & _vget(doc, "$[2]").isNull()).alias("_whole"),
        F.schema_of_variant(_vget(doc, "$[0]")).alias("_top"),
        _vget(doc, "$[0].CITYDATA").alias("_cd"),
        _vget(doc, "$[0].CITYDATA.AREA_NM").alias("_name"),
        *[_vget(doc, f"$[0].CITYDATA['{f.section}']").alias(f"_sec_{f.section}") for f in feeds],
        doc.isNotNull().alias("_parsed"),
    )
    status = (
        F.when(error.isNotNull(), "fetch_error")
        .when(body.isNull() | (F.length(body) == 0), "empty")
        .when(~F.col("_parsed") | F.col("_no_value") | ~F.col("_whole"), "malformed")
        .when(
            ~F.col("_top").startswith("OBJECT<")
            | F.col("_cd").isNull()
            | ~F.schema_of_variant(F.col("_cd")).startswith("OBJECT<"),
            "no_envelope",
        )
        .otherwise("ok")
    )
    df = df.select(
        *ids,
        "body",
        "_name",
        *[f"_sec_{f.section}" for f in feeds],
        status.alias("status"),
    )
    ok = F.col("status") == "ok"
    city = F.when(ok, F.from_json(marked(F.col("body")), "CITYDATA map<string,string>").getField("CITYDATA"))
    df = df.select(
        *ids,
        "status",
        "_name",
        city.alias("_city"),
        *[f"_sec_{f.section}" for f in feeds],
        *[F.when(ok, F.schema_of_variant(F.col(f"_sec_{f.section}"))).alias(f"_t_{f.section}") for f in feeds],
    )
    known = F.array(*[F.lit(k) for k in (*ENVELOPE_KEYS, *SECTIONS)])
    parsed = []
    for f in feeds:
        text = F.col("_city").getItem(f.section)
        t = F.col(f"_t_{f.section}")
        listed = F.when(t.startswith("OBJECT<"), F.concat(F.lit("["), text, F.lit("]"))).when(t.startswith("ARRAY<"), text)
        parsed.append(F.from_json(listed, "array<map<string,string>>").alias(f"_p_{f.section}"))
    df = df.select(
        *ids,
        "status",
        F.when(F.schema_of_variant(F.col("_name")) == "STRING", F.try_variant_get(F.col("_name"), "$", "string")).alias("area_nm"),
        F.when(
            F.col("_city").isNotNull(),
            F.array_sort(F.filter(F.transform(F.map_keys(F.col("_city")), lambda k: F.translate(k, STRING_MARK, "")), lambda k: ~F.array_contains(known, k))),
        ).alias("unknown_keys"),
        *[f"_sec_{f.section}" for f in feeds],
        *[f"_t_{f.section}" for f in feeds],
        *parsed,
    )
    kinds, records = [], []
    for f in feeds:
        sec, t, p = F.col(f"_sec_{f.section}"), F.col(f"_t_{f.section}"), F.col(f"_p_{f.section}")
        kind = (
            F.when(~ok, F.lit(None))
            .when(sec.isNull(), "missing")
            .when(t == "VOID", "null")
            .when(t == "STRING", F.when(F.try_variant_get(sec, "$", "string") == "", "empty_string").otherwise("scalar"))
            .when(t == "BOOLEAN", F.when(~F.try_variant_get(sec, "$", "boolean"), "false").otherwise("scalar"))
            .when(t.startswith("OBJECT<"), F.when(t == "OBJECT<>", "empty_object").otherwise("object"))
            .when(
                t.startswith("ARRAY<"),
                F.when(p.isNull() | F.exists(p, lambda e: e.isNull()), "bad_element")
                .when(F.size(p) == 0, "empty_array")
                .otherwise("array"),
            )
            .when(F.try_variant_get(sec, "$", "double") == 0, "zero")
            .otherwise("scalar")
        )
        kinds.append(kind.alias(kind_column(f.section)))
        records.append(p)
    kept = [F.col(f"_sec_{f.section}").alias(f"section_{f.section}") for f in feeds] if keep_sections else []
    df = df.select(*ids, "status", "area_nm", "unknown_keys", *kinds, *records, *kept)
    return df.select(
        *ids,
        "status",
        "area_nm",
        "unknown_keys",
        *[kind_column(f.section) for f in feeds],
        *[f"section_{f.section}" for f in feeds if keep_sections],
        *[
            F.when(F.col(kind_column(f.section)).isin(*RECORD_KINDS), records_of(f"_p_{f.section}", f)).alias(
                records_column(f.section)
            )
            for f in feeds
        ],
    )


def only_ok(df: DataFrame, columns: Sequence[tuple[str, Column]]) -> DataFrame:
    """``columns`` of accepted responses only, as ``(name, column)`` pairs.

    The selection is a generator yielding one row for an accepted response
    and none otherwise, which the optimizer cannot push below the parse.
    """
    one = F.array(F.struct(*[c.alias(n) for n, c in columns]))
    return df.select(F.inline(F.when(F.col("status") == "ok", one).otherwise(F.slice(one, 1, 0))))


def classify(responses: DataFrame) -> DataFrame:
    """``AREA_CD, CreateAt, landed_at, status`` for every response row."""
    return landed(responses).select(*RESPONSE_ID, "status")


def section_rows(land: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """One row per accepted response and feed section of a ``landed`` frame.

    ``records`` is 0 for an empty section, 1 for an object, the element
    count for an array of objects and NULL for a rejected section.
    """
    per = []
    for f in feeds:
        kind = F.col(kind_column(f.section))
        count = (
            F.when(kind.isin(*EMPTY_KINDS), F.lit(0))
            .when(kind.isin(*RECORD_KINDS), F.size(F.col(records_column(f.section))))
            .cast("int")
        )
        per.append(F.struct(F.lit(f.section).alias("section"), kind.alias("kind"), count.alias("records")))
    sections = F.when(F.col("status") == "ok", F.array(*per)).otherwise(F.slice(F.array(*per), 1, 0))
    return land.select(*RESPONSE_ID, F.inline(sections))


def envelope_rows(land: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Per accepted response: ``area_nm``, non-empty feed ``sections``, ``unknown_keys``."""
    present = [
        F.when(~F.col(kind_column(f.section)).isin(*EMPTY_KINDS), F.lit(f.section)) for f in feeds
    ]
    listed = F.array_sort(F.filter(F.array(*present), lambda x: x.isNotNull()))
    cols = [(c, F.col(c)) for c in RESPONSE_ID]
    cols += [("area_nm", F.col("area_nm")), ("sections", listed), ("unknown_keys", F.col("unknown_keys"))]
    return only_ok(land, cols)


def rejected_sections(land: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Sections present but not turnable into rows, with their reason."""
    rows = section_rows(land, feeds)
    return rows.where(F.col("kind").isin(*REJECT_KINDS)).select(
        *RESPONSE_ID, "section", F.col("kind").alias("reason")
    )
