"""Flattening JSON documents into typed columns, on the executors.

A record is parsed once into ``map<string, variant>``. The map keeps the
document's key order and the variant keeps each value's JSON type, so

* objects named in ``promote`` are replaced by their children, one level
  deep and without a prefix; on a name clash the later key wins;
* key names are sanitised: each run of non-word characters or underscores
  becomes one ``_`` (Unicode-aware, case kept);
* values are normalised: booleans become ``'true'``/``'false'``, arrays and
  objects become JSON text, blank text becomes NULL, numbers keep their type.

Column types come either from a declared schema or from one distributed pass
that finds the widest JSON type of every key (:func:`infer_key_types`).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, FloatType, LongType, MapType, StringType, StructType)

from costlens.functions.columns import blank_to_null

RECORD_MAP_TYPE = "map<string,variant>"

# Rank of a JSON value's type when columns are unified: a column takes the
# widest type it was seen with. Numbers widen int -> float; anything else
# (text, boolean, list, object, or a mix) is stored as text.
_TYPE_RANK_SQL = """CASE
  WHEN t IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 1
  WHEN t LIKE 'DECIMAL%' OR t IN ('DOUBLE', 'FLOAT') THEN 2
  WHEN t IN ('VOID', 'NULL') THEN 0
  ELSE 3 END"""
_RANK_TO_TYPE = {0: "string", 1: "bigint", 2: "double", 3: "string"}


def parse_record(json_text: Column) -> Column:
    """JSON object text to an ordered ``map<string, variant>`` (NULL when not an object)."""
    return F.from_json(json_text, RECORD_MAP_TYPE)


def sanitize_name(name: Column) -> Column:
    """Each run of non-word characters or underscores becomes a single ``_``."""
    return F.regexp_replace(name, r"(?U)[\W_]+", "_")


def sanitize_python_name(name: str) -> str:
    """The same rule for a Python string (used for column names)."""
    return re.sub(r"[\W_]+", "_", name)


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename columns by :func:`sanitize_name`; on a clash the later column wins."""
    renamed: dict[str, str] = {}
    for column in df.columns:
        renamed[sanitize_python_name(column)] = column
    return df.select(*[F.col(f"`{source}`").alias(target) for target, source in renamed.items()])


def normalize_values(df: DataFrame, nan_text: bool = False) -> DataFrame:
    """Booleans as ``'true'``/``'false'``, arrays, maps and structs as JSON text, blank text
    and NaN as NULL; with ``nan_text`` the text ``nan`` becomes NULL too. Other text is
    kept as it is, untrimmed."""
    out = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        dtype = field.dataType
        if isinstance(dtype, BooleanType):
            value = F.when(col, F.lit("true")).when(~col, F.lit("false"))
        elif isinstance(dtype, (ArrayType, MapType, StructType)):
            value = F.to_json(col)
        elif isinstance(dtype, StringType):
            value = blank_to_null(col)
            if nan_text:
                value = F.when(value == "nan", F.lit(None)).otherwise(value)
        elif isinstance(dtype, (DoubleType, FloatType)):
            value = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        else:
            value = col
        out.append(value.alias(field.name))
    return df.select(*out)


def record_entries(record: Column, promote: Iterable[str] = (), drop: Iterable[str] = ()) -> Column:
    """``array<struct<key, value>>`` of a record map, promoted and sanitised.

    Objects under a key in ``promote`` contribute their children in place of
    themselves. Keys are sanitised and then those in ``drop`` are removed.
    """
    promote_list = F.array(*[F.lit(k) for k in promote]) if promote else F.array().cast("array<string>")

    def expand(e: Column) -> Column:
        child = F.try_variant_get(e["value"], "$", RECORD_MAP_TYPE)
        is_promoted = F.array_contains(promote_list, e["key"]) & child.isNotNull()
        return F.when(is_promoted, F.map_entries(child)).otherwise(F.array(e))

    flat = F.flatten(F.transform(F.map_entries(record), expand))
    renamed = F.transform(flat, lambda e: F.struct(sanitize_name(e["key"]).alias("key"),
                                                   e["value"].alias("value")))
    drop_list = [sanitize_python_name(k) for k in drop]
    if drop_list:
        dropped = F.array(*[F.lit(k) for k in drop_list])
        renamed = F.filter(renamed, lambda e: ~F.array_contains(dropped, e["key"]))
    return renamed


def group_dotted_keys(entries: Column) -> Column:
    """Move top-level keys ``a.b.rest`` into an object entry ``a.b`` holding ``rest``.

    A two-part key ``a.b`` becomes the object's ``""`` entry. Keys without
    a dot are kept in place; the grouped objects follow them. After name
    sanitising the object's column is ``a_b``.
    """
    def parts(e: Column) -> Column:
        return F.split(e["key"], r"\.")

    dotted = F.filter(entries, lambda e: F.size(parts(e)) >= 2)
    plain = F.filter(entries, lambda e: F.size(parts(e)) < 2)
    prefixes = F.array_distinct(F.transform(
        dotted, lambda e: F.array_join(F.slice(parts(e), 1, 2), ".")))

    def grouped(prefix: Column) -> Column:
        members = F.filter(dotted, lambda e: F.array_join(F.slice(parts(e), 1, 2), ".") == prefix)
        children = F.transform(members, lambda e: F.struct(
            F.array_join(F.slice(parts(e), 3, F.greatest(F.size(parts(e)) - 2, F.lit(1))), ".")
            .alias("key"),
            e["value"].alias("value")))
        obj = F.parse_json(F.to_json(F.map_from_entries(children)))
        return F.struct(prefix.alias("key"), obj.alias("value"))

    return F.concat(plain, F.transform(prefixes, grouped))


def entries_map(entries: Column) -> Column:
    """The entries as a ``map<string, variant>``; on a repeated key the later entry wins.

    Entries are reversed and only the first occurrence of each key is kept,
    so the map can be built without a duplicate-key policy.
    """
    backwards = F.reverse(entries)
    keys = F.transform(backwards, lambda e: e["key"])
    unique = F.filter(backwards, lambda e, i: ~F.array_contains(F.slice(keys, F.lit(1), i), e["key"]))
    return F.map_from_entries(unique)


def typed_value(value: Column, data_type: str) -> Column:
    """A variant as a column of ``data_type`` after normalisation."""
    if data_type == "string":
        return blank_to_null(F.try_variant_get(value, "$", "string"))
    return F.try_variant_get(value, "$", data_type)


def flatten_columns(record_map: Column, columns: Mapping[str, str]) -> list[Column]:
    """One typed column per declared ``name -> type`` from an :func:`entries_map`; a
    missing key gives NULL."""
    return [typed_value(record_map[name], dtype).alias(name) for name, dtype in columns.items()]


def text_schema(columns: Iterable[str], nested: Mapping[str, str] = (),
                extra: Iterable[str] = ()) -> str:
    """DDL of a struct that reads declared fields of a JSON object as text.

    Top-level fields are read directly; a field listed in ``nested`` is read
    from inside the promoted object named there (and from the top level as
    a fallback). Reading everything as text keeps JSON objects and arrays as
    their JSON text, booleans as ``true``/``false`` and numbers as written,
    and a field of an unexpected type never spoils the rest of the record.
    """
    nested = dict(nested)
    objects: dict[str, list[str]] = {}
    for name, obj in nested.items():
        objects.setdefault(obj, []).append(name)
    fields = [f"`{c}`:string" for c in columns if c not in objects]
    fields += [f"`{obj}`:struct<" + ",".join(f"`{c}`:string" for c in children) + ">"
               for obj, children in objects.items()]
    fields += list(extra)
    return "struct<" + ",".join(fields) + ">"


def text_columns(parsed: str, columns: Mapping[str, str],
                 nested: Mapping[str, str] = ()) -> list[Column]:
    """Typed columns from the struct column ``parsed`` (read with :func:`text_schema`).

    Text is blank-to-NULL normalised; numbers are cast (NULL when they do
    not fit the type). A field found inside its promoted object wins over a
    top-level field of the same name. Each column is one SQL expression, so
    wide records cost one call per column to declare.
    """
    nested = dict(nested)
    objects = set(nested.values())
    out = []
    for name, dtype in columns.items():
        sources = []
        if name in nested:
            sources.append(f"`{parsed}`.`{nested[name]}`.`{name}`")
        if name not in objects:
            sources.append(f"`{parsed}`.`{name}`")
        text = sources[0] if len(sources) == 1 else f"coalesce({', '.join(sources)})"
        if dtype == "string":
            value = f"CASE WHEN regexp_like({text}, '^\\\\s*$') THEN NULL ELSE {text} END"
        else:
            value = f"try_cast({text} AS {dtype})"
        out.append(F.expr(value).alias(name))
    return out


def infer_key_types(df: DataFrame, entries_col: str = "entries") -> dict[str, str]:
    """Widest observed type of every key, found in one distributed aggregation.

    Only the (key, type) summary reaches the driver: one row per distinct
    key, whatever the number of records.
    """
    summary = (df.select(F.explode(entries_col).alias("e"))
               .select(F.col("e.key").alias("key"),
                       F.schema_of_variant(F.col("e.value")).alias("t"))
               .groupBy("key").agg(F.max(F.expr(_TYPE_RANK_SQL)).alias("rank")))
    return {row["key"]: _RANK_TO_TYPE[row["rank"]] for row in summary.collect()}


def flatten_documents(docs: DataFrame, record_col: str, promote: Iterable[str] = (),
                      exclude: Iterable[str] = (), columns: Mapping[str, str] | None = None,
                      keep: Sequence[str] = (), group_dotted: bool = False) -> DataFrame:
    """One row per JSON object in ``record_col``; ``keep`` columns are carried along.

    Objects under a key in ``promote`` are replaced by their children (one
    level deep, no prefix; the later key wins on a clash); names are
    sanitised and then ``exclude`` is applied; values are normalised. The
    columns are ``columns`` when given, else every key with its widest
    observed type (one distributed aggregation). With ``group_dotted``,
    dotted top-level keys are first regrouped (:func:`group_dotted_keys`).
    """
    record = parse_record(F.col(record_col))
    if group_dotted:
        record = F.map_from_entries(group_dotted_keys(F.map_entries(record)))
    entries = record_entries(record, promote, exclude)
    with_entries = docs.withColumn("_e", entries)
    if columns is None:
        columns = infer_key_types(with_entries, "_e")
    wanted = {k: t for k, t in columns.items() if k not in keep}
    with_map = with_entries.withColumn("_m", entries_map(F.col("_e")))
    return with_map.select(*[F.col(f"`{c}`") for c in keep], *flatten_columns(F.col("_m"), wanted))


def _width(dtype) -> tuple[int, str]:
    if isinstance(dtype, (LongType,)) or dtype.simpleString() in ("int", "smallint", "tinyint"):
        return 1, "bigint"
    if isinstance(dtype, (DoubleType, FloatType)) or dtype.simpleString().startswith("decimal"):
        return 2, "double"
    if isinstance(dtype, StringType):
        return 3, "string"
    return 4, dtype.simpleString()


def unify_frames(frames: Sequence[DataFrame]) -> DataFrame:
    """Outer union by column name; a column seen with several types takes the widest.

    int < float < text; a column mixing a nested type with anything else
    becomes JSON text. Columns a frame lacks read NULL.
    """
    widest: dict[str, tuple[int, str]] = {}
    nested_mixed: set[str] = set()
    for df in frames:
        for field in df.schema.fields:
            width = _width(field.dataType)
            seen = widest.get(field.name)
            if seen is not None and seen != width and (seen[0] == 4 or width[0] == 4):
                nested_mixed.add(field.name)
            if seen is None or width[0] > seen[0]:
                widest[field.name] = width
    target = {name: ("string" if name in nested_mixed else t) for name, (_, t) in widest.items()}

    def cast(df: DataFrame) -> DataFrame:
        cols = []
        for field in df.schema.fields:
            col = F.col(f"`{field.name}`")
            want = target[field.name]
            if want == "string" and not isinstance(field.dataType, StringType):
                col = (F.to_json(col) if isinstance(field.dataType, (ArrayType, MapType, StructType))
                       else col.cast("string"))
            elif want != field.dataType.simpleString():
                col = col.cast(want)
            cols.append(col.alias(field.name))
        return df.select(*cols)

    out = cast(frames[0])
    for df in frames[1:]:
        out = out.unionByName(cast(df), allowMissingColumns=True)
    return conform(out, target)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove columns that are NULL on every row (one aggregation pass)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}")
                      for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def conform(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly ``columns`` in order, casting, and adding missing ones as NULL."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{name}`").cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in columns.items()])
