"""Column usage from query history, by tokenising statements and joining the catalog.

This is a distributed approximation of what a SQL parser would report, not
a parser. A statement's text is cleaned of comments and string literals and cut
into names, brackets and commas. One walk over them finds the tables: the names
after ``FROM``, ``JOIN`` and the commas of a ``FROM`` clause, whatever conditions
and subqueries stand between, each with its alias. Tables are matched to the column
catalog (by catalog, schema and table name as far as they are given). ``t.id``
counts for the table that ``t`` stands for, a bare ``id`` for every referenced
table that has such a column, and ``*`` for all columns. Names compare
case-insensitively, as SQL identifiers do; backticks are removed.

Known limits: an alias counts in the whole statement, not only in its subquery,
and a common table expression named like a table counts as that table. A
statement with an unbalanced quote or parenthesis is treated as unparsable and
gives no rows; its neighbours are unaffected, since everything stays on its row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comments and string literals, matched left to right so that a quote inside
# a comment, or a comment marker inside a literal, is handled. Written as
# unrolled loops (no alternation inside a repetition) so long texts scan in
# linear time.
_NOISE = (r"'[^'\\]*(?:(?:''|\\[\s\S])[^'\\]*)*'"
          r"|\"[^\"\\]*(?:(?:\"\"|\\[\s\S])[^\"\\]*)*\""
          r"|--[^\n]*"
          r"|/\*[^*]*\*+(?:[^/*][^*]*\*+)*/")
_NAME = r"(?:`[^`]+`|[A-Za-z_][A-Za-z0-9_]*)"
# Names with their qualifiers, and the signs that tell which clause a name is in.
_TOKEN = rf"[(),;]|{_NAME}(?:\s*\.\s*(?:{_NAME}|\*))*"
_STAR = r"(?i)(?:\bSELECT\s+(?:(?:DISTINCT|ALL)\s+)?|,\s*)\*"
# After these words no table follows a comma, until the next FROM.
_OTHER_CLAUSES = ("select", "where", "group", "order", "having", "limit", "offset", "union", "intersect", "except",
                  "minus", "window", "qualify", "sort", "cluster", "distribute", ";")
# Words that may follow a table but are no alias of it.
_NO_ALIAS = ("on", "using", "inner", "left", "right", "full", "outer", "cross", "natural", "semi", "anti", "lateral",
             "view", "tablesample", "pivot", "unpivot")

SQL_COLUMNS_SCHEMA = {
    "statement_id": "string", "executed_by": "string", "start_time": "timestamp",
    "end_time": "timestamp", "catalog_name": "string", "schema_name": "string",
    "table_name": "string", "column_name": "string"}

NEVER = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def pending_statements(history: DataFrame, processed: DataFrame | None) -> DataFrame:
    """``SELECT`` statements that started after the latest one already processed.

    The cursor is the greatest ``start_time`` of ``processed`` (1970-01-01
    when there is none), read once and applied as a literal filter.
    """
    watermark = None
    if processed is not None:
        watermark = processed.agg(F.max("start_time").alias("w")).first()["w"]
    if watermark is None:
        watermark = NEVER
    return (history.where((F.col("statement_type") == "SELECT")
                          & (F.col("start_time") > F.lit(watermark)))
            .select("statement_id", "executed_by", "statement_text", "start_time", "end_time"))


def clean_statement(text: Column) -> Column:
    """Statement text with comments and literals replaced by blanks."""
    return F.regexp_replace(text, _NOISE, " ")


def _unquote(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "`", ""))


def _parsable(clean: Column) -> Column:
    opens = F.length(clean) - F.length(F.regexp_replace(clean, r"\(", ""))
    closes = F.length(clean) - F.length(F.regexp_replace(clean, r"\)", ""))
    return (~clean.contains("'")) & (~clean.contains('"')) & (opens == closes)


def _table_references(tokens: str) -> Column:
    """Tables that a statement reads, as (name, alias); an aliased table also appears without its alias.

    ``scope`` has a letter for each open bracket: ``f`` while in a ``FROM`` clause.
    ``wanted`` says that a table comes next, ``table`` is the one just met.
    """
    def words(names: tuple[str, ...]) -> str:
        return ", ".join(f"'{name}'" for name in names)

    def state(scope: str = "s.scope", wanted: str = "false", table: str = "null", refs: str = "s.refs") -> str:
        return f"struct({scope} as scope, {wanted} as wanted, cast({table} as string) as table, {refs} as refs)"

    def clause(letter: str) -> str:
        return f"concat(left(s.scope, length(s.scope) - 1), '{letter}')"

    def with_ref(name: str, alias: str) -> str:
        return f"array_append(s.refs, struct({name} as name, cast({alias} as string) as alias))"

    start = state("'x'", refs="cast(array() as array<struct<name: string, alias: string>>)")
    return F.expr(f"""aggregate({tokens}, {start}, (s, t) -> case
        when t in ('from', 'join') then {state(clause("f"), wanted="true")}
        when t in ({words(_OTHER_CLAUSES)}) then {state(clause("x"))}
        when t = '(' then {state("concat(s.scope, if(s.wanted, 'f', 'x'))", wanted="s.wanted")}
        when t = ')' then {state("left(s.scope, length(s.scope) - 1)")}
        when t = ',' then {state(wanted="right(s.scope, 1) = 'f'")}
        when t = 'as' then {state(table="s.table")}
        when t in ({words(_NO_ALIAS)}) then {state(wanted="s.wanted")}
        when s.wanted then {state(table="t", refs=with_ref("t", "null"))}
        when s.table is not null then {state(refs=with_ref("s.table", "t"))}
        else {state()} end, s -> array_distinct(s.refs))""")


def _column_references(tokens: str) -> Column:
    """Columns that a statement may name, as (owner, name): of ``a.b.c`` these are a, b of a, and c of b."""
    return F.expr(f"""array_distinct(flatten(transform(
        transform({tokens}, t -> transform(split(t, '[.]'), part -> replace(part, '`', ''))),
        parts -> transform(parts, (part, i) -> struct(get(parts, i - 1) as owner, part as name)))))""")


def column_usage(statements: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """Distinct (statement, catalog, schema, table, column) rows each statement reads.

    Columns: statement_id, executed_by, start_time, end_time, catalog_name,
    schema_name, table_name, column_name.
    """
    kept = ["statement_id", "executed_by", "start_time", "end_time"]
    stmt = statements.select(*kept, clean_statement(F.col("statement_text")).alias("_clean"))
    stmt = stmt.where(_parsable(F.col("_clean")))
    tokens = F.transform(F.regexp_extract_all("_clean", F.lit(_TOKEN), F.lit(0)),
                         lambda token: F.lower(F.regexp_replace(token, r"\s*\.\s*", ".")))
    stmt = stmt.select(*kept, F.regexp_like("_clean", F.lit(_STAR)).alias("_star"), tokens.alias("_tokens"))
    refs = stmt.select(*kept, "_star", _column_references("_tokens").alias("_named"),
                       F.explode(_table_references("_tokens")).alias("_ref"))
    parts = F.transform(F.split(F.col("_ref")["name"], r"\."), _unquote)
    refs = refs.select("*", F.size(parts).alias("_n"), F.try_element_at(parts, F.lit(-1)).alias("_t"),
                       F.try_element_at(parts, F.lit(-2)).alias("_s"),
                       F.try_element_at(parts, F.lit(-3)).alias("_c"))
    catalog = column_catalog.select(
        "catalog_name", "schema_name", "table_name", "column_name",
        F.lower("catalog_name").alias("_lc"), F.lower("schema_name").alias("_ls"),
        F.lower("table_name").alias("_lt"), F.lower("column_name").alias("_lcol"))
    match = ((refs["_t"] == catalog["_lt"])
             & ((refs["_n"] < 2) | (refs["_s"] == catalog["_ls"]))
             & ((refs["_n"] < 3) | (refs["_c"] == catalog["_lc"])))
    owner = F.coalesce(_unquote(F.col("_ref")["alias"]), F.col("_t"))
    read = F.exists("_named", lambda column: column["name"].isin(F.col("_lcol"), F.lit("*"))
                    & (column["owner"].isNull() | (column["owner"] == owner)))
    return refs.join(catalog, match).where(F.col("_star") | read).select(*SQL_COLUMNS_SCHEMA).distinct()
