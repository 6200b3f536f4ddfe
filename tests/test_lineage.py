"""Column usage from made-up SQL statements against a small column catalog."""

import datetime as dt

import pytest

from costlens.operators import lineage

T = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
CATALOG = [("main", "crm", "ticket", c) for c in ("ticket_id", "closed_at", "opened_at", "Status")] + \
          [("main", "fleet", "depot", c) for c in ("depot_id", "capacity", "id", "info")] + \
          [("main", "crm", "ticket", "id"), ("main", "hr", "staff", "id"), ("main", "hr", "staff", "name")]


@pytest.fixture(scope="module")
def usage(spark):
    statements = [
        ("s1", "WITH base AS (SELECT * FROM main.crm.ticket)\nSELECT closed_at FROM base"),
        ("s2", "SELECT t.closed_at, t.status FROM `main`.`crm`.`ticket` t"),
        ("s3", "SELECT depot_id FROM depot WHERE depot_id = 'FROM crm.ticket SELECT opened_at'"),
        ("s4", "SELECT depot_id FROM depot WHERE x = 'unclosed"),
        ("comma-behind-join", "select t.id, d.* from crm.ticket t join hr.staff s on t.id = s.id, fleet.depot d"),
        ("comma-behind-subquery", "select capacity from (select 1 as one) x, fleet.depot d"),
        ("comma-behind-call", "select d.id from hr.staff join crm.ticket k on coalesce(k.id, 0) = 1 , `Fleet` . depot AS d"),
        ("one-owner", "SELECT count(*), T.Id FROM crm.ticket AS t LEFT JOIN hr.staff ON name = 'id' WHERE a IN (1, 2) ORDER BY 1, depot"),
        ("no-alias", "select staff.id from hr.staff, crm.ticket where opened_at is not null"),
        ("bare", "select id from crm.ticket t join hr.staff s on true"),
        ("struct-field", "select info.size from (fleet.depot join crm.ticket t on t.closed_at)"),
        ("two", "select 1, depot; select s.name from hr.staff s"),
        ("s5", "SELECT capacity -- , depot_id\nFROM fleet.depot /* opened_at */"),
    ]
    rows = [(sid, "user", text, T, T) for sid, text in statements]
    history = spark.createDataFrame(
        rows, "statement_id string, executed_by string, statement_text string, "
              "start_time timestamp, end_time timestamp")
    catalog = spark.createDataFrame(CATALOG, "catalog_name string, schema_name string, "
                                             "table_name string, column_name string")
    out = lineage.column_usage(history, catalog).collect()
    by_statement = {}
    for r in out:
        by_statement.setdefault(r.statement_id, set()).add(f"{r.table_name}.{r.column_name}")
    return by_statement


def test_cte_over_a_star_reads_every_column(usage):
    assert usage["s1"] == {f"ticket.{c}" for c in ("ticket_id", "closed_at", "opened_at", "Status", "id")}


@pytest.mark.parametrize("statement, columns", [
    ("comma-behind-join", "ticket.id staff.id depot.depot_id depot.capacity depot.id depot.info"),
    ("comma-behind-subquery", "depot.capacity"), ("comma-behind-call", "ticket.id depot.id"),
    ("one-owner", "ticket.id staff.name"), ("no-alias", "staff.id ticket.opened_at"), ("bare", "ticket.id staff.id"),
    ("struct-field", "depot.info ticket.closed_at"), ("two", "staff.name")])
def test_tables_and_owners(usage, statement, columns):
    assert usage[statement] == set(columns.split())


def test_quoted_names_and_aliases(usage):
    assert usage["s2"] == {"ticket.closed_at", "ticket.Status"}


def test_keywords_inside_literals_are_ignored(usage):
    assert usage["s3"] == {"depot.depot_id"}


def test_malformed_statement_is_isolated(usage):
    assert "s4" not in usage


def test_comments_are_ignored(usage):
    assert usage["s5"] == {"depot.capacity"}


def test_pending_statements_cursor(spark):
    rows = [("a", "u", "SELECT 1", dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), None, "SELECT"),
            ("b", "u", "SELECT 2", dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc), None, "SELECT"),
            ("c", "u", "SHOW TABLES", dt.datetime(2024, 4, 3, tzinfo=dt.timezone.utc), None, "SHOW"),
            ("d", "u", "SELECT 3", dt.datetime(2024, 4, 4, tzinfo=dt.timezone.utc), None, None)]
    history = spark.createDataFrame(rows, "statement_id string, executed_by string, statement_text string, "
                                          "start_time timestamp, end_time timestamp, statement_type string")
    processed = history.where("statement_id = 'a'").select("start_time")
    assert [r.statement_id for r in lineage.pending_statements(history, processed).collect()] == ["b"]
    assert sorted(r.statement_id for r in lineage.pending_statements(history, None).collect()) == ["a", "b"]
