"""Test JDBC publishing against an embedded database private to the test process."""

import pytest
from py4j.protocol import Py4JJavaError
from matchloom.sources.database import Database, DatabaseTable, embedded_database
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def database(spark):
    with embedded_database(spark) as db:
        yield db


def make_parent_child_tables(spark, parent_rows, child_rows):
    return [
        DatabaseTable(
            "Parents", make_df(spark, "id bigint, name string", parent_rows), ["id"]
        ),
        DatabaseTable(
            "Children",
            make_df(spark, "id string, parent bigint", child_rows),
            key=["id"],
            foreign_keys={("parent",): "Parents"},
        ),
    ]


def test_foreign_key_violation_preserves_existing_tables(spark, database):
    database.replace_tables(
        make_parent_child_tables(spark, [(1, None)], [("a", 1), ("b", None)])
    )
    with pytest.raises(Py4JJavaError, match="(?i)foreign key"):
        database.replace_tables(
            make_parent_child_tables(spark, [(2, "new")], [("c", 3)])
        )
    assert_rows(database.read("Parents"), [(1, None)])
    assert_rows(database.read("Children"), [("a", 1), ("b", None)])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.execute("INSERT INTO Children VALUES ('a', 1)")


def test_task_retry_does_not_publish_duplicate_rows(spark, database, monkeypatch):
    original_append = Database.append
    write_counts = iter([2])

    def append_twice_on_first_call(self, table_name, rows):
        for _ in range(next(write_counts, 1)):
            original_append(self, table_name, rows)

    monkeypatch.setattr(Database, "append", append_twice_on_first_call)
    database.replace_tables(make_parent_child_tables(spark, [(5, "only")], []))
    assert_rows(database.read("Parents"), [(5, "only")])
