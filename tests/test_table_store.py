"""Commits of a table store: several tables at once, repeats, failures and several writers."""

from __future__ import annotations

import pytest

from hirestack.sources.tables import TableStore


def rows(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id int")


def ids(store, table):
    return sorted(r["id"] for r in store.read(table).collect())


class FailingStore(TableStore):
    """Fails while it writes the rows of one table."""

    failing = "b"

    def _write(self, df, folder):
        if folder.startswith(f"{self.failing}/"):
            raise OSError("no space left")
        super()._write(df, folder)


def test_a_failed_commit_changes_no_table(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.commit(append={"a": rows(spark, 1), "b": rows(spark, 2)})
    failing = FailingStore(spark, store.root)
    for change in ({"append": {"a": rows(spark, 3), "b": rows(spark, 4)}},
                   {"replace": {"a": rows(spark, 3), "b": rows(spark, 4)}}, {"append": {"c": rows(spark, 5), "b": rows(spark, 6)}}):
        with pytest.raises(OSError):
            failing.commit(**change)
    assert ids(store, "a") == [1] and ids(store, "b") == [2] and not store.exists("c")
    assert len(store.unused("a")) == 2 and len(store.unused("c")) == 1
    store.commit(append={"a": rows(spark, 3)}, replace={"b": rows(spark, 4)})
    assert ids(store, "a") == [1, 3] and ids(store, "b") == [4]


def test_a_named_commit_replaces_only_itself(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.append(rows(spark, 1), "a")
    store.commit(append={"a": rows(spark, 2), "b": rows(spark, 2)}, name="run")
    store.append(rows(spark, 3), "a", "other")
    store.commit(append={"a": rows(spark, 4, 5)}, name="run")
    assert ids(store, "a") == [1, 3, 4, 5] and not store.exists("b")


def test_rows_appended_while_a_table_is_replaced_stay(spark, scratch):
    store, other = TableStore(spark, f"{scratch}/store"), TableStore(spark, f"{scratch}/store")
    store.append(rows(spark, 1), "a")

    class Meanwhile(TableStore):
        def _write(self, df, folder):
            super()._write(df, folder)
            other.append(rows(spark, 9), "a")

    Meanwhile(spark, store.root).replace(rows(spark, 2), "a")
    assert ids(store, "a") == [2, 9]


def test_tables_written_by_other_means_are_taken_over(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for table in "ab":
        rows(spark, 1).write.parquet(f"{store.root}/{table}")
        rows(spark, 2).write.parquet(f"{store.root}/{table}/more")
    assert ids(store, "a") == [1, 2]
    store.append(rows(spark, 3), "a")
    store.replace(rows(spark, 4), "b")
    store.append(rows(spark, 5), "b")
    assert ids(store, "a") == [1, 2, 3] and ids(store, "b") == [4, 5]
    with pytest.raises(FileExistsError):
        store.copy_from(rows(spark, 6), "a")
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
