"""Withdrawing export files: the stored tables equal those made from the other files alone."""

import pytest

from airshed.operators import trends
from airshed.sources.withdrawals import ExportStore
from tests.helpers import ms


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def state(store):
    return rows_of(store.readings()), rows_of(store.weekly_means()), rows_of(store.yearly_means())


def expected(readings):
    return (rows_of(readings.select("gisjoin", "aqi", "epoch_ms", "source_file")), rows_of(trends.weekly_means(readings)), rows_of(trends.yearly_means(readings)))


@pytest.fixture
def made(spark, tmp_path):
    rows = [("A", 10, ms(2020, 1, 1), "one"), ("A", 10, ms(2020, 1, 1), "one"), ("A", 10, ms(2020, 1, 1), "two"), ("A", 40, ms(2020, 1, 9), "two"),
            ("A", 7, ms(2021, 1, 1), "one"), ("B", 5, ms(2020, 12, 31), "three"), ("B", 9, ms(2021, 1, 1), "one")]
    readings = spark.createDataFrame(rows, "gisjoin string, aqi int, epoch_ms long, source_file string")
    store = ExportStore(spark, str(tmp_path / "store"))
    store.store(readings)
    return store, readings


def test_withdrawn_files_leave_no_trace(made):
    store, readings = made
    assert state(store) == expected(readings)
    assert rows_of(store.withdraw(["one", "unknown"])) == [("A", 2020, 2, 2, 17.5, 25.0), ("A", 2021, 1, 0, 7.0, None), ("B", 2021, 1, 0, 9.0, None)]
    after = state(store)
    assert after == expected(readings.where("source_file <> 'one'"))
    assert store.withdraw(["one"]).count() == store.withdraw(["unknown"]).count() == store.withdraw([]).count() == 0
    assert state(store) == after
    store.withdraw(["two", "three"])
    assert state(store) == ([], [], [])
    store.store(readings)
    assert state(store) == expected(readings)


@pytest.mark.parametrize("stop_at", ["weekly", "yearly", "log"])
def test_a_stopped_withdrawal_changes_nothing_and_can_be_finished(made, monkeypatch, stop_at):
    store, readings = made
    write = ExportStore._write

    def stop(self, table=None, name="log", *rest):
        if name == stop_at or stop_at == "log" and rest:
            raise RuntimeError("stopped")
        return write(self, table, name)

    with monkeypatch.context() as m:
        m.setattr(ExportStore, "_log" if stop_at == "log" else "_write", stop)
        with pytest.raises(RuntimeError):
            store.withdraw(["one"])
    assert state(store) == expected(readings)
    assert store.withdraw(["one"]).count() == 3
    assert state(store) == expected(readings.where("source_file <> 'one'"))
