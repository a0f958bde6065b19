from collections import Counter

from tessera.sources import history

# Invented uploads of three days: lines come, go, return and repeat; table b is missing on day 2.
DAYS = {
    1: [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("a", "")],
    2: [("a", "x"), ("a", "y"), ("a", "")],
    4: [("a", "x"), ("b", "x"), ("b", "z"), ("b", "z")],
}


def _take(spark, path, day):
    history.take_in(spark, spark.createDataFrame(DAYS[day], "upload_path string, line string"), day, path)


def test_any_day_can_be_rebuilt(spark, tmp_path):
    path = str(tmp_path / "history")
    assert history.validity(history.read_changes(spark, path)).count() == 0
    for day in (1, 2, 2, 4, 1, 4):
        _take(spark, path, day)
    changes = history.read_changes(spark, path)
    rows = history.validity(changes).collect()
    for day, lines in DAYS.items():
        valid = {(r.upload_path, r.line): r.n_copies for r in rows if r.valid_from <= day and (r.valid_to is None or r.valid_to >= day)}
        state = {(r.upload_path, r.line): r.n_copies for r in history.state_on(changes, day).collect()}
        assert valid == state == Counter(lines)
    assert {(r.n_copies, r.valid_from, r.valid_to) for r in rows if (r.upload_path, r.line) == ("a", "x")} == {(2, 1, 1), (1, 2, None)}


def test_only_changes_are_stored(spark, tmp_path):
    path = str(tmp_path / "history")
    _take(spark, path, 1)
    history.take_in(spark, spark.createDataFrame(DAYS[1], "upload_path string, line string"), 2, path)
    assert history.read_changes(spark, path).where("day = 2").count() == 0
