"""Shopping sessions and the line ledger, restarted between arrivals and compared with a pass by hand."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from basketry import schemas
from basketry.streaming import changelog, jobs, ledger, sessions

T0 = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)


def made_up_lines(seed, size=500):
    """Purchase lines with nulls, repeats, late arrivals and gaps of exactly half an hour."""
    draw, rows = random.Random(seed), []
    for _ in range(size):
        bought = draw.choice([None, *[T0 + 10 * n * MINUTE for n in range(600)]])
        wait = draw.choice([0, 1, 5, 60, 1440, 1441, 3000]) * MINUTE
        arrived = (bought or T0 + 3000 * MINUTE) + wait
        rows.append((draw.choice([None, 1, 2, 3, 4]), draw.choice([None, 1, 2]), draw.randrange(2), draw.choice([None, 1, 3]), bought, arrived))
    for row in draw.sample(rows, size // 3):  # delivered again
        for wait in draw.sample([1, 2000, 2880, 2881, 5762, 9000], draw.randrange(1, 5)):
            rows.append((*row[:5], row[5] + wait * MINUTE))
    return sorted(rows + rows[:20], key=lambda r: r[5])


def replay(spark, tmp_path, rows, start, batches):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    ends = [len(rows) * i // batches for i in range(batches + 1)]
    for begin, end in zip(ends, ends[1:]):
        spark.createDataFrame(rows[begin:end], schemas.PURCHASE_LINES).write.mode("append").parquet(source)
        start(jobs.line_stream(spark, source), sink, checkpoint).awaitTermination()
    return sink


def plain(rows):
    aware = lambda v: v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
    return sorted([tuple(map(aware, row)) for row in rows], key=str)


@pytest.mark.parametrize("batches", [1, 4])
def test_sessions(spark, tmp_path, batches):
    rows = made_up_lines(batches)
    by_user, late = defaultdict(list), []
    for row in rows:
        if row[1] is not None and row[4] is not None:
            (late if row[5] - row[4] > 1440 * MINUTE else by_user[row[1]]).append(row)
    expected = []
    for user, own in by_user.items():
        own.sort(key=lambda r: r[4])
        cuts = [0, *[i for i in range(1, len(own)) if own[i][4] - own[i - 1][4] > 30 * MINUTE], len(own)]
        for part in (own[a:b] for a, b in zip(cuts, cuts[1:])):
            purchases = len({r[0] for r in part} - {None})
            expected.append((user, part[0][4], part[-1][4], len(part), purchases, sum(r[3] or 0 for r in part)))
    sink = replay(spark, tmp_path, rows, sessions.start_shopping_sessions, batches)
    assert plain(sessions.shopping_sessions_result(spark, sink).collect()) == plain(expected)
    assert plain(sessions.late_lines(spark, sink).collect()) == plain(late)
    newest = changelog.newest_batch(spark, f"{sink}/clock")
    still_open = changelog.read_batch(spark, f"{sink}/open_cells", sessions.CELLS, newest)
    assert newest == batches - 1 and still_open.count() < 20


@pytest.mark.parametrize("batches", [1, 5])
def test_ledger(spark, tmp_path, batches):
    rows = made_up_lines(10 + batches)
    last, kept, dropped = {}, [], []
    for row in rows:
        before = last.get(row[:5])
        if before is None or before == row[5] or row[5] - before > 2880 * MINUTE:
            last[row[:5]] = row[5]
            kept.append(row)
        else:
            dropped.append(row)
    sink = replay(spark, tmp_path, rows, ledger.start_line_ledger, batches)
    assert plain(ledger.line_ledger_result(spark, sink).collect()) == plain(kept)
    assert plain(ledger.dropped_deliveries(spark, sink).collect()) == plain(dropped)
    recent = changelog.read_batch(spark, f"{sink}/recent", ledger.KEPT, changelog.newest_batch(spark, f"{sink}/recent"))
    assert 0 < recent.count() < len(last) / 2


def test_sessions_of_a_batch_are_computed_once(spark, tmp_path, monkeypatch):
    """What a batch writes comes from the same persisted sums, and these are released after it."""
    plans, write = {}, changelog.write_batch

    def noted(df, sink, batch_id):
        plans[sink.rsplit("/", 1)[1], batch_id] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, sink, batch_id)

    monkeypatch.setattr(changelog, "write_batch", noted)
    persisted = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before = persisted()
    replay(spark, tmp_path, made_up_lines(3, 60), sessions.start_shopping_sessions, 2)
    assert all("InMemoryRelation" in plans[part, n] for part in ("closed", "open_cells", "open_purchases") for n in range(2))
    assert persisted() == before


def test_only_repeated_lines_are_staged_for_the_ledger(spark, tmp_path, monkeypatch):
    """Lines that come once go straight to the ledger; dropped deliveries don't need the batch read again."""
    staged, rows, dropped_from, write = ledger.staged, [], [], changelog.write_batch

    def counted(df, name):
        out = staged(df, name)
        rows.append(out.count())
        return out

    def noted(df, sink, batch_id):
        if sink.endswith("/dropped"):
            dropped_from.extend(df.inputFiles())
        write(df, sink, batch_id)

    monkeypatch.setattr(ledger, "staged", counted)
    monkeypatch.setattr(changelog, "write_batch", noted)
    lines = [(n, 1, 1, 1, T0, T0 + n * MINUTE) for n in range(40)]
    sink = replay(spark, tmp_path, lines, ledger.start_line_ledger, 2)
    assert plain(ledger.line_ledger_result(spark, sink).collect()) == plain(lines)
    assert rows and not any(rows)
    assert not [f for f in dropped_from if f"{tmp_path.name}/source" in f]


def test_ledger_keeps_lines_without_an_arrival_time(spark, tmp_path):
    """They are neither dropped nor a reason to drop others; a batch without lines changes nothing."""
    first, other = (1, 1, 1, 1, T0), (2, None, 1, None, None)
    untimed = [(*first, None), (*first, None), (*other, None)]
    batches = [untimed + [(*first, T0), (*first, T0 + MINUTE)], [], untimed + [(*other, T0 + 2 * MINUTE), (*first, T0 + 3 * MINUTE)], untimed]
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    for rows in batches:
        spark.createDataFrame(rows, schemas.PURCHASE_LINES).coalesce(1).write.mode("append").parquet(source)
        ledger.start_line_ledger(jobs.line_stream(spark, source), sink, checkpoint).awaitTermination()
    assert plain(ledger.line_ledger_result(spark, sink).collect()) == plain(3 * untimed + [(*first, T0), (*other, T0 + 2 * MINUTE)])
    assert plain(ledger.dropped_deliveries(spark, sink).collect()) == plain([(*first, T0 + MINUTE), (*first, T0 + 3 * MINUTE)])
