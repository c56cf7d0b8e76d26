"""Replaying the ledger in one pass equals applying its runs one after another."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

from fiscalflow.fieldmap import TARGET_COLUMNS, target_schema
from fiscalflow.plans import loads, replay


def _time(text):
    try:
        return dt.datetime.fromisoformat(text.strip()) if text and text.strip() else None
    except ValueError:
        return None


def _sequential(target, batch, listed, runs):
    digits = re.compile(r"[0-9]+")
    current = list(target)
    for mode, ini, fin in runs:
        keyb = ini is not None and fin is not None and digits.fullmatch(ini) and digits.fullmatch(fin)
        if mode in (1, 2, 3):
            if keyb:
                lo, hi = int(ini), int(fin)
                piece = [r for r in batch if lo < r[0] <= hi]
            else:
                a, b = _time(ini), _time(fin)
                if a is None or b is None:
                    piece = []
                else:
                    b = b + dt.timedelta(days=1) if len(fin.strip()) == 10 else b + dt.timedelta(microseconds=1)
                    piece = [r for r in batch if r[-1] is not None and a <= r[-1] < b]
        elif mode == 4:
            piece = [r for r in batch if r[0] in listed]
        else:
            piece = list(batch)
        if not piece:
            continue
        if mode in (1, 2, 3):
            if keyb:
                gone = lambda r: lo < r[0] <= hi
            else:
                times = [r[-1] for r in piece if r[-1] is not None]
                if times:
                    wlo, whi = min(times), max(times)
                    gone = lambda r: r[-1] is not None and wlo <= r[-1] <= whi
                else:
                    gone = lambda r: False
        elif mode == 4:
            gone = lambda r: r[0] in listed
        else:
            gone = lambda r: False
        current = [r for r in current if not gone(r)] + piece
    return Counter(current)


def test_replay_equals_sequential_runs(spark, sf001):
    inputs = loads.LoadInputs.from_tables(spark, sf001)
    target = [tuple(r) for r in inputs.target.collect()]
    batch = [tuple(r) for r in inputs.batch.collect()]
    listed = {r[0] for r in inputs.removal_keys.collect() if r[0] is not None}
    runs = [
        (r["tip_execucao"], r["cod_chave_inicial"], r["cod_chave_final"])
        for r in inputs.ledger.where("cod_rotina = 7 AND sts_rotina IN (1, 3) AND cod_estagio >= 3")
        .orderBy("run_ts", "run_id").collect()
    ]
    want = _sequential(target, batch, listed, runs)
    for chunk in (replay.CHUNK, 2):
        got = replay.replay(inputs.target, inputs.batch, inputs.removal_keys, inputs.ledger, chunk)
        assert Counter(tuple(r) for r in got.collect()) == want


def _made_up(spark, runs, batch, target, listed):
    """Small inputs of a replay: (mode, initial, final) per run and (key, receipt time) per row."""
    start = dt.datetime(2026, 1, 1)
    ledger = spark.createDataFrame(
        [(n, start + dt.timedelta(hours=7 * n), 7, mode, 1, 5, lo, hi) for n, (mode, lo, hi) in enumerate(runs)],
        "run_id long, run_ts timestamp_ntz, cod_rotina long, tip_execucao int, sts_rotina int, cod_estagio int, "
        "cod_chave_inicial string, cod_chave_final string",
    )
    frame = lambda rows, load: spark.createDataFrame(
        [(key, *[None] * (len(TARGET_COLUMNS) - 3), load, time) for key, time in rows], target_schema()
    )
    return frame(target, start), frame(batch, start + dt.timedelta(1)), spark.createDataFrame(listed, "ID_NF3E long"), ledger


def test_replay_of_many_overlapping_runs(spark):
    draw = random.Random(3)
    day = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(days=draw.randrange(40), microseconds=draw.choice([0, 1, 86_399_999_999]))
    row = lambda: (draw.randrange(1, 60), draw.choice([None, day(), day(), day()]))
    for _ in range(3):
        runs = []
        for _ in range(draw.choice([5, 30, 120])):
            mode = draw.choice([1, 2, 3, 3, 3, 4, 0, 5] if draw.random() < 0.5 else [1, 2, 3])
            keys = [str(draw.randrange(70)), draw.choice([str(draw.randrange(70)), "9" * 25])]
            days = sorted(day().date().isoformat() for _ in range(2))
            runs.append((mode, *draw.choice([keys, days, [f"{days[0]} 00:00:00", f"{days[1]} 00:00:00"], ["", None]])))
        batch, target = [row() for _ in range(25)], [row() for _ in range(40)]
        listed = [(draw.randrange(60),) for _ in range(4)] + [(None,)]
        inputs = _made_up(spark, runs, batch, target, listed)
        rows = [[tuple(r) for r in frame.collect()] for frame in inputs[:2]]
        want = _sequential(*rows, {key for key, in listed if key is not None}, runs)
        assert Counter(tuple(r) for r in replay.replay(*inputs).collect()) == want


def test_work_does_not_grow_with_runs_times_rows(spark):
    # 1,500 appends of 2,000 rows, of which the last run leaves one copy.
    batch = [(key, dt.datetime(2026, 3, 1)) for key in range(1, 2001)]
    inputs = _made_up(spark, [(0, None, None)] * 1500 + [(2, "0", "5000")], batch, batch[:5], [(None,)])
    written = []
    keep = replay.materialize
    try:
        replay.materialize = lambda df, label: written.append(keep(df, label)) or written[-1]
        assert replay.replay(*inputs).count() == 2000
    finally:
        replay.materialize = keep
    assert max(df.count() for df in written) <= 2000
