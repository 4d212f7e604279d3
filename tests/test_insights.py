"""Open-ended analyses: held-out accuracy of the duration model, anomaly scores against brute force."""

import datetime as dt
import math
import random

import pandas as pd

from tableshift.operators import insights as ins


def test_duration_model_held_out_accuracy(spark):
    # Made-up attempt history: duration grows with size and file count, differs by route, with noise.
    rng = random.Random(7)
    routes = {"CLONE_TABLE": 1.0, "REGISTER": -1.0, "EXTERNALIZE": 0.3}
    rows = []
    for i in range(600):
        route = rng.choice(sorted(routes))
        size = int(10 ** rng.uniform(3, 11))
        files = int(10 ** rng.uniform(0, 4))
        log_d = 0.5 + 0.45 * math.log1p(size) + 0.2 * math.log1p(files) + routes[route] + rng.gauss(0, 0.1)
        rows.append((f"db{i % 7}", f"t{i}", route, math.expm1(log_d), size, files))
    df = spark.createDataFrame(rows, "database string, tableName string, route string, duration_s double, "
                                     "size_bytes bigint, num_files bigint")
    train = df.filter("cast(substr(tableName, 2) as int) % 5 <> 0")
    held = df.filter("cast(substr(tableName, 2) as int) % 5 = 0")
    model = ins.fit_duration_model(train)
    pred = ins.predict_durations(model, held).toPandas()
    y = pred["duration_s"].map(math.log1p)
    p = pred["predicted_seconds"].map(math.log1p)
    ss_res = float(((y - p) ** 2).sum())
    ss_tot = float(((y - y.mean()) ** 2).sum())
    assert 1 - ss_res / ss_tot > 0.95


def test_training_set_keeps_only_completed_real_attempts(spark):
    t0 = dt.datetime(2025, 1, 8, 1, 0, 0)
    attempts = spark.createDataFrame([
        (1, "r", t0, t0 + dt.timedelta(seconds=30), "d", "a", "CLONE_TABLE", False, "Complete", 10),
        (2, "r", t0, t0 + dt.timedelta(seconds=5), "d", "b", "REGISTER", True, "Complete", None),
        (3, "r", t0, None, "d", "c", "REGISTER", False, None, None),
        (4, "r", t0, t0 + dt.timedelta(seconds=9), "d", "e", "REGISTER", False, "boom", None),
    ], "attempt_id long, run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, database string, "
       "tableName string, route string, dry_run boolean, error string, rows_copied long")
    detail = spark.createDataFrame([("d", t, 100, 1) for t in "abce"],
                                   "database string, tableName string, size_bytes long, num_files long")
    got = ins.duration_training_set(attempts, detail).collect()
    assert [(r.tableName, r.duration_s) for r in got] == [("a", 30.0)]


def _brute_force_scores(daily: pd.DataFrame, members: pd.DataFrame, history: int) -> pd.DataFrame:
    out = []
    groups = members.drop_duplicates().groupby("member")["group_name"].apply(list).to_dict()
    for _, r in daily.iterrows():
        mine = daily[daily.principal == r.principal].sort_values("day")
        prev = mine[mine.day < r.day].tail(history)["n_requests"].astype(float)
        z_self = 0.0 if prev.empty else (r.n_requests - prev.mean()) / (prev.std(ddof=0) + 1.0)
        zs = []
        for g in groups.get(r.principal, ["account users"]):
            peers = [p for p in daily[daily.day == r.day].principal
                     if g in groups.get(p, ["account users"])]
            v = daily[(daily.day == r.day) & daily.principal.isin(peers)]["n_requests"].astype(float)
            zs.append((r.n_requests - v.mean()) / (v.std(ddof=0) + 1.0))
        z_peer = max(zs)
        score = max(z_self, 0) + max(z_peer, 0) + 3 * r.n_denied / r.n_requests + 2 * r.n_new_tables / r.n_tables
        out.append((r.principal, r.day, round(z_self, 6), round(z_peer, 6), round(score, 6)))
    return pd.DataFrame(out, columns=["principal", "day", "z_self", "z_peer", "score"])


def test_anomaly_scores_match_brute_force(spark):
    # Made-up daily activity, including a principal in two groups and one in none.
    rng = random.Random(3)
    principals = ["u1", "u2", "u3", "svc"]
    rows = []
    for d in range(12):
        day = dt.date(2024, 3, 1) + dt.timedelta(days=d)
        for p in principals:
            if rng.random() < 0.8:
                n = rng.randint(1, 40) if p != "svc" else rng.randint(200, 400)
                t = rng.randint(1, n)
                rows.append((p, day, n, t, rng.randint(0, t), rng.randint(0, n)))
    daily = spark.createDataFrame(rows, "principal string, day date, n_requests long, n_tables long, "
                                        "n_new_tables long, n_denied long")
    members = spark.createDataFrame([("u1", "analysts"), ("u2", "analysts"), ("u2", "finance"), ("u1", "analysts"),
                                     ("svc", "etl")], "member string, group_name string")
    got = ins.anomaly_scores(daily, members, history_days=5).toPandas()
    want = _brute_force_scores(daily.toPandas(), members.toPandas(), 5)
    merged = got.merge(want, on=["principal", "day"], suffixes=("", "_bf"))
    assert len(merged) == len(want) == len(got)
    for c in ["z_self", "z_peer", "score"]:
        assert (merged[c] - merged[c + "_bf"]).abs().max() < 1e-5, c


def test_duration_model_with_little_history_predicts_means(spark, tmp_path):
    import shutil

    import pyarrow.parquet as pq

    from tableshift.plans import insight_jobs
    from tests.oracle import data_root
    src = data_root() / "odd"
    for t in ["table_listing", "data_files"]:
        shutil.copy(src / f"{t}.parquet", tmp_path / f"{t}.parquet")
    attempts = pq.read_table(src / "move_attempts.parquet")
    pq.write_table(attempts.slice(0, 3), tmp_path / "move_attempts.parquet")
    out = insight_jobs.copy_duration_model(spark, str(tmp_path))
    assert out.count() > 0
    assert out.filter("predicted_seconds is null or predicted_seconds < 0").count() == 0
    assert out.select("route", "predicted_seconds").distinct().count() == out.select("route").distinct().count()
