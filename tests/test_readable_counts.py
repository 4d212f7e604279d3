"""Readable-table counts against a brute-force principals x tables check on random grants."""

import datetime as dt
import random

from tableshift.operators import access as acc

PRIVS = ["USE CATALOG", "USE SCHEMA", "SELECT", "MODIFY"]


def brute_force(principals, tables, grants, members):
    groups = {}
    for m, g in members:
        groups.setdefault(m, set()).add(g)

    def holds(p, priv, secs):
        ids = {p, "account users"} | groups.get(p, set())
        return any((i, priv, s) in grants for i in ids for s in secs)

    out = {}
    for p in principals:
        n = 0
        if holds(p, "USE CATALOG", ["legacy"]):
            for d, t in tables:
                if holds(p, "USE SCHEMA", ["legacy", f"legacy.{d}"]) and \
                        holds(p, "SELECT", ["legacy", f"legacy.{d}", f"legacy.{d}.{t}"]):
                    n += 1
        out[p] = n
    return out


def test_random_grants_match_brute_force(spark):
    # Made-up principals, groups, tables and grants, drawn at random with a fixed seed.
    rng = random.Random(11)
    principals = [f"u{i}" for i in range(12)]
    groups = ["g1", "g2", "g3"]
    tables = [(f"d{d}", f"t{t}") for d in range(4) for t in range(rng.randint(1, 5))]
    members = [(rng.choice(principals), rng.choice(groups)) for _ in range(10)]
    securables = ["legacy", "legacy.d9"] + [f"legacy.{d}" for d, _ in tables] + \
        [f"legacy.{d}.{t}" for d, t in tables] + ["legacy.d0.missing"]
    grantees = principals + groups + ["account users"]
    for trial in range(3):
        grants = {(rng.choice(grantees), rng.choice(PRIVS), rng.choice(securables)) for _ in range(40 + 20 * trial)}
        g = spark.createDataFrame(
            [(p, "TABLE", s, priv, 1, dt.datetime(2024, 1, 1)) for p, priv, s in grants],
            "principal string, securable_type string, securable string, privilege string, "
            "granted_seq long, granted_at timestamp_ntz")
        got = {r.principal: r.readable_tables for r in acc.readable_table_counts(
            spark.createDataFrame([(p,) for p in principals], "principal string"),
            spark.createDataFrame(tables, "database string, tableName string"), g,
            spark.createDataFrame(members, "member string, group_name string")).collect()}
        assert got == brute_force(principals, tables, grants, members), trial
