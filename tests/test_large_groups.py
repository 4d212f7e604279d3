"""Long chains of groups and objects with very many transfers take few rounds and one row for each event."""

from pyspark.sql import functions as F

from tableshift.operators import access


def test_long_chain_of_groups_closes_in_few_rounds(spark, monkeypatch):
    rounds = []
    plain = access.materialize
    monkeypatch.setattr(access, "materialize", lambda df, *a: (rounds.append(a), plain(df, *a))[1])
    chain = spark.range(300).select(F.concat(F.lit("g"), "id").alias("member"), F.concat(F.lit("g"), F.col("id") + 1).alias("group_name"))
    extra = spark.createDataFrame([("ann", "g0"), ("ann", "g250"), ("x", "y"), ("y", "x"), ("ann", "g0")], chain.schema)
    found = {(r.member, r.group_name): r.depth for r in access.transitive_group_membership(chain.unionByName(extra)).collect()}
    assert len(rounds) <= 12
    expected = {(f"g{a}", f"g{b}"): b - a for a in range(301) for b in range(a + 1, 301)}
    expected |= {("ann", f"g{b}"): min(b + 1, b - 249 if b >= 250 else b + 1) for b in range(301)}
    assert found == expected | {("x", "y"): 1, ("y", "x"): 1, ("x", "x"): 2, ("y", "y"): 2}


def test_owner_at_event_with_many_transfers(spark):
    # Seqs divisible by 3 are transfers of one busy object, all others events on it; a quiet object has no owner at first.
    log = spark.range(0, 60000, 3).select(F.lit("TABLE").alias("securable_type"), F.lit("busy").alias("securable"), F.col("id").alias("seq"),
                                          F.concat(F.lit("u"), "id").alias("owner"))
    log = log.unionByName(spark.createDataFrame([("TABLE", "quiet", 70000, "late")], log.schema))
    events = spark.range(60000).filter("id % 3 > 0").select(F.col("id").alias("seq"), F.lit("TABLE").alias("securable_type"), F.lit("busy").alias("securable"))
    events = events.unionByName(spark.createDataFrame([(69999, "TABLE", "quiet"), (70001, "TABLE", "quiet"), (5, "TABLE", "unknown")], events.schema))
    found = access.owner_at_event(events, log)
    assert found.count() == 40003
    busy = found.filter("securable = 'busy'")
    assert busy.filter(F.col("owner") != F.concat(F.lit("u"), F.col("seq") - F.col("seq") % 3)).isEmpty() and busy.filter("owner IS NULL").isEmpty()
    assert {(r.seq, r.owner) for r in found.filter("securable <> 'busy'").collect()} == {(69999, None), (70001, "late"), (5, None)}
