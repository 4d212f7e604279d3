"""Access analysis over grant, ownership, membership and request logs.

These operators report on access; they enforce nothing. The rules:

* A GRANT or REVOKE event names one or more privileges. Per (principal, securable_type, securable,
  privilege) the event with the largest ``seq`` decides, and the grant is in force when it is a GRANT.
  Redelivered events (same ``seq``) and arrival order change nothing.
* A grant flows down the name tree: a grant on catalog ``c`` applies to ``c.s`` and ``c.s.t``.
* A grant to a group reaches its members; ``account users`` reaches everyone.
* Reading or writing a table needs USE CATALOG on its catalog, USE SCHEMA on its schema and the
  action's privilege on the table (each possibly inherited). Ownership grants nothing.

Requests are checked starting from the requests and walking up to their ancestors, never by expanding
grants to every user: a grant to ``account users`` would otherwise fan out to users x tables. Checks
run on deduplicated keys (principal and object), so a hot table or principal costs one key.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshift.functions import ntz_literal
from tableshift.functions.names import quote_ident
from tableshift.functions.privileges import (ALL_USERS, KNOWN_PRIVILEGES, SECURABLE_TYPES,
                                             normalize_privilege)
from tableshift.operators.fingerprints import hash_sums
from tableshift.operators.joins import broadcast_if_small, join_large, join_small, materialize

GRANT_COLUMNS = ["principal", "securable_type", "securable", "privilege", "granted_seq", "granted_at"]


# --------------------------------------------------------------------------------------------
# Grants in force
# --------------------------------------------------------------------------------------------

def privilege_events(grant_log: DataFrame) -> DataFrame:
    """One row per (event, normalized privilege), unknown privilege names dropped."""
    ev = grant_log.select("seq", "event_time", "action", "principal", "securable_type", "securable",
                          F.explode("privileges").alias("_p"))
    return (ev.withColumn("privilege", normalize_privilege(F.col("_p"))).drop("_p")
            .filter(F.col("privilege").isin(*KNOWN_PRIVILEGES)))


def current_grants(grant_log: DataFrame, as_of=None) -> DataFrame:
    """Grants in force, optionally as of a past event time.

    The reduction uses only fixed-width aggregates (max of seq, max_by of a timestamp), so it runs as
    a hash aggregation with map-side combining; a hot (principal, securable) key collapses to one
    partial row per partition before the shuffle.
    """
    log = grant_log if as_of is None else grant_log.filter(
        F.col("event_time") <= ntz_literal(as_of))
    keys = ["principal", "securable_type", "securable", "privilege"]
    agg = privilege_events(log).groupBy(*keys).agg(
        F.max("seq").alias("granted_seq"),
        F.max(F.when(F.col("action") == "GRANT", F.col("seq"))).alias("_last_grant"),
        F.max_by("event_time", "seq").alias("granted_at"))
    return agg.filter(F.col("_last_grant") == F.col("granted_seq")).select(*GRANT_COLUMNS)


def show_grants(grants: DataFrame, targets: Iterable[tuple[str, str]]) -> DataFrame:
    """Grants made directly on the given (securable_type, securable) targets."""
    spark = grants.sparkSession
    t = spark.createDataFrame(list(targets), "securable_type string, securable string")
    # The targets are a parameter list held on the driver: their size is known, so they are broadcast.
    return grants.join(F.broadcast(t), ["securable_type", "securable"], "left_semi").select(*GRANT_COLUMNS)


# --------------------------------------------------------------------------------------------
# Principals and groups
# --------------------------------------------------------------------------------------------

def membership_edges(memberships: DataFrame) -> DataFrame:
    return memberships.select("member", "group_name").distinct()


def identities(principals: DataFrame, group_edges: DataFrame) -> DataFrame:
    """(principal, identity): the principal itself, ``account users`` and each group it is in.

    ``group_edges`` has (member, group_name): direct memberships, or a transitive closure.
    """
    p = principals.select("principal").distinct()
    groups = join_large(group_edges.select(F.col("member").alias("principal"), F.col("group_name").alias("identity")), p, "principal", "left_semi")
    return (p.withColumn("identity", F.col("principal"))
            .unionByName(p.withColumn("identity", F.lit(ALL_USERS)))
            .unionByName(groups).distinct())


def stand_ins(principals: DataFrame, group_edges: DataFrame, grants: DataFrame) -> DataFrame:
    """(principal, stand_in): principals that the same grants reach share one of them as their stand-in.

    These are principals without grants of their own that are in the same groups, groups without grants aside. What
    a stand-in may do holds for all it stands for, so rights are worked out per class of principals and not per member.
    """
    reached = join_large(identities(principals, group_edges), grants.select(F.col("principal").alias("identity")).distinct(), "identity", "left_semi")
    first, second = hash_sums(F.col("identity"))
    sets = join_large(principals.select("principal").distinct().filter("principal IS NOT NULL"),
                      reached.groupBy("principal").agg(F.struct(first.alias("a"), second.alias("b")).alias("_set")), "principal", "left")
    nothing = F.struct(*[F.lit(0).cast("decimal(38,0)").alias(half) for half in "ab"])
    sets = materialize(sets.select("principal", F.coalesce("_set", nothing).alias("_set")), "identity-sets")
    return materialize(join_small(sets, sets.groupBy("_set").agg(F.min("principal").alias("stand_in")), ["_set"]).drop("_set"), "stand-ins")


def transitive_group_membership(memberships: DataFrame) -> DataFrame:
    """Every (member, group) joined by a chain of memberships, with the shortest chain length.

    The graph of groups is closed first, by doubling: chains of up to twice the length known so far begin with one of exactly
    that length. So a chain of n groups takes log2(n) rounds, and cycles end by themselves. Each round's new pairs are
    written once. Members, of which there are many more than groups, are joined to the closed graph at the end.
    """
    edges = materialize(membership_edges(memberships))
    names = edges.select(F.col("group_name").alias("member")).distinct()
    closed = materialize(join_large(edges, names, "member", "left_semi").withColumn("depth", F.lit(1)), "group-pairs")
    known = 1
    while True:
        firsts = closed.filter(F.col("depth") == known).select("member", F.col("group_name").alias("via"), F.col("depth").alias("first"))
        longer = join_large(firsts, closed.select(F.col("member").alias("via"), "group_name", "depth"), "via").groupBy("member", "group_name").agg(
            F.min(F.col("first") + F.col("depth")).alias("depth"))
        new = materialize(join_large(longer, closed, ["member", "group_name"], "left_anti"), "group-pairs")
        if new.isEmpty():
            break
        closed, known = closed.unionByName(new), known * 2
    beyond = join_small(edges, closed.select(F.col("member").alias("group_name"), F.col("group_name").alias("upper"), "depth"), ["group_name"])
    pairs = edges.withColumn("depth", F.lit(1)).unionByName(beyond.select("member", F.col("upper").alias("group_name"), (F.col("depth") + 1).alias("depth")))
    return pairs.groupBy("member", "group_name").agg(F.min("depth").cast("int").alias("depth"))


# --------------------------------------------------------------------------------------------
# Names in the request log
# --------------------------------------------------------------------------------------------

def object_keys(tables: DataFrame, catalog: str) -> DataFrame:
    """Lower-cased (catalog, database, tableName) keys of a table list."""
    return tables.select(F.lit(catalog).alias("catalog"), F.lower("database").alias("database"),
                         F.lower("tableName").alias("tableName")).distinct()


def complete_names(requests: DataFrame) -> DataFrame:
    """Table requests with catalog, database and tableName, completed from each request's current catalog and schema."""
    parts = F.split(F.lower(F.replace(F.col("name"), F.lit("`"), F.lit(""))), "\\.", -1)
    n = F.size(parts)
    cur_cat = F.lower(F.coalesce(F.col("current_catalog"), F.lit("legacy")))
    cur_sch = F.lower(F.coalesce(F.col("current_schema"), F.lit("default")))
    return requests.filter(F.col("name").isNotNull()).withColumn("_parts", parts).withColumns({
        "catalog": F.when(n >= 3, F.element_at(parts, -3)).otherwise(cur_cat),
        "database": F.when(n >= 2, F.element_at(parts, -2)).otherwise(cur_sch),
        "tableName": F.element_at(parts, -1),
    }).drop("_parts")


def resolve_names(requests: DataFrame, known_objects: DataFrame) -> DataFrame:
    """Complete each table name from the request's current catalog and schema; flag unknown tables.

    Keeps all request columns and adds catalog, database, tableName and ``known``.
    """
    known = known_objects.withColumn("known", F.lit(True))
    return (join_small(complete_names(requests), known, ["catalog", "database", "tableName"], "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


# --------------------------------------------------------------------------------------------
# Table access decisions
# --------------------------------------------------------------------------------------------

def _held(keys: DataFrame, key_cols: list[str], ids: DataFrame, grants: DataFrame,
          privilege: Column, securables: list[Column], flag: str) -> DataFrame:
    """Keys (with a principal) for which some identity holds ``privilege`` on one of ``securables``."""
    cand = (keys.join(ids, "principal")
            .withColumn("_sec", F.explode(F.array(*securables)))
            .withColumn("_priv", privilege))
    g = grants.select(F.col("principal").alias("identity"), F.col("privilege").alias("_priv"),
                      F.col("securable").alias("_sec"))
    return (cand.join(g, ["identity", "_priv", "_sec"], "left_semi")
            .select(*key_cols).distinct().withColumn(flag, F.lit(True)))


def _held_there(wanted: DataFrame, ids: DataFrame, grants: DataFrame) -> DataFrame:
    """What the principals of ``wanted`` (stand_in, securable) hold there: stand_in, securable, held; no row for nothing.

    Only grants on the wanted objects count, and only identities with such grants are paired with what is wanted.
    """
    wanted = wanted.distinct()
    here = materialize(join_small(grants.withColumnRenamed("principal", "identity"), wanted.select("securable").distinct(), ["securable"], "left_semi"), "grants-there")
    reached = join_large(ids, here.select("identity").distinct(), "identity", "left_semi")
    return materialize(join_large(join_large(wanted, reached, "stand_in"), here, ["identity", "securable"])
                       .groupBy("stand_in", "securable").agg(F.collect_set("privilege").alias("held")), "held")


def _rights_on_catalogs(catalogs: DataFrame, ids: DataFrame, grants: DataFrame) -> DataFrame:
    """(stand_in, on_catalogs): the privileges that each one holds on ``catalogs`` (securable), by catalog."""
    here = join_small(grants.withColumnRenamed("principal", "identity"), catalogs.distinct(), ["securable"], "left_semi")
    held = join_large(ids, here, "identity").groupBy("stand_in", "securable").agg(F.collect_set("privilege").alias("held"))
    return held.groupBy("stand_in").agg(F.map_from_entries(F.collect_list(F.struct("securable", "held"))).alias("on_catalogs"))


def check_table_access(resolved: DataFrame, grants: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Every resolved table request with its decision (request columns kept, apart from the name as typed and the path).

    Rights are worked out once for each class of principals (:func:`stand_ins`) and checked from the catalog down. What principals
    hold on catalogs is little and comes along with their class. Requests that fail there are settled, and only the others
    are looked up on their schema; those that this leaves open, on their table. So the many grants on tables meet few requests.
    """
    grants = materialize(grants.select("principal", "securable", "privilege"), "grants")
    resolved = resolved.drop("name", "current_catalog", "current_schema", "path")
    who = stand_ins(resolved.select("principal"), group_edges, grants)
    ids = materialize(identities(who.select(F.col("stand_in").alias("principal")), group_edges).withColumnRenamed("principal", "stand_in"), "identities")
    rights = _rights_on_catalogs(resolved.select(F.col("catalog").alias("securable")), ids, grants)
    who = materialize(join_large(who, rights, "stand_in", "left"), "principals")

    nothing = F.array().cast("array<string>")
    kept = [*resolved.columns, "decision"]
    held = F.coalesce(F.col("on_catalogs")[F.col("catalog")], nothing)
    # Without a principal or an action there is nothing to decide.
    asked = F.col("known") & F.col("stand_in").isNotNull() & F.col("action").isNotNull()
    first = (F.when(~F.col("known"), F.lit("NO_SUCH_OBJECT"))
             .when(asked & ~F.array_contains("held", "USE CATALOG"), F.lit("NO_USE_CATALOG")))
    requests = join_small(resolved, who, ["principal"], "left").withColumn("held", held).withColumn("decision", first)
    open_ = asked & F.col("decision").isNull()
    requests = materialize(requests.select(*kept, F.when(open_, F.col("stand_in")).alias("stand_in"), F.when(open_, F.col("held")).alias("above")), "requests")
    decided = [requests.filter("stand_in IS NULL").select(kept)]

    def look_up(requests: DataFrame, *name: str) -> DataFrame:
        """The requests with what is held on the object of this name added to ``above``."""
        named = requests.withColumn("securable", F.concat_ws(".", *name))
        found = join_small(named, _held_there(named.select("stand_in", "securable"), ids, grants), ["stand_in", "securable"], "left")
        return found.withColumn("above", F.concat("above", F.coalesce("held", nothing))).drop("held", "securable")

    may = F.when(F.array_contains("above", F.col("action")), F.lit("ALLOWED"))
    on_schema = look_up(requests.filter("stand_in IS NOT NULL"), "catalog", "database").withColumn(
        "decision", F.when(~F.array_contains("above", "USE SCHEMA"), F.lit("NO_USE_SCHEMA")).otherwise(may))
    on_schema = materialize(on_schema, "requests")
    decided.append(on_schema.filter("decision IS NOT NULL").select(kept))
    on_table = look_up(on_schema.filter("decision IS NULL"), "catalog", "database", "tableName")
    decided.append(on_table.withColumn("decision", F.coalesce(may, F.lit("NO_PRIVILEGE"))).select(kept))
    return decided[0].unionByName(decided[1]).unionByName(decided[2])


def readable_table_counts(principals: DataFrame, tables: DataFrame, grants: DataFrame,
                          group_edges: DataFrame, catalog: str = "legacy") -> DataFrame:
    """Per principal, how many tables it may read (USE CATALOG, USE SCHEMA and SELECT held).

    Never expands principals x tables. Grants to ``account users`` give per-schema figures shared by
    everyone; catalog-level grants make a principal's total one of four precomputed sums (USE SCHEMA
    and SELECT on the catalog held or not); only schemas where a principal holds a private
    schema- or table-level grant get a per-principal correction, computed from those grants alone.
    All this is done once for each class of principals with the same grants (:func:`stand_ins`).
    """
    keys = ["database", "tableName"]
    t = tables.select(*keys).distinct()
    rel = grants.filter(F.col("privilege").isin("USE CATALOG", "USE SCHEMA", "SELECT")).select(
        "principal", "privilege", "securable")
    who = stand_ins(principals, group_edges, rel)
    p = who.select(F.col("stand_in").alias("principal")).distinct()
    sch_objs = t.select("database").distinct().withColumn("securable", F.concat_ws(".", F.lit(catalog), "database"))
    tab_objs = t.withColumn("securable", F.concat_ws(".", F.lit(catalog), "database", "tableName"))

    def has(priv: str) -> Column:
        return F.max((F.col("privilege") == priv).cast("int")) == 1

    # Public grants (to everyone): catalog flags as scalars, per-schema figures as a small frame.
    pub = rel.filter(F.col("principal") == ALL_USERS)
    pub_cat = {r[0] for r in pub.filter(F.col("securable") == catalog).select("privilege").distinct().collect()}
    pub_sch = (join_small(pub, sch_objs, ["securable"]).groupBy("database")
               .agg(has("USE SCHEMA").alias("pub_sch"), has("SELECT").alias("pub_sel")))
    pub_tab = (join_small(pub.filter(F.col("privilege") == "SELECT"), tab_objs, ["securable"])
               .select(*keys).distinct())
    stats = materialize(
        t.groupBy("database").agg(F.count(F.lit(1)).alias("n"))
        .join(pub_sch, "database", "left")
        .join(pub_tab.groupBy("database").agg(F.count(F.lit(1)).alias("pub_t")), "database", "left")
        .select("database", "n", F.coalesce("pub_sch", F.lit(False)).alias("pub_sch"),
                F.coalesce("pub_sel", F.lit(False)).alias("pub_sel"),
                F.coalesce("pub_t", F.lit(0)).alias("pub_t")))

    def count_in_schema(sch: Column, sel: Column, extra_t: Column) -> Column:
        return F.when(sch, F.when(sel, F.col("n")).otherwise(F.col("pub_t") + extra_t)).otherwise(F.lit(0))

    # Totals over all schemas for each combination of catalog-level USE SCHEMA and SELECT.
    sums = stats.agg(*[
        F.sum(count_in_schema(F.lit(a) | F.col("pub_sch"), F.lit(b) | F.col("pub_sel"), F.lit(0))).alias(f"g{int(a)}{int(b)}")
        for a in (False, True) for b in (False, True)]).first()
    g = {k: (sums[k] or 0) for k in ("g00", "g01", "g10", "g11")}

    # Private grants: to the principal itself or to one of its groups.
    ids = identities(p, group_edges).filter(F.col("identity") != ALL_USERS)
    mine = (ids.join(rel.withColumnRenamed("principal", "identity"), "identity")
            .select("principal", "privilege", "securable").distinct())
    mine = materialize(mine)
    prv_cat = (mine.filter(F.col("securable") == catalog).groupBy("principal")
               .agg(has("USE CATALOG").alias("c_cat"), has("USE SCHEMA").alias("c_sch"), has("SELECT").alias("c_sel")))
    pc = (p.join(prv_cat, "principal", "left")
          .select("principal",
                  (F.coalesce("c_cat", F.lit(False)) | F.lit("USE CATALOG" in pub_cat)).alias("cat"),
                  (F.coalesce("c_sch", F.lit(False)) | F.lit("USE SCHEMA" in pub_cat)).alias("sch_c"),
                  (F.coalesce("c_sel", F.lit(False)) | F.lit("SELECT" in pub_cat)).alias("sel_c")))
    prv_sch = (join_small(mine, sch_objs, ["securable"]).groupBy("principal", "database")
               .agg(has("USE SCHEMA").alias("p_sch"), has("SELECT").alias("p_sel")))
    prv_tab = (join_small(mine.filter(F.col("privilege") == "SELECT"), tab_objs, ["securable"])
               .select("principal", *keys).distinct()
               .join(pub_tab, keys, "left_anti")
               .groupBy("principal", "database").agg(F.count(F.lit(1)).alias("p_t")))
    spec = (prv_sch.join(prv_tab, ["principal", "database"], "full_outer")
            .join(stats, "database").join(pc, "principal"))
    sch_gen = F.col("sch_c") | F.col("pub_sch")
    sel_gen = F.col("sel_c") | F.col("pub_sel")
    generic = count_in_schema(sch_gen, sel_gen, F.lit(0))
    specific = count_in_schema(sch_gen | F.coalesce("p_sch", F.lit(False)),
                               sel_gen | F.coalesce("p_sel", F.lit(False)), F.coalesce("p_t", F.lit(0)))
    delta = spec.groupBy("principal").agg(F.sum(specific - generic).alias("_delta"))
    base = (F.when(~F.col("sch_c") & ~F.col("sel_c"), F.lit(g["g00"]))
            .when(~F.col("sch_c") & F.col("sel_c"), F.lit(g["g01"]))
            .when(F.col("sch_c") & ~F.col("sel_c"), F.lit(g["g10"]))
            .otherwise(F.lit(g["g11"])))
    out = pc.join(delta, "principal", "left")
    n = F.when(F.col("cat"), base + F.coalesce("_delta", F.lit(0))).otherwise(F.lit(0))
    counts = out.select(F.col("principal").alias("stand_in"), n.cast("bigint").alias("readable_tables"))
    return join_small(who, counts, ["stand_in"]).select("principal", "readable_tables")


# --------------------------------------------------------------------------------------------
# File access through external locations
# --------------------------------------------------------------------------------------------

def check_file_access(file_requests: DataFrame, ext_locations: DataFrame, grants: DataFrame,
                      group_edges: DataFrame) -> DataFrame:
    """Decide READ FILES / WRITE FILES / CREATE EXTERNAL TABLE requests by the covering location."""
    from tableshift.operators import storage as st
    r = file_requests.filter(F.col("path").isNotNull()).select("request_id", "principal", "action", "path")
    located = st.attach_deepest_left(r, "path", st.location_owners(ext_locations), include_self=True)
    located = materialize(located.select("request_id", "principal", "action",
                                         F.col("_owner.name").alias("location_name")))
    keys = located.filter(F.col("location_name").isNotNull()).select(
        "principal", "action", "location_name").distinct()
    ids = identities(keys, group_edges)
    g = grants.filter(F.col("securable_type") == "EXTERNAL LOCATION")
    held = _held(keys, ["principal", "action", "location_name"], ids, g, F.col("action"),
                 [F.col("location_name")], "_ok")
    j = located.join(held, ["principal", "action", "location_name"], "left")
    decision = (F.when(F.col("location_name").isNull(), F.lit("NO_LOCATION"))
                .when(F.col("_ok").isNull(), F.lit("NO_PRIVILEGE")).otherwise(F.lit("ALLOWED")))
    return j.select("request_id", "principal", "action", "location_name", decision.alias("decision"))


# --------------------------------------------------------------------------------------------
# Owners and authority
# --------------------------------------------------------------------------------------------

def current_owners(ownership_log: DataFrame) -> DataFrame:
    """Creator, current owner, since when, and number of transfers per object."""
    return (ownership_log.groupBy("securable_type", "securable")
            .agg(F.max_by("owner", "seq").alias("owner"), F.max_by("event_time", "seq").alias("since"),
                 F.min_by("owner", "seq").alias("created_by"),
                 (F.count(F.lit(1)) - 1).cast("bigint").alias("transfers")))


def unknown_privileges(privileges: Column) -> Column:
    """Sorted distinct normalized names outside the known privileges ('' kept for blank names)."""
    norm = F.transform(privileges, normalize_privilege)
    return F.array_sort(F.array_distinct(F.filter(norm, lambda p: ~p.isin(*KNOWN_PRIVILEGES))))


def owner_at_event(events: DataFrame, ownership_log: DataFrame) -> DataFrame:
    """Add ``owner``: the object's owner by the latest ownership row with a smaller seq, null if there is none.

    Both logs are merged in order of object and seq and cut into ranges. Each range passes its last owner down its
    rows, and on to the next range where an object continues there. So every event stays one row, and an
    object with very many events or transfers is spread over many tasks.
    """
    key = ["securable_type", "securable"]
    merged = events.drop("owner").withColumn("_event", F.lit(True)).unionByName(ownership_log.select(*key, "seq", "owner"), allowMissingColumns=True)
    ranges = materialize(merged.repartitionByRange(*key, "seq").withColumn("_range", F.spark_partition_id()), "ownership")
    of_range, of_object = Window.partitionBy(*key, "_range").orderBy("seq"), Window.partitionBy(*key).orderBy("_range")
    earlier = (Window.unboundedPreceding, -1)
    last = ranges.groupBy(*key, "_range").agg(F.max_by("owner", F.when(F.col("owner").isNotNull(), F.col("seq"))).alias("_last"))
    # An object continues in another range at most once for each border between ranges, so these rows are few.
    carried = last.withColumn("_carried", F.last("_last", ignorenulls=True).over(of_object.rowsBetween(*earlier))).filter("_carried IS NOT NULL")
    placed = ranges.withColumn("owner", F.last("owner", ignorenulls=True).over(of_range.rowsBetween(*earlier))).filter("_event")
    return placed.join(F.broadcast(carried.drop("_last")), [*key, "_range"], "left").select(
        *events.drop("owner").columns, F.coalesce("owner", "_carried").alias("owner"))


def admins(memberships: DataFrame, admin_group: str = "metastore admins") -> DataFrame:
    members = memberships.filter(F.col("group_name") == admin_group).select(F.col("member").alias("actor"))
    return members.unionByName(members.sparkSession.createDataFrame([(admin_group,)], "actor string")).distinct()


def audit_grant_authority(grant_log: DataFrame, ownership_log: DataFrame, memberships: DataFrame) -> DataFrame:
    """Events by someone neither admin nor the object's owner at the time, or naming unknown privileges."""
    events = grant_log.dropDuplicates(["seq"]).select(
        "seq", "event_time", "actor", "securable_type", "securable", "privileges")
    with_owner = owner_at_event(events, ownership_log)
    adm = broadcast_if_small(admins(memberships).withColumn("_admin", F.lit(True)))
    j = with_owner.join(adm, "actor", "left")
    not_auth = F.col("_admin").isNull() & ~F.col("actor").eqNullSafe(F.col("owner"))
    out = j.select("seq", "event_time", "actor", "securable_type", "securable",
                   not_auth.alias("not_authorized"), unknown_privileges(F.col("privileges")).alias("unknown_privileges"))
    return out.filter(F.col("not_authorized") | (F.size("unknown_privileges") > 0))


def grant_event_problem() -> Column:
    """First failing check of a raw grant event, NULL when it passes every check."""
    norm = F.transform(F.col("privileges"), normalize_privilege)
    n_known = F.size(F.filter(norm, lambda p: p.isin(*KNOWN_PRIVILEGES)))
    return (F.when(~F.col("action").isin("GRANT", "REVOKE"), F.lit("BAD_ACTION"))
            .when(~F.col("securable_type").isin(*SECURABLE_TYPES), F.lit("BAD_TYPE"))
            .when(n_known == 0, F.lit("NO_KNOWN_PRIVILEGE"))
            .when(n_known < F.size(norm), F.lit("PARTLY_UNKNOWN")))


def grant_log_quarantine(grant_log: DataFrame) -> DataFrame:
    """Per distinct seq failing a check, the first failing reason and the number of raw copies."""
    return (grant_log.withColumn("reason", grant_event_problem())
            .groupBy("seq").agg(F.first("reason").alias("reason"), F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("reason").isNotNull()))


def split_grant_log(grant_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events passing every check, unchanged; failing raw rows with their ``reason``)."""
    tagged = grant_log.withColumn("reason", grant_event_problem())
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


# --------------------------------------------------------------------------------------------
# Effective privileges and grant carry-over
# --------------------------------------------------------------------------------------------

def catalog_objects(tables: DataFrame, catalog: str = "legacy") -> DataFrame:
    """(securable_type, securable, ancestors) for the catalog, its schemas and its tables."""
    spark = tables.sparkSession
    cat = spark.createDataFrame([("CATALOG", catalog)], "securable_type string, securable string") \
        .withColumn("_anc", F.array(F.lit(catalog)))
    schemas = tables.select("database").distinct().select(
        F.lit("SCHEMA").alias("securable_type"), F.concat_ws(".", F.lit(catalog), "database").alias("securable"),
        F.array(F.lit(catalog), F.concat_ws(".", F.lit(catalog), "database")).alias("_anc"))
    tabs = tables.select("database", "tableName").distinct().select(
        F.lit("TABLE").alias("securable_type"),
        F.concat_ws(".", F.lit(catalog), "database", "tableName").alias("securable"),
        F.array(F.lit(catalog), F.concat_ws(".", F.lit(catalog), "database"),
                F.concat_ws(".", F.lit(catalog), "database", "tableName")).alias("_anc"))
    return cat.unionByName(schemas).unionByName(tabs)


def effective_privileges(grants: DataFrame, tables: DataFrame, group_edges: DataFrame,
                         principals: Iterable[str], catalog: str = "legacy") -> DataFrame:
    """For chosen principals, every privilege they hold on each object and where it came from."""
    spark = grants.sparkSession
    chosen = spark.createDataFrame([(p,) for p in principals], "principal string")
    ids = identities(chosen, group_edges).select("principal", F.col("identity").alias("source_principal"))
    reach = (join_small(grants.withColumnRenamed("principal", "source_principal"), ids, ["source_principal"])
             .select("principal", "privilege", "source_principal", F.col("securable").alias("source_securable")))
    objs = catalog_objects(tables, catalog).select("securable_type", "securable",
                                                   F.explode("_anc").alias("source_securable"))
    return (join_small(objs, reach, ["source_securable"])
            .select("principal", "securable_type", "securable", "privilege", "source_principal",
                    "source_securable").distinct())


def migrate_grants(grants: DataFrame, dest_listing: DataFrame, source_catalog: str = "legacy",
                   dest_catalog: str = "modern") -> DataFrame:
    """Grants on source objects that exist in the destination, renamed, with GRANT statements."""
    d = dest_listing.select("database", "tableName").distinct()
    schemas = d.select("database").distinct().select(
        F.lit("SCHEMA").alias("securable_type"),
        F.concat_ws(".", F.lit(source_catalog), "database").alias("securable"),
        F.array(F.lit(dest_catalog), F.col("database")).alias("_parts"))
    tabs = d.select(F.lit("TABLE").alias("securable_type"),
                    F.concat_ws(".", F.lit(source_catalog), "database", "tableName").alias("securable"),
                    F.array(F.lit(dest_catalog), F.col("database"), F.col("tableName")).alias("_parts"))
    cat = dest_listing.sparkSession.createDataFrame(
        [("CATALOG", source_catalog, [dest_catalog])], "securable_type string, securable string, _parts array<string>")
    targets = cat.unionByName(schemas).unionByName(tabs)
    j = grants.join(targets, ["securable_type", "securable"])
    new_name = F.array_join(F.transform("_parts", quote_ident), ".")
    stmt = F.concat(F.lit("GRANT "), F.col("privilege"), F.lit(" ON "), F.col("securable_type"), F.lit(" "),
                    new_name, F.lit(" TO "), quote_ident(F.col("principal")))
    return j.select("principal", "securable_type", F.array_join("_parts", ".").alias("securable"),
                    "privilege", stmt.alias("statement"))


_WHO, _FLAGS = ["principal", "privilege"], ["before", "after"]


class Comparison(NamedTuple):
    """Who holds what in two catalogs, on the catalog, its schemas and its moved tables.

    ``catalog``, ``schemas`` and ``tables`` have one row per place, principal and privilege granted there, with ``before`` and
    ``after``. On schemas and tables these include what is held above, which is also kept apart as ``above_before`` and
    ``above_after``. ``named`` has every moved table with the privileges that everyone holds on the catalog (c), its schema
    (s) and itself (t); ``everywhere`` has those on the catalog alone.
    """

    catalog: DataFrame
    schemas: DataFrame
    tables: DataFrame
    named: DataFrame
    everywhere: DataFrame


def _change(*levels: str) -> Column:
    """LOST or GAINED, unless everyone holds the privilege on one of ``levels`` where it is missing."""
    def open_to_all(flag: str) -> Column:
        held = [F.coalesce(F.array_contains(f"{level}.{flag}", F.col("privilege")), F.lit(False)) for level in levels]
        return F.exists(F.array(*held), lambda x: x)
    return (F.when(F.col("before") & ~F.col("after") & ~open_to_all("_all_after"), F.lit("LOST"))
            .when(F.col("after") & ~F.col("before") & ~open_to_all("_all_before"), F.lit("GAINED")))


def compare_grants(source_grants: DataFrame, dest_grants: DataFrame, moved: DataFrame, group_edges: DataFrame,
                   source_catalog: str = "legacy", dest_catalog: str = "modern") -> Comparison:
    """Compare what is granted in two catalogs, level by level.

    A grant on a table, its schema or its catalog is held by its principal and by the direct members of
    that principal; ``account users`` stands for everyone and is one holder.
    """
    def holders(grants: DataFrame, catalog: str, side: str) -> DataFrame:
        scope = F.substring(F.col("securable"), F.lit(len(catalog) + 2), F.length("securable"))
        on = (grants.filter(F.col("securable_type").isin("CATALOG", "SCHEMA", "TABLE")
                            & F.concat("securable", F.lit(".")).startswith(catalog + "."))
              .select(*_WHO, "securable_type", scope.alias("scope")))
        members = group_edges.filter(F.col("group_name") != ALL_USERS).withColumnRenamed("group_name", "principal")
        through = join_small(on, members, ["principal"]).drop("principal").withColumnRenamed("member", "principal")
        return on.unionByName(through).select("*", *[F.lit(s == side).alias(s) for s in _FLAGS])

    def inherit(rows: DataFrame, above: DataFrame, on: list[str]) -> DataFrame:
        """``rows`` with what their principals hold one level up."""
        up = above.select(*on, *[F.col(f).alias(f"_{f}") for f in _FLAGS])
        held_above = {f: F.coalesce(f"_{f}", F.lit(False)) for f in _FLAGS}
        known = {f: F.col(f"above_{f}") if f"above_{f}" in rows.columns else F.lit(False) for f in _FLAGS}
        return join_small(rows, up, on, "left").withColumns(
            {**{f: F.col(f) | held_above[f] for f in _FLAGS}, **{f"above_{f}": known[f] | held_above[f] for f in _FLAGS}}).drop("_before", "_after")

    def for_all(rows: DataFrame, on: list[str]) -> DataFrame:
        """Privileges that everyone holds before and after."""
        return rows.filter(F.col("principal") == ALL_USERS).groupBy(*on).agg(
            *[F.collect_set(F.when(F.col(f), F.col("privilege"))).alias(f"_all_{f}") for f in _FLAGS])

    both = materialize(holders(source_grants, source_catalog, "before")
                       .unionByName(holders(dest_grants, dest_catalog, "after"))
                       .groupBy(*_WHO, "securable_type", "scope").agg(*[F.max(f).alias(f) for f in _FLAGS]), "holders")
    moved = moved.select("database", "tableName").distinct()
    catalog = both.filter("securable_type = 'CATALOG' AND scope = ''").select(*_WHO, *_FLAGS)
    schemas = both.filter("securable_type = 'SCHEMA'").select(F.col("scope").alias("database"), *_WHO, *_FLAGS)
    tables = both.filter("securable_type = 'TABLE'").select("scope", *_WHO, *_FLAGS)
    # Every moved table knows what everyone holds on it, so that no difference has to be looked up again later.
    everywhere = for_all(catalog, []).select(F.struct("_all_before", "_all_after").alias("c"))
    on_schema = for_all(schemas, ["database"]).select("database", F.struct("_all_before", "_all_after").alias("s"))
    on_table = for_all(tables, ["scope"]).select("scope", F.struct("_all_before", "_all_after").alias("t"))
    named = moved.withColumn("scope", F.concat_ws(".", "database", "tableName")).crossJoin(F.broadcast(everywhere))
    named = materialize(join_small(join_small(named, on_schema, ["database"], "left"), on_table, ["scope"], "left"), "moved-tables")
    own_schemas = materialize(inherit(schemas, catalog, _WHO), "schema-holders")
    own_tables = materialize(inherit(inherit(join_small(tables, named, ["scope"]), own_schemas, ["database", *_WHO]), catalog, _WHO), "table-holders")
    return Comparison(catalog, own_schemas, own_tables, named, everywhere)


def grant_parity(source_grants: DataFrame, dest_grants: DataFrame, moved: DataFrame, group_edges: DataFrame,
                 source_catalog: str = "legacy", dest_catalog: str = "modern") -> DataFrame:
    """Privileges on moved tables that a principal lost or gained between two catalogs (:func:`compare_grants`).

    Both sides are compared on the catalog first, then
    on schemas, then on tables. Only what differs is carried down to the next level, so the work grows with the grants
    and the differences, not with all that holders of a whole schema may do on each of its tables.
    """
    catalog, own_schemas, own_tables, named, everywhere = compare_grants(source_grants, dest_grants, moved, group_edges, source_catalog, dest_catalog)
    places = named.select("database", "c", "s").distinct()
    whole = catalog.crossJoin(F.broadcast(everywhere)).filter(_change("c").isNotNull()).select(*_WHO, *_FLAGS)
    carried = whole.crossJoin(F.broadcast(places.select("database"))).join(own_schemas.select("database", *_WHO).hint("merge"), ["database", *_WHO], "left_anti")
    changed = own_schemas.filter("before <> after").select("database", *_WHO, *_FLAGS)
    differing = carried.unionByName(changed).join(places, "database").filter(_change("c", "s").isNotNull())
    # Tables with grants of their own are compared by these. They travel with the principal's difference on the schema, so that
    # the many rows it leads to are not shuffled again. One schema may hold most tables, so its differences are dealt out.
    own = own_tables.groupBy("database", *_WHO).agg(F.collect_set("tableName").alias("_own"))
    parts = 16
    dealt = differing.select("database", *_WHO, *_FLAGS).join(own.hint("merge"), ["database", *_WHO], "left").withColumn(
        "_part", F.pmod(F.xxhash64("principal"), F.lit(parts)))
    below = (join_large(dealt, named.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), ["database", "_part"])
             .filter(~F.coalesce(F.array_contains("_own", F.col("tableName")), F.lit(False)))
             .select("database", "tableName", *_WHO, _change("c", "s", "t").alias("change")).filter("change IS NOT NULL"))
    return own_tables.select("database", "tableName", *_WHO, _change("c", "s", "t").alias("change")).filter("change IS NOT NULL").unionByName(below)


def count_lost_privileges(source_grants: DataFrame, dest_grants: DataFrame, moved: DataFrame, group_edges: DataFrame,
                          source_catalog: str = "legacy", dest_catalog: str = "modern") -> DataFrame:
    """Per schema (database), how many rows of :func:`grant_parity` are LOST (n_rows), without forming these rows.

    Who loses a privilege on the catalog loses it on every table below, which makes rows for principals times tables. So the
    losers are counted per privilege on the catalog, and schemas and tables with grants of their own add
    or take away those who fare differently there.
    """
    found = compare_grants(source_grants, dest_grants, moved, group_edges, source_catalog, dest_catalog)
    lost, lost_above = [(F.col(b) & ~F.col(a)).cast("bigint") for b, a in (_FLAGS, [f"above_{f}" for f in _FLAGS])]
    on_catalog = found.catalog.groupBy("privilege").agg(F.sum(lost).alias("n"))
    on_schemas = found.schemas.groupBy("database", "privilege").agg(F.sum(lost - lost_above).alias("n"))
    sets = ["c", "s", "t"]
    parts = [found.named.crossJoin(F.broadcast(on_catalog)), join_large(found.named, on_schemas, "database"), found.tables.withColumn("n", lost - lost_above)]
    counted = parts[0].select("database", "privilege", "n", *sets)
    for part in parts[1:]:
        counted = counted.unionByName(part.select("database", "privilege", "n", *sets))
    # Where everyone holds a privilege afterwards, nobody lost it.
    counted = counted.withColumns({"before": F.lit(True), "after": F.lit(False)}).filter(_change(*sets) == "LOST")
    return counted.groupBy("database").agg(F.sum("n").alias("n_rows"))


def redundant_grants(grants: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Grants in force that a broader one covers, each with one covering grant that nothing covers.

    Broader is a grant of the same privilege on the same object or one above it, made to the same principal, to a group that
    lists this user as a member, or to ``account users``. Revoking all these grants together changes nobody's access.
    """
    key = ["principal", "securable_type", "securable", "privilege"]
    g = materialize(grants.select(*key), "grants")
    groups = group_edges.select(F.col("group_name").alias("member")).distinct()
    users = group_edges.filter(F.col("member") != ALL_USERS).join(groups, "member", "left_anti")
    parts, kind = F.split("securable", r"\.", -1), F.col("securable_type")
    above = F.array(F.struct(kind.alias("type"), F.col("securable").alias("name")),
                    F.when(kind == "TABLE", F.struct(F.lit("SCHEMA").alias("type"), F.array_join(F.slice(parts, 1, 2), ".").alias("name"))),
                    F.when(kind.isin("TABLE", "SCHEMA"), F.struct(F.lit("CATALOG").alias("type"), parts[0].alias("name"))))
    broader = (join_small(g.withColumn("_o", F.explode(above)).filter("_o IS NOT NULL"), identities(g, users), ["principal"])
               .select(*key, F.col("identity").alias("by_principal"), F.col("_o.type").alias("by_type"), F.col("_o.name").alias("by_securable"))
               .filter("NOT (by_principal = principal AND by_type = securable_type)"))
    by = ["by_principal", "by_type", "by_securable", "privilege"]
    pairs = materialize(join_small(broader, g.toDF(*by), by), "covered-grants")
    uncovered = join_small(pairs, pairs.select(*key).distinct().toDF(*by), by, "left_anti")
    return uncovered.groupBy(*key).agg(F.min(F.struct("by_principal", "by_securable")).alias("_by")).select(*key, "_by.*")
