"""Joins of the route-sales model.

Master rows are identified by ``(id, Instance)``: the same integer id means
different things in different tenants, so every join here carries the tenant.

Broadcast policy.  A join side read straight from a table is left to the
planner: Spark broadcasts it only while its on-disk size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle join
(adaptive execution re-checks the real size at run time).  The fixed code
lists and masters fall under the threshold at every scale; growing tables
(shops, documents, lines) cross it and shuffle.  A side derived by joins or aggregates is left to
adaptive execution, which knows its size when it has been computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_lines(headers: DataFrame, lines: DataFrame, on: Sequence[str]) -> DataFrame:
    """Headers with their lines; a header without lines keeps one row.

    As a left join this would bring all lines of a document to one task.  An
    inner join doesn't: adaptive execution splits the lines of a huge document.
    Headers without lines are added after it.
    """
    matched = headers.join(lines, list(on), "inner")
    alone = headers.join(lines.select(*on), list(on), "left_anti")
    return matched.unionByName(alone, allowMissingColumns=True)


def lines_of(lines: DataFrame, headers: DataFrame, on: Sequence[str]) -> DataFrame:
    """The lines of a few documents, such as those of one day.

    The documents' ids are sent to every task, so the lines of all others are
    left out where they are read and never move.
    """
    return lines.join(F.broadcast(headers.select(*on).distinct()), list(on), "left_semi")


def gathered(lines: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """One row per key with its lines as an array of structs, for keys whose lines
    are combined with others later (``inline_outer``)."""
    return lines.groupBy(*on).agg(F.collect_list(F.struct(*[c for c in lines.columns if c not in on])).alias(name))


def shuffle_tasks(spark: SparkSession) -> int:
    """Tasks to deal rows to before they are multiplied.  Given as a number, it
    holds: adaptive execution would merge tasks by the size of what they read."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def code_rows(codes: DataFrame, lov_type: str, active_only: bool = False) -> DataFrame:
    """Rows of the typed code list of one type."""
    out = codes.where(F.col("Lov_Type") == lov_type)
    if active_only:
        out = out.where(F.coalesce(F.col("Active"), F.lit(False)))
    return out


def decode(
    df: DataFrame,
    codes: DataFrame,
    id_col: str,
    lov_type: str,
    out: dict[str, str],
    *,
    active_only: bool = True,
    tenant_col: str = "Instance",
) -> DataFrame:
    """Left-join the code-list rows of ``lov_type`` whose ``Lov_Id`` equals
    ``id_col`` in the same tenant, adding the columns of ``out``
    (code-list column -> output name).  The code rows are de-duplicated on
    the columns used, so a code repeated in the list does not multiply rows."""
    right = code_rows(codes, lov_type, active_only)
    right = right.select(
        F.col("Lov_Id").alias("__code_id"),
        F.col("Instance").alias("__code_tenant"),
        *[F.col(c).alias(n) for c, n in out.items()],
    ).distinct()
    cond = (df[id_col] == right["__code_id"]) & (df[tenant_col] == right["__code_tenant"])
    return df.join(right, cond, "left").drop("__code_id", "__code_tenant")


def with_actor(
    df: DataFrame,
    users: DataFrame,
    id_col: str,
    code_as: str,
    name_as: str,
    tenant_col: str = "Instance",
) -> DataFrame:
    """Add the code and full name of the user whose id is in ``id_col``
    (creator, editor, ...).  Repeated copies of a user row are collapsed
    first so a role lookup never multiplies rows."""
    from depotflow.functions.scalars import full_name

    u = users.select(
        F.col("User_Id").alias("__actor_id"),
        F.col("Instance").alias("__actor_tenant"),
        F.col("User_Code").alias(code_as),
        full_name("First_Name", "Last_Name").alias(name_as),
    ).distinct()
    cond = (df[id_col] == u["__actor_id"]) & (df[tenant_col] == u["__actor_tenant"])
    return df.join(u, cond, "left").drop("__actor_id", "__actor_tenant")


def flatten_up(
    leaves: DataFrame,
    nodes: DataFrame,
    levels: Sequence[tuple[str, int]],
    *,
    id_col: str,
    parent_col: str,
    level_col: str,
    carry: dict[str, str],
    start_parent: str,
    tenant_col: str = "Instance",
    require_active: bool = True,
) -> DataFrame:
    """Walk parent pointers upward from each leaf, one level per step.

    ``levels`` lists ``(prefix, expected_level)`` from the leaf's parent to
    the root.  Step ``i`` joins the node whose id is the previous step's
    parent, in the same tenant, at the expected level (and active if
    ``require_active``).  A failed link leaves that step NULL, and because
    its parent id is then NULL every step above it is NULL too.  Columns of
    ``carry`` (node column -> suffix) are added as ``<prefix>_<suffix>``.
    Nodes are one row per ``(id, tenant)``, so the walk never multiplies
    leaves; each step is a filtered scan of the node table, which the
    planner broadcasts while it is small.
    """
    out = leaves
    parent = start_parent
    for prefix, lvl in levels:
        cand = nodes.where(F.col(level_col) == lvl)
        if require_active:
            cand = cand.where(F.coalesce(F.col("Active"), F.lit(False)))
        step = cand.select(
            F.col(id_col).alias(f"__{prefix}_id"),
            F.col(tenant_col).alias(f"__{prefix}_tenant"),
            F.col(parent_col).alias(f"__{prefix}_parent"),
            *[F.col(c).alias(f"{prefix}_{s}") for c, s in carry.items()],
        )
        cond = (out[parent] == step[f"__{prefix}_id"]) & (out[tenant_col] == step[f"__{prefix}_tenant"])
        out = out.join(step, cond, "left").drop(f"__{prefix}_id", f"__{prefix}_tenant")
        parent = f"__{prefix}_parent"
    return out.drop(*[f"__{p}_parent" for p, _ in levels])


def flatten_down(
    nodes: DataFrame,
    levels: Sequence[str],
    *,
    id_col: str,
    parent_col: str,
    carry: dict[str, str],
    roots: Column | None = None,
    tenant_col: str = "Instance",
    require_active: bool = True,
    level_col: str | None = None,
    level_values: Sequence[str] | None = None,
) -> DataFrame:
    """Root-to-leaf paths of a parent-pointer tree of fixed depth.

    ``levels`` names the levels from the root down; level 0 is the nodes
    matching ``roots`` (all nodes without a parent when not given).  Each
    further level is a left join of the children of the level above, in the
    same tenant, so a branch that stops early is padded with NULLs.
    Columns of ``carry`` (node column -> suffix) appear as
    ``<level>_<suffix>``.  A node with several children repeats its path
    once per child, as a path listing must.  With ``level_col`` and
    ``level_values`` (one per level) a level only takes nodes of its own kind.
    """
    pool = nodes.where(F.coalesce(F.col("Active"), F.lit(False))) if require_active else nodes

    def of_level(i: int) -> DataFrame:
        return pool if level_col is None else pool.where(F.col(level_col) == F.lit(level_values[i]))

    top = of_level(0).where(roots if roots is not None else F.col(parent_col).isNull())
    first = levels[0]
    out = top.select(
        F.col(tenant_col),
        F.col(id_col).alias(f"__{first}_id"),
        *[F.col(c).alias(f"{first}_{s}") for c, s in carry.items()],
    )
    above = first
    for i, lvl in enumerate(levels[1:], start=1):
        step = of_level(i).select(
            F.col(tenant_col).alias(f"__{lvl}_tenant"),
            F.col(parent_col).alias(f"__{lvl}_parent"),
            F.col(id_col).alias(f"__{lvl}_id"),
            *[F.col(c).alias(f"{lvl}_{s}") for c, s in carry.items()],
        )
        cond = (out[f"__{above}_id"] == step[f"__{lvl}_parent"]) & (out[tenant_col] == step[f"__{lvl}_tenant"])
        out = out.join(step, cond, "left").drop(f"__{lvl}_tenant", f"__{lvl}_parent")
        above = lvl
    return out.drop(*[f"__{lvl}_id" for lvl in levels])


def supervisor_of(
    df: DataFrame,
    user_col: str,
    position_users: DataFrame,
    positions: DataFrame,
    users: DataFrame,
    *,
    code_as: str = "supervisor_code",
    name_as: str = "supervisor_name",
    tenant_col: str = "Instance",
) -> DataFrame:
    """Add the user(s) holding the parent position of ``user_col``'s position.

    user -> position (``position_users``: User_Id, Position_Id) -> parent
    position (``positions``: Position_Id, Parent_Id) -> the users mapped to
    the parent.  Every step is a left join within the tenant; several users
    on the parent position repeat the row, none gives NULLs.
    """
    from depotflow.functions.scalars import full_name

    own = position_users.select(
        F.col("User_Id").alias("__sv_user"), F.col(tenant_col).alias("__sv_t1"), F.col("Position_Id").alias("__sv_pos")
    )
    parent = positions.select(
        F.col("Position_Id").alias("__sv_pos2"), F.col(tenant_col).alias("__sv_t2"), F.col("Parent_Id").alias("__sv_parent")
    )
    holders = position_users.select(
        F.col("Position_Id").alias("__sv_parent2"), F.col(tenant_col).alias("__sv_t3"), F.col("User_Id").alias("__sv_boss")
    )
    bosses = users.select(
        F.col("User_Id").alias("__sv_boss2"), F.col(tenant_col).alias("__sv_t4"),
        F.col("User_Code").alias(code_as), full_name("First_Name", "Last_Name").alias(name_as),
    ).distinct()
    out = df.join(own, (df[user_col] == own["__sv_user"]) & (df[tenant_col] == own["__sv_t1"]), "left")
    out = out.join(parent, (out["__sv_pos"] == parent["__sv_pos2"]) & (out[tenant_col] == parent["__sv_t2"]), "left")
    out = out.join(holders, (out["__sv_parent"] == holders["__sv_parent2"]) & (out[tenant_col] == holders["__sv_t3"]), "left")
    out = out.join(bosses, (out["__sv_boss"] == bosses["__sv_boss2"]) & (out[tenant_col] == bosses["__sv_t4"]), "left")
    return out.drop(*[c for c in out.columns if c.startswith("__sv_")])


def same_minute_join(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    left_ts: str,
    right_ts: str,
    how: str = "left",
) -> DataFrame:
    """Join events of the same calendar minute (and equal ``pairs``).

    The minute is an equi-join key (``date_trunc('minute', ts)``), so the
    join stays a hash or sort-merge join instead of a range join.
    """
    lm = left.withColumn("__minute", F.date_trunc("minute", F.col(left_ts)))
    rm = right.withColumn("__minute_r", F.date_trunc("minute", F.col(right_ts)))
    cond = lm["__minute"] == rm["__minute_r"]
    for lc, rc in pairs:
        cond = cond & (lm[lc] == rm[rc])
    return lm.join(rm, cond, how).drop("__minute", "__minute_r")


def pair_roles(
    df: DataFrame,
    key: Sequence[str],
    role_col: str,
    roles: tuple[str, str],
    carry: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Split one relation by role and line the two parts up on ``key``.

    Rows of ``roles[0]`` and ``roles[1]`` become ``<role>_<col>`` columns
    side by side; each pair of rows sharing the key gives one output row.
    """
    a, b = roles
    left = df.where(F.col(role_col) == a).select(*key, *[F.col(c).alias(f"{a}_{c}") for c in carry])
    right = df.where(F.col(role_col) == b).select(*key, *[F.col(c).alias(f"{b}_{c}") for c in carry])
    return left.join(right, list(key), how)
