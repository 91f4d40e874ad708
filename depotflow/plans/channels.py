"""Customer channel paths.

Retailers hang below a four-level channel tree kept in code-list rows:
national account -> account channel -> sub-chain -> format channel.  The
sub-chain level lives in the general code list, the other three in the
channel master (same row shape).  A path starts at every active national
account; a level with no active child ends the path with NULLs below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.joins import flatten_down
from depotflow.sources.tables import Sources

# Channel levels from the root down: (output prefix, code-list type).
CHANNEL_LEVELS = (
    ("National_Account", "NATIONAL_CHANNEL_TYPE"),
    ("Account_Channel", "ACCOUNT_CHANNEL_TYPE"),
    ("Sub_Chain", "SUB_CHAIN_TYPE"),
    ("Format_Channel", "FORMAT_CHANNEL_TYPE"),
)

PATH_COLUMNS = [f"{prefix}_{part}" for prefix, _ in CHANNEL_LEVELS for part in ("Code", "Name")] + ["Instance"]

NODE_COLUMNS = ("Lov_Id", "Lov_Parent_Id", "Lov_Code", "Lov_name", "Lov_Type", "Instance", "Active")


def channel_nodes(src: Sources) -> DataFrame:
    """Code-list rows of the four channel levels, from the code list and,
    when present, the channel master."""
    types = [t for _, t in CHANNEL_LEVELS]
    frames = [src.table("list_value")]
    if src.has("channel_master"):
        frames.append(src.table("channel_master"))
    rows = [f.where(F.col("Lov_Type").isin(types)).select(*NODE_COLUMNS) for f in frames]
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    return out


def _walk(nodes: DataFrame) -> DataFrame:
    return flatten_down(
        nodes,
        [prefix for prefix, _ in CHANNEL_LEVELS],
        id_col="Lov_Id",
        parent_col="Lov_Parent_Id",
        carry={"Lov_Code": "Code", "Lov_name": "Name", "Lov_Id": "Id"},
        roots=F.lit(True),
        level_col="Lov_Type",
        level_values=[t for _, t in CHANNEL_LEVELS],
    )


def channel_paths(nodes: DataFrame) -> DataFrame:
    """Distinct national-to-format paths of active channel nodes, sorted.

    The tree is a code list (thousands of rows at any scale), so the level
    joins broadcast under the planner's size threshold.
    """
    keys = [f"{prefix}_Code" for prefix, _ in CHANNEL_LEVELS]
    return _walk(nodes).select(*PATH_COLUMNS).distinct().orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def format_channel_paths(nodes: DataFrame) -> DataFrame:
    """The full path above each active format channel, keyed by its id and
    tenant (``Format_Channel_Id``, ``Instance``); paths are distinct."""
    leaf = CHANNEL_LEVELS[-1][0]
    return (
        _walk(nodes)
        .where(F.col(f"{leaf}_Id").isNotNull())
        .select(F.col(f"{leaf}_Id").alias("Format_Channel_Id"), *PATH_COLUMNS)
        .distinct()
    )


def channel_hierarchy(src: Sources) -> DataFrame:
    """The channel tree of the raw tables as paths."""
    return channel_paths(channel_nodes(src))
