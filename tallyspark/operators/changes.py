"""Versioned tables as plain DataFrames: change feeds, merges, selective replaces.

A versioned table holds complete snapshots side by side, told apart by a
``version`` column (best stored partitioned by it, so that reading one version
prunes the others). Row changes between versions are derived with a keyed
full outer join; applying them, merging updates and replacing a slice are
DataFrame transformations whose results are written to a new location and
swapped in.

Business keys compare null-safely unless stated otherwise. Conflicting rows
(two different rows for one key in one version) are detected inside the plan
with ``raise_error``, so the check costs no extra pass over the data.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.joins import small_side
from tallyspark.functions.text import qcol


def unique_rows(
    df: DataFrame,
    keys: list[str],
    group_by: list[str] | None = None,
    what: str = "key",
    ignore: list[str] | None = None,
) -> DataFrame:
    """Distinct rows, failing if two different rows share a key.

    Exact repeats count once. The check is one aggregation on the key (which
    also removes the repeats): the least and greatest row per key must be
    equal, else the query raises. Columns in ``ignore`` (such as a write
    timestamp) take no part in the check and take their greatest value.
    """
    group_by = list(group_by or []) + keys
    ignore = [c for c in (ignore or []) if c not in group_by]
    values = [c for c in df.columns if c not in group_by and c not in ignore]
    if not values and not ignore:
        return df.select(*[qcol(c) for c in group_by]).distinct()
    row = F.struct(*[qcol(c) for c in values]) if values else F.lit(True)
    g = df.groupBy(*[qcol(c) for c in group_by]).agg(
        F.min(row).alias("__lo"), F.max(row).alias("__hi"), *[F.max(qcol(c)).alias(c) for c in ignore]
    )
    checked = g.filter(
        F.when(~F.col("__lo").eqNullSafe(F.col("__hi")), F.raise_error(F.lit(f"two different rows for one {what}"))).otherwise(
            F.lit(True)
        )
    )
    return checked.select(
        *[qcol(c) for c in group_by], *[F.col("__lo")[c].alias(c) for c in values], *[qcol(c) for c in ignore]
    ).select(*[qcol(c) for c in df.columns])


def change_feed(
    snapshots: DataFrame,
    keys: list[str],
    compare: list[str],
    versions: list[int],
    version_col: str = "version",
) -> DataFrame:
    """Row changes between consecutive versions of a snapshot table.

    ``versions`` lists the versions present (ascending); each is paired with
    its predecessor. For a key only in the newer version its row is an
    'insert'; only in the older, its old row a 'delete'; in both with any of
    ``compare`` differing (null-safe), the old row an 'update_preimage' and the
    new one an 'update_postimage'. Other columns ride along from the emitted
    row. Output: the table's columns without ``version_col``, plus
    ``_change_type`` and ``_commit_version``.
    """
    versions = sorted(set(versions))
    cols = [c for c in snapshots.columns if c != version_col]
    if len(versions) < 2:
        return _empty_feed(snapshots, cols)
    carried = [c for c in cols if c not in keys and c not in compare]
    values = [c for c in cols if c not in keys and c not in carried]
    # every row is the new one of its own version and the old one of the next, so one scan and one shuffle see both
    following = F.create_map(*[F.lit(v) for pair in zip(versions, versions[1:]) for v in pair])
    v = qcol(version_col)
    roles = F.array_compact(
        F.array(
            F.when(v.isin(versions[1:]), F.struct(v.cast("int").alias("version"), F.lit(True).alias("is_new"))),
            F.when(v.isin(versions[:-1]), F.struct(F.element_at(following, v).cast("int").alias("version"), F.lit(False).alias("is_new"))),
        )
    )
    rows = snapshots.select(*[qcol(c) for c in cols], F.explode(roles).alias("__role"))
    row = F.struct(*[qcol(c) for c in values])

    def side(name: str, is_new: bool) -> list[Column]:
        mine = F.col("__role.is_new") == is_new
        return [
            F.min(F.when(mine, row)).alias(f"__{name}"),
            F.max(F.when(mine, row)).alias(f"__{name}_other"),
            F.struct(*[F.max(F.when(mine, qcol(c))).alias(c) for c in carried], F.lit(0).alias("__")).alias(f"__{name}_carried"),
        ]

    j = rows.groupBy(F.col("__role.version").alias("__cv"), *[qcol(k) for k in keys]).agg(*side("old", False), *side("new", True))
    one_row = F.col("__old").eqNullSafe(F.col("__old_other")) & F.col("__new").eqNullSafe(F.col("__new_other"))
    j = j.filter(F.when(one_row, F.lit(True)).otherwise(F.raise_error(F.lit("two different rows for one key in one version")).cast("boolean")))

    def whole(name: str) -> Column:
        parts = {c: qcol(c) for c in keys} | {c: F.col(f"__{name}")[c] for c in values}
        parts |= {c: F.col(f"__{name}_carried")[c] for c in carried}
        return F.struct(*[parts[c].alias(c) for c in cols])

    old_row, new_row = whole("old"), whole("new")
    has_old, has_new = F.col("__old").isNotNull(), F.col("__new").isNotNull()
    changed = reduce(or_, [~F.col("__old")[c].eqNullSafe(F.col("__new")[c]) for c in compare])
    cv = F.col("__cv")

    def entry(kind: str, row: Column) -> Column:
        return F.struct(F.lit(kind).alias("t"), row.alias("r"))

    events = (
        F.when(has_new & ~has_old, F.array(entry("insert", new_row)))
        .when(has_old & ~has_new, F.array(entry("delete", old_row)))
        .when(changed, F.array(entry("update_preimage", old_row), entry("update_postimage", new_row)))
    )
    out = j.select(cv.alias("_commit_version"), F.explode(events).alias("e"))
    return out.select(
        *[F.col("e.r")[c].alias(c) for c in cols],
        F.col("e.t").alias("_change_type"),
        F.col("_commit_version").cast("int").alias("_commit_version"),
    )


def _empty_feed(snapshots: DataFrame, cols: list[str]) -> DataFrame:
    return snapshots.select(
        *[qcol(c) for c in cols], F.lit(None).cast("string").alias("_change_type"), F.lit(None).cast("int").alias("_commit_version")
    ).limit(0)


def state_spans(snapshots: DataFrame, keys: list[str], state: list[str], versions: list[int], version_col: str = "version") -> DataFrame:
    """The history of every key: one row per longest run of versions that hold it in one state.

    ``versions`` lists the versions present. Columns: the keys, the ``state``
    columns, ``valid_from`` and ``valid_to``, which is NULL for a run that
    reaches the latest version. Two states of one key in one version are an
    error. The rows are shuffled once, on the key; a key brings at most one row
    per version to its window.
    """
    versions = sorted(set(versions))
    if not versions:
        spans = snapshots.select(*map(qcol, keys + state), qcol(version_col).alias("valid_from"), qcol(version_col).alias("valid_to"))
        return spans.limit(0)
    rows = snapshots.select(*map(qcol, keys + state), qcol(version_col)).repartition(*map(qcol, keys))
    rows = unique_rows(rows, keys, [version_col], what="key in one version")
    place = F.array_position(F.array(*map(F.lit, versions)), qcol(version_col))
    row = F.struct(*map(qcol, state))
    in_order = Window.partitionBy(*map(qcol, keys)).orderBy(qcol(version_col))
    goes_on = (F.lag("__place").over(in_order) == F.col("__place") - 1) & F.lag("__state").over(in_order).eqNullSafe(F.col("__state"))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    runs = rows.withColumns({"__place": place, "__state": row}).withColumn("__begins", begins)
    spans = (
        runs.withColumn("__run", F.sum("__begins").over(in_order))
        .groupBy(*map(qcol, keys), "__run")
        .agg(F.first("__state").alias("__state"), F.min(qcol(version_col)).alias("valid_from"), F.max(qcol(version_col)).alias("__last"))
    )
    return spans.select(
        *map(qcol, keys), *[F.col("__state")[c].alias(c) for c in state], "valid_from",
        F.when(F.col("__last") < versions[-1], F.col("__last")).alias("valid_to"),
    )


def incremental_changes(
    feed: DataFrame,
    bookmarks: DataFrame,
    table_name: str,
    group_ids: DataFrame,
    group_col: str = "execution_group_id",
) -> DataFrame:
    """Changes after a table's bookmark up to its end version, for chosen groups.

    ``bookmarks`` holds ``table_name, min_version_id, max_version_id``; rows
    with ``min < _commit_version <= max`` and a ``group_col`` in ``group_ids``
    (one column ``id``) are kept, pre-images dropped and deletes kept. With no
    bookmark row for the table the result is empty with the same columns.
    """
    mark = bookmarks.filter(F.col("table_name") == table_name).select("min_version_id", "max_version_id")
    in_range = feed.join(
        small_side(mark),
        (F.col("_commit_version") > F.col("min_version_id")) & (F.col("_commit_version") <= F.col("max_version_id")),
        "left_semi",
    )
    ids = group_ids.select(F.col("id").alias("__gid")).distinct()
    return (
        in_range.filter(F.col("_change_type") != "update_preimage")
        .join(ids, F.col(group_col) == F.col("__gid"), "left_semi")
    )


def apply_changes(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply one version's changes to a current table.

    'delete' removes the key's row, 'update_postimage' replaces it, 'insert'
    adds a row; pre-images are ignored. Keys match null-safely.
    """
    cols = current.columns
    touched = changes.filter(F.col("_change_type").isin("delete", "update_postimage", "insert")).select(
        *[qcol(k).alias("__k_" + k) for k in keys]
    ).distinct()
    cond = None
    for k in keys:
        c = qcol(k).eqNullSafe(F.col("__k_" + k))
        cond = c if cond is None else cond & c
    kept = current.join(touched, cond, "left_anti")
    added = changes.filter(F.col("_change_type").isin("insert", "update_postimage")).select(*[qcol(c) for c in cols])
    return kept.unionByName(added)


def apply_change_batches(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply the changes of several versions at once, as if applied in version order.

    A key's state after a run of versions is decided by its latest event
    ('insert' or 'update_postimage' give the row, 'delete' removes it), so one
    aggregation per key (with a partial stage, so hot keys cost nothing extra)
    replaces a rewrite per version. Keys compare null-safely.
    """
    cols = current.columns
    events = changes.filter(F.col("_change_type").isin("delete", "update_postimage", "insert"))
    payload = F.struct(F.col("_change_type").alias("__t"), *[qcol(c) for c in cols if c not in keys])
    last = events.groupBy(*[qcol(k) for k in keys]).agg(F.max_by(payload, F.col("_commit_version")).alias("__e"))
    cond = None
    for k in keys:
        c = qcol(k).eqNullSafe(F.col("__k_" + k))
        cond = c if cond is None else cond & c
    touched = last.select(*[qcol(k).alias("__k_" + k) for k in keys])
    kept = current.join(touched, cond, "left_anti")
    added = last.filter(F.col("__e.__t") != "delete").select(
        *[qcol(c) if c in keys else F.col("__e")[c].alias(c) for c in cols]
    )
    return kept.unionByName(added)


def merge_update(target: DataFrame, source: DataFrame, keys: list[str], set_columns: list[str]) -> DataFrame:
    """Matched target rows take the source's ``set_columns``; nothing inserted or deleted.

    Keys match by plain equality (a NULL key never matches). A matched row
    takes the source values even when they are NULL. A target key matching two
    source rows that differ in any column raises inside the plan; source keys
    that no target row has may repeat.
    """
    row = F.struct(*[qcol(c) for c in source.columns])
    s = source.groupBy(*[qcol(k).alias("__s_" + k) for k in keys]).agg(F.min(row).alias("__row"), F.max(row).alias("__other"))
    cond = None
    for k in keys:
        c = qcol(k) == F.col("__s_" + k)
        cond = c if cond is None else cond & c
    matched = F.col("__row").isNotNull()
    conflict = F.raise_error(F.lit("two different rows for one key in the merge source")).cast("boolean")
    j = target.join(s, cond, "left").filter(F.when(F.col("__row").eqNullSafe(F.col("__other")), F.lit(True)).otherwise(conflict))
    return j.select(
        *[F.when(matched, F.col("__row")[c]).otherwise(qcol(c)).alias(c) if c in set_columns else qcol(c) for c in target.columns]
    )


def replace_where(old: DataFrame, new: DataFrame, predicate: Column) -> DataFrame:
    """Old rows outside ``predicate`` (false or NULL) plus all new rows.

    A new row for which the predicate is not true raises inside the plan, so
    a write of the result fails before anything is swapped in.
    """
    outside = old.filter(~F.coalesce(predicate, F.lit(False)))
    checked = new.filter(
        F.when(~F.coalesce(predicate, F.lit(False)), F.raise_error(F.lit("a new row lies outside the replace predicate"))).otherwise(
            F.lit(True)
        )
    )
    return outside.unionByName(checked.select(*[qcol(c) for c in old.columns]))


def snapshot_as_of(snapshots: DataFrame, version: int, version_col: str = "version") -> DataFrame:
    """The table as it stood at ``version`` (repeats kept, version column dropped)."""
    return snapshots.filter(qcol(version_col) == version).drop(version_col)


def snapshot_history(snapshots: DataFrame, keys: list[str], time_col: str, version_col: str = "version") -> DataFrame:
    """One row per version: rows, distinct business keys (NULL as a value) and latest write."""
    return snapshots.groupBy(qcol(version_col)).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*[qcol(k) for k in keys])).alias("key_count"),
        F.max(qcol(time_col)).alias("last_written_at"),
    )
