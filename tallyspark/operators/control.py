"""Operators over the control tables that drive ingestion.

Control tables (column dictionary, validation rules, audit procedures, control
parameters) are maintained by hand and do not grow with the data, so they are
broadcast where they meet growing tables. Column mappings and file lists grow
with deliveries and are joined like data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.joins import small_side
from tallyspark.functions.text import name_key

FAILURE_RULE = "on_failure_notify"


def lookup_parameters(params: DataFrame) -> DataFrame:
    """One value per (routine, name), ignoring case.

    Keys are returned upper-cased; the value is the least non-NULL value of
    the pair (plain string order), NULL if all are NULL.
    """
    return params.groupBy(
        F.upper("routine_id").alias("routine_id"), F.upper("name").alias("name")
    ).agg(F.min("parameter_value").alias("parameter_value"))


def parameter_value(params: DataFrame, routine_id: str, name: str) -> str | None:
    """The resolved value of one parameter (NULL if absent)."""
    row = (
        lookup_parameters(params)
        .filter((F.col("routine_id") == routine_id.upper()) & (F.col("name") == name.upper()))
        .first()
    )
    return row["parameter_value"] if row else None


def scope_from_parameters(params: DataFrame, routine_id: str = "GLOBAL", name: str = "SCOPED_ANALYTICS") -> DataFrame:
    """The scoped procedures named by a comma-separated parameter, one row each."""
    value = lookup_parameters(params).filter(
        (F.col("routine_id") == routine_id.upper()) & (F.col("name") == name.upper())
    )
    return value.select(F.explode(F.split("parameter_value", ",")).alias("audit_procedure")).distinct()


def child_links(procedures: DataFrame) -> DataFrame:
    """Distinct links from a procedure to each item of its comma-separated children (items not trimmed)."""
    return (
        procedures.filter(F.col("child_procedures").isNotNull())
        .select("audit_procedure", F.explode(F.split("child_procedures", ",")).alias("child"))
        .distinct()
    )


def expand_scope(scope: DataFrame, procedures: DataFrame) -> DataFrame:
    """The scope plus the direct children of its procedures, one level only."""
    links = child_links(procedures)
    children = links.join(small_side(scope), "audit_procedure", "left_semi").select(
        F.col("child").alias("audit_procedure")
    )
    return scope.select("audit_procedure").union(children).distinct()


def scope_closure(scope: DataFrame, procedures: DataFrame) -> DataFrame:
    """Every procedure reachable from the scope, with the fewest links needed.

    A breadth-first search as repeated joins: each round joins the newest
    frontier to the links and keeps procedures not reached before. Cycles end
    the search because reached procedures are never revisited, so there are
    at most as many rounds as procedures. Each round's result is cached so
    that no round is recomputed.
    """
    links = small_side(child_links(procedures).cache())
    reached = scope.select("audit_procedure", F.lit(0).alias("depth")).distinct().cache()
    frontier = reached
    depth = 0
    while True:
        depth += 1
        nxt = (
            frontier.join(links, "audit_procedure")
            .select(F.col("child").alias("audit_procedure"))
            .distinct()
            .join(reached, "audit_procedure", "left_anti")
            .select("audit_procedure", F.lit(depth).alias("depth"))
            .cache()
        )
        if nxt.isEmpty():
            break
        reached = reached.union(nxt).cache()
        frontier = nxt
    return reached


def required_tables(procedures: DataFrame, scope: DataFrame, erp_system_id: int) -> DataFrame:
    """Distinct tables that the scoped procedures need from one source system."""
    return (
        procedures.filter(F.col("erp_system_id") == erp_system_id)
        .join(small_side(scope), "audit_procedure", "left_semi")
        .select("schema_name", "table_name", "spark_table_name", "audit_procedure")
        .distinct()
    )


def rules_for_file_type(rules: DataFrame, erp_system_id: int, file_type: str) -> DataFrame:
    """Import rules of a source system that list ``file_type``, without the failure rule.

    The list is split on ',' with items compared exactly (not trimmed); a NULL
    list never qualifies; a rule listing the type twice appears once.
    """
    return rules.filter(
        (F.col("erp_system_id") == erp_system_id)
        & (F.col("routine_name") != FAILURE_RULE)
        & F.coalesce(F.array_contains(F.split("applicable_file_types", ","), file_type), F.lit(False))
    )


def select_rules(
    rules: DataFrame, process_id: int, erp_system_id: int, loaded_types: list[str], forced_ids: list[str]
) -> DataFrame:
    """Rules of one process to run: loaded file types or forced ids, never the failure rule."""
    return rules.filter(
        (F.col("process_id") == process_id)
        & (F.col("erp_system_id") == erp_system_id)
        & (F.col("routine_name") != FAILURE_RULE)
        & (F.col("file_type").isin(loaded_types) | F.col("validation_id").isin(forced_ids))
    )


def ordered_routines(rules: DataFrame, process_id: int, erp_system_id: int) -> DataFrame:
    """Distinct (validation_id, routine_name) of a process with their execution position."""
    g = (
        rules.filter((F.col("process_id") == process_id) & (F.col("erp_system_id") == erp_system_id))
        .groupBy("validation_id", "routine_name")
        .agg(F.min("execution_order").alias("execution_order"))
    )
    w = Window.orderBy(F.col("execution_order").asc_nulls_last(), F.col("validation_id"), F.col("routine_name"))
    return g.withColumn("position", F.row_number().over(w))


def purge_worklist(procedures: DataFrame, scope: DataFrame, erp_system_id: int) -> DataFrame:
    """Tables to purge per scoped procedure, numbered in hierarchy order (``hierarchy_id > 0``)."""
    rows = (
        procedures.filter((F.col("erp_system_id") == erp_system_id) & (F.col("hierarchy_id") > 0))
        .join(small_side(scope), "audit_procedure", "left_semi")
        .select("audit_procedure", "schema_name", "table_name", "hierarchy_id")
    )
    w = Window.partitionBy("audit_procedure").orderBy("hierarchy_id", "table_name", "schema_name")
    return rows.withColumn("seq", F.row_number().over(w))


def spark_type(data_type, field_length):
    """Spark type name of a dictionary type (Column expression)."""
    t = F.lower(data_type)
    return (
        F.when(t.isin("varchar", "nvarchar", "char"), F.lit("string"))
        .when(t.isin("tinyint", "smallint", "int", "bigint"), t)
        .when(t == "float", F.lit("double"))
        .when(t == "bit", F.lit("boolean"))
        .when(t == "date", F.lit("date"))
        .when(
            t.isin("decimal", "numeric"),
            F.concat(F.lit("decimal("), F.coalesce(F.replace(field_length, F.lit(" "), F.lit("")), F.lit("32,2")), F.lit(")")),
        )
        .otherwise(F.lit("string"))
    )


def dictionary_schema(dictionary: DataFrame) -> DataFrame:
    """Per dictionary table, its non-imported columns as ``name type`` pairs in position order.

    One row per (schema_name, lower-cased table_name); an entry listed twice
    counts once; positions order as numbers with NULL last, ties by name; pairs
    are joined with ', '.
    """
    entries = dictionary.filter(~F.col("is_imported")).select(
        "schema_name",
        F.lower("table_name").alias("table_name"),
        "column_name",
        "data_type",
        "field_length",
        "position",
    ).distinct()
    pos = F.col("position").try_cast("decimal(38,0)")
    item = F.struct(
        pos.isNull().alias("nulls_last"),
        pos.alias("pos"),
        F.col("column_name").alias("name"),
        F.concat_ws(" ", F.col("column_name"), spark_type(F.col("data_type"), F.col("field_length"))).alias("pair"),
    )
    return entries.groupBy("schema_name", "table_name").agg(
        F.concat_ws(", ", F.transform(F.sort_array(F.collect_list(item)), lambda s: s["pair"])).alias("column_list")
    )


def mapped_columns(files: DataFrame, mapping: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each file's source columns mapped to dictionary columns of its file type.

    One row per (mapping row, dictionary entry) pair; ``source_column`` loses
    every '[' and ']'. Mapping rows without a dictionary match are absent.
    """
    m = mapping.join(files.select("file_id", "file_type"), "file_id", "inner")
    d = small_side(dictionary.select("file_type", F.col("column_name").alias("target_column"), "data_type"))
    return m.join(d, ["file_type", "target_column"], "inner").select(
        "file_id", F.translate("source_column", "[]", "").alias("source_column"), "target_column", "data_type"
    )



def dictionary_date_columns(dictionary: DataFrame, file_type: str, columns: list[str]) -> list[str]:
    """Extract columns that a dictionary types as 'date' for ``file_type``.

    Names match ignoring case and underscores, so the dictionary's
    ``postingDate`` names the extract's ``posting_date``. Only the dictionary's
    date column names reach the driver.
    """
    names = {
        name_key(r["column_name"])
        for r in dictionary.filter((F.col("file_type") == file_type) & (F.lower("data_type") == "date"))
        .select("column_name")
        .distinct()
        .collect()
    }
    return [c for c in columns if name_key(c) in names]
