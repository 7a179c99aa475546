"""Reconciliation jobs over the journal's source and destination layers.

Each job takes a session and the folder holding the tables as
``<folder>/<table>.parquet``. The source layer is ``journal_staged`` and the
destination ``journal_migrated``; ``loaded_at`` is a load timestamp that
differs by design and is excluded where a job compares values.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names); the tests compare each job with its
statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import compare as cmp
from tallyspark.operators import layers
from tallyspark.operators.repairs import repair_layer
from tallyspark.session import read_table, table_path, work_path
from tallyspark.sinks.catalog import append_report

SOURCE_TABLE = "journal_staged"
DEST_TABLE = "journal_migrated"
EXCLUDED = ["loaded_at"]
REPORT_TABLE_NAME = "journal_line.parquet"

# Columns of the journal compared as values (all but the load timestamp), in
# the source layer's order.
JOURNAL_COMPARED = [
    "line_id",
    "engagement_id",
    "extraction_id",
    "company_code",
    "document_number",
    "line_item",
    "gl_account",
    "posting_date",
    "entry_time",
    "amount",
    "dc_indicator",
    "currency",
    "entered_by",
    "description",
]


def _layers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, SOURCE_TABLE), read_table(spark, data_dir, DEST_TABLE)


def normalized_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination journal as comparison text: every column cast to string and trimmed of spaces."""
    from tallyspark.functions.text import normalize_trim

    return normalize_trim(read_table(spark, data_dir, DEST_TABLE))


def journal_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns the comparison leaves out for the journal, from the compare routine's parameter.

    One row per configured column name of ``EXCLUDE_COLUMNS`` (routine
    'compare'); ``columns`` repeats the sorted list as the comparison reads it.
    """
    params = read_table(spark, data_dir, "control_parameters")
    table = cmp.exclusions_from_parameters(params, REPORT_TABLE_NAME)
    listed = (
        table.filter(F.col("isToBeExcluded") == 1)
        .groupBy("tableName")
        .agg(F.array_join(F.sort_array(F.collect_list("columnName")), ",").alias("columns"))
    )
    return table.join(listed, "tableName").select(
        F.col("tableName").alias("table_name"), F.col("columnName").alias("column_name"), "columns"
    )


def compare_journal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both journal layers and whether they agree."""
    return cmp.compare_counts(*_layers(spark, data_dir))


def compare_journal_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column name of either journal layer and which side has it."""
    return cmp.compare_column_names(spark, *_layers(spark, data_dir))


def compare_journal_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored types of the columns both journal layers share."""
    return cmp.compare_types(spark, *_layers(spark, data_dir))


def compare_journal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row surplus counts between the journal layers, as normalised text."""
    return cmp.compare_rows(*_layers(spark, data_dir), exclude=EXCLUDED)


def journal_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised journal rows one layer holds more often, with the surplus."""
    return cmp.row_differences(*_layers(spark, data_dir), exclude=EXCLUDED)


def compare_journal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column value surpluses between the journal layers."""
    return cmp.compare_columns(spark, *_layers(spark, data_dir), exclude=EXCLUDED)


def compare_journal_layers(
    spark: SparkSession,
    data_dir: str,
    run_time: str | None = None,
    database: str = "reconciliation",
    prefix: str = "recon",
    layer: str = "journal",
) -> DataFrame:
    """Decide whether the migrated journal equals its source layer.

    Builds the one-row verdict, appends it to the report table
    ``<database>.tbl_<prefix>_<layer>`` (creating database and table when
    absent, keeping earlier rows) and returns the new row.
    """
    src, dst = _layers(spark, data_dir)
    row = cmp.compare_report(spark, src, dst, REPORT_TABLE_NAME, EXCLUDED, run_time)
    append_report(spark, row, prefix, layer, database)
    return row


# --------------------------------------------------------------------------
# statements of the expected results


def _norm(cols: list[str]) -> str:
    return ", ".join(f"trim(CAST({c} AS VARCHAR), ' ') AS {c}" for c in cols)


def _grouped_sql(cols: list[str]) -> str:
    sel = ", ".join(cols)
    return f"""
WITH u AS (
  SELECT {_norm(cols)}, 1 AS ns, 0 AS nd FROM {SOURCE_TABLE}
  UNION ALL
  SELECT {_norm(cols)}, 0 AS ns, 1 AS nd FROM {DEST_TABLE}
), g AS (
  SELECT {sel}, sum(ns) AS ns, sum(nd) AS nd FROM u GROUP BY {sel}
)"""


COMPARE_COUNTS_SQL = f"""
SELECT s.n AS source_count, d.n AS dest_count, s.n = d.n AS count_match
FROM (SELECT count(*)::BIGINT AS n FROM {SOURCE_TABLE}) s,
     (SELECT count(*)::BIGINT AS n FROM {DEST_TABLE}) d
"""

COMPARE_COLUMN_NAMES_SQL = f"""
WITH s AS (SELECT column_name FROM information_schema.columns WHERE table_name = '{SOURCE_TABLE}'),
     d AS (SELECT column_name FROM information_schema.columns WHERE table_name = '{DEST_TABLE}')
SELECT coalesce(s.column_name, d.column_name) AS column_name,
       s.column_name IS NOT NULL AS in_source,
       d.column_name IS NOT NULL AS in_destination
FROM s FULL OUTER JOIN d ON s.column_name = d.column_name
"""

_SPARK_TYPE_SQL = """CASE
  WHEN {t} = 'INTEGER' THEN 'int' WHEN {t} = 'BIGINT' THEN 'bigint'
  WHEN {t} = 'SMALLINT' THEN 'smallint' WHEN {t} = 'TINYINT' THEN 'tinyint'
  WHEN {t} = 'VARCHAR' THEN 'string' WHEN {t} = 'DATE' THEN 'date'
  WHEN {t} = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN {t} = 'DOUBLE' THEN 'double'
  WHEN {t} = 'BOOLEAN' THEN 'boolean' ELSE lower(replace({t}, ' ', '')) END"""

COMPARE_TYPES_SQL = f"""
WITH s AS (SELECT column_name, {_SPARK_TYPE_SQL.format(t='data_type')} AS t
           FROM information_schema.columns WHERE table_name = '{SOURCE_TABLE}'),
     d AS (SELECT column_name, {_SPARK_TYPE_SQL.format(t='data_type')} AS t
           FROM information_schema.columns WHERE table_name = '{DEST_TABLE}')
SELECT s.column_name, s.t AS source_type, d.t AS dest_type, s.t = d.t AS type_match
FROM s JOIN d ON s.column_name = d.column_name
"""

COMPARE_ROWS_SQL = _grouped_sql(JOURNAL_COMPARED) + """
SELECT coalesce(sum(greatest(ns - nd, 0)), 0)::BIGINT AS only_in_source,
       coalesce(sum(greatest(nd - ns, 0)), 0)::BIGINT AS only_in_dest,
       count(*) FILTER (WHERE ns > 0 AND nd = 0)::BIGINT AS distinct_source_missing,
       coalesce(sum(greatest(ns - nd, 0)), 0) = 0 AND coalesce(sum(greatest(nd - ns, 0)), 0) = 0 AS data_match
FROM g
"""

ROW_DIFFERENCES_SQL = _grouped_sql(JOURNAL_COMPARED) + f"""
SELECT {", ".join(JOURNAL_COMPARED)},
       CASE WHEN ns > nd THEN 'source' ELSE 'destination' END AS side,
       abs(ns - nd)::BIGINT AS surplus
FROM g WHERE ns <> nd
"""

_COMPARE_COLUMNS_UNION = "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, trim(CAST({c} AS VARCHAR), ' ') AS value, {ns} AS ns, {nd} AS nd FROM {t}"
    for c in JOURNAL_COMPARED
    for t, ns, nd in ((SOURCE_TABLE, 1, 0), (DEST_TABLE, 0, 1))
)

COMPARE_COLUMNS_SQL = f"""
WITH u AS (
{_COMPARE_COLUMNS_UNION}
), v AS (
  SELECT column_name, value, sum(ns) AS ns, sum(nd) AS nd FROM u GROUP BY column_name, value
)
SELECT column_name,
       sum(greatest(ns - nd, 0))::BIGINT AS only_in_source,
       sum(greatest(nd - ns, 0))::BIGINT AS only_in_dest,
       sum(greatest(ns - nd, 0)) = 0 AND sum(greatest(nd - ns, 0)) = 0 AS column_match
FROM v GROUP BY column_name
"""

NORMALIZED_JOURNAL_SQL = f"""
SELECT {", ".join(f"trim(CAST({c} AS VARCHAR), ' ') AS {c}" for c in [
    "line_id", "extraction_id", "engagement_id", "company_code", "document_number", "line_item", "posting_date",
    "entry_time", "gl_account", "dc_indicator", "amount", "currency", "description", "entered_by"])},
  regexp_replace(regexp_replace(strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '[.]$', '') AS loaded_at
FROM {DEST_TABLE}
"""

JOURNAL_EXCLUSIONS_SQL = f"""
WITH v AS (SELECT min(parameter_value) AS v FROM control_parameters
           WHERE upper(routine_id) = 'COMPARE' AND upper(name) = 'EXCLUDE_COLUMNS'),
c AS (SELECT trim(unnest(string_split(v, ','))) AS column_name FROM v WHERE v IS NOT NULL)
SELECT '{REPORT_TABLE_NAME}' AS table_name, column_name,
  (SELECT string_agg(column_name, ',' ORDER BY column_name) FROM c WHERE column_name <> '') AS columns
FROM c WHERE column_name <> ''
"""


def journal_line_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per journal line, the columns that the migration changed and their values in both layers."""
    return cmp.keyed_differences(*_layers(spark, data_dir), "line_id", exclude=EXCLUDED)


_LINE_COLUMNS = [
    "engagement_id", "extraction_id", "company_code", "document_number", "line_item", "gl_account", "posting_date",
    "entry_time", "amount", "dc_indicator", "currency", "entered_by", "description",
]
_LINE_VALUES = " UNION ALL ".join(
    f"SELECT line_id, '{c}' AS column_name, {side} AS side, trim({c}::VARCHAR, ' ') AS v FROM {table}"
    for side, table in ((0, SOURCE_TABLE), (1, DEST_TABLE))
    for c in _LINE_COLUMNS
)
LINE_DIFFERENCES_SQL = f"""
WITH n AS (
  SELECT line_id, count(*) FILTER (side = 0) AS source_rows, count(*) FILTER (side = 1) AS destination_rows
  FROM (SELECT line_id, 0 AS side FROM {SOURCE_TABLE} UNION ALL SELECT line_id, 1 FROM {DEST_TABLE}) GROUP BY line_id
), v AS (
  SELECT line_id, column_name,
    list_sort(list(DISTINCT [v]) FILTER (side = 0), 'ASC', 'NULLS FIRST') AS s,
    list_sort(list(DISTINCT [v]) FILTER (side = 1), 'ASC', 'NULLS FIRST') AS d
  FROM ({_LINE_VALUES}) GROUP BY line_id, column_name
), changed AS (
  SELECT line_id, column_name, flatten(s) AS source_values, flatten(d) AS destination_values
  FROM v JOIN n USING (line_id) WHERE s IS DISTINCT FROM d AND source_rows > 0 AND destination_rows > 0
)
SELECT line_id, column_name, 'changed' AS change, list_sort(source_values, 'ASC', 'NULLS FIRST') AS source_values,
  list_sort(destination_values, 'ASC', 'NULLS FIRST') AS destination_values, source_rows, destination_rows
FROM changed JOIN n USING (line_id)
UNION ALL
SELECT line_id, NULL, CASE WHEN destination_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'destination_only' ELSE 'copies' END,
  NULL, NULL, source_rows, destination_rows
FROM n WHERE source_rows <> destination_rows AND line_id NOT IN (SELECT line_id FROM changed)
"""


BALANCE_KEYS = ["version", "engagement_id", "company_code", "gl_account", "fiscal_year", "fiscal_period", "currency"]
BALANCE_AMOUNTS = {
    "debit_total": "debit_difference",
    "credit_total": "credit_difference",
    "closing_balance": "closing_difference",
}


def balance_layer_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie the migrated balances out against their source, with a tolerance of one cent."""
    src, dst = (read_table(spark, data_dir, t) for t in ("balance_snapshots", "balance_migrated"))
    return layers.amount_tieout(src, dst, BALANCE_KEYS, BALANCE_AMOUNTS)


_TRIMMED = ", ".join(f"trim({k}, ' ') AS {k}" if k.endswith(("_id", "code", "account", "currency")) else k for k in BALANCE_KEYS)
_SAME_BALANCE = " AND ".join(f"s.{k} IS NOT DISTINCT FROM d.{k}" for k in BALANCE_KEYS)
_DIFFERENCES = {a: f"(d.{a}::DECIMAL(38,4) - s.{a}::DECIMAL(38,4))" for a in BALANCE_AMOUNTS}


def _balance_side_sql(table: str) -> str:
    values = ", ".join(f"min({a}) AS {a}" for a in BALANCE_AMOUNTS)
    return f"""SELECT {", ".join(BALANCE_KEYS)}, {values}, count(*) AS n
      FROM (SELECT DISTINCT {_TRIMMED}, {", ".join(BALANCE_AMOUNTS)} FROM {table}) GROUP BY {", ".join(BALANCE_KEYS)}"""


BALANCE_LAYER_TIEOUT_SQL = f"""
WITH s AS ({_balance_side_sql("balance_snapshots")}), d AS ({_balance_side_sql("balance_migrated")})
SELECT {", ".join(f"CASE WHEN s.n IS NULL THEN d.{k} ELSE s.{k} END AS {k}" for k in BALANCE_KEYS)},
  {", ".join(f"CASE WHEN s.n = 1 AND d.n = 1 THEN {x} END AS {BALANCE_AMOUNTS[a]}" for a, x in _DIFFERENCES.items())},
  CASE WHEN d.n IS NULL THEN 'source_only' WHEN s.n IS NULL THEN 'destination_only'
       WHEN s.n > 1 OR d.n > 1 THEN 'ambiguous'
       WHEN {" AND ".join(f"{x} = 0" for x in _DIFFERENCES.values())} THEN 'equal'
       WHEN {" AND ".join(f"abs({x}) <= 0.01" for x in _DIFFERENCES.values())} THEN 'within_tolerance'
       ELSE 'changed' END AS status
FROM s FULL OUTER JOIN d ON {_SAME_BALANCE}
"""


def renamed_journal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column of the source journal, the migrated column that holds its values."""
    return layers.match_columns(*_layers(spark, data_dir))


def _value_counts_sql(table: str) -> str:
    columns = [*JOURNAL_COMPARED, "loaded_at"]
    values = " UNION ALL ".join(f"SELECT '{c}' AS c, trim({c}::VARCHAR, ' ') AS v FROM {table}" for c in columns)
    return f"SELECT c, v, count(*) AS n FROM ({values}) WHERE v IS NOT NULL GROUP BY c, v"


RENAMED_COLUMNS_SQL = f"""
WITH s AS ({_value_counts_sql(SOURCE_TABLE)}), d AS ({_value_counts_sql(DEST_TABLE)}),
shared AS (SELECT s.c AS source_column, d.c AS destination_column, sum(least(s.n, d.n)) AS n FROM s JOIN d USING (v) GROUP BY ALL),
best AS (SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY source_column ORDER BY n DESC, destination_column) = 1)
SELECT names.c AS source_column, best.destination_column, coalesce(best.n, 0)::BIGINT AS shared_values,
  coalesce((SELECT sum(n) FROM s WHERE s.c = names.c), 0)::BIGINT AS source_values
FROM (SELECT unnest({[*JOURNAL_COMPARED, "loaded_at"]}) AS c) names LEFT JOIN best ON best.source_column = names.c
"""


def repaired_journal(spark: SparkSession, data_dir: str, repairs: str | None = None) -> DataFrame:
    """The migrated journal with the source's rows for every line that differs; ``repairs`` keeps what was replaced."""
    source = read_table(spark, data_dir, SOURCE_TABLE)
    return repair_layer(source, table_path(data_dir, DEST_TABLE), repairs or work_path(spark, "repairs"), "line_id", EXCLUDED)


REPAIRED_JOURNAL_SQL = f"""{_grouped_sql(JOURNAL_COMPARED)},
bad AS (SELECT line_id::BIGINT AS line_id FROM g GROUP BY line_id HAVING bool_or(ns <> nd))
SELECT * FROM {DEST_TABLE} WHERE line_id NOT IN (SELECT line_id FROM bad)
UNION ALL BY NAME
SELECT * FROM {SOURCE_TABLE} WHERE line_id IN (SELECT line_id FROM bad)
"""


def migration_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each engagement whether its migrated journal and balances can replace the source.

    Lines are judged as in :func:`journal_line_differences` and balances as in
    :func:`balance_layer_tieout`. A line counts in every engagement that any of
    its rows names, in either layer. ``accepted`` means that nothing differs.
    """
    src, dst = _layers(spark, data_dir)
    counts = {
        "changed_lines": ["changed", "copies"],
        "missing_lines": ["source_only"],
        "extra_lines": ["destination_only"],
        "balance_differences": ["balance"],
    }
    named = F.filter("columns", lambda c: c["name"] == "engagement_id")[0]
    lines = cmp.judged_keys(src, dst, "line_id", EXCLUDED).where("change is not null")
    lines = lines.select(F.explode(F.array_union(named["source"], named["dest"])).alias("engagement_id"), "change")
    balances = balance_layer_tieout(spark, data_dir).where("status not in ('equal', 'within_tolerance')")
    found = lines.union(balances.select("engagement_id", F.lit("balance")))
    for table in (SOURCE_TABLE, DEST_TABLE, "balance_snapshots", "balance_migrated"):
        present = read_table(spark, data_dir, table).select(F.trim("engagement_id").alias("engagement_id")).distinct()
        found = found.union(present.withColumn("change", F.lit("")))
    signed = found.groupBy("engagement_id").agg(*[F.count_if(F.col("change").isin(kinds)).alias(c) for c, kinds in counts.items()])
    return signed.withColumn("accepted", sum(F.col(c) for c in counts) == 0)


MIGRATION_SIGNOFF_SQL = f"""
WITH lines AS ({LINE_DIFFERENCES_SQL}), balances AS ({BALANCE_LAYER_TIEOUT_SQL}),
named AS (SELECT DISTINCT line_id, trim(engagement_id, ' ') AS engagement_id
  FROM (SELECT line_id, engagement_id FROM {SOURCE_TABLE} UNION ALL SELECT line_id, engagement_id FROM {DEST_TABLE})),
found AS (
  SELECT DISTINCT engagement_id, line_id, change FROM lines JOIN named USING (line_id)
  UNION ALL SELECT engagement_id, NULL, 'balance' FROM balances WHERE status NOT IN ('equal', 'within_tolerance')
  UNION ALL SELECT engagement_id, NULL, '' FROM named
  UNION ALL SELECT trim(engagement_id, ' '), NULL, '' FROM balance_snapshots
  UNION ALL SELECT trim(engagement_id, ' '), NULL, '' FROM balance_migrated)
SELECT engagement_id, count(*) FILTER (change IN ('changed', 'copies')) AS changed_lines,
  count(*) FILTER (change = 'source_only') AS missing_lines, count(*) FILTER (change = 'destination_only') AS extra_lines,
  count(*) FILTER (change = 'balance') AS balance_differences, bool_and(change = '') AS accepted
FROM found GROUP BY engagement_id
"""
