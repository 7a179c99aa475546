"""Jobs over the control tables: dictionary, rules, procedures and parameters.

Each job takes a session and the folder holding the tables as
``<folder>/<table>.parquet``. ``*_SQL`` constants state the expected result in
plain SQL over the same tables, for the tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyspark.operators import control as ctl
from tallyspark.session import read_table, work_path
from tallyspark.sinks.catalog import ensure_database
from tallyspark.sources.files import path_exists

ERP_SYSTEM_ID = 10
PROCESS_ID = 1


def _scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctl.scope_from_parameters(read_table(spark, data_dir, "control_parameters"))


def _procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_procedures")


def resolve_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every control parameter resolved to one value per routine and name, ignoring case."""
    return ctl.lookup_parameters(read_table(spark, data_dir, "control_parameters"))


LOOKUP_PARAMETERS_SQL = """
SELECT upper(routine_id) AS routine_id, upper(name) AS name, min(parameter_value) AS parameter_value
FROM control_parameters GROUP BY upper(routine_id), upper(name)
"""

_SCOPE_SQL = """scope AS (
  SELECT DISTINCT unnest(string_split(v, ',')) AS audit_procedure FROM (
    SELECT min(parameter_value) AS v FROM control_parameters
    WHERE upper(routine_id) = 'GLOBAL' AND upper(name) = 'SCOPED_ANALYTICS') WHERE v IS NOT NULL
)"""

_EXPANDED_SQL = _SCOPE_SQL + """, expanded AS (
  SELECT audit_procedure FROM scope
  UNION
  SELECT unnest(string_split(child_procedures, ',')) FROM audit_procedures
  WHERE child_procedures IS NOT NULL AND audit_procedure IN (SELECT audit_procedure FROM scope)
)"""


def expanded_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoped audit procedures plus their direct children."""
    return ctl.expand_scope(_scope(spark, data_dir), _procedures(spark, data_dir))


EXPAND_SCOPE_SQL = "WITH " + _EXPANDED_SQL + " SELECT DISTINCT audit_procedure FROM expanded"


def scope_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every procedure reachable from the scope through child links, with its distance."""
    return ctl.scope_closure(_scope(spark, data_dir), _procedures(spark, data_dir))


SCOPE_CLOSURE_SQL = "WITH RECURSIVE " + _SCOPE_SQL + """, links AS (
  SELECT DISTINCT audit_procedure, unnest(string_split(child_procedures, ',')) AS child
  FROM audit_procedures WHERE child_procedures IS NOT NULL
), walk(audit_procedure, depth) AS (
  SELECT audit_procedure, 0 FROM scope
  UNION
  SELECT l.child, w.depth + 1 FROM walk w JOIN links l ON l.audit_procedure = w.audit_procedure
  WHERE w.depth < (SELECT count(*) FROM links)
)
SELECT audit_procedure, min(depth)::INTEGER AS depth FROM walk GROUP BY audit_procedure
"""


def required_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tables the expanded scope needs from source system 10."""
    scope = ctl.expand_scope(_scope(spark, data_dir), _procedures(spark, data_dir))
    return ctl.required_tables(_procedures(spark, data_dir), scope, ERP_SYSTEM_ID)


REQUIRED_TABLES_SQL = "WITH " + _EXPANDED_SQL + """
SELECT DISTINCT schema_name, table_name, spark_table_name, audit_procedure FROM audit_procedures
WHERE erp_system_id = 10 AND audit_procedure IN (SELECT audit_procedure FROM expanded)
"""


def journal_import_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import rules of source system 10 that apply to JOURNAL files."""
    return ctl.rules_for_file_type(read_table(spark, data_dir, "validation_rules"), ERP_SYSTEM_ID, "JOURNAL")


RULES_FOR_FILE_TYPE_SQL = """
SELECT * FROM validation_rules
WHERE erp_system_id = 10 AND routine_name <> 'on_failure_notify'
  AND coalesce(list_contains(string_split(applicable_file_types, ','), 'JOURNAL'), false)
"""

LOADED_TYPES = ["JOURNAL", "GL_BALANCE"]
FORCED_IDS = ["VR0003", "VR0100"]


def selected_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rules of process 1 to run for the loaded file types or forced ids."""
    return ctl.select_rules(read_table(spark, data_dir, "validation_rules"), PROCESS_ID, ERP_SYSTEM_ID, LOADED_TYPES, FORCED_IDS)


SELECT_RULES_SQL = """
SELECT * FROM validation_rules
WHERE process_id = 1 AND erp_system_id = 10 AND routine_name <> 'on_failure_notify'
  AND (file_type IN ('JOURNAL', 'GL_BALANCE') OR validation_id IN ('VR0003', 'VR0100'))
"""


def ordered_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routines of process 1 in execution order."""
    return ctl.ordered_routines(read_table(spark, data_dir, "validation_rules"), PROCESS_ID, ERP_SYSTEM_ID)


ORDERED_ROUTINES_SQL = """
WITH g AS (SELECT validation_id, routine_name, min(execution_order) AS execution_order FROM validation_rules
           WHERE process_id = 1 AND erp_system_id = 10 GROUP BY validation_id, routine_name)
SELECT validation_id, routine_name, execution_order,
  row_number() OVER (ORDER BY execution_order ASC NULLS LAST, validation_id, routine_name)::INTEGER AS position
FROM g
"""


def purge_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables to purge per scoped procedure of source system 10, in hierarchy order."""
    scope = ctl.expand_scope(_scope(spark, data_dir), _procedures(spark, data_dir))
    return ctl.purge_worklist(_procedures(spark, data_dir), scope, ERP_SYSTEM_ID)


PURGE_WORKLIST_SQL = "WITH " + _EXPANDED_SQL + """
SELECT audit_procedure, schema_name, table_name, hierarchy_id,
  row_number() OVER (PARTITION BY audit_procedure ORDER BY hierarchy_id, table_name, schema_name)::INTEGER AS seq
FROM audit_procedures
WHERE erp_system_id = 10 AND hierarchy_id > 0 AND audit_procedure IN (SELECT audit_procedure FROM expanded)
"""


def dictionary_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dictionary table's column list as 'name type' pairs in position order."""
    return ctl.dictionary_schema(read_table(spark, data_dir, "column_dictionary"))


DICTIONARY_SCHEMA_SQL = """
WITH e AS (
  SELECT DISTINCT schema_name, lower(table_name) AS table_name, column_name, data_type, field_length, position
  FROM column_dictionary WHERE NOT is_imported
)
SELECT schema_name, table_name,
  string_agg(column_name || ' ' ||
    CASE WHEN lower(data_type) IN ('varchar', 'nvarchar', 'char') THEN 'string'
         WHEN lower(data_type) IN ('tinyint', 'smallint', 'int', 'bigint') THEN lower(data_type)
         WHEN lower(data_type) = 'float' THEN 'double'
         WHEN lower(data_type) = 'bit' THEN 'boolean'
         WHEN lower(data_type) = 'date' THEN 'date'
         WHEN lower(data_type) IN ('decimal', 'numeric') THEN 'decimal(' || coalesce(replace(field_length, ' ', ''), '32,2') || ')'
         ELSE 'string' END,
    ', ' ORDER BY TRY_CAST(position AS DECIMAL(38,0)) ASC NULLS LAST, column_name, data_type, field_length) AS column_list
FROM e GROUP BY schema_name, table_name
"""


def file_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file's source columns mapped to dictionary columns, with their types."""
    return ctl.mapped_columns(
        read_table(spark, data_dir, "input_files"),
        read_table(spark, data_dir, "column_mapping"),
        read_table(spark, data_dir, "column_dictionary"),
    )


MAPPED_COLUMNS_SQL = """
SELECT m.file_id, replace(replace(m.source_column, '[', ''), ']', '') AS source_column, m.target_column, d.data_type
FROM column_mapping m JOIN input_files f ON m.file_id = f.file_id
JOIN column_dictionary d ON d.file_type = f.file_type AND d.column_name = m.target_column
"""


def tables_from_dictionary(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    location: str | None = None,
    drop_existing: bool = False,
    partition_by: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Create an empty typed catalog table per dictionary table unless it exists.

    Each table is named ``<schema>_<table>`` in ``database`` (created if absent,
    at ``location`` when given). An existing table is kept; files already at the
    table's location are adopted; otherwise the table is created from the
    dictionary's column list. A session view of the same name is registered.
    ``drop_existing`` drops a table first (its files stay); ``partition_by``
    maps a table name to partition columns for tables created here. Returns
    one row per column of the tables created here.
    """
    if database is None:
        location = location or work_path(spark, "dictionary-tables")
        database = "dictionary_" + location.rsplit("-", 1)[-1]
    ensure_database(spark, database, location)
    schema_rows = ctl.dictionary_schema(read_table(spark, data_dir, "column_dictionary")).collect()
    created = []
    for r in sorted(schema_rows, key=lambda x: (x["schema_name"], x["table_name"])):
        name = f"{r['schema_name']}_{r['table_name']}"
        qualified = f"`{database}`.`{name}`"
        if drop_existing and spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"DROP TABLE {qualified}")
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.table(qualified).createOrReplaceTempView(name)
            continue
        db_location = spark.sql(f"DESCRIBE DATABASE `{database}`").filter("info_name = 'Location'").first()["info_value"]
        table_location = f"{db_location.rstrip('/')}/{name}"
        if path_exists(spark, table_location):
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{table_location}'")
        else:
            parts = (partition_by or {}).get(name)
            clause = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
            # external at the table's location, so dropping it later leaves the files
            spark.sql(
                f"CREATE TABLE {qualified} ({r['column_list']}) USING parquet{clause} LOCATION '{table_location}'"
            )
        spark.table(qualified).createOrReplaceTempView(name)
        for i, f in enumerate(spark.table(qualified).schema.fields, start=1):
            created.append((name, f.name, f.dataType.simpleString(), i))
    schema = StructType(
        [
            StructField("table_name", StringType(), False),
            StructField("column_name", StringType(), False),
            StructField("data_type", StringType(), False),
            StructField("position", IntegerType(), False),
        ]
    )
    return spark.createDataFrame(created, schema)



def run_validation_rules(
    spark: SparkSession, data_dir: str, run_time: str | None = None, run_log_path: str | None = None
) -> DataFrame:
    """Run the selected validation rules of process 1 against the loaded journal files.

    The results are appended to the run log at ``run_log_path`` (a new folder
    under the shared checkpoint folder by default) and returned: one run-log
    row per rule and loaded file of the rule's file type.
    """
    import datetime as _dt

    from pyspark.sql import functions as F

    from tallyspark.operators.validation import parse_lines, reference_measures, routine_settings, run_rules

    now = _dt.datetime.now()
    run_time = run_time or now.strftime("%Y-%m-%d %H:%M:%S")
    # two runs may share a time, so the id has a part of its own
    run_id = "RUN" + run_time.replace("-", "").replace(":", "").replace(" ", "") + "-" + uuid.uuid4().hex[:12]
    rules = ctl.select_rules(read_table(spark, data_dir, "validation_rules"), PROCESS_ID, ERP_SYSTEM_ID, LOADED_TYPES, FORCED_IDS)
    runs = read_table(spark, data_dir, "run_log")
    names = runs.groupBy("file_type").agg(F.min("table_name").alias("table_name"))
    lines, files, accounts, users, balances = (
        read_table(spark, data_dir, t) for t in ("journal_lines", "input_files", "account_master", "user_master", "balance_snapshots")
    )
    latest = balances.agg(F.max("version")).first()[0]
    settings = routine_settings(read_table(spark, data_dir, "control_parameters"))
    parsed = work_path(spark, "parsed-lines")
    parse_lines(lines, files, settings).write.parquet(parsed)
    lines = spark.read.parquet(parsed)
    out = run_rules(
        rules,
        lines,
        files,
        settings,
        names,
        run_id,
        run_time,
        reference_measures(lines, accounts, users, balances, latest),
    ).select(*runs.columns)
    target = run_log_path or work_path(spark, "run-log")
    out.write.mode("append").parquet(target)
    return spark.read.parquet(target).filter(F.col("log_id").startswith(run_id + "-"))
