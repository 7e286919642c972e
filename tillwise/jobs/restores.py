"""Jobs that restore the stored tables from exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    when,
)

from tillwise.filesystem import Folder
from tillwise.operators.loading import vet_records
from tillwise.operators.records import LOADED, field_measures
from tillwise.plans.frames import run_concurrently, create_empty_df, union_all
from tillwise.plans.staging import get_output_folder, stage, staging_scope
from tillwise.schema import TableSpec, get_table_specs
from tillwise.session import apply_defaults
from tillwise.sources.files import DELIMITERS, export_table, read_lines
from tillwise.sources.stored import StoredTables
from tillwise.sources.tables import Tables, open_tables
from tillwise.sources.warehouse import Replace, Warehouse
from tillwise.steps import Steps

RESTORE_REPORT_TABLE = "restore_report"


def restore_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delimiter: str = ",",
    extension: str = "csv",
) -> DataFrame:
    """Restore the eight tables into a new warehouse using only the `<table>.<extension>` files in `data_dir`.

    Parent tables load first, and quoted records have no length limit. One malformed record or constraint violation
    rejects the entire table, which stays empty and provides no parent keys. The result, also saved as
    `restore_report`, has one row per table with its record counts, the rejection `reason`, and its null field and
    text character counts after the restore.

    An interrupted restore resumes with the remaining tables. If files have changed, for example after a fix, their
    tables and all later ones are restored again.
    """
    warehouse = Warehouse(apply_defaults(spark), output_dir)
    input_folder = Folder(spark, data_dir)
    stored_tables = StoredTables(Tables(warehouse.read), warehouse)
    specs = get_table_specs()
    if RESTORE_REPORT_TABLE not in warehouse and any(
        spec.name in warehouse for spec in specs
    ):
        raise FileExistsError(
            f"{output_dir} holds tables already; restore into a new folder"
        )

    def read_and_validate(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        lines = read_lines(
            spark, input_folder.path(f"{spec.name}.{extension}"), spec, delimiter
        )
        reference_tables = stored_tables.tables.replacing(
            **{spec.name: create_empty_df(spark, spec.schema)}
        )
        records = vet_records(
            lines.withColumnRenamed("split_row", "line_id"), spec, reference_tables
        )
        summary_df = stage(_summarize_restore(records, spec), "verdict")
        return (
            records.select(spec.columns).filter(lit(summary_df.first().restored)),
            summary_df,
        )

    step_inputs = [delimiter]
    for depth in sorted({spec.depth for spec in specs}):
        level_specs = {spec.name: spec for spec in specs if spec.depth == depth}
        step_inputs += [
            input_folder.fingerprint(f"{name}.{extension}") for name in level_specs
        ]
        steps = Steps(warehouse, "restore", *step_inputs)
        if steps.has_taken(depth):
            continue
        with staging_scope(spark):
            table_dfs, summary_dfs = zip(
                *run_concurrently(spark, read_and_validate, level_specs.values()),
                strict=True,
            )
            prior_report_df = warehouse.read_or_empty(
                RESTORE_REPORT_TABLE, summary_dfs[0]
            ).filter(~col("table_name").isin(*level_specs))
            report_write = Replace(
                RESTORE_REPORT_TABLE, union_all([prior_report_df, *summary_dfs])
            )
            table_writes = stored_tables.replacing(
                dict(zip(level_specs, table_dfs, strict=True))
            )
            warehouse.commit(report_write, *table_writes, marks=steps.marks(depth))
    return warehouse.read(RESTORE_REPORT_TABLE)


def restore_from_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill: export CSV files to `<output_dir>/export` and restore them into `<output_dir>/tables`.

    Returns the `restore_tables` report without `reason`, which remains in the stored copy. As long as the source
    tables are unchanged, a rerun skips completed steps.
    """
    source_tables = open_tables(spark, data_dir)
    output_folder = get_output_folder(spark, output_dir)
    export_folder = Folder(spark, output_folder.path("export"))
    specs = get_table_specs()

    def export_csv(spec: TableSpec) -> None:
        export_table(
            export_folder,
            f"{spec.name}.csv",
            source_tables[spec.name],
            spec,
            DELIMITERS["csv"],
        )

    steps = Steps(
        Warehouse(spark, output_folder.path("tables")),
        "rehearsal",
        *(source_tables.version(spec.name) for spec in specs),
    )
    steps.once("export", lambda: run_concurrently(spark, export_csv, specs))
    return restore_tables(
        spark, output_folder.path("export"), output_folder.path("tables")
    ).drop("reason")


def _summarize_restore(records: DataFrame, spec: TableSpec) -> DataFrame:
    rejection_reason = when(col("outcome") != LOADED, coalesce("reason", "outcome"))
    is_restored = count(rejection_reason) == 0
    return records.agg(
        lit(spec.name).alias("table_name"),
        count("*").alias("record_count"),
        count_if(col("line_text").rlike(r"[\r\n]")).alias("multiline_records"),
        count(rejection_reason).alias("bad_records"),
        is_restored.alias("restored"),
        *(
            when(is_restored, metric).otherwise(0).alias(name)
            for name, metric in field_measures(spec).items()
        ),
        when(
            ~is_restored, array_join(sort_array(collect_set(rejection_reason)), ", ")
        ).alias("reason"),
    )
