"""End-to-end pipeline that loads eight TSV files and generates every type of personalised offer."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.filesystem import Folder
from tillwise.marts import Marts
from tillwise.offers import (
    COUNT_CHECK_CAMPAIGN,
    CROSS_SELL_CAMPAIGN,
    PERIOD_CHECK_CAMPAIGN,
    VISIT_CAMPAIGN,
    CheckCampaign,
    CrossSellCampaign,
    VisitCampaign,
    to_common_offer_schema,
)
from tillwise.operators.validation import find_all_violations
from tillwise.plans.frames import run_concurrently, union_all
from tillwise.plans.staging import stage, staging_scope
from tillwise.schema import STORED_TABLES
from tillwise.session import apply_defaults
from tillwise.sources.files import DELIMITERS, read_table
from tillwise.sources.stored import HEADERS, LINES, StoredTables
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse, build_lineage_markers


def files_to_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    check_by_period: CheckCampaign = PERIOD_CHECK_CAMPAIGN,
    check_by_count: CheckCampaign = COUNT_CHECK_CAMPAIGN,
    visits: VisitCampaign = VISIT_CAMPAIGN,
    cross_sell: CrossSellCampaign = CROSS_SELL_CAMPAIGN,
) -> DataFrame:
    """Load and validate the eight `<table>.tsv` files in `data_dir`, build the marts and generate all offers.

    Writes the typed tables, their `violations` (invalid rows are not dropped), the marts and one
    `offers_<type>` table per campaign to `output_dir`. A rerun skips completed stages whose input files and
    parameters are unchanged.
    """
    warehouse = Warehouse(apply_defaults(spark), output_dir)
    stored_tables = StoredTables(Tables(warehouse.read), warehouse)
    input_fingerprint = _load_tables(Folder(spark, data_dir), stored_tables)
    marts = Marts(stored_tables.tables, warehouse)
    warehouse.build(
        "violations", input_fingerprint, lambda: find_all_violations(marts.tables)
    )
    marts.store_all(keep_current=True)
    input_fingerprint += marts.inputs_version("groups").exact

    campaigns = {
        "check_by_period": check_by_period,
        "check_by_count": check_by_count,
        "visits": visits,
        "cross_sell": cross_sell,
    }

    def build_offers(offer_type: str) -> DataFrame:
        campaign = campaigns[offer_type]
        with staging_scope(spark):
            offers = warehouse.build(
                f"offers_{offer_type}",
                f"{input_fingerprint} {campaign}",
                lambda: campaign.offers(marts),
            )
        return (
            to_common_offer_schema(offers)
            .drop("group_id")
            .select(lit(offer_type).alias("offer_type"), "*")
        )

    return union_all(run_concurrently(spark, build_offers, campaigns))


def _load_tables(input_folder: Folder, stored_tables: StoredTables) -> str:
    """Load changed inputs (files or part-file directories, such as exports) and return all input fingerprints."""
    spark = stored_tables.warehouse.spark
    warehouse = stored_tables.warehouse
    fingerprints = {
        name: input_folder.fingerprint(f"{name}.tsv") for name in STORED_TABLES
    }
    changed_tables = [
        name
        for name, fingerprint in fingerprints.items()
        if not warehouse.is_built(name, fingerprint)
    ]

    def read_input(name: str) -> tuple[str, DataFrame]:
        df = read_table(
            spark,
            input_folder.path(f"{name}.tsv"),
            STORED_TABLES[name],
            DELIMITERS["tsv"],
        )
        return name, stage(df, "parsed") if name in (HEADERS, LINES) else df

    with staging_scope(spark):
        lineage_markers = ChainMap(
            *(
                build_lineage_markers(name, fingerprints[name])
                for name in changed_tables
            )
        )
        warehouse.commit(
            *stored_tables.replacing(
                dict(run_concurrently(spark, read_input, changed_tables))
            ),
            marks=lineage_markers,
        )
    return " ".join(fingerprints.values())
