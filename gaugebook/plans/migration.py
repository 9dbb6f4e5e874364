"""Apply a report template change: evolve the results schema and backfill it from the archive."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.distributed.joins import lookup_join
from gaugebook.folders import materialize, release
from gaugebook.frames import compute_once
from gaugebook.functions.aggregates import all_equal
from gaugebook.layout import (
    DEFAULT_ZONES,
    DateMode,
    ReportLayout,
    TemplateChange,
    Zones,
)
from gaugebook.operators.extraction import parse_and_validate_reports, specimen_rows
from gaugebook.plans.maintenance import with_archived_name
from gaugebook.schema import NON_TIMESTAMP_COLUMNS
from gaugebook.sinks.tables import (
    TEMPLATE,
    ParquetTable,
    data_files,
    create_scratch_table,
)
from gaugebook.sources import lab
from gaugebook.sources.bucket import Bucket
from gaugebook.sources.reports import fetch_reports, list_zone

# Header changes introduced by the test rigs' software update.
UPDATED_TEMPLATE = TemplateChange(
    added_columns={"width_mm": "Width (mm)"},
    renamed_headers={
        "Offset yield (MPa)": "offset_yield_mpa",
        "Max Load (N)": "max_load_n",
        "Toughness (MJ/m³)": "toughness_mpa",
        "RH": "relative_humidity_pct",
    },
)

_MATCH_KEY = ["archived_as", *NON_TIMESTAMP_COLUMNS]


def migrate_from_archive(
    table: ParquetTable,
    bucket: Bucket,
    change: TemplateChange,
    outcomes: DataFrame | None = None,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Run `apply_template_change` using the bucket's processed reports, leaving them unchanged."""
    listing = list_zone(table.folder.spark, bucket, bucket.zones.processed, inventory)
    return apply_template_change(
        table, fetch_reports(listing, bucket), change, outcomes, bucket.zones
    )


def apply_template_change(
    table: ParquetTable,
    archived: DataFrame,
    change: TemplateChange,
    outcomes: DataFrame | None = None,
    zones: Zones = DEFAULT_ZONES,
) -> DataFrame:
    """Add the new columns, backfill nulls from the new headers, and return the table as read back.

    Each row is joined to its archived report (located as in `repair_dates`) on all columns parsed
    before the change, except the test timestamp. A null is filled only if the matching records have
    exactly one distinct value under the new header. No other values change.

    The columns, values and template are committed atomically, and later loads use the new template
    automatically. Only data files with rows to fill are rewritten. The operation is idempotent.
    """
    snapshot = table.snapshot()
    new_template = snapshot.template.joined(change)
    updates = materialize(
        _extract_new_values(
            archived, replace(table.layout, changes=new_template), change
        )
    )
    report_names = materialize(updates.select("archived_as").distinct())
    missing_columns = [
        name for name in change.added_columns if name not in snapshot.schema.names
    ]

    def add_columns(rows: DataFrame) -> DataFrame:
        rows = rows.select(
            "*", *(F.lit(None).cast("double").alias(name) for name in missing_columns)
        )
        return with_archived_name(rows, outcomes, zones)

    # Compare only rows from reports with a new header, to avoid shuffling most of the table.
    candidates = lookup_join(
        add_columns(snapshot.rows), report_names, ["archived_as"], "left_semi"
    )
    needs_fill = " OR ".join(
        f"{name} IS NULL AND _new_{name} IS NOT NULL" for name in change.columns
    )
    affected_files = data_files(
        lookup_join(candidates, updates, _MATCH_KEY).where(needs_fill)
    )
    if affected_files or new_template != snapshot.template:
        rows = lookup_join(
            add_columns(snapshot.in_files(affected_files)), updates, _MATCH_KEY, "left"
        )
        rows = rows.withColumns(
            {name: F.coalesce(name, f"_new_{name}") for name in change.columns}
        )
        filled = rows.select(*snapshot.schema.names, *missing_columns)
        table.patch(snapshot, affected_files, filled, {TEMPLATE: asdict(new_template)})
    release(updates, report_names)
    return table.read()


def migrate_results_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a scratch copy of the results table to the updated template and return it."""
    table = create_scratch_table(
        spark, "migrated", lab.table(spark, data_dir, "specimen_results")
    )
    return apply_template_change(
        table, lab.read_archived_reports(spark, data_dir), UPDATED_TEMPLATE
    )


def _extract_new_values(
    archived: DataFrame, layout: ReportLayout, change: TemplateChange
) -> DataFrame:
    """Return each new header's value, if unambiguous, per specimen as parsed before the change."""
    if not change.columns:
        raise ValueError("the change neither adds a column nor renames a header")
    new_headers = {*change.added_columns.values(), *change.renamed_headers}
    old_header_flags = {}
    for name in change.columns:
        old_headers = [
            F.lit(header)
            for header in layout.headers_of(name)
            if header not in new_headers
        ]
        old_header_flags[f"_had_{name}"] = F.arrays_overlap(
            "header", F.array(*old_headers)
        )
    reports = parse_and_validate_reports(archived, layout, DateMode.INFERRED)
    rows = specimen_rows(compute_once(reports, **old_header_flags))
    for name in change.columns:
        has_old_header = F.col(f"_had_{name}")
        value = F.col(name)
        rows = rows.withColumns(
            {
                name: F.when(has_old_header, value),
                f"_new_{name}": F.when(~has_old_header, value),
            }
        )
    new_columns = [f"_new_{name}" for name in change.columns]
    return (
        rows.withColumnRenamed("source_file", "archived_as")
        .where(F.coalesce(*new_columns).isNotNull())
        .groupBy(_MATCH_KEY)
        .agg(
            *(F.when(all_equal(name), F.min(name)).alias(name) for name in new_columns)
        )
    )
