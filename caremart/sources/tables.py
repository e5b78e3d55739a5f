"""Read source tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.operators.joins import build_key_filter
from caremart.sinks import Table, Warehouse
from caremart.sources.row_groups import build_pruning_predicate
from caremart.storage import Location
from caremart.time_window import ALL_HISTORY, TimeWindow

SCHEMAS = {
    "people": """
        user_id bigint, document_type string, document_number string, given_name_1 string,
        given_name_2 string, family_name_1 string, family_name_2 string, sex string,
        birth_date date, place_code bigint, mobile string, phone string,
        specialties array<struct<specialty_code bigint, is_principal boolean, is_active boolean>>,
        contacts array<struct<kind string, address string>>""",
    "encounters": """
        encounter_id bigint, patient_id bigint, office_code bigint, class_code bigint,
        contract_code bigint, plan_code bigint, started_at timestamp_ntz,
        discharged_at timestamp_ntz, destination_code bigint,
        activities array<struct<
            product_code bigint, role_code bigint, ordered int, done int, is_active boolean>>""",
    "care_events": """
        event_id bigint, encounter_id bigint, patient_id bigint, practitioner_id bigint,
        action_code bigint, specialty_code bigint, location_code bigint, recorded_at timestamp_ntz,
        arrived_at timestamp_ntz, is_active boolean, destination_code bigint, illness string,
        care_plan string, concept string, social_diagnosis string, note string,
        diagnoses array<struct<diagnosis_code bigint, is_principal boolean>>""",
    "chart_values": """
        value_id bigint, event_id bigint, patient_id bigint, recorded_at timestamp_ntz,
        section string, form_code bigint, item_code bigint, value_text string,
        value_number double""",
    "appointments": """
        appointment_id bigint, slot_id bigint, patient_id bigint, encounter_id bigint,
        event_id bigint, contract_code bigint, exam_code bigint, status string,
        appointment_at timestamp_ntz, assigned_at timestamp_ntz, desired_at timestamp_ntz,
        is_telemedicine boolean, product_codes array<bigint>,
        journal array<struct<logged_at timestamp_ntz, cause string>>""",
    "agenda_slots": """
        slot_id bigint, schedule_id bigint, office_code bigint, professional_id bigint,
        assistant_id bigint, schedule_begin timestamp_ntz, slot_at timestamp_ntz, slot_minutes int,
        appointment_id bigint, exam_codes array<bigint>""",
    "fee_versions": """
        fee_id bigint, professional_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz,
        recorded_at timestamp_ntz, calc_form string, amount decimal(18,2), is_active boolean""",
    "formulations": """
        formulation_id bigint, event_id bigint, drug_code bigint, product_code bigint,
        recorded_at timestamp_ntz, dose double, periodicity string, route string,
        treatment_days int, quantity int, is_suspended boolean, annotations string""",
    "dispensations": """
        detail_id bigint, event_id bigint, drug_code bigint, requested_at timestamp_ntz,
        status string, requested int, dispensed int, note string""",
    "code_lists": """
        kind string, code bigint, name string, legal_code string, category string,
        parent_code bigint, weight int, form_code bigint, item_code bigint""",
    "landed_files": """
        file_id bigint, folder string, file_name string, landed_at timestamp_ntz, content binary""",
    "sheet_rows": """
        upload_id bigint, folder string, file_name string, landed_at timestamp_ntz, sheet_no int,
        sheet_name string, row_no int, cells array<string>""",
    "regional_specialties": "upload_id bigint, row_no int, specialty string",
    "workbook_files": """
        file_id bigint, folder string, file_name string, landed_at timestamp_ntz, content binary""",
}
# Stores the rows of ingested binary workbooks, which are unioned into ``sheet_rows`` on read.
SHEET_ROWS = Table(
    "sheet_rows", key=("upload_id", "sheet_no", "row_no"), split_by="folder"
)
# Cap the micro-batch size during backfills, and never skip a file because of its age.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(16 << 30), "maxFileAge": "36500d"}


class SchemaDriftError(ValueError):
    """Raised when a source table no longer matches its declared columns and types."""


@dataclass(frozen=True)
class Sources:
    """Reader for the tables in ``folder``, each a Parquet file or folder ``<name>.parquet``."""

    spark: SparkSession
    folder: str
    restrictions: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = ()

    def uri(self, name: str) -> str:
        """Return the storage URI of the table ``name``."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table declared in ``SCHEMAS`` and apply its row filters."""
        df = self._read(name)
        for row_filter in (
            row_filter for table, row_filter in self.restrictions if table == name
        ):
            df = row_filter(df).select(*df.columns)
        return df

    def within(self, name: str, column: str, window: TimeWindow) -> DataFrame:
        """Read the rows whose ``column`` falls in the window, pruning row groups where possible."""
        return self.dated(name, column, window).table(name)

    def dated(self, name: str, column: str, window: TimeWindow) -> Sources:
        """Return these sources with one table filtered to the time window."""
        if window == ALL_HISTORY:
            return self
        predicate = window.holds(column) & build_pruning_predicate(
            self._read(name), column, window
        )
        return self.restricted(lambda df: df.where(predicate), name)

    def narrowed(
        self, window: TimeWindow, keys_df: DataFrame, key: str, *tables: str
    ) -> Sources:
        """Return these sources with ``tables`` filtered to the ``key`` values in ``keys_df``.

        A job that loads 15 days then aggregates and shuffles only 15 days of its lookup tables.
        A full-history load gains nothing from this, so the sources are returned unchanged.
        """
        if window == ALL_HISTORY:
            return self
        return self.restricted(build_key_filter(keys_df, key), *tables)

    def restricted(
        self, row_filter: Callable[[DataFrame], DataFrame], *tables: str
    ) -> Sources:
        """Return these sources with ``row_filter`` applied to each of ``tables``."""
        new_restrictions = tuple((table, row_filter) for table in tables)
        return replace(self, restrictions=self.restrictions + new_restrictions)

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` exists, since not every site has every table."""
        return Location(self.spark, self.uri(name)).exists() or self._is_ingested(name)

    def create_views(self) -> None:
        """Register each existing table as a temporary SQL view with the same name."""
        for name in filter(self.has, SCHEMAS):
            self.table(name).createOrReplaceTempView(name)

    def stream(self, name: str) -> DataFrame:
        """Read a table's existing and future files as a stream."""
        uri = self.uri(name)
        if Location(self.spark, uri).is_file():
            # Streaming reads require a directory or glob, so match the single file with a glob.
            uri = f"{uri[:-1]}[{uri[-1]}]"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**STREAM_OPTIONS)
            .parquet(uri)
        )

    def codes(self, kind: str, *columns: str, **aliases: str) -> DataFrame:
        """Return one code list as a lookup table with the join key ``<kind>_code``.

        ``codes("office", "legal_code", office="name")`` returns office_code, legal_code and office.
        No broadcast hint is set: Spark decides whether to broadcast based on the list's size.
        """
        entries = self.table("code_lists").where(F.col("kind") == kind)
        aliased_columns = [
            F.col(source).alias(name) for name, source in aliases.items()
        ]
        return entries.select(
            F.col("code").alias(f"{kind}_code"), *columns, *aliased_columns
        )

    def files(self, folder: str, window: TimeWindow = ALL_HISTORY) -> DataFrame:
        """Return a feed's files that landed within the window."""
        return self._feed("landed_files", folder, window)

    def uploads(self, folder: str, window: TimeWindow = ALL_HISTORY) -> DataFrame:
        """Return the rows of a feed's workbooks that landed within the window."""
        return self._feed("sheet_rows", folder, window)

    def workbooks(self, folder: str, window: TimeWindow = ALL_HISTORY) -> DataFrame:
        """Return a feed's binary workbooks that landed within the window."""
        return self._feed("workbook_files", folder, window)

    def check(self, *names: str) -> None:
        """Raise ``SchemaDriftError`` if a declared column is missing or has a different type.

        Reading with an explicit schema would silently return nulls for a renamed column.
        """
        mismatches = []
        for name in names:
            actual_types = dict(self.spark.read.parquet(self.uri(name)).dtypes)
            mismatches += [
                f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
                for column, expected_type in self.table(name).dtypes
                if actual_types.get(column) != expected_type
            ]
        if mismatches:
            raise SchemaDriftError("; ".join(mismatches))

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS[name])
        if not self._is_ingested(name):
            return reader.parquet(self.uri(name))
        landed_paths = (
            [self.uri(name)] if Location(self.spark, self.uri(name)).exists() else []
        )
        ingested_rows = Warehouse(self.spark, self.folder).read(SHEET_ROWS)
        return reader.parquet(*landed_paths).unionByName(ingested_rows)

    def _is_ingested(self, name: str) -> bool:
        return name == SHEET_ROWS.name and Warehouse(self.spark, self.folder).exists(
            SHEET_ROWS
        )

    def _feed(self, name: str, folder: str, window: TimeWindow) -> DataFrame:
        return self.within(name, "landed_at", window).where(F.col("folder") == folder)
