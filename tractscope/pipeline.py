"""The standard flow from input tables to marts, as lazy DataFrames.

``Inputs`` reads the five input tables of one folder; the functions below chain
ingestion, staging and the marts without storing anything. Jobs that store
tables (``jobs``) and the named queries (``queries``) build on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tractscope.plans import demographics as D
from tractscope.plans import ingest as I
from tractscope.plans import marts as M
from tractscope.plans import staging as ST
from tractscope.sources import tables


@dataclass
class Inputs:
    """The input tables below one folder, read lazily."""

    spark: SparkSession
    folder: str
    #: Limits the extracts, and with them the applications, to those requested for these years.
    years: Sequence[int] | None = None

    @cached_property
    def applications(self) -> DataFrame:
        return tables.read_applications(self.spark, self.folder)

    @cached_property
    def extract_files(self) -> DataFrame:
        files = tables.read_extract_files(self.spark, self.folder)
        return files if self.years is None else files.where(files["activity_year"].isin(*self.years))

    @cached_property
    def payloads(self) -> DataFrame:
        return tables.read_census_payloads(self.spark, self.folder)

    @cached_property
    def centroid_table(self) -> DataFrame:
        return tables.read_centroid_table(self.spark, self.folder)

    @cached_property
    def lookup(self) -> DataFrame:
        return tables.read_metro_lookup(self.spark, self.folder)

    # ------------------------------------------------------------ derived, lazy

    def loaded(self, columns: list[str] | None = None) -> DataFrame:
        """Rows of the raw application table: current files, each line once, markers NULL."""
        I.check_extracts(self.extract_files)
        return I.ingested_rows(self.applications, self.extract_files, columns)

    def staged(self, columns: Sequence[str] = ST.STAGED_COLUMNS) -> DataFrame:
        """Staged applications straight from the landed rows.

        The purpose and action tests run on the raw cells first (no missing
        marker can pass them), so they reach the Parquet scan; the filters run
        before the line de-duplication, so only kept rows shuffle,
        and they carry only what ``columns`` needs.
        """
        I.check_extracts(self.extract_files)
        raw = ST.decided_purchase_filter(self.applications)
        current = I.current_rows(raw, self.extract_files, with_load_year="load_year" in columns)
        return ST.stage_applications(current, self.lookup, columns, deduplicate=True)

    def demographics_raw(self) -> DataFrame:
        return D.ingest_demographics(self.payloads, self.lookup)

    def demographics(self) -> DataFrame:
        return ST.stage_demographics(self.demographics_raw())

    def tract_denials(self) -> DataFrame:
        return M.tract_denials(self.staged(M.MART_INPUTS))

    def scores(self, method: str = "exact") -> DataFrame:
        return M.opportunity_scores(self.tract_denials(), self.demographics(), method=method)

    def centroids(self) -> DataFrame:
        return tables.centroids(self.centroid_table)
