"""Deduplicate silver facts incrementally, as every document repeats its company's full history."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null, isnull, lit

from ledgerlake.functions.columns import all_of, all_not_null
from ledgerlake.functions.numbers import AMOUNT_TYPE
from ledgerlake.operators.documents import repartition_for_parsing
from ledgerlake.operators.facts import flatten_facts
from ledgerlake.operators.frames import column_names
from ledgerlake.operators.joins import build_key_range_filter, prepare_for_skew_join
from ledgerlake.operators.validation import validate_rows
from ledgerlake.runtime import materialize, cached
from ledgerlake.sources.feeds import FACTS
from ledgerlake.sources.schemas import FACT_ROWS
from ledgerlake.sources.versioned import SLICE, VersionedTable
from ledgerlake.streaming.job import BatchLog, StreamJob

OBSERVATION_SCHEMA = (
    "cik bigint, fact_name string, unit_name string, period_start string, period_end string, "
    f"val {AMOUNT_TYPE}, accn string, form string, filed string"
)


@dataclass(frozen=True)
class NewFacts(StreamJob):
    """Appends valid observations from fact responses, skipping those already stored.

    As in an LSM tree, each micro-batch writes a run sorted by company, and reads only the Parquet
    pages for its own companies from earlier runs. Every ``runs_per_level`` runs at one level are
    compacted into one at the next, so the run count is logarithmic in the number of micro-batches.
    """

    name = "new_facts"
    runs_per_level: int = 8

    @property
    def observations(self) -> VersionedTable:
        """All distinct valid observations. Each partition is a run, named by level and batch id."""
        return self.home.versioned("observations", OBSERVATION_SCHEMA)

    @property
    def dead_letters(self) -> BatchLog:
        """The invalid observations, with their response id and error reason."""
        return self._log(
            "dead_letters", f"{FACT_ROWS}, response_id bigint, error_reason string"
        )

    def source(self, data_dir: str) -> DataFrame:
        return self._stream(data_dir, FACTS.responses_table)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_rows(flatten_facts(repartition_for_parsing(batch_df)), FACTS)
        ) as df:
            self.dead_letters.append(df.filter(all_not_null("error_reason")), batch_id)
            self.add(df.filter(isnull("error_reason")), batch_id)

    def result(self) -> DataFrame:
        return self.observations.read()

    def add(self, valid_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's valid observations that are not yet stored. Replays are no-ops."""
        base = self.observations.latest()
        columns = column_names(OBSERVATION_SCHEMA)
        if base.notes.get("batch_id") == batch_id:
            return
        new_df = valid_df.select(*columns).distinct()
        if base.folders:
            join_condition = all_of(
                equal_null(f"new.{name}", f"seen.{name}") for name in columns
            )
            existing_df = self.history_of(valid_df).alias("seen")
            new_df = materialize(
                new_df.alias("new").join(existing_df, join_condition, "left_anti")
            )
        level, runs_to_compact = self._runs_to_merge(base.folders)
        run_df = (
            new_df.unionByName(self.observations.read(runs_to_compact, base))
            .repartitionByRange(*columns)
            .withColumn(SLICE, lit(f"{level}-{batch_id}"))
            .sortWithinPartitions(SLICE, *columns)
        )
        staged = self.observations.write_draft(run_df)
        self.observations.publish(base, staged, runs_to_compact, batch_id=batch_id)

    def history_of(self, df: DataFrame) -> DataFrame:
        """Return the stored observations for the companies in ``df``."""
        companies_df = materialize(df.select("cik").distinct())
        pruned_df = self.observations.read().filter(
            build_key_range_filter(companies_df, "cik")
        )
        return pruned_df.join(prepare_for_skew_join(companies_df), "cik", "left_semi")

    def _runs_to_merge(self, runs: Collection[str]) -> tuple[int, list[str]]:
        """Return the lowest level with room for a new run, and the runs below it to compact."""
        runs_to_compact = []
        for level in count():
            level_runs = [name for name in runs if name.startswith(f"{level}-")]
            if len(level_runs) < max(1, self.runs_per_level - 1):
                return level, runs_to_compact
            runs_to_compact += level_runs
