"""Incremental loading of the star schema from a stream of cleaned orders."""

from pyspark.sql import DataFrame

from ordermill.plans.gold import star
from ordermill.plans.gold.audit import count_rows
from ordermill.plans.gold.jobs import extend_dimensions, read_star
from ordermill.runner import side_by_side
from ordermill.sources import files
from ordermill.streaming.base import StreamJob


class StarLoader(StreamJob):
    """Appends each batch's facts to a dedicated gold root and inserts new dimension members.

    Facts are partitioned by batch id. Readers would miss published, unpartitioned fact files alongside
    those partition directories, so a root that contains any is rejected.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        self._refuse_published_facts()
        return stream_df.select(*star.SOURCE_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._refuse_published_facts()
        side_by_side(
            self.spark,
            [
                lambda: self.append_once(
                    star.build_facts(batch_df), star.FACT_TABLE, batch_id
                ),
                lambda: extend_dimensions(self.spark, batch_df, self.root),
            ],
        )

    def result(self) -> DataFrame:
        return count_rows(read_star(self.spark, self.root))

    def _refuse_published_facts(self) -> None:
        if files.glob_status(self.spark, self.location(star.FACT_TABLE), "*.parquet"):
            raise ValueError(
                f"{self.root} holds a published star; stream into a root of its own"
            )
