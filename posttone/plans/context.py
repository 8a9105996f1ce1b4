"""Where a dataset's inputs are read from and its outputs are written to.

A :class:`Dataset` names a folder of input tables and derives, under the
shared work folder, stable places for what jobs write from them: the
stored posts table, its quarantine, layouts, exports and saved models.
Report jobs read the stored table, running the backfill first when it has
not been written yet.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from posttone.operators.lexicon import Lexicon
from posttone.operators.scoring import Scorer, lexicon_scorer
from posttone.plans.incremental import GrowingPosts
from posttone.session import apply_defaults, dataset_key, run_id, work_dir
from posttone.sources import tables
from posttone.sources.store import path_version

STORE_VERSION = "v1"

# Prepared lexicons per session and lexicon table version: jobs of one
# session share one prepared (cached, counted) lexicon.
_LEXICONS: dict[tuple, Lexicon] = {}


@dataclass
class Dataset:
    spark: SparkSession
    data_dir: str
    _lexicon: Lexicon | None = field(default=None, repr=False)

    def __post_init__(self):
        apply_defaults(self.spark)

    # inputs
    def table(self, name: str) -> DataFrame:
        """An input table; the larger ones are spread over the cores when
        they arrive as a single split."""
        df = tables.read_table(self.spark, self.data_dir, name)
        if name in (tables.LABELLED_POSTS, tables.TWEETS):
            return tables.spread(df)
        return df

    def messages(self) -> DataFrame:
        return tables.spread(tables.read_messages(self.spark, self.data_dir))

    def lexicon(self) -> Lexicon:
        if self._lexicon is None:
            path = tables.table_path(self.data_dir, tables.LEXICON)
            key = (
                self.spark.sparkContext.applicationId,
                path,
                path_version(self.spark, path),
            )
            if key not in _LEXICONS:
                _LEXICONS[key] = Lexicon.prepare(self.table(tables.LEXICON))
            self._lexicon = _LEXICONS[key]
        return self._lexicon

    def scorer(self) -> Scorer:
        return lexicon_scorer(self.lexicon())

    # outputs
    def key(self) -> str:
        return dataset_key(STORE_VERSION, self.data_dir.rstrip("/"))

    def out(self, *parts: str) -> str:
        return work_dir(self.spark, "datasets", self.key(), *parts)

    def fresh_out(self, name: str) -> str:
        """A new folder for one run of a job that writes a copy or export."""
        return self.out("runs", f"{name}-{run_id()}")

    def version(self, name: str) -> str:
        """A short name for an input table's present content.

        A new one tells that there is more to ingest, or to train on.
        """
        path = tables.table_path(self.data_dir, name)
        return dataset_key(path, *map(str, path_version(self.spark, path)))

    def posts(self) -> GrowingPosts:
        """The stored posts of the topic, and their quarantine."""
        return GrowingPosts(self.spark, self.out("topic"))
