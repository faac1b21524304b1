"""Loading the tables and configuration one job run needs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from verdictflow.config import (
    ModelSpec,
    collect_bounded,
    enabled_models,
    harmony_names,
    load_model_specs,
)
from verdictflow.functions.replies import enable_verdict_parsing
from verdictflow.sources import tables

MAX_ALIASES = 10_000


@dataclass
class Tables:
    """The tables of one folder, read lazily, plus the resolved configuration."""

    spark: SparkSession
    base: str

    def __post_init__(self) -> None:
        enable_verdict_parsing(self.spark)

    @property
    def profiles(self) -> DataFrame:
        return tables.profiles(self.spark, self.base)

    @property
    def replies(self) -> DataFrame:
        return tables.model_replies(self.spark, self.base)

    @property
    def screen_rules(self) -> DataFrame:
        return tables.screen_rules(self.spark, self.base)

    @property
    def csv_uploads(self) -> DataFrame:
        return tables.csv_uploads(self.spark, self.base)

    @cached_property
    def specs(self) -> list[ModelSpec]:
        return load_model_specs(tables.model_specs(self.spark, self.base))

    @property
    def enabled(self) -> list[ModelSpec]:
        return enabled_models(self.specs)

    @property
    def enabled_names(self) -> list[str]:
        return [m.name for m in self.enabled]

    @property
    def harmony(self) -> list[str]:
        return harmony_names(self.specs)

    @cached_property
    def aliases(self) -> dict[str, str]:
        """Short tag name -> long tag name; a small lexicon, read behind a size check."""
        rows = collect_bounded(tables.tag_aliases(self.spark, self.base), MAX_ALIASES, "tag_aliases")
        return {r["alias"]: r["tag"] for r in rows}
