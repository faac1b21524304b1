"""Shared constants and the model specification used to plan judging jobs.

The model list is configuration, not data: it is a handful of rows that decide
which verdict columns a results table has, so it is read once on the driver
(behind a size check) and turned into column expressions.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The four issue tags a verdict may carry, in reporting order.
TAGS = (
    "personal_information",
    "sensitive_information",
    "inappropriate_information",
    "poor_grammar",
)

# Every character Python's str.isspace() accepts (29 of them). Spark's trim()
# only removes the ASCII space, so stripping uses btrim() with this set.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# What remains of a harmony-format header in front of the final answer once
# special tokens are dropped.
FINAL_MARKER = "assistantfinal"

# Run defaults when a model leaves a setting unset (null or not above 0).
DEFAULT_BATCH_SIZE = 10
DEFAULT_HARMONY_BATCH_SIZE = 1
DEFAULT_MAX_NEW_TOKENS = 2000

# A model list is configuration; refuse to plan over more entries than this.
MAX_MODELS = 1000


@dataclass(frozen=True)
class ModelSpec:
    """One configured model, with defaults resolved."""

    name: str
    enabled: bool
    model_id: str
    family: str  # 'plain', 'instruct' or 'harmony'
    batch_size: int
    max_new_tokens: int
    quantization: str | None = None
    device_map: str | None = None
    torch_dtype: str | None = None

    @property
    def is_harmony(self) -> bool:
        return self.family == "harmony"

    @property
    def is_chat(self) -> bool:
        return self.family in ("instruct", "harmony")


@dataclass(frozen=True)
class RunSettings:
    """What a caller may set for one judging run. Zero, None and '' leave a setting as it is.

    `text` and `label` name the columns with the text to judge and the human verdict,
    `tags` the issues to score, each against the column of its name; tags without one
    are not scored. `batch_size` and `max_new_tokens` replace those of the models, but
    harmony models keep getting one prompt at a time. The paths say where the wide
    results and the metrics go; '{timestamp}' in them becomes the time of the run.
    """

    text: str = "about_me"
    label: str = "Human_flag"
    tags: tuple[str, ...] = TAGS
    batch_size: int | None = None
    max_new_tokens: int | None = None
    results_path: str | None = None
    metrics_path: str | None = None
    instructions: str | None = None

    def __post_init__(self) -> None:
        if "overall" in self.tags:
            raise ValueError("a tag cannot be named 'overall', which stands for the whole verdict")

    def applied(self, spec: ModelSpec) -> ModelSpec:
        """`spec` with the run's own batch size and token cap."""
        batch_size = spec.batch_size if spec.is_harmony or not self.batch_size else self.batch_size
        return replace(spec, batch_size=batch_size, max_new_tokens=self.max_new_tokens or spec.max_new_tokens)


def family_column(is_instruct, is_harmony):
    """'harmony' if is_harmony is true, else 'instruct' if is_instruct is true, else 'plain'."""
    return (
        F.when(F.coalesce(is_harmony, F.lit(False)), F.lit("harmony"))
        .when(F.coalesce(is_instruct, F.lit(False)), F.lit("instruct"))
        .otherwise(F.lit("plain"))
    )


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a configuration table, refusing if it holds more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} holds more than {limit} rows; it is not a configuration table")
    return rows


def load_model_specs(model_specs: DataFrame) -> list[ModelSpec]:
    """Resolve the model_specs table into ModelSpec objects, in table order.

    enabled null counts as true; batch_size and max_new_tokens not above 0
    fall back to the defaults (1 for harmony models, else 10; 2000 tokens).
    Two names equal ignoring case are rejected, since their result columns
    would collide in a case-insensitive catalog.
    """
    ordered = model_specs.withColumn("_pos", F.monotonically_increasing_id())
    rows = collect_bounded(ordered.orderBy("_pos"), MAX_MODELS, "model_specs")
    specs: list[ModelSpec] = []
    seen: dict[str, str] = {}
    for r in rows:
        d = r.asDict()
        name = d["name"]
        key = name.lower()
        if key in seen:
            raise ValueError(f"model names {seen[key]!r} and {name!r} are equal ignoring case")
        seen[key] = name
        if d.get("is_harmony"):
            family = "harmony"
        elif d.get("is_instruct"):
            family = "instruct"
        else:
            family = "plain"
        bs = d.get("batch_size")
        mnt = d.get("max_new_tokens")
        specs.append(
            ModelSpec(
                name=name,
                enabled=d.get("enabled") is not False,
                model_id=d.get("model_id"),
                family=family,
                batch_size=bs if bs is not None and bs > 0
                else (DEFAULT_HARMONY_BATCH_SIZE if family == "harmony" else DEFAULT_BATCH_SIZE),
                max_new_tokens=mnt if mnt is not None and mnt > 0 else DEFAULT_MAX_NEW_TOKENS,
                quantization=d.get("quantization"),
                device_map=d.get("device_map"),
                torch_dtype=d.get("torch_dtype"),
            )
        )
    return specs


def enabled_models(specs: list[ModelSpec]) -> list[ModelSpec]:
    return [s for s in specs if s.enabled]


def harmony_names(specs: list[ModelSpec]) -> list[str]:
    return [s.name for s in specs if s.is_harmony]
