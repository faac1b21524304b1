"""Jobs that build prompts, run the configured models and judge profiles with them.

Inference is the expensive step, so every job writes each model's replies
durably (Parquet under the shared checkpoint folder) before anything reads
them twice: a second action, a retry of a later stage or an export never
asks a model again.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.config import ModelSpec, RunSettings, family_column, load_model_specs
from verdictflow.functions import prompts as P
from verdictflow.functions.replies import enable_verdict_parsing
from verdictflow.functions.sql import DUCKDB_CURRENT
from verdictflow.operators.inference import StandInBackend, batch_generate as generate, prompt_payload, spread_for_inference
from verdictflow.operators.profiles import current_profiles
from verdictflow.operators.replies import with_verdict
from verdictflow.operators.scoring import compare, empty_metrics, results_long
from verdictflow.plans.context import Tables
from verdictflow.plans.results import attach_verdicts
from verdictflow.session import job_dir, run_folder
from verdictflow.sources import sinks, tables


def default_backend():
    """The backend used when none is given: the deterministic stand-in."""
    return StandInBackend()


def _models_array(specs: list[ModelSpec]) -> F.Column:
    if not specs:
        return F.array().cast("array<struct<model_name:string,family:string>>")
    return F.array(*[F.struct(F.lit(s.name).alias("model_name"), F.lit(s.family).alias("family")) for s in specs])


def _per_model(current: DataFrame, specs: list[ModelSpec]) -> DataFrame:
    """Current profiles times a (bounded) list of models, generated per row: no join."""
    return current.select("profile_id", "about_me", F.inline(_models_array(specs)))


def plain_prompts(spark: SparkSession, base: str) -> DataFrame:
    """The completion prompt of every current profile for every enabled plain model."""
    t = Tables(spark, base)
    rows = _per_model(current_profiles(t.profiles), [s for s in t.enabled if not s.is_chat])
    return rows.select("profile_id", "model_name", P.plain_prompt(F.col("about_me")).alias("prompt"))


def chat_messages(spark: SparkSession, base: str) -> DataFrame:
    """The system and user messages of every current profile for every enabled chat model."""
    t = Tables(spark, base)
    rows = _per_model(current_profiles(t.profiles), [s for s in t.enabled if s.is_chat])
    return rows.select("profile_id", "model_name", P.chat_messages(F.col("about_me")).alias("messages"))


def chat_prompts(spark: SparkSession, base: str) -> DataFrame:
    """Each chat model's messages rendered in its chat format, ending with an open assistant turn."""
    t = Tables(spark, base)
    rows = _per_model(current_profiles(t.profiles), [s for s in t.enabled if s.is_chat])
    msgs = P.chat_messages(F.col("about_me"))
    prompt = F.when(F.col("family") == "harmony", P.render_chat(msgs, "harmony")).otherwise(
        P.render_chat(msgs, "instruct"))
    return rows.select("profile_id", "model_name", "family", prompt.alias("prompt"))


def resolve_model_specs(spark: SparkSession, base: str) -> DataFrame:
    """The run plan: per configured model, whether it runs, its family, settings and run order.

    Names equal ignoring case are rejected. The table is configuration (a
    handful of rows), so numbering runs over one ordered window.
    """
    raw = tables.model_specs(spark, base)
    load_model_specs(raw)  # validates names
    enabled = F.coalesce(F.col("enabled"), F.lit(True))
    family = family_column(F.col("is_instruct"), F.col("is_harmony"))
    batch = F.when(F.col("batch_size") > 0, F.col("batch_size")).when(family == "harmony", F.lit(1)).otherwise(F.lit(10))
    max_new = F.when(F.col("max_new_tokens") > 0, F.col("max_new_tokens")).otherwise(F.lit(2000))
    ordered = raw.withColumn("_pos", F.monotonically_increasing_id())
    w = Window.orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_order = F.when(enabled, F.sum(F.when(enabled, 1).otherwise(0)).over(w))
    return ordered.select(
        "name", enabled.alias("enabled"), family.alias("family"), batch.cast("int").alias("batch_size"),
        max_new.cast("int").alias("max_new_tokens"), run_order.cast("int").alias("run_order"),
    )


def generate_replies(current: DataFrame, spec: ModelSpec, backend, attempt: int = 1, keep: list[str] = (),
                     settings: RunSettings = RunSettings(), spread: bool = True) -> DataFrame:
    """(profile_id, *keep, model_name, raw_output) for every row of `current`, from one model.

    `spread` is false if `current` is spread for inference already.
    """
    payload = prompt_payload(current.select("profile_id", *keep, f"`{settings.text}`"), spec, settings.text,
                             not getattr(backend, "wants_messages", False), settings.instructions)
    out = generate(payload.select("profile_id", *keep, "prompt"), settings.applied(spec), backend, attempt=attempt, spread=spread)
    return out.select("profile_id", *keep, F.lit(spec.name).alias("model_name"), "raw_output")


REPLIES_SCHEMA = "profile_id BIGINT, model_name STRING, raw_output STRING"


def batch_generate(spark: SparkSession, base: str, backend=None) -> DataFrame:
    """One reply per current profile from each enabled model, with the model's batch size and cap.

    The replies are stored before they are returned, so reading them asks no model again.
    """
    t = Tables(spark, base)
    cur = current_profiles(t.profiles.select("profile_id", "about_me", "updated_at"))
    folder = job_dir(spark, "replies")
    spark.createDataFrame([], REPLIES_SCHEMA).write.parquet(folder)
    for spec in t.enabled:
        generate_replies(cur, spec, backend or default_backend()).write.mode("append").parquet(folder)
    return spark.read.schema(REPLIES_SCHEMA).parquet(folder)


def _as_log(replies: DataFrame) -> DataFrame:
    """Generated replies in the reply-log layout attach_verdicts reads."""
    return replies.select(
        "profile_id", "model_name", "raw_output",
        F.current_timestamp().alias("generated_at"),
        F.xxhash64("model_name", "profile_id").alias("reply_id"),
    )


def judge(spark: SparkSession, profiles: DataFrame, specs: list[ModelSpec], backend, out_dir: str,
          settings: RunSettings = RunSettings()) -> DataFrame:
    """Judge `profiles` with each model in order, storing each model's replies before the next.

    Returns the profiles with five verdict columns per model; the row count
    never changes. Replies are stored under out_dir/replies, one folder per
    model, numbered so that a model's name may hold any character. The profiles
    are stored once, so they are not reduced again for every model, and their texts
    are read and spread over the tasks once: executors keep them on disk until the last
    model has replied.
    """
    folder = f"{out_dir.rstrip('/')}/replies"
    if not specs:
        return profiles
    profiles.write.parquet(f"{out_dir.rstrip('/')}/profiles")
    profiles = spark.read.parquet(f"{out_dir.rstrip('/')}/profiles")
    texts = spread_for_inference(profiles.select("profile_id", f"`{settings.text}`"))
    if len(specs) > 1:
        texts.persist(StorageLevel.DISK_ONLY)
    try:
        for i, spec in enumerate(specs):
            generate_replies(texts, spec, backend, settings=settings, spread=False).write.parquet(f"{folder}/model={i}")
    finally:
        texts.unpersist()
    # A fixed number of tasks, since merging them by their compressed size would gather far more text in each.
    stored = spark.read.parquet(folder).drop("model").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "profile_id")
    judged = attach_verdicts(profiles, _as_log(stored), [replace(spec, enabled=True) for spec in specs])
    hidden = [f"_{c}{i}" for i in range(len(specs)) for c in ("generated_at", "reply_id")]
    return judged.drop(*hidden)


def judge_one_model(spark: SparkSession, base: str, model: str | None = None, backend=None) -> DataFrame:
    """Judge every current profile with one model (the first enabled one unless named)."""
    t = Tables(spark, base)
    specs = [s for s in t.specs if s.name == model] if model else t.enabled[:1]
    return judge(spark, current_profiles(t.profiles), specs, backend or default_backend(),
                 job_dir(spark, "judge-one"))


def judge_all_models(spark: SparkSession, base: str, backend=None) -> DataFrame:
    """Judge every current profile with each enabled model in configured order."""
    t = Tables(spark, base)
    return judge(spark, current_profiles(t.profiles), t.enabled, backend or default_backend(),
                 job_dir(spark, "judge-all"))


def judge_and_score(spark: SparkSession, profiles: DataFrame, specs: list[ModelSpec], backend=None,
                    settings: RunSettings = RunSettings(), out_dir: str | None = None, run_time: datetime | None = None) -> DataFrame:
    """Judge `profiles` with `specs` under `settings`, export the wide results and the metrics, and return the metrics.

    `profiles` has one row per profile_id and the columns that the settings name. Without
    paths in the settings, both exports go to timestamped folders in the run's own folder.
    """
    run_time = run_time or datetime.now()
    out_dir = run_folder(spark, "judge-and-score", out_dir)
    results_to, metrics_to = (sinks.run_path(path or f"{out_dir}/{template}", run_time) for path, template in (
        (settings.results_path, sinks.RESULTS_TEMPLATE), (settings.metrics_path, sinks.METRICS_TEMPLATE)))
    enable_verdict_parsing(spark)
    judge(spark, profiles, specs, backend or default_backend(), out_dir, settings).write.parquet(f"{out_dir}/results_table")
    table = spark.read.parquet(f"{out_dir}/results_table")
    sinks.write_results_csv(table, results_to)
    long = results_long(table, [s.name for s in specs], settings.tags, label=settings.label)
    sinks.write_metrics_csv(empty_metrics(spark) if long is None else compare(long), metrics_to)
    return sinks.read_metrics_csv(spark, metrics_to)


def judge_and_score_profiles(spark: SparkSession, base: str, backend=None, out_dir: str | None = None,
                             run_time: datetime | None = None, settings: RunSettings = RunSettings()) -> DataFrame:
    """The whole job: judge current profiles with every enabled model, store and export the
    wide results, score them against the human labels and export the metrics."""
    t = Tables(spark, base)
    profiles = tables.profiles(spark, base, settings.text, settings.label, *settings.tags)
    return judge_and_score(spark, current_profiles(profiles), t.enabled, backend, settings, out_dir, run_time)


def pending_pairs(t: Tables) -> DataFrame:
    """(current profile, enabled model) pairs with no parsed reply generated at or after the
    profile's last update, with the count of all prior replies of the pair.

    The log is first reduced per (profile, model) -- newest parsed reply time
    and distinct replies -- so a hot profile is collapsed before it meets the
    profiles; the pairs themselves are generated per profile, not joined.
    """
    parsed = with_verdict(t.replies.select("reply_id", "profile_id", "model_name", "raw_output", "generated_at")
                          .filter(F.col("model_name").isin(t.enabled_names)), t.harmony)
    per_pair = parsed.groupBy("profile_id", "model_name").agg(
        F.max(F.when(F.col("_verdict").isNotNull(), F.col("generated_at"))).alias("_ok_at"),
        F.count_distinct("reply_id").alias("prior_attempts"),
        F.max("generated_at").alias("_asked_at"),
    )
    cur = current_profiles(t.profiles.select("profile_id", "about_me", "updated_at"))
    pairs = cur.select("profile_id", "updated_at", F.inline(_models_array(t.enabled)))
    j = pairs.join(per_pair, ["profile_id", "model_name"], "left")
    done = F.coalesce(F.col("_ok_at") >= F.col("updated_at"), F.lit(False))
    return j.filter(~done).select("profile_id", "model_name",
                                  F.coalesce("prior_attempts", F.lit(0)).cast("bigint").alias("prior_attempts"),
                                  F.coalesce(F.col("_asked_at") >= F.col("updated_at"), F.lit(False)).cast("int").alias("current_attempts"))


def resume_pending_judgements(spark: SparkSession, base: str, store: str | None = None, backend=None) -> DataFrame:
    """After a stopped run, send the (profile, model) pairs still needing a judgement to the models, and return them.

    The replies are appended to the folder `store`, by default a fresh one; see `judge_pending`.
    """
    pending = f"{run_folder(spark, 'pending')}/pairs"
    pending_pairs(Tables(spark, base)).write.parquet(pending)
    pairs = spark.read.parquet(pending)
    judge_pending(spark, base, store or job_dir(spark, "resumed"), backend, pairs)
    return pairs.drop("current_attempts")


PENDING_SCHEMA = "profile_id BIGINT, model_name STRING, updated_at TIMESTAMP, raw_output STRING, parsed BOOLEAN"


def judge_pending(spark: SparkSession, base: str, store: str, backend=None, pairs: DataFrame | None = None) -> DataFrame:
    """Ask the models for the pending pairs only and append their replies to the folder `store`.

    Pairs with a parsed reply in `store` to the profile's current text are done, so calling
    this again after a stop asks nothing twice, and a text that changed since is judged again.
    Returns the rows of `store`: (profile_id, model_name, updated_at, raw_output, parsed).
    """
    t = Tables(spark, base)
    texts = current_profiles(t.profiles.select("profile_id", "about_me", "updated_at"))
    todo = (pending_pairs(t) if pairs is None else pairs).select("profile_id", "model_name").join(texts, "profile_id")
    before = tables.read_if_written(spark, store)
    if before is not None:
        judged = ["profile_id", "model_name", "updated_at"]
        todo = todo.join(before.filter("parsed").select(*judged), judged, "left_anti")
    stored = f"{run_folder(spark, 'pending')}/texts"
    todo.write.parquet(stored)
    for spec in t.enabled:
        mine = spark.read.parquet(stored).filter(F.col("model_name") == spec.name).drop("model_name")
        replies = with_verdict(generate_replies(mine, spec, backend or default_backend(), keep=["updated_at"]), t.harmony)
        (replies.select("profile_id", "model_name", "updated_at", "raw_output", F.col("_verdict").isNotNull().alias("parsed"))
         .write.mode("append").parquet(store))
    return spark.read.schema(PENDING_SCHEMA).parquet(store)


def retry_unparsed_replies(spark: SparkSession, base: str, backend=None, max_rounds: int = 3,
                           out_dir: str | None = None) -> DataFrame:
    """Re-ask each model for pairs whose replies all failed to parse, until all parse or the cap.

    Only pairs with a reply to the profile's current text are asked again; a pair
    never asked is left to `judge_pending`. Each round sends only the still-unparsed pairs to inference, appends the
    new replies to a durable table and never re-judges a pair that parsed.
    Returns every reply appended, with its round and whether it parsed.
    """
    t = Tables(spark, base)
    backend = backend or default_backend()
    out_dir = run_folder(spark, "retry", out_dir)
    store = f"{out_dir.rstrip('/')}/retries"
    pending = f"{out_dir.rstrip('/')}/pending_0"
    cur = current_profiles(t.profiles.select("profile_id", "about_me", "updated_at"))
    pending_pairs(t).filter("current_attempts > 0").join(cur.select("profile_id", "about_me"), "profile_id").write.parquet(pending)
    schema = "profile_id BIGINT, model_name STRING, round INT, raw_output STRING, parsed BOOLEAN"
    spark.createDataFrame([], schema).write.parquet(store)
    for rnd in range(1, max_rounds + 1):
        todo = spark.read.parquet(pending)
        if todo.isEmpty():
            break
        for s in t.enabled:
            mine = todo.filter(F.col("model_name") == s.name).select("profile_id", "about_me")
            out = generate_replies(mine, s, backend, attempt=rnd + 1)
            checked = with_verdict(out, t.harmony)
            checked.select("profile_id", "model_name", F.lit(rnd).alias("round"), "raw_output",
                           F.col("_verdict").isNotNull().alias("parsed")).write.mode("append").parquet(store)
        done = spark.read.parquet(store).filter("parsed").select("profile_id", "model_name")
        nxt = f"{out_dir.rstrip('/')}/pending_{rnd}"
        todo.join(done, ["profile_id", "model_name"], "left_anti").write.parquet(nxt)
        pending = nxt
    return spark.read.parquet(store)


# Reference SQL (DuckDB, tables as views) for the jobs above, used by the tests.

def _duckdb_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_DUCKDB_MODELS = """
(SELECT name AS model_name,
   CASE WHEN coalesce(is_harmony, false) THEN 'harmony' WHEN coalesce(is_instruct, false) THEN 'instruct'
        ELSE 'plain' END AS family
 FROM model_specs WHERE coalesce(enabled, true))
"""

PLAIN_PROMPTS_SQL = f"""
SELECT c.profile_id, m.model_name,
  {_duckdb_text(P.INSTRUCTIONS + chr(10) + chr(10) + P.USER_PREFIX)} || coalesce(c.about_me, '')
    || {_duckdb_text(P.PLAIN_SUFFIX)} AS prompt
FROM {DUCKDB_CURRENT} c CROSS JOIN {_DUCKDB_MODELS} m WHERE m.family = 'plain'
"""

CHAT_MESSAGES_SQL = f"""
SELECT c.profile_id, m.model_name,
  [{{'role': 'system', 'content': {_duckdb_text(P.INSTRUCTIONS)}}},
   {{'role': 'user', 'content': {_duckdb_text(P.USER_PREFIX)} || coalesce(c.about_me, '')}}] AS messages
FROM {DUCKDB_CURRENT} c CROSS JOIN {_DUCKDB_MODELS} m WHERE m.family <> 'plain'
"""

RESOLVE_MODEL_SPECS_SQL = """
SELECT name, coalesce(enabled, true) AS enabled,
  CASE WHEN coalesce(is_harmony, false) THEN 'harmony' WHEN coalesce(is_instruct, false) THEN 'instruct'
       ELSE 'plain' END AS family,
  CASE WHEN batch_size > 0 THEN batch_size WHEN coalesce(is_harmony, false) THEN 1 ELSE 10 END AS batch_size,
  CASE WHEN max_new_tokens > 0 THEN max_new_tokens ELSE 2000 END AS max_new_tokens,
  CASE WHEN coalesce(enabled, true) THEN
    CAST(sum(CASE WHEN coalesce(enabled, true) THEN 1 ELSE 0 END) OVER (ORDER BY rn ROWS UNBOUNDED PRECEDING) AS INT)
  END AS run_order
FROM (SELECT *, row_number() OVER () AS rn FROM model_specs)
"""
