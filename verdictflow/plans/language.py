"""Jobs on the wording of profiles and advice: likely misspellings, phrases for new rules, themes of advice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.functions import sql
from verdictflow.operators import screening as S
from verdictflow.operators.profiles import current_labels, current_profiles, tag_present
from verdictflow.plans.context import Tables
from verdictflow.plans.results import results_table
from verdictflow.session import run_folder

MORE_FREQUENT = 10  # how much more often the right spelling occurs
MIN_GAIN = 5  # profiles that a proposed phrase must get right beyond those it breaks
PHRASE_WORDS = 3
SHARED = 0.5  # of the distinct words of two pieces of advice


def ascii_words(text: str | Column) -> Column:
    """The runs of a to z in a text whose A to Z are lower-cased first."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit("[a-z]+"), F.lit(0))


def find_misspelt_words(spark: SparkSession, base: str) -> DataFrame:
    """Words that are probably misspelt, each with its likely correction and how often profiles hold both.

    Words that become equal when each loses at most one letter are near: a letter was
    added, lost, replaced or moved. A word is reported if a near one is ten times as
    frequent. Names are left alone, as only lower-case words count.
    """
    t = Tables(spark, base)
    texts = current_profiles(t.profiles.select("profile_id", "updated_at", "about_me", "poor_grammar"))
    held = texts.select(F.expr(r"explode(filter(array_distinct(regexp_extract_all(about_me, r'\p{L}+', 0)), w -> w rlike '^[a-z]{6,}$'))").alias("word"),
                        "poor_grammar")
    folder = run_folder(spark, "words")
    (held.groupBy("word").agg(F.count("*").alias("n"), F.count_if(F.expr("poor_grammar = 1")).alias("flagged")).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    shortened = "transform(sequence(1, length(word)), i -> concat(left(word, i - 1), substr(word, i + 1)))"
    forms = words.select("word", "n", F.expr(f"explode(array_distinct(concat(array(word), {shortened})))").alias("form"))
    # Only the most frequent word of each form can correct the others, so no pairs of words are made.
    best = forms.groupBy("form").agg(F.min(F.struct((-F.col("n")).alias("less"), F.col("word").alias("correction"))).alias("best"))
    corrected = (forms.join(best, "form").where("word <> best.correction").groupBy("word").agg(F.min("best").alias("best"))
                 .select("word", "best.correction", (-F.col("best.less")).alias("n_correction")))
    return (words.join(corrected, "word").where(F.col("n_correction") >= MORE_FREQUENT * F.col("n"))
            .select("word", "correction", F.col("n").alias("n_profiles"), "n_correction", F.col("flagged").alias("n_flagged")))


def _phrases(words: str) -> str:
    """SQL for the distinct runs of up to PHRASE_WORDS neighbouring words; runs that would pass the end are null."""
    longer = ["".join(f", ' ', get({words}, i + {j})" for j in range(1, k)) for k in range(2, PHRASE_WORDS + 1)]
    return f"array_distinct(concat({', '.join([words, *(f'transform({words}, (w, i) -> concat(w{more}))' for more in longer)])}))"


def _tag_counts(held: DataFrame, tags: list[str]) -> DataFrame:
    """For each phrase that profiles hold, how many of these it would fix and break by tag: rows (id, one struct per tag)."""
    return held.select(F.explode("ids").alias("id"), *tags).groupBy("id").agg(
        *[F.struct(F.count_if(F.col(tag) == 1).alias("fixed"), F.count_if(F.col(tag) == 0).alias("broken")).alias(tag) for tag in tags])


def useful_phrases(profiles: DataFrame, tags: list[str], min_gain: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The phrases that at least `min_gain` missed profiles of a tag hold, as (id, phrase), and the profiles with the ids of theirs.

    `profiles` has rows (profile_id, phrases, one column per tag). Profiles are read again
    for each proposal, so they keep numbers instead of texts.
    """
    spark = profiles.sparkSession
    missed = profiles.where(" or ".join(f"{tag} = 1" for tag in tags) or "false").select(F.explode("phrases").alias("phrase"), *tags)
    (missed.where("phrase is not null").groupBy("phrase").agg(F.greatest(*[F.count_if(F.col(tag) == 1) for tag in tags], F.lit(0)).alias("n"))
     .where(F.col("n") >= min_gain).select(F.monotonically_increasing_id().alias("id"), "phrase").write.parquet(f"{folder}/useful"))
    useful = spark.read.parquet(f"{folder}/useful")
    (profiles.select("profile_id", *tags, F.explode("phrases").alias("phrase")).join(useful, "phrase")
     .groupBy("profile_id", *tags).agg(F.collect_list("id").alias("ids")).drop("profile_id").write.parquet(f"{folder}/held"))
    return useful, spark.read.parquet(f"{folder}/held")


def propose_lexicon_rules(spark: SparkSession, base: str, min_gain: int = MIN_GAIN) -> DataFrame:
    """Phrases to add to the rule lexicon, best first: what humans flag and the rules miss, less what each would break.

    Phrases have up to three words. Each is counted over the profiles that hold none of
    those proposed before it for the tag. All are counted once; a proposal then takes the
    profiles that it covers out of the counts. A phrase must fix `min_gain` profiles to be
    proposed at all, and it never fixes more later, so only such phrases are kept.
    """
    t = Tables(spark, base)
    wanted = [c for c in t.profiles.columns if c in ("profile_id", "updated_at", "about_me", *TAGS)]
    current = current_profiles(t.profiles.select(*wanted))
    tags, rules = tag_present(current), S.load_rules(t.screen_rules)
    screened = S.with_rule_hits(current, rules)
    # 1 where the rules miss what a human flagged, 0 where both are silent, null where the tag does not count.
    states = [F.when(~S.tag_flag(rules, tag) & F.coalesce(F.col(tag), F.lit(0)).isin(0, 1), F.coalesce(F.col(tag), F.lit(0))).alias(tag) for tag in tags]
    folder = run_folder(spark, "phrases")
    (screened.select("profile_id", ascii_words("about_me").alias("words"), *states)
     .select("profile_id", F.expr(_phrases("words")).alias("phrases"), *tags).write.parquet(f"{folder}/profiles"))
    useful, held = useful_phrases(spark.read.parquet(f"{folder}/profiles"), tags, min_gain, folder)
    counts, chosen, rows, step = useful.join(_tag_counts(held, tags), "id"), {tag: [] for tag in tags}, [], 0
    waiting = list(tags)
    while waiting:
        counts.write.parquet(f"{folder}/counts/step={step}")
        counts, step = spark.read.parquet(f"{folder}/counts/step={step}"), step + 1
        best = counts.agg(*[F.min(F.struct(F.expr(f"{tag}.broken - {tag}.fixed"), F.expr(f"-{tag}.fixed"), "phrase", "id")).alias(tag) for tag in waiting]).first()
        covered = []
        for tag in list(waiting):
            loss, fixed, phrase, key = best[tag] or (0, 0, None, None)
            if not fixed or -loss < min_gain:
                waiting.remove(tag)
                continue
            before = F.arrays_overlap("ids", F.lit(chosen[tag]).cast("array<bigint>"))
            covered.append(F.when(F.array_contains("ids", F.lit(key).cast("bigint")) & ~before, F.col(tag)).alias(tag))
            chosen[tag].append(key)
            rows.append((tag, len(chosen[tag]), phrase, -fixed, loss - fixed))
        if waiting:
            gone = _tag_counts(held.select("ids", *covered).where(F.coalesce(*waiting).isNotNull()), waiting)
            left = [F.struct(*[(F.col(f"c.{tag}.{n}") - F.coalesce(f"g.{tag}.{n}", F.lit(0))).alias(n) for n in ("fixed", "broken")]).alias(tag) for tag in waiting]
            counts = (counts.alias("c").join(gone.alias("g"), "id", "left").select("id", "c.phrase", *left)
                      .where(" or ".join(f"{tag}.fixed >= {min_gain}" for tag in waiting)))
    return spark.createDataFrame(rows, "Tag STRING, rank INT, phrase STRING, n_fixed BIGINT, n_broken BIGINT")


def _similar_advice(advice: DataFrame, shared: float) -> DataFrame:
    """Pairs (early, late) of advice that have enough words in common, named by their examples.

    Two such sets have a word in common among the rarest ones of each, and only sets
    that meet at one of these are compared.
    """
    often = advice.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("often"))
    each = advice.select("example", F.explode("words").alias("word")).join(often, "word")
    ranked = each.groupBy("example").agg(F.array_sort(F.collect_list(F.struct("often", "word"))).alias("ranked"))
    rare = ranked.select("example", F.expr(f"explode(slice(ranked.word, 1, size(ranked) - int(ceil({shared} * size(ranked))) + 1))").alias("word"))
    both = rare.join(advice, "example").select("word", F.struct("order", "example", "words").alias("x"))
    common = F.size(F.array_intersect("x.words", "y.words"))
    return (both.join(both.withColumnRenamed("x", "y"), "word").where("x.order < y.order")
            .where(common >= shared * (F.size("x.words") + F.size("y.words") - common))
            .select(F.col("x.example").alias("early"), F.col("y.example").alias("late"), F.col("x.order").alias("order")).distinct())


def advice_themes(advice: DataFrame, folder: str, shared: float = SHARED) -> DataFrame:
    """The theme of each piece of advice (order, example, words): rows (example, theme).

    In ascending order, advice joins the earliest theme whose first advice is similar, or
    starts one. All that have no similar advice before them start themes at once, which
    settles what is similar to them; the rest goes into the next round.
    """
    spark = advice.sparkSession
    _similar_advice(advice, shared).write.parquet(f"{folder}/similar")
    similar = spark.read.parquet(f"{folder}/similar")
    left, followers, step = similar, None, 0
    while not left.isEmpty():
        first = left.select(F.col("early").alias("example")).distinct().join(left.select(F.col("late").alias("example")), "example", "left_anti")
        joined = left.join(first.withColumnRenamed("example", "early"), "early").select(F.col("late").alias("example")).distinct()
        joined.write.parquet(f"{folder}/followers/step={step}")
        followers = spark.read.parquet(f"{folder}/followers").select("example")
        done = spark.read.parquet(f"{folder}/followers/step={step}")
        for end in ("late", "early"):
            left = left.join(done.withColumnRenamed("example", end), end, "left_anti")
        # Advice that started a theme has no one left to win over once its followers are gone.
        left.select("early", "late").write.parquet(f"{folder}/left/step={step}")
        left, step = spark.read.parquet(f"{folder}/left/step={step}"), step + 1
    if followers is None:
        return advice.select("example", F.col("example").alias("theme"))
    starts = similar.join(followers.withColumnRenamed("example", "early"), "early", "left_anti")
    theme = starts.groupBy(F.col("late").alias("example")).agg(F.min_by("early", "order").alias("theme"))
    member = advice.select("example").join(followers, "example").join(theme, "example")
    return member.union(advice.select("example", F.col("example").alias("theme")).join(followers, "example", "left_anti"))


def _advice_words(point: str | Column) -> Column:
    return F.array_sort(F.array_distinct(ascii_words(point)))


def profiles_per_theme(said: DataFrame, themes: DataFrame) -> DataFrame:
    """Rows (theme, Model, n_profiles) from the advice given (profile_id, Model, words) and the themes (advice, theme_id, theme).

    `advice` is the hash of a piece of advice's words. Verdicts meet their themes by these
    hashes, as words and themes would fill the memory of the tasks that sort and count.
    """
    counted = (said.select("profile_id", "Model", F.xxhash64("words").alias("advice")).join(themes.select("advice", "theme_id"), "advice")
               .groupBy("theme_id", "Model").agg(F.count_distinct("profile_id").alias("n_profiles")))
    return counted.join(themes.select("theme_id", "theme").distinct(), "theme_id").select("theme", "Model", "n_profiles")


def group_advice_themes(spark: SparkSession, base: str) -> DataFrame:
    """What job seekers are told, grouped into themes: how many profiles each model gives advice of a theme.

    Points with the same words are one piece of advice, shown in its most used wording.
    """
    t = Tables(spark, base)
    results = results_table(t.profiles, t.replies, t.specs, current=current_labels(t.profiles))
    if not t.enabled:
        return spark.createDataFrame([], "theme STRING, Model STRING, n_profiles BIGINT")
    folder = run_folder(spark, "advice")
    by_model = F.array(*[F.struct(F.lit(m).alias("Model"), F.col(sql.ident(f"{m}_improvement_points")).alias("points")) for m in t.enabled_names])
    results.select("profile_id", F.inline(by_model)).write.parquet(f"{folder}/verdicts")
    verdicts = spark.read.parquet(f"{folder}/verdicts")
    given = verdicts.select(F.explode(F.array_distinct("points")).alias("point")).withColumn("words", _advice_words("point")).where("size(words) > 0")
    wordings = given.groupBy("words", "point").agg(F.count("*").alias("n"))
    example = wordings.groupBy("words").agg(F.min_by("point", F.struct(-F.col("n"), "point")).alias("example"))
    # A verdict counts once for each piece of advice, in however many wordings it gives it.
    said = verdicts.select("profile_id", "Model", F.explode(F.array_distinct(F.transform("points", _advice_words))).alias("words")).where("size(words) > 0")
    often = said.groupBy("words").agg(F.count("*").alias("n"))
    (often.join(example, "words").select(F.struct((-F.col("n")).alias("less"), "example").alias("order"), "example", "words").write.parquet(f"{folder}/advice"))
    advice = spark.read.parquet(f"{folder}/advice")
    (advice.select("example", "words").join(advice_themes(advice, folder), "example")
     .select(F.xxhash64("words").alias("advice"), F.xxhash64("theme").alias("theme_id"), "theme").write.parquet(f"{folder}/themes"))
    themes = spark.read.parquet(f"{folder}/themes")
    return profiles_per_theme(said, themes)
