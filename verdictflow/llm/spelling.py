"""Grouping the spelling variants of a corpus's words, by an index of grams of varying length.

Short grams that very many words share make long lists. The gram dictionary therefore
extends frequent grams by a letter until they are rare enough, and a word is decomposed
into the shortest such gram at each of its letters. One edit changes only the grams
that reach over its place, so a word knows how many of its grams a near word may lack
at most. If that is k, near words share one of its k + 1 rarest grams, and only the
lists of these are merged. Words that meet there are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.common import stored
from verdictflow.session import ship_package

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
MIN_LETTERS = 5
MIN_COUNT = 3
SHORTEST, LONGEST = 2, 4  # letters in a gram; a five-letter word always keeps one of its grams after an edit
LISTS = 10_000  # a gram with more than this part of all places in words is frequent, so fewer grams than this can be
_HELD = 500_000  # words counted in a task before their counts are passed on


def counted_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The distinct words of all texts with their number of occurrences: rows (word, n).

    A word is a whole run of Latin letters whose A to Z are lower-cased.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            lower: Counter[str] = Counter()
            for run, n in held.items():
                if len(run) >= min_letters:
                    lower[run.translate(LOWER)] += n
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(lower.keys(), pa.string()), pa.array(lower.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(RUN.findall(text.as_py() or ""))
                if len(held) > _HELD:
                    yield passed_on()
        yield passed_on()

    return (documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def decomposed(word: str, frequent: dict[str, int]) -> tuple[list[str], int]:
    """The grams of a word, one from each letter on, and how many of them one edit can change at most.

    A mark at either end takes part, so that the first and last letters are in as many grams as others.
    """
    marked, grams, over = f"^{word}$", [], [0] * (len(word) + 2)
    for start in range(len(marked) - SHORTEST + 1):
        end = start + SHORTEST
        while end < min(start + LONGEST, len(marked)) and marked[start:end] in frequent:
            end += 1
        grams.append(marked[start:end])
        for i in range(start, end):
            over[i] += 1
    return grams, max(over[1:-1])


def lists_of(word: str, frequent: dict[str, int]) -> list[str]:
    """The rarest grams of a word, enough for any word one edit away to share one of them.

    The second and later occurrences of a gram in a word are grams of their own.
    """
    grams, changed = decomposed(word, frequent)
    seen: Counter[str] = Counter()
    named = []
    for gram in grams:
        named.append((frequent.get(gram, 0), f"{gram}{seen[gram] or ''}"))
        seen[gram] += 1
    return [gram for _, gram in sorted(named)[:changed + 1]]


def frequent_grams(words: DataFrame, lists: int = LISTS) -> dict[str, int]:
    """The grams that more than one in `lists` places of the words begin, with their numbers; fewer than `lists` of each length."""
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("word"))
    grams = marked.select(F.explode(F.expr(f"""flatten(transform(sequence({SHORTEST}, {LONGEST}), k ->
        transform(sequence(1, length(word) - k + 1), i -> substr(word, i, k))))""")).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    return dict(grams.where(F.col("n") * lists > places).collect())


def near_words(words: DataFrame, lists: int = LISTS) -> DataFrame:
    """All pairs (a, b) of `words` that differ by one inserted, deleted or replaced letter, each once."""
    frequent = frequent_grams(words, lists)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lists_of(word, frequent) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["word", "grams"])

    entries = stored(words.select("word").mapInArrow(index, "word string, grams array<string>").select(
        "word", F.length("word").alias("letters"), F.explode("grams").alias("gram")), "gram-lists")
    # Each list is split by length: a word meets those of its own length and of one letter more.
    shorter = entries.select("gram", "letters", F.col("word").alias("a"))
    longer = entries.select("gram", F.explode(F.array("letters", F.col("letters") - 1)).alias("letters"), F.col("word").alias("b"))
    return (shorter.join(longer, ["gram", "letters"]).where("(length(a) < length(b) or a < b) and levenshtein(a, b, 1) = 1")
            .select("a", "b").distinct())


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, lists: int = LISTS) -> DataFrame:
    """The words of a corpus, each with the more usual form that it is probably a variant of.

    Rows: word, form (the near word that occurs most, if at least twice as often; ties to
    the first in code point order), root (the form at the end of the chain of forms; the word
    itself without one), n, n_near (how many near words it has) and form_n. Words with fewer
    than `min_letters` letters or `min_count` occurrences take no part. Null and empty texts
    have no words, repeated rows count each time, and other columns do not matter.
    """
    if min_letters < MIN_LETTERS:
        raise ValueError(f"words need {MIN_LETTERS} letters, as one edit could change all grams of shorter ones")
    ship_package(documents.sparkSession)
    words = stored(counted_words(documents, min_letters, min_count), "words")
    pairs = stored(near_words(words, lists), "near-words")
    near = pairs.union(pairs.select("b", "a")).join(words.withColumnsRenamed({"word": "b", "n": "often"}), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("often")).alias("less"), F.col("b").alias("form"))).alias("best"))
    usual = F.col("best.less") <= -2 * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Each step follows twice as many forms as the last. Their numbers double, so a chain is short.
    chains = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = stored(chains.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "chains")
        if chains.where("moved").isEmpty():
            break
        chains = chains.drop("moved")
    return found.join(chains.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
