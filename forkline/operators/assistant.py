"""Intent classification, replies and question analytics for the keyword-based assistant."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.numbers import round_for_ranking
from forkline.functions.text import digest, folded
from forkline.functions.times import utc_day
from forkline.operators.cities import top_restaurant_aggregates
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import first_value, top_per_group
from forkline.plans.running import with_row_number
from forkline.plans.stored import materialize

# Supported keywords in order of precedence, and the fallback reply when none matches.
KEYWORDS = ("best", "cheap", "city", "popular")
HINT = "Try: best / cheap / popular"
NO_INTENT = "none"
NO_WORDS = "(no words)"


def classify_intent(question: Column | str) -> Column:
    """Return the highest-precedence keyword in the question, using a case-insensitive substring match."""
    text = F.lower(question)
    return F.coalesce(
        *(F.when(text.contains(keyword), keyword) for keyword in KEYWORDS),
        F.lit(NO_INTENT),
    )


def _with_intent(questions: DataFrame) -> DataFrame:
    return questions.filter(F.col("question") != "").withColumn(
        "intent", classify_intent("question")
    )


def _deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Return distinct non-empty questions with their intent. Rows that share an id are exact duplicates."""
    return _with_intent(questions.distinct())


def build_intent_replies(restaurants: DataFrame) -> dict[str, str | None]:
    """Map each intent to its reply. There are only five, so they are precomputed once for all questions."""
    city_ratings = restaurants.groupBy("city").agg(F.avg("rating").alias("rating"))
    top_city = first_value(
        city_ratings, "city", [round_for_ranking("rating").desc(), "city"]
    )
    best, cheap, popular, city = (
        restaurants.agg(*top_restaurant_aggregates()).select("*", top_city).first()
    )
    return {
        "best": best,
        "cheap": cheap,
        "city": city,
        "popular": popular,
        NO_INTENT: HINT,
    }


def with_answers(
    questions: DataFrame, replies_by_intent: Mapping[str, str | None]
) -> DataFrame:
    """Return the non-empty questions of a batch or streaming DataFrame with `intent` and `answer` added."""
    reply = F.coalesce(
        *(
            F.when(F.col("intent") == intent, text)
            for intent, text in replies_by_intent.items()
        )
    )
    return _with_intent(questions).withColumn("answer", reply)


def daily_intents(questions: DataFrame) -> DataFrame:
    """Return the question count, share and most frequent question per day and intent."""
    day = utc_day("asked_at").alias("day")
    text_counts = (
        _deduplicate_questions(questions)
        .groupBy(day, "intent", folded("question").alias("text"))
        .count()
    )
    intent_stats = text_counts.groupBy("day", "intent").agg(
        F.sum("count").alias("questions"),
        F.min_by("text", F.struct(-F.col("count"), "text")).alias("top_question"),
        F.max("count").alias("top_count"),
    )
    share = F.col("questions") / F.sum("questions").over(Window.partitionBy("day"))
    return intent_stats.select(
        "day", "intent", "questions", share.alias("share"), "top_question", "top_count"
    )


def assign_question_topics(questions: DataFrame) -> DataFrame:
    """Return each normalized question `text` that matches no keyword, with its `questions` count and `topic`.

    Similar questions share a phrase, such as 'when does ... close', and differ in names and
    amounts. Each text's topic is therefore its bigram with the highest document frequency over distinct texts.
    """
    unanswered = _deduplicate_questions(questions).filter(F.col("intent") == NO_INTENT)
    text_counts = unanswered.groupBy(folded("question").alias("text")).agg(
        F.count("*").alias("questions")
    )

    tokens = F.regexp_extract_all(
        F.regexp_replace("text", r"\p{N}+", "#"), F.lit(r"[\p{L}\p{M}#']+"), 0
    )
    num_bigrams = F.greatest(F.size("words") - 1, F.lit(1))
    bigrams = F.zip_with(
        F.slice("words", 1, num_bigrams),
        F.slice("words", 2, num_bigrams),
        lambda a, b: F.concat_ws(" ", a, b),
    )
    # Use a digest as the join key to avoid repeating a long text for each of its bigrams.
    text_counts = materialize(text_counts.withColumn("digest", digest("text")))
    candidate_topics = text_counts.withColumn("words", tokens).select(
        "digest", F.posexplode(F.array_distinct(bigrams)).alias("position", "topic")
    )
    topic_frequencies = lookup_join(
        candidate_topics, candidate_topics.groupBy("topic").count(), ["topic"]
    )
    assigned_topics = top_per_group(
        topic_frequencies, ["digest"], [F.desc("count"), "position"], 1
    ).select("digest", "topic")
    return (
        text_counts.join(assigned_topics, "digest", "left")
        .drop("digest")
        .fillna({"topic": NO_WORDS})
    )


def unanswered_topics(questions: DataFrame, examples: int = 3) -> DataFrame:
    """Rank the topics of questions that got the fallback reply by volume, to show which intents to add next."""
    text_topics = materialize(assign_question_topics(questions))
    topic_counts = text_topics.groupBy("topic").agg(
        F.sum("questions").alias("questions"), F.count("*").alias("wordings")
    )
    top_examples = (
        top_per_group(
            text_topics,
            ["topic"],
            [F.desc("questions"), F.length("text"), "text"],
            examples,
        )
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank_no", "text")))["text"].alias(
                "examples"
            )
        )
    )
    topics = topic_counts.join(top_examples, "topic").withColumn(
        "fewest", -F.col("questions")
    )
    return with_row_number(topics, [], ["fewest", "topic"]).select(
        "rank_no",
        "topic",
        "questions",
        (F.col("questions") / text_topics.agg(F.sum("questions")).scalar()).alias(
            "share"
        ),
        "wordings",
        "examples",
    )
