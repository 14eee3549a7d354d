"""Registry mapping each CLI command to its job function and positional arguments."""

from __future__ import annotations

from forkline.cli.options import (
    ARCHIVE,
    BATCH_SIZE,
    BROKER,
    DATA_FOLDER,
    EXPORT_FOLDER,
    ALLOWED_LATENESS,
    LISTINGS,
    MESSAGE_STREAM,
    MESSAGES,
    MODEL,
    MODEL_PATH,
    OPTIONAL_OUTPUT,
    OUTPUT,
    QUERY_NAME,
    RESTAURANTS,
    RUN,
    SESSION,
    TOPIC,
    stream,
    table_argument,
    table_or_row_argument,
)
from forkline.jobs import catalog, compaction, messaging, reports, serving, training
from forkline.operators import insights
from forkline.queries import registry
from forkline.streaming import city_ratings, delivery, exports, messages, totals
from forkline.streaming import serving as live

COMMANDS = {
    # Catalog maintenance.
    "ingest": (exports.ingest, EXPORT_FOLDER, RUN, BATCH_SIZE),
    "prepare": (catalog.prepare_restaurants, LISTINGS, OUTPUT),
    "merge-revisions": (
        catalog.merge_revisions,
        LISTINGS,
        table_argument("listing_revisions"),
        OUTPUT,
    ),
    # Reports and pages.
    "insights-report": (reports.insights_report, LISTINGS, OUTPUT),
    "cuisine-report": (reports.cuisine_report, LISTINGS, OUTPUT),
    "graph-report": (reports.graph_report, LISTINGS, OUTPUT),
    "home": (insights.home_page, RESTAURANTS),
    "analytics": (insights.analytics_page, RESTAURANTS),
    "pickers": (insights.picker_choices, RESTAURANTS),
    "chart-points": (insights.cost_rating_points, RESTAURANTS),
    # Model training and evaluation.
    "train-boosted": (training.train_boosted, LISTINGS, MODEL_PATH),
    "train-forest": (training.train_forest, LISTINGS, MODEL_PATH),
    "evaluate-context": (training.evaluate_context, LISTINGS),
    # Batch serving.
    "recommend": (
        serving.recommend_all,
        table_or_row_argument("recommend_requests"),
        LISTINGS,
        OUTPUT,
        BROKER,
        TOPIC,
    ),
    "default-lists": (serving.precompute_default_lists, LISTINGS, OUTPUT),
    "predict": (
        serving.predict_all,
        table_or_row_argument("prediction_requests"),
        MODEL,
        OUTPUT,
        BROKER,
        TOPIC,
    ),
    "answer": (
        serving.answer_all,
        table_or_row_argument("chat_questions"),
        LISTINGS,
        OUTPUT,
        BROKER,
        TOPIC,
    ),
    # Messaging.
    "publish": (
        messaging.publish,
        table_or_row_argument("outbox_events"),
        OUTPUT,
        BROKER,
        TOPIC,
    ),
    "route": (messaging.route, MESSAGES, OUTPUT),
    "dead-letters": (messaging.collect_dead_letters, MESSAGES, OUTPUT),
    "compact-archive": (compaction.compact_archive, SESSION, ARCHIVE, OUTPUT),
    # Streaming jobs.
    "watch": (messages.decode_to_console, MESSAGE_STREAM, RUN),
    "decode": (messages.decode_to_text, MESSAGE_STREAM, RUN),
    "route-live": (messages.route, MESSAGE_STREAM, RUN),
    "archive": (messages.archive, MESSAGE_STREAM, RUN),
    "consume": (messages.consume, MESSAGE_STREAM, RUN),
    "drop-resends": (messages.drop_resends, MESSAGE_STREAM, RUN),
    "trending": (totals.trending, MESSAGE_STREAM, RUN, ALLOWED_LATENESS),
    "popular-queries": (totals.popular_queries, MESSAGE_STREAM, RUN, ALLOWED_LATENESS),
    "prediction-stats": (
        totals.prediction_stats,
        MESSAGE_STREAM,
        RUN,
        ALLOWED_LATENESS,
    ),
    "city-state": (totals.city_state, MESSAGE_STREAM, RUN),
    "cuisine-graph": (totals.cuisine_graph, MESSAGE_STREAM, RUN),
    "closed-hours": (totals.closed_hours, MESSAGE_STREAM, RUN),
    "enrich": (live.enrich_recommendations, MESSAGE_STREAM, RESTAURANTS, RUN),
    "serve-requests": (
        live.answer_requests,
        stream("recommend_requests"),
        RESTAURANTS,
        RUN,
    ),
    "serve-questions": (
        live.answer_questions,
        stream("chat_questions"),
        RESTAURANTS,
        RUN,
    ),
    "rescore": (live.rescore_predictions, MESSAGE_STREAM, MODEL_PATH, RUN),
    "check-delivery": (
        delivery.check_delivery,
        stream("recommend_requests"),
        MESSAGE_STREAM,
        RUN,
    ),
    "rank-deliveries": (exports.rank_each_delivery, stream("listing_files"), RUN),
    "refresh-cities": (
        city_ratings.refresh_city_ratings,
        LISTINGS,
        stream("listing_revisions"),
        RUN,
    ),
    # Predefined queries.
    "query": (registry.run_query, SESSION, QUERY_NAME, DATA_FOLDER, OPTIONAL_OUTPUT),
}
