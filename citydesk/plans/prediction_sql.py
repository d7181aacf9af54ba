"""DuckDB SQL equivalents of the queries in ``prediction`` that use the pretrained model."""

from citydesk.plans import shared_sql as shared

_WITH_TEXT = f"(SELECT * FROM {shared.parse_export('complaint_export')} WHERE complaint IS NOT NULL)"

SCORE_TEXT = f"""
    SELECT ticket_id, logits
    FROM untagged_queue JOIN {shared.score_texts("untagged_queue")} USING (complaint)
"""

REVIEW_PREDICTIONS = f"""
    SELECT ticket_id, complaint, categories, predicted_idx, predicted,
           list_has_all(categories, predicted) AND list_has_all(predicted, categories) AS agrees
    FROM complaint_store JOIN {shared.score_texts("complaint_store")} USING (complaint)
"""

CATEGORIZE_UNCATEGORIZED = f"""
    WITH bare AS (SELECT * FROM {_WITH_TEXT} WHERE coalesce(len(categories), 0) = 0)
    SELECT ticket_id, complaint AS comment, predicted AS categories,
           predicted_idx::FLOAT[] AS categories_idx
    FROM bare JOIN {shared.score_texts("bare")} USING (complaint)
"""

CLASSIFIER_QUALITY = f"""
    WITH labelled AS (SELECT complaint, categories FROM {_WITH_TEXT} WHERE len(categories) > 0),
    scored AS MATERIALIZED (
        SELECT categories, predicted
        FROM labelled JOIN {shared.score_texts("labelled")} USING (complaint)
    )
    SELECT category, category_idx, hits AS true_positives, guessed - hits AS false_positives,
           recorded - hits AS false_negatives,
           hits / nullif(guessed, 0) AS precision, hits / nullif(recorded, 0) AS recall
    FROM (
        SELECT *,
            (SELECT count(*) FROM scored WHERE category IN predicted) AS guessed,
            (SELECT count(*) FROM scored WHERE category IN categories) AS recorded,
            (SELECT count(*) FROM scored WHERE category IN predicted AND category IN categories)
                AS hits
        FROM {shared.EXPORT_VOCABULARY}
    )
"""
