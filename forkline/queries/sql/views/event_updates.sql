-- The analytics update that each event calls for.
SELECT msg_partition, msg_offset, coalesce(e.kind, '') AS kind,
       CASE WHEN e.kind = 'recommendation' AND results IS NOT NULL
                THEN format('Update trending restaurants: {} recommendations for {}', trunc(results)::HUGEINT, place)
            WHEN e.kind = 'recommendation' THEN 'Update trending restaurants for ' || place
            WHEN e.kind = 'chat_query' THEN 'Update popular queries: ''' || coalesce(query, 'unknown query') || ''''
            WHEN e.kind = 'rating_prediction' AND predicted IS NOT NULL
                THEN printf('Update ML stats: predicted rating = %.2f', predicted)
            WHEN e.kind = 'rating_prediction' THEN 'Update ML stats'
            ELSE 'Unhandled analytics event type: ' || coalesce(e.kind, '') END AS update_text
FROM (SELECT *, coalesce(city, 'unknown city') AS place, coalesce(nullif(prediction, 0), predicted_rating) AS predicted
      FROM topic_events) e
